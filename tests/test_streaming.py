"""Tests that streaming jobs match batch results regardless of arrival order, batching or restarts."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from planremit.catalog import JOBS, result_sql
from planremit.sinks import incremental
from planremit.sinks.incremental import BatchLog
from planremit.streaming import loan_spells
from planremit.streaming.limit_watch import stream_limit_watch
from planremit.streaming.loan_spells import stream_loan_spells
from planremit.streaming.unmatched import stream_unmatched_deductions
from tests.hostile import generate_adversarial_tables
from tests.support import (
    add_files,
    assert_matches_sql,
    check,
    make_deduction,
    collect_sorted,
    write_tables,
)

STREAMING_JOBS = [
    pytest.param(job, id=name)
    for name, job in JOBS.items()
    if name.startswith("stream_")
]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_exactly_once_after_failure_between_write_and_checkpoint(
    spark, job, tmp_path, output_dir
):
    tables = generate_adversarial_tables(seed=8)
    first_batch, second_batch, third_batch = (
        {name: tables[name][offset::3] for name in ("history", "deductions", "changes")}
        for offset in range(3)
    )
    data_dir = write_tables(
        tmp_path / "payroll", master=tables["master"], **first_batch
    )

    def run_job():
        return job(spark, data_dir, output_dir=output_dir, files_per_batch=1)

    assert_matches_sql(run_job(), result_sql(job), data_dir)

    original_append = BatchLog.append

    def append_then_fail(log, batch_no, df):
        original_append(log, batch_no, df)
        raise OSError("stopped before the checkpoint")

    add_files(data_dir, **second_batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "append", append_then_fail)
        run_job()

    add_files(data_dir, **third_batch)
    assert_matches_sql(run_job(), result_sql(job), data_dir)


@pytest.fixture
def after_arrival(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "payroll")

    def append_and_run(job, *columns, **new_rows):
        add_files(data_dir, **new_rows)
        return collect_sorted(job(spark, data_dir, output_dir=output_dir), *columns)

    return append_and_run


def test_late_rows_update_and_retract_limit_warning(after_arrival):
    def ingest_and_get_warnings(check_date, amount):
        rows = [make_deduction(1, 1, check_date, 401, amount)]
        return after_arrival(
            stream_limit_watch, "reached_date", "year_total", deductions=rows
        )

    assert ingest_and_get_warnings(20210806, 17550) == [(20210806, 17550)]
    assert ingest_and_get_warnings(20210305, 18000) == [(20210305, 35550)]
    assert ingest_and_get_warnings(20210108, -18000.01) == []


def test_late_payment_merges_two_loan_spells(after_arrival):
    def ingest_and_get_spells(*check_dates):
        rows = [make_deduction(1, 1, check_date, 410, 10) for check_date in check_dates]
        return after_arrival(
            stream_loan_spells, "first_date", "last_date", deductions=rows
        )

    assert ingest_and_get_spells(20210101, 20210312) == [
        (20210101, 20210101),
        (20210312, 20210312),
    ]
    assert ingest_and_get_spells(20210205) == [(20210101, 20210312)]


def test_checkpoint_without_stored_totals_raises(after_arrival):
    rows = [make_deduction(1, 1, 20210101, 410, 10)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            loan_spells, "PAYMENTS", replace(loan_spells.PAYMENTS, name="mislaid")
        )
        after_arrival(stream_loan_spells, deductions=rows)
    with pytest.raises(StreamingQueryException, match="lacks totals"):
        after_arrival(stream_loan_spells, deductions=rows)


def test_alert_is_retracted_only_by_check_posted_within_72_hours(after_arrival):
    posted_at = datetime(2021, 8, 12, 9)
    over_tolerance = timedelta(hours=72, microseconds=1)

    def ingest_and_get_alerts(*offsets, deductions=()):
        checks = [
            check(1, 1, 20210813, posted_at=posted_at + offset) for offset in offsets
        ]
        new_rows = dict(history=checks, deductions=list(deductions))
        return after_arrival(stream_unmatched_deductions, "first_posted", **new_rows)

    assert ingest_and_get_alerts(
        deductions=[make_deduction(1, 1, 20210813, 401, 10, posted_at)]
    ) == [(posted_at,)]
    assert ingest_and_get_alerts(-over_tolerance, over_tolerance) == [(posted_at,)]
    assert ingest_and_get_alerts(timedelta(hours=72)) == []


def test_single_row_update_reads_one_bucket_from_bounded_number_of_batches(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "BATCHES_PER_SNAPSHOT", 3)
    monkeypatch.setattr(incremental, "BUCKETS", 4)
    data_dir = write_tables(tmp_path / "payroll")
    original_read = BatchLog.read
    input_files = []

    def spy_read(log, batches, buckets=None):
        df = original_read(log, batches, buckets)
        input_files.extend(df.inputFiles())
        return df

    for month in range(1, 11):
        check_date = 20210001 + 100 * month
        add_files(
            data_dir,
            deductions=[
                make_deduction(1, n % 20, check_date, 410, 1) for n in range(100)
            ],
        )
        stream_loan_spells(spark, data_dir, output_dir=output_dir)
    add_files(data_dir, deductions=[make_deduction(1, 7, 20211101, 410, 1)])
    monkeypatch.setattr(BatchLog, "read", spy_read)
    spells_df = stream_loan_spells(spark, data_dir, output_dir=output_dir)

    totals_files = {path for path in input_files if "/payments/" in path}
    assert (
        len(totals_files) == 3
        and len({path.split("/")[-2] for path in totals_files}) == 1
    )
    # 1,001 rows were ingested, but a bucket stores only one aggregate per employee and date.
    assert spark.read.parquet(*totals_files).count() < 100
    assert collect_sorted(
        spells_df.filter("employee_no = 7"), "pay_dates", "row_count"
    ) == [(11, 51)]
