"""Tests for overwriting weekly partitions and writing the correction file."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from planremit import folders
from planremit.plans.audits.runs import late_posting_corrections
from planremit.plans.reports import reruns
from planremit.plans.reports.corrected import weekly_report_all_employers
from planremit.plans.reports.layout import read_report
from planremit.plans.reports.reruns import (
    Run,
    weekly_report_backfill,
    weekly_report_rerun,
)
from planremit.sinks.parquet import WeeklyStore
from tests.support import (
    check,
    make_deduction,
    read_data_files,
    record,
    collect_sorted,
    write_tables,
)

FIRST_RUN = Run(date(2021, 8, 9), datetime(2021, 8, 9, 6))
SECOND_RUN = Run(date(2021, 8, 16), datetime(2021, 8, 16, 6))
RUN_LOG = [
    dict(run_id=n, run_date=run.run_date, started_at=run.cutoff)
    for n, run in enumerate([FIRST_RUN, SECOND_RUN])
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("payroll"),
        master=[record(1)],
        history=[check(1, 1, 20210806), check(1, 1, 20210813)],
        deductions=[
            make_deduction(1, 1, 20210806, 401, 10),
            make_deduction(1, 1, 20210806, 402, 5, posted_at=FIRST_RUN.cutoff),
            make_deduction(1, 1, 20210813, 401, 20),
        ],
        runs=RUN_LOG,
    )


def collect_contributions(df):
    return collect_sorted(df, "period_end", "contribution")


def test_rerun_includes_late_rows_and_preserves_other_partitions(
    spark, data_dir, output_dir
):
    initial_df = weekly_report_rerun(
        spark, data_dir, runs=[FIRST_RUN, SECOND_RUN], output_dir=output_dir
    )
    assert collect_contributions(initial_df) == [(20210807, 10), (20210814, 20)]
    second_week_dir = f"{output_dir}/report_store/figures/period_end=20210814"
    original_files = read_data_files(second_week_dir)

    rerun_df = weekly_report_rerun(
        spark, data_dir, runs=[Run(FIRST_RUN.run_date)], output_dir=output_dir
    )
    assert collect_contributions(rerun_df) == [(20210807, 15), (20210814, 20)]
    assert original_files and read_data_files(second_week_dir) == original_files


def test_empty_rerun_clears_its_partition(spark, data_dir, empty_dir, output_dir):
    weekly_report_rerun(
        spark, data_dir, runs=[FIRST_RUN, SECOND_RUN], output_dir=output_dir
    )
    stored_df = weekly_report_rerun(
        spark, empty_dir, runs=[FIRST_RUN], output_dir=output_dir
    )
    assert collect_contributions(stored_df) == [(20210814, 20)]


def test_runs_share_disk_cached_sources_and_unpersist_them(
    spark, data_dir, monkeypatch, capsys
):
    spark.catalog.clearCache()
    original_replace_week = WeeklyStore.replace_week
    plans = []

    def explain_and_replace_week(store, period_end, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_replace_week(store, period_end, df)

    monkeypatch.setattr(WeeklyStore, "replace_week", explain_and_replace_week)
    assert collect_contributions(weekly_report_rerun(spark, data_dir)) == [
        (20210807, 15),
        (20210814, 20),
    ]
    # Each run scans the cached checks and deductions twice: once for the year and once for the week.
    assert [plan.count("StorageLevel(disk, 1 replicas)") for plan in plans] == [4, 4, 4]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_batched_runs_match_individual_runs(spark, tmp_path, monkeypatch):
    check_dates = [20201211, 20210100, 20210230, 20210806, 20210813, None]
    keys = [(1, 1), (1, 1), (30, 1), (2, 1), (None, 1), (1, None)]
    rows = [
        (*key, check_date, posted_at)
        for key in keys
        for check_date in check_dates
        for posted_at in (None, FIRST_RUN.cutoff, SECOND_RUN.cutoff)
    ]
    data_dir = write_tables(
        tmp_path / "payroll",
        master=[record(1), record(1), record(2, 30, 1)],
        history=[
            check(*key, reg_hours, posted_at=ts)
            for *key, ts in rows
            for reg_hours in (8, None)
        ],
        deductions=[
            make_deduction(*key, 401, amount, ts)
            for *key, ts in rows
            for amount in (3, None)
        ],
    )
    writes = []
    monkeypatch.setattr(
        WeeklyStore,
        "replace_week",
        lambda _, period_end, df: writes.append((period_end, collect_sorted(df))),
    )
    runs = [SECOND_RUN, FIRST_RUN, Run(FIRST_RUN.run_date), Run(date(2020, 12, 14))]
    weekly_report_rerun(spark, data_dir, runs=runs)
    for run in runs:
        weekly_report_rerun(spark, data_dir, runs=[run])
    assert all(figures for _, figures in writes) and writes[:4] == writes[4:]


def test_backfill_after_partial_run_is_idempotent(spark, data_dir, output_dir):
    weekly_report_rerun(spark, data_dir, runs=[FIRST_RUN], output_dir=output_dir)
    for _ in range(2):
        stored_df = weekly_report_backfill(spark, data_dir, output_dir=output_dir)
        assert collect_contributions(stored_df) == [(20210807, 15), (20210814, 20)]


@pytest.mark.parametrize(
    "job, figures, options",
    [
        (
            weekly_report_rerun,
            "figures_of_run",
            {"runs": [SECOND_RUN, Run(FIRST_RUN.run_date)]},
        ),
        (weekly_report_backfill, "figures_of_all_runs", {}),
    ],
)
def test_failed_write_preserves_partitions_and_retry_adds_no_duplicates(
    spark, data_dir, output_dir, job, figures, options
):
    weekly_report_rerun(
        spark, data_dir, runs=[FIRST_RUN, SECOND_RUN], output_dir=output_dir
    )
    original_files = read_data_files(output_dir)
    compute_figures = getattr(reruns, figures)
    failing_expr = when(
        col("period") > 20210807, raise_error("executor lost")
    ).otherwise(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(
            reruns,
            figures,
            lambda *args: compute_figures(*args).withColumn("ytd_hours", failing_expr),
        )
        job(spark, data_dir, output_dir=output_dir, **options)
    assert read_data_files(output_dir) == original_files

    retry_df = job(spark, data_dir, output_dir=output_dir, **options)
    assert collect_contributions(retry_df) == [(20210807, 15), (20210814, 20)]


def test_backfill_failure_between_partitions_loses_no_files(
    spark, data_dir, output_dir
):
    weekly_report_rerun(
        spark, data_dir, runs=[FIRST_RUN, SECOND_RUN], output_dir=output_dir
    )
    original_contents = set(read_data_files(output_dir).values())
    original_move = folders._move

    def fail_second_week_move(spark, source, target):
        if "/_new-" in source and source.endswith("20210814"):
            raise OSError("disk full")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(folders, "_move", fail_second_week_move)
        weekly_report_backfill(spark, data_dir, output_dir=output_dir)
    stored_df = spark.read.parquet(f"{output_dir}/report_store/figures")
    assert collect_contributions(stored_df) == [(20210807, 15), (20210814, 20)]
    assert original_contents <= set(read_data_files(output_dir).values())


def test_employer_without_rows_gets_header_only_file(spark, hostile_dir, output_dir):
    weekly_report_all_employers(spark, hostile_dir, output_dir=output_dir)
    week_dir = f"{output_dir}/weekly_report_all_employers/period_end=20210814"
    (header,) = read_data_files(f"{week_dir}/employer_id=700").values()
    assert (
        header.count(b"\n") == 1
        and read_report(spark, f"{week_dir}/employer_id=700").isEmpty()
    )
    assert all(
        content.startswith(header) for content in read_data_files(week_dir).values()
    )


def test_empty_backfill_clears_only_partitions_in_run_log(
    spark, data_dir, tmp_path, output_dir
):
    weekly_report_backfill(spark, data_dir, output_dir=output_dir)
    log_only_dir = write_tables(tmp_path / "emptied", runs=RUN_LOG[:1])
    assert collect_contributions(
        weekly_report_backfill(spark, log_only_dir, output_dir=output_dir)
    ) == [(20210814, 20)]


def test_correction_file_lists_known_and_late_amounts(spark, data_dir, output_dir):
    late_posting_corrections(spark, data_dir, output_dir=output_dir)
    (content,) = read_data_files(output_dir).values()
    assert content.decode().splitlines() == [
        "period_end,company_no,employee_no,check_date,late_rows,"
        "known_contribution,late_contribution,known_loan,late_loan",
        "20210807,1,1,20210806,1,10.00,5.00,0.00,0.00",
    ]
