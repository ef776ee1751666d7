"""Tests for source reads, snapshots, validation and incremental loads."""

from datetime import datetime
from pathlib import Path

import pytest

from planremit.catalog import result_sql
from planremit.plans.loading import snapshot
from planremit.plans.loading.exports import deduction_export_ingest, ingest_export_files
from planremit.plans.loading.snapshot import ControlTotalError, source_snapshot_load
from planremit.plans.loading.validation import master_validation, pay_record_validation
from planremit.plans.loading.year_totals import (
    DEFAULT_LOADS,
    Load,
    incremental_year_totals,
)
from planremit.plans.reports.weekly import weekly_report
from planremit.sources.export_files import read_export_files
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import DEDUCTIONS, HISTORY, MASTER, MissingColumnError
from planremit.streaming.remittances import stream_remittance_totals
from tests.support import assert_matches_sql, read_data_files, collect_sorted, run_sql


@pytest.mark.parametrize("read", [Payroll.read, Payroll.stream])
def test_missing_column_raises(spark, hostile_dir, tmp_path, read):
    reader = Payroll(spark, str(tmp_path))
    Payroll(spark, hostile_dir).deductions().drop("amount").write.parquet(
        reader.path(DEDUCTIONS)
    )
    with pytest.raises(MissingColumnError, match="deductions lacks the columns amount"):
        read(reader, DEDUCTIONS)


def test_snapshot_is_idempotent_and_usable_by_downstream_jobs(
    spark, hostile_dir, output_dir
):
    for _ in range(2):
        source_snapshot_load(spark, hostile_dir, output_dir=output_dir)
    snapshot_reader = Payroll(spark, f"{output_dir}/source_snapshot_load")
    for table in (MASTER, HISTORY, DEDUCTIONS):
        assert collect_sorted(snapshot_reader.read(table)) == collect_sorted(
            Payroll(spark, hostile_dir).read(table)
        )

    year_partitions = {
        path.name for path in Path(snapshot_reader.path(HISTORY)).glob("check_year=*")
    }
    assert year_partitions == {f"check_year={year}" for year in (0, 2020, 2021, 2022)}
    for job in (weekly_report, stream_remittance_totals):
        assert_matches_sql(
            job(spark, snapshot_reader.data_dir), result_sql(job), hostile_dir
        )

    with pytest.raises(ValueError, match="its own source"):
        source_snapshot_load(
            spark, f"file:{snapshot_reader.data_dir}/", output_dir=output_dir
        )


def test_snapshot_with_missing_rows_fails_control_totals(
    spark, hostile_dir, monkeypatch
):
    original_write_table = snapshot.write_table

    def lossy_write(df, path, **options):
        filtered_df = df.filter("ded_no <> 400") if "ded_no" in df.columns else df
        return original_write_table(filtered_df, path, **options)

    monkeypatch.setattr(snapshot, "write_table", lossy_write)
    with pytest.raises(ControlTotalError, match="deductions"):
        source_snapshot_load(spark, hostile_dir)


def test_export_ingest_is_idempotent(spark, hostile_dir, output_dir):
    first_result = collect_sorted(
        deduction_export_ingest(spark, hostile_dir, output_dir=output_dir)
    )
    assert (
        collect_sorted(
            deduction_export_ingest(spark, hostile_dir, output_dir=output_dir)
        )
        == first_result
    )

    quarantine_df = spark.read.parquet(
        f"{output_dir}/deduction_export_ingest/quarantine"
    )
    raw_lines = collect_sorted(quarantine_df, "file_name", "line_no", "line_text")
    assert len(raw_lines) == sum(row[2] != "ok" for row in first_result)
    assert set(raw_lines) <= set(
        collect_sorted(Payroll(spark, hostile_dir).export_lines())
    )


def test_new_export_files_are_ingested_incrementally(spark, tmp_path, output_dir):
    export_dir = tmp_path / "files"
    export_dir.mkdir()
    # All lines, including the malformed one, are synthetic.
    (export_dir / "a.csv").write_bytes(b"header\r\n1,7,20220106,401,5.5\r\n\r\n1;7\r\n")
    ingest_export_files(spark, str(export_dir), output_dir=output_dir)
    (export_dir / "b.csv").write_bytes(b"header\n1,7,20220106,401,5.5")
    ingested_df = ingest_export_files(spark, str(export_dir), output_dir=output_dir)
    assert collect_sorted(ingested_df, "file_name", "line_no", "status", "amount") == [
        ("a.csv", 2, "ok", 5.5),
        ("a.csv", 4, "field_count", None),
        ("b.csv", 2, "ok", 5.5),
    ]


def test_line_numbers_are_sequential_across_file_splits(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "300"})
    (tmp_path / "long.csv").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    lines = collect_sorted(
        read_export_files(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert lines == [(n, str(n)) for n in range(1, 1001)]


def test_each_employee_record_is_accepted_or_quarantined_once(
    spark, hostile_dir, output_dir
):
    violations_df = master_validation(spark, hostile_dir, output_dir=output_dir)
    stored_df = spark.read.parquet(f"{output_dir}/master_validation/employee_master")
    assert collect_sorted(stored_df, *MASTER.columns) == collect_sorted(
        Payroll(spark, hostile_dir).master()
    )
    invalid_ids_sql = f"SELECT mst_id FROM ({result_sql(master_validation)})"
    _, valid_ids = run_sql(
        f"SELECT mst_id FROM employee_master EXCEPT {invalid_ids_sql}", hostile_dir
    )
    assert valid_ids and collect_sorted(
        stored_df.filter("outcome = 'accepted'"), "mst_id"
    ) == sorted(valid_ids)
    assert (
        sum(len(row.broken_rules) for row in stored_df.collect())
        == violations_df.count()
    )


def test_each_pay_record_is_stored_unchanged_exactly_once(
    spark, hostile_dir, output_dir
):
    pay_record_validation(spark, hostile_dir, output_dir=output_dir)
    for table in (HISTORY, DEDUCTIONS):
        stored_df = spark.read.parquet(
            f"{output_dir}/pay_record_validation/{table.name}"
        )
        assert collect_sorted(stored_df, *table.columns) == collect_sorted(
            Payroll(spark, hostile_dir).read(table)
        )
        outcomes_df = stored_df.selectExpr("outcome", "reason IS NULL").distinct()
        assert collect_sorted(outcomes_df) == [
            ("accepted", True),
            ("quarantined", False),
        ]


def test_year_totals_resume_after_last_completed_batch(spark, hostile_dir, output_dir):
    incremental_year_totals(
        spark, hostile_dir, loads=DEFAULT_LOADS[:2], output_dir=output_dir
    )
    committed_files = read_data_files(output_dir)
    totals_df = incremental_year_totals(spark, hostile_dir, output_dir=output_dir)
    assert_matches_sql(totals_df, result_sql(incremental_year_totals), hostile_dir)
    assert committed_files.items() < read_data_files(output_dir).items()


def test_out_of_order_batch_raises(spark, empty_dir):
    loads = [Load(2, datetime(2021, 1, 1), None), Load(1, None, datetime(2021, 1, 1))]
    with pytest.raises(ValueError, match="batch 1 comes after batch 2"):
        incremental_year_totals(spark, empty_dir, loads=loads)
