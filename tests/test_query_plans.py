"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import inspect
import re
from datetime import date, datetime

import pytest

from planremit import ReportWindow
from planremit.catalog import JOBS
from planremit.plans.audits.postings import reversal_matching
from planremit.plans.audits.runs import unreported_deductions
from planremit.plans.audits.sample import audit_sample
from planremit.plans.ledgers.hours import eligibility_hours_reached, ytd_ledger
from planremit.plans.loading.snapshot import source_snapshot_load
from planremit.plans.reports.reruns import weekly_report_amendments, weekly_report_rerun
from planremit.plans.reports.summary import weekly_company_summary
from planremit.plans.reports.weekly import compute_weekly_figures
from planremit.sinks.incremental import KeyedTable
from planremit.sinks.parquet import WeeklyStore
from planremit.sources.payroll import Payroll
from tests.support import add_files, make_change, check, record, write_tables

WINDOW = ReportWindow.for_run(date(2021, 8, 16))

# Jobs that write output return a scan of that output, so the plan omits their transformations.
READ_ONLY_JOBS = [
    pytest.param(job, id=name)
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(session_settings, capsys):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
@pytest.mark.usefixtures("tiny_slices")
def test_no_cross_join_unguarded_broadcast_or_python_udf(
    spark, hostile_dir, plan_of, job
):
    plan = plan_of(job(spark, hostile_dir))
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas", plan)


def test_weekly_report_pushes_down_filters_and_prunes_columns(
    spark, hostile_dir, plan_of
):
    plan = plan_of(
        compute_weekly_figures(*Payroll(spark, hostile_dir).report_sources(), WINDOW)
    )
    scans = re.findall(
        r"deductions.parquet.*PushedFilters: (.*), ReadSchema: (.*)", plan
    )
    (week_filters,) = [filters for filters, columns in scans if "amount" in columns]
    (year_filters,) = [filters for filters, columns in scans if "amount" not in columns]
    assert "GreaterThanOrEqual(check_date,20210810)" in week_filters
    assert "GreaterThanOrEqual(check_date,20210101)" in year_filters
    assert "In(ded_no, [401,402,410,411])" in year_filters and "posted_at" not in plan


def test_snapshot_reads_prune_year_partitions(
    spark, hostile_dir, output_dir, plan_of, monkeypatch
):
    source_snapshot_load(spark, hostile_dir, output_dir=output_dir)
    snapshot_dir = f"{output_dir}/source_snapshot_load"
    dfs = [Payroll(spark, snapshot_dir).history(WINDOW.year_to_date)]
    dfs.append(weekly_company_summary(spark, snapshot_dir))
    monkeypatch.setattr(
        WeeklyStore, "replace_week", lambda store, period_end, df: dfs.append(df)
    )
    weekly_report_rerun(spark, snapshot_dir)
    for df in dfs:
        assert re.search(r"PartitionFilters: \[.*check_year#\d+ >= 2021", plan_of(df))


def test_sql_deduction_code_filter_is_pushed_down(spark, hostile_dir, plan_of):
    assert "In(ded_no, [401,402,410,411])" in plan_of(
        weekly_company_summary(spark, hostile_dir)
    )


@pytest.mark.parametrize("job", [weekly_report_amendments])
def test_large_tables_are_scanned_only_twice(
    spark, hostile_dir, plan_of, session_settings, job
):
    # Subquery reuse only appears in the plan before execution when AQE is disabled.
    session_settings({"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(job(spark, hostile_dir))
    assert plan.count("deductions.parquet") == plan.count("pay_history.parquet") == 2


def test_unrefunded_payments_are_filtered_before_shuffle(spark, hostile_dir, plan_of):
    plan = plan_of(reversal_matching(spark, hostile_dir))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "name",
    ["incremental_year_totals", "employee_master_merge", "stream_eligible_headcount"],
)
def test_merges_filter_keys_before_window(
    spark, tmp_path, output_dir, plan_of, monkeypatch, name
):
    timestamps = [datetime(2020, 1, 1), datetime(2021, 1, 1), datetime(2021, 9, 1)]
    data_dir = write_tables(
        tmp_path / "payroll",
        master=[record(1)],
        history=[
            check(1, 1, 20200103, posted_at=timestamp) for timestamp in timestamps
        ],
        changes=[make_change(1, "U", timestamps[0], 1)],
    )
    upserted_dfs = []
    original_upsert = KeyedTable.upsert

    def spy_upsert(table, batch_no, df):
        upserted_dfs.append(df)
        return original_upsert(table, batch_no, df)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    JOBS[name](spark, data_dir, output_dir=output_dir)
    add_files(data_dir, changes=[make_change(2, "U", timestamps[1], 1)])
    JOBS[name](spark, data_dir, output_dir=output_dir)
    plan = plan_of([df for df in upserted_dfs if "record_count" not in df.columns][-1])
    assert plan.index("Window") < plan.index("LeftSemi") and "/bucket=" in plan


@pytest.mark.parametrize("job", [ytd_ledger, eligibility_hours_reached])
def test_ledger_jobs_use_two_shuffles_and_no_join(spark, hostile_dir, plan_of, job):
    plan = plan_of(job(spark, hostile_dir))
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_small_run_log_is_broadcast_to_avoid_shuffle_by_date(
    spark, hostile_dir, plan_of
):
    plan = plan_of(unreported_deductions(spark, hostile_dir))
    assert (
        plan.count("BroadcastExchange") == 1 and "BroadcastHashJoin [check_date" in plan
    )


def test_audit_sample_limits_each_stratum_before_shuffle(spark, hostile_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 60, Partial", plan_of(audit_sample(spark, hostile_dir))
    )
