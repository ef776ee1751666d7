"""Reruns, backfills and late-posting amendments for past weekly reports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import groupby
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from planremit.folders import get_job_output_dir
from planremit.functions.dates import (
    in_check_date_range,
    posted_before,
    timestamp_ntz_literal,
    year_of,
)
from planremit.functions.employee import in_reported_company
from planremit.functions.measures import (
    TOTAL_TYPE,
    cast_to_total_type,
    is_plan_deduction,
)
from planremit.operators.matching import (
    PERIOD_FIGURES,
    report_postings,
    reported_pay_dates,
)
from planremit.operators.run_calendar import join_covered_dates, add_report_windows
from planremit.operators.skew import join_employee_records
from planremit.plans.reports.weekly import (
    credit_salaried_hours,
    compute_figures_from_postings,
    compute_weekly_figures,
)
from planremit.settings import PLAN, Plan
from planremit.sinks.parquet import WeeklyStore
from planremit.sources.payroll import Payroll, Sources
from planremit.sources.schemas import EMPLOYEE_KEY, TableSchema
from planremit.window import ReportWindow

FIGURES = ("ytd_hours", *PERIOD_FIGURES)
STORED_WEEKS = TableSchema(
    "figures",
    {"period_end": "int", "mst_id": "bigint", "period": "int"}
    | dict.fromkeys(FIGURES, TOTAL_TYPE),
)


class Run(NamedTuple):
    """A report run over the rows posted before `cutoff`, or all rows if `cutoff` is None."""

    run_date: date
    cutoff: datetime | None = None


DEFAULT_RUN = Run(date(2021, 8, 16), datetime(2021, 8, 16, 6))
# Two weeks as sent on Monday morning, then a rerun of the first that includes its late postings.
DEFAULT_RUNS = (
    Run(date(2021, 8, 9), datetime(2021, 8, 9, 6)),
    DEFAULT_RUN,
    Run(date(2021, 8, 9)),
)


def report_store(spark: SparkSession, output_dir: str | None) -> WeeklyStore:
    """Return the store shared by reruns and backfills."""
    return WeeklyStore(
        spark, get_job_output_dir(spark, output_dir, "report_store"), STORED_WEEKS
    )


def figures_of_run(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    run: Run,
    plan: Plan = PLAN,
) -> DataFrame:
    """Compute the weekly figures as of a run's cutoff."""
    if run.cutoff is not None:
        before_cutoff = posted_before(timestamp_ntz_literal(run.cutoff))
        history = history.filter(before_cutoff)
        deductions = deductions.filter(before_cutoff)
    return compute_weekly_figures(
        master, history, deductions, ReportWindow.for_run(run.run_date), plan
    )


@contextmanager
def shared_by_runs(
    sources: Sources, runs: Sequence[Run], plan: Plan = PLAN
) -> Iterator[Sources]:
    """Yield cached sources so `runs` get the same figures from one scan of checks and deductions.

    The required rows are persisted to executor disk until the context exits. The scan's partitioning
    is preserved, so task sizes do not grow. Caching is skipped for a single run.
    """
    if len(runs) == 1:
        yield sources
        return
    in_any_ytd = in_any_week = lit(False)
    for run in runs:
        window = ReportWindow.for_run(run.run_date)
        before_cutoff = (
            lit(True)
            if run.cutoff is None
            else posted_before(timestamp_ntz_literal(run.cutoff))
        )
        in_any_ytd |= in_check_date_range(window.year_to_date) & before_cutoff
        in_any_week |= in_check_date_range(window.week) & before_cutoff
    master, history, deductions = sources
    checks = history.filter(in_reported_company(plan) & in_any_ytd)
    plan_deductions = deductions.filter(is_plan_deduction(plan) & in_any_ytd)
    # Deductions outside the reported weeks are only counted, so their amounts are not needed.
    plan_deductions = plan_deductions.withColumn(
        "amount", when(in_any_week, col("amount"))
    )
    try:
        for df in (checks, plan_deductions):
            # Cache eagerly, or the first run's year and week scans would both compute the data.
            df.persist(StorageLevel.DISK_ONLY).count()
        yield master, checks, plan_deductions
    finally:
        for df in (checks, plan_deductions):
            df.unpersist()


def figures_of_all_runs(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    runs: DataFrame,
    plan: Plan = PLAN,
) -> DataFrame:
    """Compute the weekly figures for every logged run date in one pass over the sources.

    A run's year-to-date hours are the employee's running total at their last pay date inside the
    run's window, which avoids rescanning the year for each week.
    """
    employee_year_keys = [*EMPLOYEE_KEY, "check_year"]
    ytd_window = Window.partitionBy(*employee_year_keys).orderBy("check_date")
    run_window = Window.partitionBy(*employee_year_keys, "period_end")
    pay_dates = (
        reported_pay_dates(report_postings(history, deductions, plan), plan)
        # Invalid dates such as 20210000 sort before 1 January, outside any year-to-date range.
        .filter(col("check_date") % 10000 >= 101)
        .withColumn("check_year", year_of("check_date"))
        .withColumn(
            "hours_so_far", cast_to_total_type(F.sum("paired_hours").over(ytd_window))
        )
    )
    weekly_df = (
        join_covered_dates(pay_dates, runs)
        .withColumn("ytd_hours", max_by("hours_so_far", "check_date").over(run_window))
        .withColumnRenamed("check_date", "period")
    )
    figures = join_employee_records(master.filter(in_reported_company(plan)), weekly_df)
    figures = credit_salaried_hours(
        figures, col("whole_weeks") * plan.salaried_week_hours, plan
    )
    return figures.select(*STORED_WEEKS.columns)


def find_amendments(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    sent: Run,
    plan: Plan = PLAN,
) -> DataFrame:
    """Return each record and period that was `added` or `changed` since a report was sent.

    The result holds each figure's delta, treating missing values as zero. The sent and current
    versions come from one read of the sources, with postings before the cutoff counting for both.
    """
    before_cutoff = (
        lit(True)
        if sent.cutoff is None
        else posted_before(timestamp_ntz_literal(sent.cutoff))
    )
    versions = when(before_cutoff, lit([False, True])).otherwise(lit([False]))
    postings = report_postings(history, deductions, plan).withColumn(
        "as_sent", explode(versions)
    )
    window = ReportWindow.for_run(sent.run_date)
    group_keys = ["mst_id", "period"]
    as_sent = col("as_sent")
    comparison_df = (
        compute_figures_from_postings(master, postings, window, plan, by=["as_sent"])
        .groupBy(*group_keys)
        .agg(
            F.max(when(as_sent, struct(*FIGURES))).alias("sent"),
            F.max(when(~as_sent, struct(*FIGURES))).alias("current"),
        )
    )
    amendment_type = when(col("sent").isNull(), "added").otherwise("changed")
    delta_columns = [
        cast_to_total_type(
            zeroifnull(f"current.{name}") - zeroifnull(f"sent.{name}")
        ).alias(f"{name}_change")
        for name in FIGURES
    ]
    amended_df = comparison_df.filter(~col("sent").eqNullSafe(col("current")))
    return amended_df.select(
        *group_keys, amendment_type.alias("amendment"), *delta_columns
    )


def weekly_report_amendments(
    spark: SparkSession, data_dir: str, *, sent: Run = DEFAULT_RUN, plan: Plan = PLAN
) -> DataFrame:
    """List changes from late postings since a report was sent, to help decide on a rerun."""
    window = ReportWindow.for_run(sent.run_date)
    return find_amendments(
        *Payroll(spark, data_dir).report_sources(window.year_to_date), sent, plan
    )


def weekly_report_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Rerun reports in order, each overwriting only its own week, and return all stored weeks."""
    store = report_store(spark, output_dir)
    for _, year_group in groupby(runs, key=lambda run: run.run_date.year):
        year_runs = list(year_group)
        window = ReportWindow.for_run(max(run.run_date for run in year_runs))
        sources = Payroll(spark, data_dir).report_sources(window.year_to_date)
        with shared_by_runs(sources, year_runs, plan) as shared_sources:
            for run in year_runs:
                period_end = ReportWindow.for_run(run.run_date).end
                store.replace_week(
                    period_end, figures_of_run(*shared_sources, run, plan)
                )
    return store.read()


def weekly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Backfill the figures for every logged run date and return all stored weeks."""
    payroll = Payroll(spark, data_dir)
    runs = payroll.runs()
    # Safe to collect: at most one value per distinct run date.
    period_ends = add_report_windows(runs).agg(collect_set("window_end")).first()[0]
    store = report_store(spark, output_dir)
    store.replace_weeks(
        period_ends, figures_of_all_runs(*payroll.report_sources(), runs, plan)
    )
    return store.read()
