"""Audits of the weekly run log against payroll: coverage, unreported deductions, late postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    when,
)

from planremit.folders import get_job_output_dir
from planremit.functions.dates import posted_before
from planremit.functions.employee import in_reported_company
from planremit.functions.measures import (
    is_contribution,
    is_loan_payment,
    is_plan_deduction,
    total,
)
from planremit.operators.lineage import materialize
from planremit.operators.postings import union_postings
from planremit.operators.run_calendar import (
    get_covered_dates,
    join_covered_dates,
    add_report_windows,
)
from planremit.settings import PLAN, Plan
from planremit.sinks.csv import write_csv
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY


def _filter_reportable(deductions: DataFrame, plan: Plan) -> DataFrame:
    return deductions.filter(in_reported_company(plan) & is_plan_deduction(plan))


def summarize_run_windows(
    runs: DataFrame, history: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Return each run's report window dates, salaried hours, file name and check count."""
    check_counts = (
        history.filter(in_reported_company(plan))
        .groupBy("check_date")
        .count()
        .join(get_covered_dates(runs), "check_date")
        .groupBy("run_date")
        .agg(F.sum("count").alias("check_rows"))
    )
    return add_report_windows(runs.join(check_counts, "run_date", "left")).select(
        "run_id",
        "run_date",
        "window_start",
        "window_end",
        "year_start",
        "trailing_start",
        "whole_weeks",
        (col("whole_weeks") * plan.salaried_week_hours).alias("salaried_hours"),
        concat(col("window_end").cast("string"), lit(".csv")).alias("file_name"),
        coalesce("check_rows", lit(0)).alias("check_rows"),
    )


def compute_date_coverage(
    deductions: DataFrame, runs: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Classify each date with reportable deductions as covered by zero, one or multiple run dates."""
    runs_per_date = (
        get_covered_dates(runs)
        .groupBy("check_date")
        .agg(
            count("*").alias("run_dates"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
    )
    run_date_count = coalesce("run_dates", lit(0))
    coverage = (
        when(run_date_count == 0, "missed")
        .when(run_date_count == 1, "once")
        .otherwise("repeated")
    )
    return (
        _filter_reportable(deductions, plan)
        .groupBy("check_date")
        .agg(count("*").alias("row_count"), total("amount").alias("amount"))
        .join(runs_per_date, "check_date", "left")
        .select(
            "check_date",
            run_date_count.alias("run_dates"),
            "first_run",
            "last_run",
            coverage.alias("coverage"),
            "row_count",
            "amount",
        )
    )


def find_unreported_deductions(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    runs: DataFrame,
    plan: Plan = PLAN,
) -> DataFrame:
    """Find plan deductions that no run reported for their employee, with the first matching reason.

    `no_master`: the employee has no master record. `no_check`: the employee has no check that day.
    `no_run`: no run covers the date. `posted_late`: the deduction or the check was posted after
    every covering run's cutoff. Postings visible to an earlier run are also visible to later
    runs, so only the latest run covering a date matters.
    """
    postings = union_postings(
        history.filter(in_reported_company(plan)), _filter_reportable(deductions, plan)
    )
    is_check = col("is_check")
    before_cutoff = posted_before(col("cutoff"))
    pay_dates = (
        join_covered_dates(postings, runs, last_only=True)
        .groupBy(*PAY_DATE_KEY)
        .agg(
            bool_or(col("cutoff").isNotNull()).alias("has_run"),
            bool_or(is_check).alias("has_check"),
            bool_or(is_check & before_cutoff).alias("check_seen"),
            count_if(~is_check).alias("all_rows"),
            count_if(~is_check & ~before_cutoff).alias("late_rows"),
            total("amount").alias("all_amount"),
            total("amount", ~before_cutoff).alias("late_amount"),
        )
        .filter(col("all_rows") > 0)
    )
    employees = master.select(*EMPLOYEE_KEY, lit(True).alias("has_master")).distinct()
    date_level_reason = (
        when(col("has_master").isNull(), "no_master")
        .when(~col("has_check"), "no_check")
        .when(~col("has_run"), "no_run")
        .when(~col("check_seen"), "posted_late")
    )
    late_rows_only = date_level_reason.isNull()
    return (
        pay_dates.join(employees, EMPLOYEE_KEY, "left")
        .select(
            *PAY_DATE_KEY,
            coalesce(date_level_reason, lit("posted_late")).alias("reason"),
            when(late_rows_only, col("late_rows"))
            .otherwise(col("all_rows"))
            .alias("row_count"),
            when(late_rows_only, col("late_amount"))
            .otherwise(col("all_amount"))
            .alias("amount"),
        )
        .filter(col("row_count") > 0)
    )


def find_late_postings(
    deductions: DataFrame, runs: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Return on-time and late totals for each reported week, employee and date with late postings.

    A posting is late if it arrived after the week's last run.
    """
    before_cutoff = posted_before(col("cutoff"))
    return (
        join_covered_dates(_filter_reportable(deductions, plan), runs)
        .groupBy("period_end", *PAY_DATE_KEY)
        .agg(
            count_if(~before_cutoff).alias("late_rows"),
            total("amount", is_contribution(plan) & before_cutoff).alias(
                "known_contribution"
            ),
            total("amount", is_contribution(plan) & ~before_cutoff).alias(
                "late_contribution"
            ),
            total("amount", is_loan_payment(plan) & before_cutoff).alias("known_loan"),
            total("amount", is_loan_payment(plan) & ~before_cutoff).alias("late_loan"),
        )
        .filter(col("late_rows") > 0)
    )


def report_windows(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Derive each logged run's dates and salaried hours, and count the checks in its window."""
    payroll = Payroll(spark, data_dir)
    return summarize_run_windows(payroll.runs(), payroll.history(), plan)


def run_coverage(spark: SparkSession, data_dir: str, *, plan: Plan = PLAN) -> DataFrame:
    """Report run coverage per pay date, flagging dates that were missed or sent more than once."""
    payroll = Payroll(spark, data_dir)
    return compute_date_coverage(payroll.deductions(), payroll.runs(), plan)


def unreported_deductions(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find deductions that no logged run reported, with the reason for each."""
    payroll = Payroll(spark, data_dir)
    return find_unreported_deductions(*payroll.report_sources(), payroll.runs(), plan)


def late_posting_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write the CSV file of plan deductions that arrived after their week had been reported."""
    payroll = Payroll(spark, data_dir)
    corrections = materialize(
        find_late_postings(payroll.deductions(), payroll.runs(), plan), "late"
    )
    job_dir = get_job_output_dir(spark, output_dir, "late_posting_corrections")
    write_csv(corrections, f"{job_dir}/corrections.csv")
    return corrections
