"""The weekly file of contributions, loan payments and hours for the plan provider."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from planremit.folders import get_job_output_dir
from planremit.functions.dates import in_check_date_range
from planremit.functions.employee import (
    in_reported_company,
    is_salaried,
    provider_fields,
)
from planremit.functions.measures import cast_to_total_type, total
from planremit.operators.matching import (
    PERIOD_FIGURES,
    report_postings,
    reported_pay_dates,
)
from planremit.operators.skew import join_employee_records
from planremit.plans.reports.layout import read_report, to_layout
from planremit.settings import DEFAULT_RUN_DATE, PLAN, Plan
from planremit.sinks.csv import write_csv
from planremit.sources.reported import read_reported
from planremit.sources.schemas import EMPLOYEE_KEY
from planremit.window import ReportWindow


def credit_salaried_hours(
    df: DataFrame, flat_hours: Column | int, plan: Plan
) -> DataFrame:
    """Set `ytd_hours` to `flat_hours` for salaried staff, whose checks do not track time worked."""
    credited_hours = when(is_salaried(plan), cast_to_total_type(flat_hours)).otherwise(
        col("ytd_hours")
    )
    return df.withColumn("ytd_hours", credited_hours)


def compute_weekly_figures(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    window: ReportWindow,
    plan: Plan = PLAN,
) -> DataFrame:
    """Return one row per employee record and `period` in the week with a check and plan deduction.

    Adds `ytd_hours` and the PERIOD_FIGURES to the record's columns. They follow the matching rules
    always used for the provider (see `operators.matching`): two checks on a date double its
    amounts, and hours are counted once per deduction on that date. `compute_corrected_figures`
    avoids this double counting.
    """
    return compute_figures_from_postings(
        master, report_postings(history, deductions, plan), window, plan
    )


def compute_figures_from_postings(
    master: DataFrame,
    postings: DataFrame,
    window: ReportWindow,
    plan: Plan,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the weekly figures from `report_postings` output, with `by` as extra grouping keys."""
    pay_dates = reported_pay_dates(
        postings.filter(in_check_date_range(window.year_to_date)), plan, by=by
    )
    group_keys = [*EMPLOYEE_KEY, *by]
    # Spark prunes columns and pushes down filters per branch: the year-to-date scan skips the
    # amounts, and the scan that needs them reads only the week.
    ytd_df = pay_dates.groupBy(*group_keys).agg(
        total("paired_hours").alias("ytd_hours")
    )
    weekly_df = pay_dates.filter(in_check_date_range(window.week)).select(
        *group_keys, col("check_date").alias("period"), *PERIOD_FIGURES
    )
    figures = join_employee_records(
        master.filter(in_reported_company(plan)), weekly_df.join(ytd_df, group_keys)
    )
    return credit_salaried_hours(
        figures, window.whole_weeks * plan.salaried_week_hours, plan
    )


def write_weekly_report(
    spark: SparkSession,
    source_location: str,
    window: ReportWindow,
    report_dir: str,
    plan: Plan,
) -> str:
    """Write one week's CSV to `report_dir`, overwriting only that week, and return its path."""
    sources = read_reported(spark, source_location, window.year_to_date, plan)
    figures = compute_weekly_figures(*sources, window, plan)
    path = f"{report_dir}/{window.file_name}"
    write_csv(to_layout(figures.withColumns(provider_fields(plan)), plan), path)
    return path


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write the provider's weekly CSV file and return its 50 fields as written."""
    report_dir = get_job_output_dir(spark, output_dir, "weekly_report")
    window = ReportWindow.for_run(run_date)
    return read_report(
        spark, write_weekly_report(spark, data_dir, window, report_dir, plan)
    )
