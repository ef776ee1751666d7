"""Corrected weekly reports that count hours and amounts once, under the company that recorded them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim

from planremit.folders import get_job_output_dir
from planremit.functions.dates import in_check_date_range
from planremit.functions.employee import (
    when_valid_employee_no,
    location_code,
    provider_fields,
)
from planremit.functions.measures import cast_to_total_type, null_if_zero
from planremit.operators.lineage import materialize
from planremit.operators.matching import PERIOD_FIGURES
from planremit.operators.postings import pay_date_totals
from planremit.operators.skew import join_employee_records, lookup_join
from planremit.plans.reports.layout import to_layout
from planremit.plans.reports.preaggregated import compute_service_hours
from planremit.plans.reports.weekly import credit_salaried_hours
from planremit.settings import DEFAULT_RUN_DATE, PLAN, Plan
from planremit.sinks.csv import write_csv
from planremit.sources.payroll import Payroll
from planremit.sources.reported import read_reported
from planremit.sources.schemas import EMPLOYEE_KEY
from planremit.window import ReportWindow


def compute_corrected_figures(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    window: ReportWindow,
    plan: Plan = PLAN,
) -> DataFrame:
    """Return one row per employee record and `period` in the week with a check and a plan deduction.

    Adds the PERIOD_FIGURES, `ytd_hours` and `annual_hours` to the master columns, without
    filtering by company. Hours are reported as recorded, include dates without a deduction, and
    are null when no check has non-null hours.
    """
    weekly_totals = (
        pay_date_totals(history, deductions, plan)
        .filter(
            in_check_date_range(window.week) & col("has_check") & col("has_deduction")
        )
        .withColumnsRenamed({"check_date": "period", "hours": "period_hours"})
        .join(compute_service_hours(history, window), EMPLOYEE_KEY)
        .select(*EMPLOYEE_KEY, "period", *PERIOD_FIGURES, "ytd_hours", "annual_hours")
    )
    return join_employee_records(master, weekly_totals)


def compute_employer_figures(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    companies: DataFrame,
    window: ReportWindow,
    plan: Plan = PLAN,
) -> DataFrame:
    """Compute the corrected figures for each company in `companies`, joined with its settings.

    Salaried employees are credited with the company's weekly hours, falling back to the plan's.
    """
    figures = compute_corrected_figures(
        master, history, deductions, window, plan
    ).withColumns(
        {
            "ytd_hours": coalesce("ytd_hours", cast_to_total_type(0)),
            "period_hours": null_if_zero("period_hours"),
        }
    )
    enriched = lookup_join(figures, companies, ["company_no"])
    weekly_hours = coalesce("salaried_week_hours", lit(plan.salaried_week_hours))
    return credit_salaried_hours(
        enriched, weekly_hours.cast("long") * window.whole_weeks, plan
    )


def weekly_report_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write the weekly file with trailing-year hours and no double counting."""
    window = ReportWindow.for_run(run_date)
    sources = read_reported(spark, data_dir, window.trailing_year, plan, window.week)
    report = materialize(
        compute_corrected_figures(*sources, window, plan), "corrected-figures"
    )

    job_dir = get_job_output_dir(spark, output_dir, "weekly_report_corrected")
    provider_records = report.withColumns(provider_fields(plan))
    write_csv(to_layout(provider_records, plan), f"{job_dir}/{window.file_name}")
    return report.select(
        "mst_id",
        "period",
        location_code(plan).alias("location_code"),
        "employee_no",
        "ssn",
        trim("last_name").alias("last_name"),
        trim("first_name").alias("first_name"),
        "ytd_hours",
        "period_hours",
        "annual_hours",
        "contribution",
        "loan_payment",
    )


def weekly_report_all_employers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write one corrected weekly file per employer, with settings from the company table.

    An employer with no rows to report gets a header-only file.
    """
    window = ReportWindow.for_run(run_date)
    payroll = Payroll(spark, data_dir)
    postings = payroll.history(window.trailing_year), payroll.deductions(window.week)
    figures = compute_employer_figures(
        payroll.master(), *postings, payroll.companies(), window, plan
    )
    # Rebalance by employer to avoid many small files; Spark still splits oversized partitions.
    report = materialize(figures.hint("rebalance", "employer_id"), "employer-figures")

    company_fields = {
        "employer": col("employer_id"),
        "employer_id": when_valid_employee_no(col("employer_id")),
        "payroll_cycle": when_valid_employee_no(col("payroll_cycle")),
        "location_code": col("location_code"),
    }
    formatted = to_layout(
        report.withColumns(provider_fields(plan) | company_fields), plan, "employer"
    )
    job_dir = get_job_output_dir(spark, output_dir, "weekly_report_all_employers")
    employers = payroll.companies().select("employer_id").distinct().toLocalIterator()
    write_csv(
        formatted.withColumnRenamed("employer", "employer_id"),
        f"{job_dir}/period_end={window.end}",
        partition_by="employer_id",
        expected=(row.employer_id for row in employers),
    )
    return report.select(
        "employer_id",
        "location_code",
        "payroll_cycle",
        "mst_id",
        *EMPLOYEE_KEY,
        "period",
        "ytd_hours",
        *PERIOD_FIGURES,
    )
