"""Preflight validation that flags weekly report rows for review before transmission."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, least, lit, when

from planremit.functions.employee import provider_fields
from planremit.operators.lineage import materialize
from planremit.operators.skew import salted_join
from planremit.plans.reports.weekly import compute_weekly_figures
from planremit.settings import DEFAULT_RUN_DATE, PLAN, Plan
from planremit.sources.reported import read_reported
from planremit.window import ReportWindow

AMOUNT_COLUMNS = ("contribution", "loan_payment")


def _build_row_checks() -> dict[str, Column]:
    """Map each row-level problem name to the condition that detects it."""
    return {
        "no_ssn": col("ssn").isNull(),
        "no_sponsor": col("employer_id").isNull(),
        "no_status": col("employee_status_code").isNull(),
        "negative_amount": least(*AMOUNT_COLUMNS) < 0,
        "ineligible": (col("emp_eligibility") == "N") & (col("contribution") > 0),
    }


def validate_report(figures: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Return one row per `compute_weekly_figures` row and `problem`, with the affected amounts.

    Fields are validated in the provider's file format, so a hyphenated SSN counts as missing.
    `shared_account` flags rows with the same period and SSN, which the provider would sum into a
    single account.
    """
    failed_checks = array_compact(
        array(
            *[when(condition, name) for name, condition in _build_row_checks().items()]
        )
    )
    report_rows = figures.withColumns(provider_fields(plan))
    account_key = ["ssn", "period"]
    report_rows = materialize(
        report_rows.select(
            "mst_id", *account_key, *AMOUNT_COLUMNS, failed_checks.alias("found")
        ),
        "preflight",
    )
    duplicate_keys = report_rows.groupBy(*account_key).count().filter(col("count") > 1)
    shared_account_rows = salted_join(
        report_rows, duplicate_keys, account_key, "left_semi", spread_by=["mst_id"]
    )
    return (
        report_rows.withColumn("problem", explode("found"))
        .unionByName(shared_account_rows.withColumn("problem", lit("shared_account")))
        .select("mst_id", "period", "problem", *AMOUNT_COLUMNS)
    )


def weekly_report_preflight(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    plan: Plan = PLAN,
) -> DataFrame:
    """List the weekly report rows that the provider could not book without correction."""
    window = ReportWindow.for_run(run_date)
    sources = read_reported(spark, data_dir, window.year_to_date, plan)
    return validate_report(compute_weekly_figures(*sources, window, plan), plan)
