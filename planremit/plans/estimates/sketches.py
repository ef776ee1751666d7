"""Approximate quantiles and distinct counts using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    floor,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from planremit.folders import get_job_output_dir
from planremit.functions.dates import year_month_of
from planremit.functions.measures import is_contribution, is_plan_deduction
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sinks.parquet import write_table
from planremit.sources.payroll import Payroll

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A sketch retains 2**14 hashes (at most 128 KB). Counts are exact up to that many employees and
# have a standard error of 0.8% above that.
SKETCH_LG_NOM_ENTRIES = 14


def estimate_amount_quantiles(deductions: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Estimate amount QUANTILES per company, plan code and month; each is an observed value."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_valid_dates(
            deductions.filter(is_plan_deduction(plan) & col("amount").isNotNull())
        )
        .groupBy("company_no", "ded_no", year_month_of("check_date").alias("pay_month"))
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def build_monthly_sketches(deductions: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Count positive contributions and build a sketch of contributors per company and month.

    A theta sketch retains the smallest hashes, so it is unaffected by row order or duplicates.
    """
    return (
        filter_valid_dates(
            deductions.filter(is_contribution(plan) & (col("amount") > 0))
        )
        .groupBy("company_no", year_month_of("check_date").alias("pay_month"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("employee_no", SKETCH_LG_NOM_ENTRIES).alias("employees"),
        )
    )


def estimate_participant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, year-to-date and trailing 12-month distinct contributors per company."""
    company_window = Window.partitionBy("company_no").orderBy("month_no")
    ytd_window = Window.partitionBy("company_no", "year").orderBy("month_no")

    def estimate_distinct(window: WindowSpec) -> Column:
        merged_sketch = theta_union_agg("employees", SKETCH_LG_NOM_ENTRIES).over(window)
        return theta_sketch_estimate(merged_sketch)

    year = floor(col("pay_month") / 100)
    monthly_sketches = sketches.withColumns(
        {"year": year, "month_no": year * 12 + col("pay_month") % 100}
    )
    return monthly_sketches.select(
        "company_no",
        "pay_month",
        "row_count",
        estimate_distinct(company_window.rangeBetween(0, 0)).alias(
            "month_participants"
        ),
        estimate_distinct(ytd_window).alias("ytd_participants"),
        estimate_distinct(company_window.rangeBetween(-11, 0)).alias(
            "trailing_participants"
        ),
    )


def approx_contribution_quantiles(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Estimate plan deduction quantiles per company, code and month, for review thresholds."""
    return estimate_amount_quantiles(Payroll(spark, data_dir).deductions(), plan)


def approx_participant_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write monthly sketches, then estimate distinct contributors from the stored sketches."""
    sketches = build_monthly_sketches(Payroll(spark, data_dir).deductions(), plan)
    job_dir = get_job_output_dir(spark, output_dir, "approx_participant_counts")
    return estimate_participant_counts(write_table(sketches, f"{job_dir}/summaries"))
