"""Deterministic stratified sampling of pay dates for the plan audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, count, least, lit, row_number, sha2

from planremit.functions.dates import year_of
from planremit.functions.measures import is_plan_deduction, plan_totals
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import PAY_DATE_KEY

STRATUM_KEY = ["company_no", "plan_year"]
SAMPLE_SIZE = 60
SAMPLE_SEED = "audit"


def sample_pay_dates(
    deductions: DataFrame,
    plan: Plan = PLAN,
    sample_size: int = SAMPLE_SIZE,
    seed: str = SAMPLE_SEED,
) -> DataFrame:
    """Select the `sample_size` employee pay dates with the lowest hashes per company and year.

    The hash (`ticket`) is the SHA-256 of `seed|company_no|employee_no|check_date`, so the auditor
    can reproduce the sample with any tool. `sample_weight` is the number of pay dates each sampled
    row represents. Spark applies the rank limit within each task first, so a large stratum is
    never shuffled in full to a single task.
    """
    population = (
        filter_valid_dates(deductions.filter(is_plan_deduction(plan)))
        .groupBy(*PAY_DATE_KEY)
        .agg(*plan_totals(plan))
        .withColumn("plan_year", year_of("check_date"))
    )
    # The totals are never null. Counting them keeps the query plan for `population` identical here
    # and below, so Spark scans and shuffles the deductions only once.
    unit_count = count(col("contribution") + col("loan_payment"))
    stratum_counts = population.groupBy(*STRATUM_KEY).agg(
        unit_count.alias("stratum_units")
    )
    return (
        population.withColumn(
            "ticket", sha2(concat_ws("|", lit(seed), *PAY_DATE_KEY), 256)
        )
        .withColumn(
            "draw",
            row_number().over(Window.partitionBy(*STRATUM_KEY).orderBy("ticket")),
        )
        .filter(col("draw") <= sample_size)
        .join(stratum_counts, STRATUM_KEY)
        .select(
            *PAY_DATE_KEY,
            "plan_year",
            "ticket",
            "contribution",
            "loan_payment",
            "stratum_units",
            (col("stratum_units") / least("stratum_units", lit(sample_size))).alias(
                "sample_weight"
            ),
        )
    )


def audit_sample(spark: SparkSession, data_dir: str, *, plan: Plan = PLAN) -> DataFrame:
    """Draw a reproducible, weighted sample of pay dates, stratified by company and year."""
    return sample_pay_dates(Payroll(spark, data_dir).deductions(), plan)
