"""Warnings for employees whose contributions are approaching the annual limit."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from planremit.folders import get_job_output_dir
from planremit.functions.dates import year_of
from planremit.functions.measures import (
    TOTAL_TYPE,
    cast_to_total_type,
    is_contribution,
    total,
)
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sinks.incremental import KeyedTable, SummedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import DEDUCTIONS, EMPLOYEE_KEY, TableSchema
from planremit.streaming.runner import maintain_derived_table

WARNING_RATIO = Decimal("0.9")

EMPLOYEE_YEAR_KEY = [*EMPLOYEE_KEY, "plan_year"]
_KEY_TYPES = DEDUCTIONS.types(*EMPLOYEE_KEY) | {"plan_year": "int"}
CONTRIBUTIONS = TableSchema(
    "contributions", _KEY_TYPES | {"check_date": "int", "amount": TOTAL_TYPE}
)
WARNINGS = TableSchema(
    "warnings",
    {
        **_KEY_TYPES,
        "reached_date": "int",
        "total_then": TOTAL_TYPE,
        "year_total": TOTAL_TYPE,
    },
)


def limit_warnings(contributions: DataFrame, threshold: Decimal) -> DataFrame:
    """Return the first date the running total reached `threshold`, per employee and `plan_year`.

    Amounts are summed per date before the comparison. The year-end total may fall back below the threshold.
    """
    ytd_window = Window.partitionBy(*EMPLOYEE_YEAR_KEY).orderBy("check_date")
    reached_date = when(col("running") >= threshold, col("check_date"))
    return (
        contributions.groupBy(*EMPLOYEE_YEAR_KEY, "check_date")
        .agg(total("amount").alias("amount"))
        .withColumn("running", cast_to_total_type(F.sum("amount").over(ytd_window)))
        .groupBy(*EMPLOYEE_YEAR_KEY)
        .agg(
            F.min(reached_date).alias("reached_date"),
            min_by("running", reached_date).alias("total_then"),
            total("amount").alias("year_total"),
        )
        .filter(col("reached_date").isNotNull())
    )


def stream_limit_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Maintain warnings at 90% of the annual limit; late-arriving rows can update or retract them."""
    deductions = Payroll(spark, data_dir).stream(DEDUCTIONS, files_per_batch)
    contributions = filter_valid_dates(deductions.filter(is_contribution(plan)))
    contributions = contributions.withColumn("plan_year", year_of("check_date"))
    job_dir = get_job_output_dir(spark, output_dir, "stream_limit_watch")
    keys = [*EMPLOYEE_YEAR_KEY, "check_date"]
    totals = SummedTable(
        spark, job_dir, CONTRIBUTIONS, keys, bucket_by=EMPLOYEE_KEY, period="plan_year"
    )
    warnings = KeyedTable(
        spark, job_dir, WARNINGS, EMPLOYEE_YEAR_KEY, bucket_by=EMPLOYEE_KEY
    )
    transform = partial(limit_warnings, threshold=plan.year_limit * WARNING_RATIO)
    maintain_derived_table(
        contributions, job_dir, totals, warnings, EMPLOYEE_YEAR_KEY, transform
    )
    return warnings.read()
