"""Running totals of remittances owed to the plan, by company, week and deduction code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from planremit.folders import get_job_output_dir
from planremit.functions.dates import (
    as_date_number,
    week_ending_saturday,
    posted_before,
)
from planremit.functions.measures import TOTAL_TYPE, is_plan_deduction, total
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sinks.incremental import KeyedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import DEDUCTIONS, TableSchema
from planremit.streaming.runner import maintain_aggregate_table

# Offset from 00:00 on the week-ending Saturday to that week's Monday morning report run.
WEEKLY_RUN_OFFSET = "INTERVAL '2 06' DAY TO HOUR"

REMITTANCE_KEY = ["company_no", "week_end", "ded_no"]
REMITTANCES = TableSchema(
    "remittances",
    {
        "company_no": "bigint",
        "week_end": "int",
        "ded_no": "int",
        "row_count": "bigint",
        "amount": TOTAL_TYPE,
        "late_rows": "bigint",
        "late_amount": TOTAL_TYPE,
    },
)


def compute_weekly_remittances(deductions: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Sum plan deductions by company, week and code, with subtotals for rows that missed Monday's run."""
    is_late = ~posted_before(
        col("saturday").cast("timestamp_ntz") + expr(WEEKLY_RUN_OFFSET)
    )
    return (
        filter_valid_dates(deductions.filter(is_plan_deduction(plan)))
        .withColumn("saturday", week_ending_saturday("check_date"))
        .groupBy(
            "company_no", as_date_number(col("saturday")).alias("week_end"), "ded_no"
        )
        .agg(
            count("*").alias("row_count"),
            total("amount").alias("amount"),
            count_if(is_late).alias("late_rows"),
            total("amount", is_late).alias("late_amount"),
        )
    )


def stream_remittance_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Maintain weekly totals and late-posting subtotals by company and plan deduction code."""
    deductions = Payroll(spark, data_dir).stream(DEDUCTIONS, files_per_batch)
    job_dir = get_job_output_dir(spark, output_dir, "stream_remittance_totals")
    table = KeyedTable(spark, job_dir, REMITTANCES, REMITTANCE_KEY)
    maintain_aggregate_table(
        compute_weekly_remittances(deductions, plan), job_dir, table
    )
    return table.read()
