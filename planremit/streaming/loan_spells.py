"""Sessionize loan payments into repayment spells, since payroll data has no loan IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag

from planremit.folders import get_job_output_dir
from planremit.functions.dates import as_date
from planremit.functions.measures import TOTAL_TYPE, is_loan_payment, total
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sinks.incremental import KeyedTable, SummedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import (
    DEDUCTIONS,
    EMPLOYEE_KEY,
    EMPLOYEE_CODE_KEY,
    TableSchema,
)
from planremit.streaming.runner import maintain_derived_table

MAX_GAP_DAYS = 35

PAYMENT_KEY = [*EMPLOYEE_CODE_KEY, "check_date"]
PAYMENTS = TableSchema(
    "payments",
    DEDUCTIONS.types(*PAYMENT_KEY) | {"row_count": "bigint", "amount": TOTAL_TYPE},
)
SPELLS = TableSchema(
    "spells",
    {
        **DEDUCTIONS.types(*EMPLOYEE_CODE_KEY),
        "first_date": "int",
        "last_date": "int",
        "pay_dates": "bigint",
        "row_count": "bigint",
        "amount": TOTAL_TYPE,
    },
)


def repayment_spells(
    payments: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Group payments into spells per employee and loan code, splitting on gaps over `max_gap_days`.

    `payments` must contain one row per PAYMENT_KEY, with its `row_count` and `amount`.
    """
    payment_window = Window.partitionBy(*EMPLOYEE_CODE_KEY).orderBy("check_date")
    return (
        payments.withColumn("day", as_date("check_date"))
        .withColumn("gap", datediff("day", lag("day").over(payment_window)))
        .withColumn("spell", count_if(col("gap") > max_gap_days).over(payment_window))
        .groupBy(*EMPLOYEE_CODE_KEY, "spell")
        .agg(
            F.min("check_date").alias("first_date"),
            F.max("check_date").alias("last_date"),
            count("*").alias("pay_dates"),
            F.sum("row_count").alias("row_count"),
            total("amount").alias("amount"),
        )
        .drop("spell")
    )


def stream_loan_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Update loan repayment spells incrementally; a late-arriving payment can merge two spells."""
    deductions = Payroll(spark, data_dir).stream(DEDUCTIONS, files_per_batch)
    payments = filter_valid_dates(
        deductions.filter(is_loan_payment(plan) & (col("amount") > 0))
    )
    job_dir = get_job_output_dir(spark, output_dir, "stream_loan_spells")
    totals = SummedTable(spark, job_dir, PAYMENTS, PAYMENT_KEY, bucket_by=EMPLOYEE_KEY)
    spells = KeyedTable(
        spark,
        job_dir,
        SPELLS,
        [*EMPLOYEE_CODE_KEY, "first_date"],
        bucket_by=EMPLOYEE_KEY,
    )
    maintain_derived_table(
        payments, job_dir, totals, spells, EMPLOYEE_CODE_KEY, repayment_spells
    )
    return spells.read()
