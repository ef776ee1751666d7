"""Combine checks and deductions into one DataFrame.

A union followed by one aggregation replaces two aggregations and a join with a single shuffle,
and skewed keys are partially aggregated on the map side. The result has one row per employee and
pay date, so per-employee window partitions are bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from planremit.functions.dates import is_valid_date
from planremit.functions.measures import (
    check_hours,
    is_plan_deduction,
    plan_totals,
    sum_or_null,
)
from planremit.settings import Plan
from planremit.sources.schemas import PAY_DATE_KEY


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Return the rows whose check date is a valid calendar date."""
    return df.filter(is_valid_date("check_date"))


def union_postings(history: DataFrame, deductions: DataFrame) -> DataFrame:
    """Union checks (`is_check`, with `hours`) and deductions (with `ded_no` and `amount`)."""
    check_postings = history.select(
        *PAY_DATE_KEY,
        "posted_at",
        lit(True).alias("is_check"),
        check_hours().alias("hours"),
    )
    deduction_postings = deductions.select(
        *PAY_DATE_KEY, "posted_at", lit(False).alias("is_check"), "ded_no", "amount"
    )
    return check_postings.unionByName(deduction_postings, allowMissingColumns=True)


def pay_date_hours(history: DataFrame) -> DataFrame:
    """Sum `hours` per employee and check date. The sum is null if no check has hours recorded."""
    return history.groupBy(*PAY_DATE_KEY).agg(sum_or_null(check_hours()).alias("hours"))


def pay_date_totals(history: DataFrame, deductions: DataFrame, plan: Plan) -> DataFrame:
    """Aggregate checks and plan deductions per employee and date, counting each row exactly once.

    Returns `has_check`, `has_deduction`, `hours` (null if no check has hours recorded),
    `contribution` and `loan_payment`.
    """
    return (
        union_postings(history, deductions.filter(is_plan_deduction(plan)))
        .groupBy(*PAY_DATE_KEY)
        .agg(
            bool_or("is_check").alias("has_check"),
            bool_or(~col("is_check")).alias("has_deduction"),
            sum_or_null("hours").alias("hours"),
            *plan_totals(plan),
        )
    )
