"""Audits for likely posting errors: duplicate deductions, reversals and amount outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from planremit.functions.dates import as_date
from planremit.functions.measures import cast_to_total_type, is_plan_deduction
from planremit.operators.lineage import materialize
from planremit.operators.postings import filter_valid_dates
from planremit.operators.skew import lookup_join, salted_join
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_CODE_KEY, PAY_DATE_KEY

# A series is all deductions for one employee and deduction code.
SERIES_KEY = EMPLOYEE_CODE_KEY

OUTLIER_FACTOR = 5
OUTLIER_MIN_HISTORY = 8


def find_duplicate_deductions(
    history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Find identical plan deductions that outnumber the employee's distinct checks on a pay date.

    Checks with identical hours count as one, since they are most likely duplicates themselves.
    One deduction is always allowed.
    """
    duplicate_candidates = materialize(
        deductions.filter(is_plan_deduction(plan) & (col("amount") != 0))
        .groupBy(*PAY_DATE_KEY, "ded_no", "amount")
        .agg(
            count("*").alias("copies"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
        .filter(col("copies") > 1),
        "repeated-deductions",
    )
    # Few dates have duplicates, so filter with a semi join before the expensive distinct count.
    check_counts = (
        salted_join(
            history,
            duplicate_candidates.select(*PAY_DATE_KEY).distinct(),
            PAY_DATE_KEY,
            "left_semi",
        )
        .groupBy(*PAY_DATE_KEY)
        .agg(
            count_distinct(struct("reg_hours", "ovt_hours", "oth_hours")).alias(
                "checks"
            )
        )
    )
    excess_count = col("copies") - greatest("checks", lit(1))
    return (
        salted_join(duplicate_candidates, check_counts, PAY_DATE_KEY, "left")
        .filter(excess_count > 0)
        .select(
            *PAY_DATE_KEY,
            "ded_no",
            "amount",
            "copies",
            coalesce("checks", lit(0)).alias("checks"),
            cast_to_total_type(col("amount") * excess_count).alias("excess_amount"),
            "first_posted",
            "last_posted",
        )
    )


def match_refunds_to_originals(deductions: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Match each refund to the latest date, on or before it, with exactly the opposite amount.

    Refunds and originals are aggregated to one row per series, absolute amount and date, and the
    latest original's date is forward-filled. This avoids comparing each refund with all earlier
    payments. Amounts that are never refunded within their series are filtered out first.
    """
    amount_window = Window.partitionBy(*SERIES_KEY, "size").orderBy("check_date")
    payment_date = when(col("has_original"), col("check_date"))
    plan_deductions = filter_valid_dates(deductions.filter(is_plan_deduction(plan)))
    plan_deductions = plan_deductions.select(
        *PAY_DATE_KEY, "ded_no", "amount", F.abs("amount").alias("size")
    )
    refund_keys = materialize(
        plan_deductions.filter("amount < 0").select(*SERIES_KEY, "size").distinct(),
        "refunded",
    )
    return (
        lookup_join(plan_deductions, refund_keys, [*SERIES_KEY, "size"], "left_semi")
        .groupBy(*PAY_DATE_KEY, "ded_no", "size")
        .agg(
            count_if(col("amount") < 0).alias("reversal_rows"),
            bool_or(col("amount") > 0).alias("has_original"),
        )
        .withColumn("original_date", F.max(payment_date).over(amount_window))
        .filter(col("reversal_rows") > 0)
        .select(
            *PAY_DATE_KEY,
            "ded_no",
            (-col("size")).alias("amount"),
            "reversal_rows",
            "original_date",
            datediff(as_date("check_date"), as_date("original_date")).alias(
                "days_after"
            ),
        )
    )


def _get_median_buckets(
    payments: DataFrame, factor: int, min_history: int
) -> DataFrame:
    """Return the median's bucket and position within it for each series that may have an outlier."""
    series_window = Window.partitionBy(*SERIES_KEY)
    rows_below = F.sum("rows").over(series_window.orderBy("band")) - col("rows")
    return (
        payments.groupBy(*SERIES_KEY, "band")
        .agg(
            count("*").alias("rows"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
        .withColumns(
            {
                "history_rows": F.sum("rows").over(series_window),
                "largest": F.max("high").over(series_window),
                "rows_below": rows_below,
            }
        )
        .withColumn("position", ceil(col("history_rows") / 2) - col("rows_below"))
        .filter(col("position").between(1, col("rows")))
        .filter(
            (col("history_rows") >= min_history)
            & (col("largest") > col("low") * factor)
        )
        .select(*SERIES_KEY, "history_rows", "position", "low", "high")
    )


def find_amount_outliers(
    deductions: DataFrame,
    plan: Plan = PLAN,
    factor: int = OUTLIER_FACTOR,
    min_history: int = OUTLIER_MIN_HISTORY,
) -> DataFrame:
    """Find positive plan deductions above `factor` times the exact lower median of their series.

    To avoid sorting a whole series in one task, amounts are first counted in buckets whose width
    grows with the amount. This histogram locates the median's bucket and prunes most series. Only
    the distinct amounts in that bucket are then sorted.
    """
    amount = col("amount")
    payments = deductions.filter(is_plan_deduction(plan) & (amount > 0))
    payments = payments.select(*SERIES_KEY, "check_date", "amount")
    median_buckets = _get_median_buckets(
        payments.withColumn("band", floor(sqrt(amount))), factor, min_history
    )

    in_median_bucket = amount.between(col("low"), col("high"))
    candidates = materialize(
        salted_join(payments, median_buckets, SERIES_KEY)
        .filter(in_median_bucket | (amount > col("low") * factor))
        .groupBy(
            *SERIES_KEY,
            "check_date",
            "amount",
            "history_rows",
            "position",
            "low",
            "high",
        )
        .agg(count("*").alias("row_count")),
        "outlier-candidates",
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*SERIES_KEY).orderBy("amount")
    )
    medians = (
        candidates.filter(in_median_bucket)
        .groupBy(*SERIES_KEY, "position", "amount")
        .agg(F.sum("row_count").alias("rows"))
        .withColumn("reached", when(cumulative_count >= col("position"), amount))
        .groupBy(*SERIES_KEY)
        .agg(F.min("reached").alias("median_amount"))
    )
    return (
        salted_join(
            candidates.filter(amount > col("low") * factor), medians, SERIES_KEY
        )
        .filter(amount > col("median_amount") * factor)
        .select(
            *SERIES_KEY,
            "check_date",
            "amount",
            "row_count",
            "median_amount",
            "history_rows",
        )
    )


def duplicate_deductions(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find duplicate plan deductions that outnumber the employee's checks on a pay date."""
    payroll = Payroll(spark, data_dir)
    return find_duplicate_deductions(payroll.history(), payroll.deductions(), plan)


def reversal_matching(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Match each plan deduction refund to the pay date of the original deduction."""
    return match_refunds_to_originals(Payroll(spark, data_dir).deductions(), plan)


def deduction_outliers(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find deductions far above the employee's median, which may indicate decimal point errors."""
    return find_amount_outliers(Payroll(spark, data_dir).deductions(), plan)
