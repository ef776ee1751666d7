"""Alerts for plan deductions with no matching paycheck posted within a time tolerance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, when, xxhash64

from planremit.folders import get_job_output_dir
from planremit.functions.dates import epoch_seconds, month_partition
from planremit.functions.measures import TOTAL_TYPE, is_plan_deduction, total
from planremit.operators.lineage import materialize
from planremit.operators.postings import union_postings
from planremit.operators.skew import has_skewed_keys, salted_join, get_salt_count
from planremit.settings import PLAN, Plan
from planremit.sinks.incremental import KeyedTable, SummedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import (
    DEDUCTIONS,
    EMPLOYEE_KEY,
    HISTORY,
    PAY_DATE_KEY,
    TableSchema,
)
from planremit.streaming.runner import maintain_derived_table

TOLERANCE = timedelta(hours=72)

_GROUP_KEY_TYPES = DEDUCTIONS.types(*PAY_DATE_KEY) | {"pay_month": "int"}
_KEY_TYPES = _GROUP_KEY_TYPES | {"is_check": "boolean", "posted_at": "timestamp_ntz"}
_MEASURE_TYPES = {"row_count": "bigint", "amount": TOTAL_TYPE}
POSTINGS = TableSchema("postings", _KEY_TYPES | _MEASURE_TYPES)
ALERTS = TableSchema(
    "alerts", _GROUP_KEY_TYPES | _MEASURE_TYPES | {"first_posted": "timestamp_ntz"}
)


def _to_interval(tolerance: timedelta) -> Column:
    return expr(f"INTERVAL {int(tolerance.total_seconds())} SECONDS")


def unsettled_postings(
    postings: DataFrame,
    tolerance: timedelta = TOLERANCE,
    *,
    slices: Column | None = None,
) -> DataFrame:
    """Prefilter POSTINGS rows without changing the result of `find_unmatched_deductions`.

    Deductions within `tolerance` of their pay date's first or last check are matched and dropped.
    Checks are dropped too, unless those two are more than twice the tolerance apart, since only then
    can they match another deduction. Skewed pay dates are salted and therefore retain all their
    checks. `slices` is the salt count, as in `salted_join`.
    """
    margin = _to_interval(tolerance)
    posted_at = col("posted_at")
    slices = get_salt_count(postings, PAY_DATE_KEY) if slices is None else slices
    # Put employee_no first because sorting is fastest with a high-cardinality leading column.
    pay_date_window = Window.partitionBy(
        "employee_no", "check_date", "company_no", "slice"
    )
    # Windows group null keys together, but a check with a null key must not match anything.
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in PAY_DATE_KEY))
    check_posted_at = when(col("is_check") & keys_not_null, posted_at)
    first_check = col("first_check")
    last_check = col("last_check")
    near_first, near_last = (
        posted_at.between(ts - margin, ts + margin) for ts in (first_check, last_check)
    )
    keep_deduction = first_check.isNull() | ~(near_first | near_last)
    keep_check = col("slice").isNotNull() | (first_check + margin < last_check - margin)
    return (
        postings.withColumn(
            "slice", when(slices > 1, pmod(xxhash64(posted_at), slices))
        )
        .select(
            "*",
            F.min(check_posted_at).over(pay_date_window).alias("first_check"),
            F.max(check_posted_at).over(pay_date_window).alias("last_check"),
        )
        .filter(when(col("is_check"), keep_check).otherwise(keep_deduction))
        .select(*postings.columns)
    )


def find_unmatched_deductions(
    postings: DataFrame,
    tolerance: timedelta = TOLERANCE,
    *,
    slices: Column | None = None,
) -> DataFrame:
    """Aggregate deductions in POSTINGS with no check posted within `tolerance`, per pay date.

    Checks are reduced to the first and last posting time in each time bin of twice the tolerance.
    Any time between the two is within tolerance of one of them, so deductions are anti-joined to a
    few time ranges instead of every check. `slices` is the salt count, as in `salted_join`.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    margin = _to_interval(tolerance)
    posted_at = col("posted_at")
    time_bin = floor(epoch_seconds("posted_at") / (2 * tolerance_seconds))
    check_ranges = (
        postings.filter("is_check")
        .groupBy(*PAY_DATE_KEY, time_bin.alias("stretch"))
        .agg(
            (F.min(posted_at) - margin).alias("opens"),
            (F.max(posted_at) + margin).alias("closes"),
        )
    )
    deductions = postings.filter(~col("is_check"))
    in_range = posted_at.between(col("opens"), col("closes"))
    return (
        salted_join(
            deductions,
            check_ranges,
            PAY_DATE_KEY,
            "left_anti",
            slices=slices,
            condition=in_range,
        )
        .groupBy(*_GROUP_KEY_TYPES)
        .agg(
            F.sum("row_count").alias("row_count"),
            total("amount").alias("amount"),
            F.min(posted_at).alias("first_posted"),
        )
    )


def stream_unmatched_deductions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Maintain alerts for plan deductions with no matching check posted within three days.

    Matching uses event time (`posted_at`), so a matching check retracts an alert however late it arrives.
    Rows with a null `posted_at` are ignored.
    """
    payroll = Payroll(spark, data_dir)
    deductions = payroll.stream(DEDUCTIONS, files_per_batch).filter(
        is_plan_deduction(plan)
    )
    postings = (
        union_postings(payroll.stream(HISTORY, files_per_batch), deductions)
        .filter(col("posted_at").isNotNull())
        .withColumn("pay_month", month_partition())
    )
    job_dir = get_job_output_dir(spark, output_dir, "stream_unmatched_deductions")
    totals = SummedTable(
        spark, job_dir, POSTINGS, list(_KEY_TYPES), EMPLOYEE_KEY, period="pay_month"
    )
    alerts = KeyedTable(
        spark, job_dir, ALERTS, list(_GROUP_KEY_TYPES), EMPLOYEE_KEY, period="pay_month"
    )

    def compute_alerts(affected_postings: DataFrame) -> DataFrame:
        # The first batch only scans the stored totals; later ones join and aggregate, so materialize them.
        if totals.next_batch_no() > 1:
            affected_postings = materialize(affected_postings, "touched-postings")
        salt_count = (
            None if has_skewed_keys(affected_postings, PAY_DATE_KEY) else lit(1)
        )
        candidates = materialize(
            unsettled_postings(affected_postings, slices=salt_count),
            "unsettled-postings",
        )
        return find_unmatched_deductions(candidates, slices=salt_count)

    maintain_derived_table(
        postings, job_dir, totals, alerts, list(_GROUP_KEY_TYPES), compute_alerts
    )
    return alerts.read().drop("pay_month")
