"""Predict the contribution for each pay date from the employee's own history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit, when

from planremit.functions.measures import check_hours, is_contribution, total
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY
from planremit.window import date_to_int

DEFAULT_LEARN_THROUGH = date(2021, 6, 30)
MIN_SAMPLES = 4
# Half-life of the exponentially decaying sample weights, in pay dates.
HALF_LIFE_SAMPLES = 3
# Overtime is paid at 1.5x, which also scales percentage-of-pay contributions.
OVERTIME_PREMIUM = 0.5
# Use the flat-amount model only if its error is below this fraction of the percentage model's.
FLAT_ERROR_RATIO = 0.75


def _build_samples(history: DataFrame, deductions: DataFrame, plan: Plan) -> DataFrame:
    """Return pay dates with positive hours and contributions, including pay-weighted hours."""
    paid_hours = check_hours() + col("ovt_hours") * OVERTIME_PREMIUM
    checks = history.select(
        *PAY_DATE_KEY, check_hours().alias("hours"), paid_hours.alias("paid_hours")
    )
    contributions = deductions.filter(is_contribution(plan)).select(
        *PAY_DATE_KEY, "amount"
    )
    # If all checks on a date have the same paid hours, treat them as duplicates of one check.
    deduplicated_hours = when(
        F.min("paid_hours") == F.max("paid_hours"), F.max("paid_hours")
    )
    return (
        filter_valid_dates(checks.unionByName(contributions, allowMissingColumns=True))
        .groupBy(*PAY_DATE_KEY)
        .agg(
            total("hours").alias("hours"),
            total("amount").alias("contribution"),
            coalesce(deduplicated_hours, F.sum("paid_hours")).alias("paid_hours"),
        )
        .filter((col("hours") > 0) & (col("contribution") > 0))
        .withColumn("paid_hours", expr("if(paid_hours > 0, paid_hours, hours)"))
    )


def _with_weighted_median(
    samples: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add each employee's lower weighted median of `value`, using the `weight` column."""
    employee_window = Window.partitionBy(*EMPLOYEE_KEY)
    cumulative_weight = F.sum("weight").over(employee_window.orderBy(value))
    candidate = when(
        2 * cumulative_weight >= F.sum("weight").over(employee_window), value
    )
    return samples.withColumn(output_col, candidate).withColumn(
        output_col, F.min(output_col).over(employee_window)
    )


def predict_contributions(
    history: DataFrame, deductions: DataFrame, learn_through: date, plan: Plan = PLAN
) -> DataFrame:
    """Return actual, predicted and baseline contributions for pay dates after `learn_through`.

    Employees elect either a percentage of pay or a flat amount. Both models are fitted to all of an
    employee's pay dates up to `learn_through`, and one is selected by training error. Recency
    weights adapt to raises and new elections; medians are robust to duplicated and mistyped
    amounts. The baseline is the employee's mean contribution over the training period.
    Employees with fewer than MIN_SAMPLES training pay dates are excluded.
    """
    employee_window = Window.partitionBy(*EMPLOYEE_KEY)
    recency_window = employee_window.orderBy(desc("check_date"))
    is_training = col("check_date") <= date_to_int(learn_through)
    sample_age = count_if(is_training).over(recency_window) - 1
    amount = col("contribution").cast("double")
    rate_estimate = col("rate") * col("paid_hours")
    flat_estimate = col("flat")

    def weighted_abs_error(estimate: Column) -> Column:
        return F.sum(col("weight") * F.abs(amount - estimate)).over(employee_window)

    # With constant hours both models fit equally well; favor percentage of pay, which is far more common.
    prefers_flat = (
        weighted_abs_error(flat_estimate)
        < weighted_abs_error(rate_estimate) * FLAT_ERROR_RATIO - 0.01
    )
    weight = when(is_training, F.pow(lit(0.5), sample_age / HALF_LIFE_SAMPLES))
    samples = _build_samples(history, deductions, plan).withColumn("weight", weight)
    samples = _with_weighted_median(
        samples, "rate", when(is_training, amount / col("paid_hours"))
    )
    return (
        _with_weighted_median(samples, "flat", when(is_training, amount))
        .withColumns(
            {
                "cases": count_if(is_training).over(employee_window),
                "saved": F.sum(when(is_training, col("contribution"))).over(
                    employee_window
                ),
                "predicted": when(prefers_flat, flat_estimate).otherwise(rate_estimate),
            }
        )
        .filter(~is_training & (col("cases") >= MIN_SAMPLES))
        .withColumn("baseline", col("saved").cast("double") / col("cases"))
        .select(*PAY_DATE_KEY, "contribution", "baseline", "predicted")
    )


def expected_contribution_model(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_through: date = DEFAULT_LEARN_THROUGH,
    plan: Plan = PLAN,
) -> DataFrame:
    """Predict each pay date's contribution from its hours to help detect incorrect deductions."""
    payroll = Payroll(spark, data_dir)
    return predict_contributions(
        payroll.history(), payroll.deductions(), learn_through, plan
    )
