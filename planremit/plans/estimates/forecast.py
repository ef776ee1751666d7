"""Forecast each company's weekly remittance to the plan."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_element_at,
)

from planremit.functions.dates import as_date_number, week_ending_saturday
from planremit.functions.measures import cast_to_total_type, is_plan_deduction, total
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll

DEFAULT_LEARN_THROUGH = date(2021, 10, 30)
HORIZON_WEEKS = 8
RECENT_WEEKS = 8
WEEKS_PER_YEAR = 52
# Last year's drift is a single observation, so damp it and clip each week's deviation.
DRIFT_DAMPING = 0.5
MAX_WEEK_DEVIATION = 0.25


def _get_week_total(week_offset: Column | int) -> Column:
    return coalesce(try_element_at("weeks", lit(week_offset)), cast_to_total_type(0))


def _estimate_level(last_week: int) -> Column:
    """Return the trimmed mean of recent weekly totals with the same week parity as `ahead`.

    Biweekly payroll makes totals alternate. The highest and lowest totals are excluded.
    """
    aligned_week = last_week - col("ahead") % 2
    totals = [
        _get_week_total(aligned_week - lag).cast("double")
        for lag in range(0, RECENT_WEEKS, 2)
    ]
    return (sum(totals) - greatest(*totals) - least(*totals)) / (len(totals) - 2)


def _estimate_weekly_drift(horizons: DataFrame) -> Column:
    """Estimate relative weekly drift from the same weeks last year, pooled across companies.

    The drift is the least-squares slope of deviations from the level, weighted by company size.
    It is negative late in the year, as employees reach their contribution limit.
    """
    weeks_ahead = col("ahead")
    level = col("level")
    limit = lit(MAX_WEEK_DEVIATION)
    deviation = greatest(
        -limit, least(limit, _get_week_total(weeks_ahead - WEEKS_PER_YEAR) / level - 1)
    )
    slope = (
        horizons.withColumn("level", _estimate_level(-WEEKS_PER_YEAR))
        .filter(level > 0)
        .agg(
            F.sum(level * weeks_ahead * deviation)
            / F.sum(level * weeks_ahead * weeks_ahead)
        )
    )
    return coalesce(slope.scalar(), lit(0.0))


def forecast_weekly_totals(
    deductions: DataFrame, learn_through: date, plan: Plan = PLAN
) -> DataFrame:
    """Forecast weekly totals per company after `learn_through`, which must be a Saturday.

    Only companies with plan deductions by that date are included. `forecast` is the company's
    recent level adjusted for seasonal drift. Each row also has the `actual` total and a `baseline`,
    the mean of the recent weeks.
    """
    if learn_through.weekday() != calendar.SATURDAY:
        raise ValueError(
            f"remittance weeks end on a Saturday, which {learn_through} is not"
        )
    origin = lit(learn_through.isoformat()).cast("date")
    week_offset = (datediff(week_ending_saturday("check_date"), origin) / 7).cast("int")
    # Older weeks only establish that a company exists; bucket them under one key to keep its map small.
    week_offset = greatest(week_offset, lit(-WEEKS_PER_YEAR - RECENT_WEEKS))
    horizons = (
        filter_valid_dates(deductions.filter(is_plan_deduction(plan)))
        .groupBy("company_no", least(week_offset, lit(HORIZON_WEEKS + 1)).alias("week"))
        .agg(total("amount").alias("amount"))
        .groupBy("company_no")
        .agg(map_from_entries(collect_list(struct("week", "amount"))).alias("weeks"))
        .filter(array_min(map_keys("weeks")) <= 0)
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_WEEKS))))
    )
    weeks_ahead = col("ahead")
    recent_total = sum(_get_week_total(-lag) for lag in range(RECENT_WEEKS))
    return horizons.select(
        "company_no",
        as_date_number(date_add(origin, weeks_ahead * 7)).alias("week_end"),
        _get_week_total(weeks_ahead).alias("actual"),
        (recent_total.cast("double") / RECENT_WEEKS).alias("baseline"),
        (
            _estimate_level(0)
            * (1 + DRIFT_DAMPING * _estimate_weekly_drift(horizons) * weeks_ahead)
        ).alias("forecast"),
    )


def remittance_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_through: date = DEFAULT_LEARN_THROUGH,
    plan: Plan = PLAN,
) -> DataFrame:
    """Forecast each company's weekly remittance eight weeks ahead, for cash planning."""
    return forecast_weekly_totals(
        Payroll(spark, data_dir).deductions(), learn_through, plan
    )
