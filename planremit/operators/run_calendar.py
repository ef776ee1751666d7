"""Report windows for logged runs: the DataFrame equivalent of `ReportWindow`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    sequence,
    trunc,
)

from planremit.functions.dates import as_date_number
from planremit.operators.skew import salted_join
from planremit.window import END_DAYS_BEFORE_RUN, START_DAYS_BEFORE_RUN, TRAILING_DAYS

# About two centuries of weekly runs; their covered dates take a few megabytes.
MAX_BROADCAST_RUNS = 10_000


def add_report_windows(runs: DataFrame) -> DataFrame:
    """Add `window_start`, `window_end`, `year_start`, `trailing_start` and `whole_weeks`."""
    window_end = date_sub("run_date", END_DAYS_BEFORE_RUN)
    year_start = trunc("run_date", "year")
    return runs.withColumns(
        {
            "window_start": as_date_number(date_sub("run_date", START_DAYS_BEFORE_RUN)),
            "window_end": as_date_number(window_end),
            "year_start": as_date_number(year_start),
            "trailing_start": as_date_number(date_sub(window_end, TRAILING_DAYS)),
            "whole_weeks": (F.abs(datediff(window_end, year_start)) / 7).cast("int"),
        }
    )


def get_covered_dates(runs: DataFrame) -> DataFrame:
    """Return one row per distinct run date and `check_date` in its report window.

    `cutoff` is the latest start time on the run date. Exploding each window into integer dates
    turns the range join on check dates into an equi-join. A window stays within one year, so it
    yields at most 77 values, including the invalid dates between two months.
    """
    first_date = greatest("window_start", "year_start")
    return (
        add_report_windows(
            runs.groupBy("run_date").agg(F.max("started_at").alias("cutoff"))
        )
        .filter(first_date <= col("window_end"))
        .select(
            "run_date",
            "cutoff",
            "whole_weeks",
            col("window_end").alias("period_end"),
            explode(sequence(first_date, "window_end")).alias("check_date"),
        )
    )


def join_covered_dates(
    df: DataFrame, runs: DataFrame, *, last_only: bool = False
) -> DataFrame:
    """Join `df` to `get_covered_dates(runs)` on check date.

    With `last_only`, every row is kept once and gets the `cutoff` of the last run that covers it,
    or null if none does. Payroll has few distinct pay dates, so a shuffle by date would be skewed.
    The dates are broadcast if the run log is small enough; otherwise the join is salted.
    """
    dates, how = get_covered_dates(runs), "inner"
    if last_only:
        dates = dates.groupBy("check_date").agg(F.max("cutoff").alias("cutoff"))
        how = "left"
    if runs.count() <= MAX_BROADCAST_RUNS:
        return df.join(broadcast(dates), "check_date", how)
    return salted_join(df, dates, ["check_date"], how)
