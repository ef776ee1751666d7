"""Date arithmetic on yyyymmdd integers.

The payroll system does not validate dates: 0, 20210231 and 99999999 all occur. A date is valid if
it has eight digits and represents a calendar day. No function here raises on an invalid date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    date_sub,
    dayofmonth,
    expr,
    lit,
    make_date,
    next_day,
    when,
)

from planremit.window import DateRange

# Year or month partition value for rows without a valid check date.
UNDATED = 0


def _date_parts_sql(col_name: str) -> tuple[str, str, str]:
    return (
        f"int({col_name} div 10000)",
        f"int({col_name} div 100 % 100)",
        f"({col_name} % 100)",
    )


def year_of(col_name: str) -> Column:
    """Extract yyyy from a yyyymmdd integer."""
    return expr(_date_parts_sql(col_name)[0])


def year_month_of(col_name: str) -> Column:
    """Extract yyyymm from a yyyymmdd integer."""
    return expr(f"int({col_name} div 100)")


def is_valid_date(col_name: str) -> Column:
    """Return whether a yyyymmdd integer is a valid calendar date; false for null.

    Nearly every job evaluates this on every row, so it uses arithmetic instead of string parsing.
    """
    year, month, day = _date_parts_sql(col_name)
    return expr(f"""
        {col_name} IS NOT NULL AND {col_name} >= 10000101 AND {col_name} <= 99991231
        AND {day} >= 1 AND {day} <= CASE
            WHEN {month} IN (1, 3, 5, 7, 8, 10, 12) THEN 31
            WHEN {month} IN (4, 6, 9, 11) THEN 30
            WHEN {month} <> 2 THEN 0
            WHEN {year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0) THEN 29
            ELSE 28
        END
        """)


def valid_date_or_null(col_name: str) -> Column:
    """Return the yyyymmdd integer if it is a valid date, otherwise null."""
    return when(is_valid_date(col_name), col(col_name))


def as_date(col_name: str) -> Column:
    """Convert a yyyymmdd integer to a date; null if invalid."""
    return when(
        is_valid_date(col_name), make_date(*map(expr, _date_parts_sql(col_name)))
    )


def as_date_number(date_col: Column) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def week_ending_saturday(col_name: str) -> Column:
    """Return the remittance week's end date: the Saturday on or after a yyyymmdd date."""
    return next_day(date_sub(as_date(col_name), 1), "Saturday")


def year_partition() -> Column:
    """Return the year partition value for a check or deduction."""
    return when(is_valid_date("check_date"), year_of("check_date")).otherwise(UNDATED)


def month_partition() -> Column:
    """Return the month partition value for a check or deduction."""
    return when(is_valid_date("check_date"), year_month_of("check_date")).otherwise(
        UNDATED
    )


def in_check_date_range(date_range: DateRange) -> Column:
    """Return whether `check_date` is in range. Compares integers for Parquet predicate pushdown."""
    return col("check_date").between(*date_range)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, unaffected by the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_seconds(col_name: str) -> Column:
    """Return whole wall-clock seconds since year 1, so ordering is independent of time zone."""
    return (col(col_name) - timestamp_ntz_literal(datetime.min)).cast("long")


def posted_before(cutoff: Column) -> Column:
    """Return whether a row was posted before `cutoff`; true if `posted_at` is null."""
    return col("posted_at").isNull() | (col("posted_at") < cutoff)


def count_distinct_days_in_year(col_name: str, where: Column) -> Column:
    """Return the exact count of distinct valid dates in a group that spans one calendar year.

    Uses a bitmap with one bit per day and two months per 64-bit word. Unlike a distinct count, it
    is aggregated map-side along with the group's other aggregates, which saves a shuffle.
    """
    _, month, day = map(expr, _date_parts_sql(col_name))
    day_bit = call_function("shiftleft", lit(1).cast("long"), month % 2 * 31 + day)
    bitmaps = [
        bit_or(when(where & month.isin(m, m + 1), day_bit)) for m in range(1, 13, 2)
    ]
    return sum(coalesce(bit_count(bitmap), lit(0)) for bitmap in bitmaps).cast("long")
