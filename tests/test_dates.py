"""Test YYYYMMDD integer dates and report windows against Python's datetime module."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from planremit.functions.dates import (
    as_date,
    as_date_number,
    week_ending_saturday,
    count_distinct_days_in_year,
    epoch_seconds,
    is_valid_date,
)
from planremit.operators.run_calendar import add_report_windows
from planremit.window import ReportWindow, date_to_int
from tests.support import collect_sorted


def parse_date(date_int: int | None) -> date | None:
    try:
        return date.fromisoformat(str(date_int)) if len(str(date_int)) == 8 else None
    except ValueError:
        return None


def test_only_calendar_dates_are_valid(spark):
    years = [999, 1000, 1582, 1900, 2000, 2020, 2021, 9999, 10000]
    date_ints = [
        y * 10000 + m * 100 + d for y in years for m in range(14) for d in range(33)
    ]
    date_ints += [None, 0, -20210101, 2**31 - 1, -(2**31)]
    df = spark.createDataFrame([(date_int,) for date_int in date_ints], "day int")
    result = df.select("day", is_valid_date("day"), as_date_number(as_date("day")))
    for date_int, is_valid, round_tripped in result.collect():
        assert is_valid is (parse_date(date_int) is not None)
        assert round_tripped == (date_int if is_valid else None)


def test_week_ends_on_first_saturday_on_or_after_date(spark):
    df = spark.createDataFrame([(20211225,), (20211226,), (20211231,), (0,)], "day int")
    assert collect_sorted(
        df.select("day", as_date_number(week_ending_saturday("day")))
    ) == [
        (0, None),
        (20211225, 20211225),
        (20211226, 20220101),
        (20211231, 20220101),
    ]


def test_counts_each_day_of_leap_year_once(spark):
    days = [(date_to_int(date(2020, 1, 1) + timedelta(n)),) for n in range(366)]
    df = spark.createDataFrame(days * 2, "day int")
    counts = [
        count_distinct_days_in_year("day", col("day") <= cutoff)
        for cutoff in (20201231, 20200301, 0)
    ]
    assert tuple(df.agg(*counts).first()) == (366, 61, 0)


def test_epoch_seconds_ignores_daylight_saving(spark):
    timestamps = [(datetime(2021, 3, 14, hour, 30),) for hour in (1, 2, 3)]
    df = spark.createDataFrame(timestamps, "moment timestamp_ntz")
    first, second, third = (
        row[0] for row in df.select(epoch_seconds("moment")).collect()
    )
    assert second - first == third - second == 3600


def test_monday_run_covers_tuesday_to_saturday():
    assert ReportWindow.for_run(date(2021, 8, 16)) == ReportWindow(
        start=20210810,
        end=20210814,
        year_start=20210101,
        trailing_start=20200814,
        whole_weeks=32,
    )


def test_add_report_windows_matches_single_run_windows(spark):
    run_dates = [(date(2019, 12, 20) + timedelta(n),) for n in range(800)]
    for row in add_report_windows(
        spark.createDataFrame(run_dates, "run_date date")
    ).collect():
        assert ReportWindow(*row[1:]) == ReportWindow.for_run(row.run_date)
