"""Hours of service by calendar year, trailing year and service year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    unix_date,
    when,
)

from planremit.functions.dates import as_date, valid_date_or_null, year_of
from planremit.functions.measures import cast_to_total_type, is_contribution, total
from planremit.operators.postings import (
    filter_valid_dates,
    pay_date_hours,
    pay_date_totals,
    union_postings,
)
from planremit.operators.skew import join_employee_records
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY
from planremit.window import TRAILING_DAYS


def _sum_year_to_date(col_name: str) -> Column:
    ytd_window = Window.partitionBy(*EMPLOYEE_KEY, "check_year").orderBy("check_date")
    return cast_to_total_type(
        F.sum(col_name).over(ytd_window.rowsBetween(Window.unboundedPreceding, 0))
    )


def build_ytd_ledger(
    history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Return hours and plan amounts per employee and valid pay date, with year-to-date totals."""
    measures = ("hours", "contribution", "loan_payment")
    return (
        filter_valid_dates(pay_date_totals(history, deductions, plan))
        .withColumns(
            {
                "hours": coalesce("hours", cast_to_total_type(0)),
                "check_year": year_of("check_date"),
            }
        )
        .select(
            *PAY_DATE_KEY,
            *measures,
            *[_sum_year_to_date(name).alias(f"ytd_{name}") for name in measures],
        )
    )


def compute_trailing_hours(history: DataFrame) -> DataFrame:
    """Sum hours and count pay dates over each valid pay date and the preceding 365 days.

    The sum is null when every check in the window has null hours.
    """
    day_window = Window.partitionBy(*EMPLOYEE_KEY).orderBy("day")
    cumulative_window = day_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = day_window.rangeBetween(
        Window.unboundedPreceding, -TRAILING_DAYS - 1
    )

    # Spark recomputes a sliding frame for every row; subtracting two running totals is O(1) per row.
    def compute_trailing(aggregate: Column) -> Column:
        return aggregate.over(cumulative_window) - coalesce(
            aggregate.over(expired_window), lit(0)
        )

    has_hours = compute_trailing(count("hours")) > 0
    return (
        pay_date_hours(filter_valid_dates(history))
        .withColumn("day", unix_date(as_date("check_date")))
        .select(
            *PAY_DATE_KEY,
            "hours",
            when(has_hours, cast_to_total_type(compute_trailing(F.sum("hours")))).alias(
                "trailing_hours"
            ),
            compute_trailing(count("*")).alias("trailing_pay_dates"),
        )
    )


def find_first_service_year(
    history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Find the first date each employee's calendar-year hours reached the service-year threshold.

    Later voided checks do not change this date. `contribution_date` is the first date on or after
    it with a positive contribution row, or null if there is none.
    """
    contributions = deductions.filter(is_contribution(plan) & (col("amount") > 0))
    check_date = col("check_date")
    qualifying_date = when(col("ytd_hours") >= plan.service_year_hours, check_date)
    days_waited = datediff(as_date("contribution_date"), as_date("reached_date"))
    return (
        filter_valid_dates(union_postings(history, contributions))
        .groupBy(*PAY_DATE_KEY)
        .agg(
            total("hours").alias("hours"),
            bool_or(~col("is_check")).alias("contributed"),
        )
        # Repartition by employee so both windows and the final aggregation share one shuffle.
        .repartition(*EMPLOYEE_KEY)
        .withColumn("check_year", year_of("check_date"))
        .withColumn("ytd_hours", _sum_year_to_date("hours"))
        .withColumn(
            "reached_date",
            F.min(qualifying_date).over(Window.partitionBy(*EMPLOYEE_KEY)),
        )
        .filter(check_date >= col("reached_date"))
        .groupBy(*EMPLOYEE_KEY, "reached_date")
        .agg(
            min_by("ytd_hours", check_date).alias("hours_then"),
            F.min(when(col("contributed"), check_date)).alias("contribution_date"),
        )
        .withColumn("days_waited", days_waited)
    )


def compute_service_years(
    master: DataFrame, history: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Sum hours per master record and service year, with a running count of credited years.

    Service starts on the rehire date, falling back to the hire date. Records without a valid start
    date are excluded.
    """
    start_date = coalesce(
        valid_date_or_null("adj_hire_date"), valid_date_or_null("hire_date")
    )
    records = master.select("mst_id", *EMPLOYEE_KEY, start_date.alias("start_date"))
    # With yyyymmdd arithmetic, a 29 February start has its anniversary on 1 March in non-leap years.
    service_year = ((col("check_date") - col("start_date")) / 10000).cast("int") + 1
    cumulative_window = Window.partitionBy("mst_id").orderBy("service_year")
    return (
        join_employee_records(records, pay_date_hours(filter_valid_dates(history)))
        .filter(col("check_date") >= col("start_date"))
        .groupBy("mst_id", service_year.alias("service_year"), "start_date")
        .agg(total("hours").alias("hours"))
        .withColumn("credited", col("hours") >= plan.service_year_hours)
        .withColumn(
            "credited_years", count_if("credited").over(cumulative_window).cast("int")
        )
    )


def ytd_ledger(spark: SparkSession, data_dir: str, *, plan: Plan = PLAN) -> DataFrame:
    """List each employee's hours and plan amounts per pay date, with year-to-date totals."""
    payroll = Payroll(spark, data_dir)
    return build_ytd_ledger(payroll.history(), payroll.deductions(), plan)


def trailing_year_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-year hours for each employee and pay date."""
    return compute_trailing_hours(Payroll(spark, data_dir).history())


def eligibility_hours_reached(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find when each employee first earned a year of service, and when they next contributed."""
    payroll = Payroll(spark, data_dir)
    return find_first_service_year(payroll.history(), payroll.deductions(), plan)


def anniversary_year_hours(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Sum each master record's hours per service year and count the credited years."""
    payroll = Payroll(spark, data_dir)
    return compute_service_years(payroll.master(), payroll.history(), plan)
