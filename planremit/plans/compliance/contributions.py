"""Contribution checks: annual limits, changes between pay dates and participation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, max_by, when

from planremit.functions.dates import is_valid_date, year_month_of, year_of
from planremit.functions.employee import (
    is_excluded,
    is_salaried,
    zero_pad_ssn,
    normalized_ssn,
)
from planremit.functions.measures import cast_to_total_type, is_contribution, total
from planremit.operators.postings import (
    filter_valid_dates,
    pay_date_totals,
    union_postings,
)
from planremit.operators.skew import salted_join, get_salt_count
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY


def find_excess_contributions(
    master: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Find each person and year whose contributions across all employee numbers exceed the limit.

    A person is identified by a valid normalized SSN. Their earliest valid birth date determines
    whether the higher catch-up limit applies.
    """
    birth_year = when(is_valid_date("birth_date"), year_of("birth_date"))
    records = master.select(
        normalized_ssn().alias("ssn"), *EMPLOYEE_KEY, birth_year.alias("birth_year")
    )
    records = records.filter(col("ssn").isNotNull())
    birth_years = records.groupBy("ssn").agg(F.min("birth_year").alias("birth_year"))
    employee_ssns = records.select("ssn", *EMPLOYEE_KEY).distinct()
    annual_totals = (
        filter_valid_dates(deductions.filter(is_contribution(plan)))
        .groupBy(*EMPLOYEE_KEY, year_of("check_date").alias("plan_year"))
        .agg(total("amount").alias("contribution"))
    )
    is_catch_up_eligible = col("plan_year") - col("birth_year") >= plan.catch_up_age
    limit = cast_to_total_type(
        when(is_catch_up_eligible, plan.catch_up_limit).otherwise(plan.year_limit)
    )
    return (
        salted_join(
            employee_ssns,
            annual_totals,
            EMPLOYEE_KEY,
            slices=get_salt_count(master, EMPLOYEE_KEY),
        )
        .groupBy("ssn", "plan_year")
        .agg(
            count("*").alias("employee_count"),
            total("contribution").alias("contribution"),
        )
        .filter(col("contribution") > min(plan.year_limit, plan.catch_up_limit))
        .join(birth_years, "ssn")
        .select(
            zero_pad_ssn(col("ssn")).alias("ssn"),
            "plan_year",
            "employee_count",
            "contribution",
            limit.alias("year_limit"),
            cast_to_total_type(col("contribution") - limit).alias("excess"),
        )
        .filter(col("excess") > 0)
    )


def detect_contribution_changes(
    history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Find pay dates on which a contribution started, stopped or changed by more than 50%.

    Each valid date with a check is compared with the employee's previous one, even across years.
    """
    employee_window = Window.partitionBy(*EMPLOYEE_KEY).orderBy("check_date")
    current = col("contribution")
    previous = col("previous_contribution")
    change_kind = (
        when(previous <= 0, when(current > 0, "started"))
        .when(current <= 0, "stopped")
        .when(current * 2 > previous * 3, "raised")
        .when(current * 2 < previous, "lowered")
    )
    return (
        filter_valid_dates(
            pay_date_totals(history, deductions.filter(is_contribution(plan)), plan)
        )
        .filter("has_check")
        .select(
            *PAY_DATE_KEY,
            lag("check_date").over(employee_window).alias("previous_date"),
            lag(current).over(employee_window).alias("previous_contribution"),
            current,
        )
        .withColumn("change_kind", change_kind)
        .dropna(subset=["previous_date", "change_kind"])
    )


def compute_monthly_participation(
    master: DataFrame, history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Compute participation among eligible, paid employees per company, month and pay type.

    If an employee has multiple master records, the latest is used. A participant is an employee
    whose net contributions for the month are positive.
    """
    eligible_employees = (
        master.groupBy(*EMPLOYEE_KEY)
        .agg(
            max_by(is_excluded(plan), "mst_id").alias("excluded"),
            max_by(is_salaried(plan), "mst_id").alias("salaried"),
        )
        .filter(~col("excluded"))
    )
    is_participant = col("saved") > 0
    return (
        filter_valid_dates(
            union_postings(history, deductions.filter(is_contribution(plan)))
        )
        .groupBy(*EMPLOYEE_KEY, year_month_of("check_date").alias("pay_month"))
        .agg(bool_or("is_check").alias("paid"), total("amount").alias("saved"))
        .filter("paid")
        .join(eligible_employees, EMPLOYEE_KEY)
        .groupBy("company_no", "pay_month", "salaried")
        .agg(
            count("*").alias("eligible_paid"),
            count_if(is_participant).alias("participants"),
            total("saved", is_participant).alias("contribution"),
        )
        .withColumn("participation_rate", col("participants") / col("eligible_paid"))
    )


def contribution_limit_excess(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find people whose contributions across companies exceed the annual limit."""
    payroll = Payroll(spark, data_dir)
    return find_excess_contributions(payroll.master(), payroll.deductions(), plan)


def contribution_changes(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Flag contributions that started, stopped or changed sharply since the previous pay date."""
    payroll = Payroll(spark, data_dir)
    return detect_contribution_changes(payroll.history(), payroll.deductions(), plan)


def participation_rates(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Measure the monthly share of eligible, paid employees who contribute."""
    return compute_monthly_participation(
        *Payroll(spark, data_dir).report_sources(), plan
    )
