"""Checks for point-in-time eligibility and ineligible contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lead, when

from planremit.functions.dates import as_date, as_date_number, valid_date_or_null
from planremit.functions.employee import eligibility, in_reported_company, is_excluded
from planremit.functions.measures import is_contribution, total
from planremit.operators.journal import CHANGE_ORDER, is_delete, get_latest_entries
from planremit.operators.postings import filter_valid_dates
from planremit.operators.skew import join_employee_records, salted_join, get_salt_count
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY

# Grace period for final pay after the termination date.
FINAL_PAY_DAYS = 30


def find_eligibility_changes(
    master: DataFrame, history: DataFrame, changes: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Find each record and pay date whose eligibility in the journal differs from the current value.

    The last journal entry of a day is effective from the start of that day until the day of the
    next entry. These periods do not overlap, and only the few that differ from the master are
    joined with pay dates.
    """
    entries = changes.select(
        "mst_id",
        *CHANGE_ORDER,
        as_date_number(col("changed_at").cast("date")).alias("first_day"),
        when(~is_delete(), eligibility(plan)).alias("eligibility_then"),
    )
    effective_periods = get_latest_entries(entries, ["mst_id", "first_day"]).withColumn(
        "next_day",
        lead("first_day").over(Window.partitionBy("mst_id").orderBy("first_day")),
    )
    mismatched_periods = (
        master.filter(in_reported_company(plan))
        .select("mst_id", *EMPLOYEE_KEY, eligibility(plan).alias("eligibility_now"))
        .join(effective_periods, "mst_id")
        .filter(col("eligibility_then") != col("eligibility_now"))
    )
    pay_dates = (
        filter_valid_dates(history.filter(in_reported_company(plan)))
        .select(*PAY_DATE_KEY)
        .distinct()
    )
    check_date = col("check_date")
    effective_until = col("next_day")
    return (
        salted_join(
            mismatched_periods,
            pay_dates,
            EMPLOYEE_KEY,
            slices=get_salt_count(master, EMPLOYEE_KEY),
        )
        .filter(
            (check_date >= col("first_day"))
            & (effective_until.isNull() | (check_date < effective_until))
        )
        .select(
            "mst_id", "check_date", "change_id", "eligibility_then", "eligibility_now"
        )
    )


def find_ineligible_contributions(
    master: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Aggregate positive contributions made while ineligible, per master record and reason.

    The first matching reason is used: `excluded` from the plan, `before_hire`, or
    `after_termination` without a rehire in between. Invalid dates in the master are ignored.
    """
    contributions = (
        filter_valid_dates(
            deductions.filter(is_contribution(plan) & (col("amount") > 0))
        )
        .groupBy(*PAY_DATE_KEY)
        .agg(count("*").alias("row_count"), total("amount").alias("amount"))
    )
    rehire_date = valid_date_or_null("adj_hire_date")
    records = master.select(
        "mst_id",
        *EMPLOYEE_KEY,
        is_excluded(plan).alias("excluded"),
        valid_date_or_null("hire_date").alias("hired"),
        as_date_number(date_add(as_date("term_date"), FINAL_PAY_DAYS)).alias(
            "final_pay_by"
        ),
        when(rehire_date > col("term_date"), rehire_date).alias("rehired"),
    )
    check_date = col("check_date")
    not_yet_rehired = col("rehired").isNull() | (check_date < col("rehired"))
    reason = (
        when(col("excluded"), "excluded")
        .when(check_date < col("hired"), "before_hire")
        .when((check_date > col("final_pay_by")) & not_yet_rehired, "after_termination")
    )
    return (
        join_employee_records(records, contributions)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .groupBy("mst_id", "reason")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("amount").alias("amount"),
            F.min(check_date).alias("first_date"),
            F.max(check_date).alias("last_date"),
        )
    )


def eligibility_as_of_check(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find pay dates for which a rerun would report a different eligibility than applied then."""
    payroll = Payroll(spark, data_dir)
    return find_eligibility_changes(
        payroll.master(), payroll.history(), payroll.changes(), plan
    )


def ineligible_contributions(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find contributions made while excluded, before hire or after the final pay grace period."""
    payroll = Payroll(spark, data_dir)
    return find_ineligible_contributions(payroll.master(), payroll.deductions(), plan)
