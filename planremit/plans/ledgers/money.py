"""Plan deduction totals by source, by remittance week, and net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from planremit.functions.dates import as_date_number, week_ending_saturday
from planremit.functions.measures import (
    cast_to_total_type,
    is_contribution,
    is_plan_deduction,
    plan_totals,
    total,
    sum_or_null,
)
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY


def pivot_amounts_by_code(deductions: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Pivot plan deductions into `amount_<code>` columns per employee and check date.

    Also adds contribution and loan payment totals. A code's column is null when it has no amount
    on that date.
    """
    zero = cast_to_total_type(0)
    amount_cols = {code: f"amount_{code}" for code in plan.codes}
    codes_by_category = {
        "contribution": plan.contribution_codes,
        "loan_payment": plan.loan_codes,
    }
    code_totals = [
        sum_or_null("amount", col("ded_no") == code).alias(name)
        for code, name in amount_cols.items()
    ]
    category_totals = {
        category: cast_to_total_type(
            sum(coalesce(amount_cols[code], zero) for code in codes)
        )
        for category, codes in codes_by_category.items()
    }
    plan_deductions = deductions.filter(is_plan_deduction(plan))
    return (
        plan_deductions.groupBy(*PAY_DATE_KEY)
        .agg(*code_totals)
        .withColumns(category_totals)
    )


def compute_control_totals(deductions: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Aggregate plan amounts and participants by company and week, by company, by week and overall.

    `total_level` identifies the aggregation level; rolled-up keys are set to 0. The deductions table
    is aggregated once, using employee-week and employee grouping sets. Participant counts are counts
    of those groups, and are additive across companies because each employee belongs to only one.
    """
    amount_cols = ("contribution", "loan_payment", "refunds")
    employee_totals = (
        filter_valid_dates(deductions.filter(is_plan_deduction(plan)))
        .withColumn("week", week_ending_saturday("check_date"))
        .groupingSets([[*EMPLOYEE_KEY, "week"], EMPLOYEE_KEY], *EMPLOYEE_KEY, "week")
        .agg(
            count("*").alias("row_count"),
            lit(1).alias("participants"),
            *plan_totals(plan),
            total("amount", col("amount") < 0).alias("refunds"),
        )
    )
    aggregates = [F.sum(name).alias(name) for name in ("row_count", "participants")]
    aggregates += [total(name).alias(name) for name in amount_cols]
    rollups = (
        employee_totals.groupBy("company_no", "week")
        .agg(*aggregates)
        .groupingSets([["company_no", "week"], ["week"]], "company_no", "week")
        .agg(*aggregates)
    )
    has_company = col("company_no").isNotNull()
    has_week = col("week").isNotNull()
    level = when(has_company & has_week, "company_week").when(has_company, "company")
    return rollups.select(
        level.when(has_week, "week").otherwise("all").alias("total_level"),
        coalesce("company_no", lit(0)).alias("company_no"),
        coalesce(as_date_number(col("week")), lit(0)).alias("week_end"),
        "row_count",
        "participants",
        *amount_cols,
    )


def compute_refund_carryforward(deductions: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Return the pay dates on which a refund balance is carried in or out.

    The provider does not accept negative amounts, so refunds are offset against later
    contributions. The cumulative remittance is therefore the running maximum of the cumulative net
    amount, and the carryforward is the difference between the two. This requires two window
    functions and no recursion.
    """
    date_window = Window.partitionBy(*EMPLOYEE_KEY).orderBy("check_date")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    net = col("net_amount")
    carry_in = col("carry_in")
    zero = cast_to_total_type(0)
    return (
        filter_valid_dates(deductions.filter(is_contribution(plan)))
        .groupBy(*PAY_DATE_KEY)
        .agg(total("amount").alias("net_amount"))
        .withColumn("before", F.sum(net).over(cumulative_window) - net)
        .withColumn(
            "carry_in",
            cast_to_total_type(F.max("before").over(cumulative_window) - col("before")),
        )
        .drop("before")
        .withColumns(
            {
                "remitted": greatest(cast_to_total_type(net - carry_in), zero),
                "carry_out": greatest(cast_to_total_type(carry_in - net), zero),
            }
        )
        .filter((carry_in > 0) | (col("carry_out") > 0))
    )


def deductions_by_source(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Pivot each pay date's plan deductions into one column per code."""
    return pivot_amounts_by_code(Payroll(spark, data_dir).deductions(), plan)


def remittance_control_totals(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Compute the amounts owed to the plan per company and week, for reconciling transfers."""
    return compute_control_totals(Payroll(spark, data_dir).deductions(), plan)


def negative_carry_forward(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Offset refunds against later contributions so that remittances are never negative."""
    return compute_refund_carryforward(Payroll(spark, data_dir).deductions(), plan)
