"""Find discrepancies between the weekly report's matching results and payroll records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from planremit.functions.dates import in_check_date_range
from planremit.functions.employee import in_reported_company, is_salaried
from planremit.functions.measures import (
    cast_to_total_type,
    is_contribution,
    is_loan_payment,
    is_plan_deduction,
    plan_totals,
    total,
)
from planremit.operators.matching import MATCH_KEY, match_checks, report_postings
from planremit.operators.skew import join_employee_records
from planremit.plans.reports.weekly import credit_salaried_hours
from planremit.settings import DEFAULT_RUN_DATE, PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.reported import read_reported
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY
from planremit.window import ReportWindow


def find_pay_date_discrepancies(
    master: DataFrame, history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Return each record and date whose reported amounts or hours differ from the actual values.

    Actual values count every row once and include only amounts from the record's own company.
    Discrepancies come from multiple `check_rows`, a repeated deduction code, or `foreign_rows`
    from other companies.
    """

    def aggregate_own_deductions(is_own_company: Column) -> list[Column]:
        return [
            count_if(is_own_company & ~col("is_check")).alias("own_rows"),
            total("amount", is_own_company & is_contribution(plan)).alias(
                "true_contribution"
            ),
            total("amount", is_own_company & is_loan_payment(plan)).alias("true_loan"),
        ]

    reported = array("contribution", "loan_payment", "period_hours")
    actual = array("true_contribution", "true_loan", "hours")
    matched = match_checks(
        report_postings(history, deductions, plan), plan, aggregate_own_deductions
    )
    discrepancies = matched.filter((col("deduction_rows") > 0) & (reported != actual))
    return join_employee_records(
        master.filter(in_reported_company(plan)), discrepancies
    ).select(
        "mst_id",
        "check_date",
        "check_rows",
        (col("deduction_rows") - col("own_rows")).alias("foreign_rows"),
        col("contribution").alias("reported_contribution"),
        "true_contribution",
        col("loan_payment").alias("reported_loan"),
        "true_loan",
        col("period_hours").alias("reported_hours"),
        col("hours").alias("true_hours"),
    )


def find_cross_company_deductions(
    master: DataFrame, history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Sum deductions credited from other companies, per reported employee and source company.

    This happens when two companies use the same employee number and pay on the same date. Each
    deduction counts once per receiving company.
    """
    payer_aggs = [
        F.max(when(col("company_no") == n, col("company_no"))) for n in plan.companies
    ]
    payers = (
        history.filter(in_reported_company(plan))
        .groupBy(*MATCH_KEY)
        .agg(array(*payer_aggs).alias("payers"))
    )
    return (
        deductions.filter(is_plan_deduction(plan))
        .groupBy(*PAY_DATE_KEY)
        .agg(count("*").alias("row_count"), *plan_totals(plan))
        .withColumnRenamed("company_no", "source_company_no")
        .join(payers, MATCH_KEY)
        .withColumn("company_no", explode("payers"))
        .filter(col("company_no") != col("source_company_no"))
        .groupBy(*EMPLOYEE_KEY, "source_company_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("pay_dates"),
            F.min("check_date").alias("first_date"),
            F.max("check_date").alias("last_date"),
            total("contribution").alias("contribution"),
            total("loan_payment").alias("loan_payment"),
        )
        .join(master.select(*EMPLOYEE_KEY).distinct(), EMPLOYEE_KEY)
    )


def reconcile_ytd_hours(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    window: ReportWindow,
    plan: Plan = PLAN,
) -> DataFrame:
    """Compare recorded and reported year-to-date hours for each record paid this year.

    `uncounted_hours` are hours on dates with no plan deduction. `multiplied_hours` are the
    overcounted hours on dates with multiple plan deductions.
    """
    deduction_count = col("deduction_rows")
    ytd_totals = (
        match_checks(report_postings(history, deductions, plan), plan)
        .filter(in_check_date_range(window.year_to_date))
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            total("hours").alias("recorded_hours"),
            total("hours", deduction_count == 0).alias("uncounted_hours"),
            total(col("paired_hours") - col("hours"), deduction_count > 1).alias(
                "multiplied_hours"
            ),
            total("paired_hours").alias("ytd_hours"),
        )
    )
    joined = join_employee_records(master.filter(in_reported_company(plan)), ytd_totals)
    return credit_salaried_hours(
        joined, window.whole_weeks * plan.salaried_week_hours, plan
    ).select(
        "mst_id",
        is_salaried(plan).alias("salaried"),
        "recorded_hours",
        "uncounted_hours",
        "multiplied_hours",
        col("ytd_hours").alias("reported_hours"),
        cast_to_total_type(col("ytd_hours") - col("recorded_hours")).alias(
            "difference"
        ),
    )


def report_overstatement_audit(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """List every record and pay date whose amounts or hours are misreported."""
    return find_pay_date_discrepancies(*Payroll(spark, data_dir).report_sources(), plan)


def cross_company_deductions(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find deductions credited to the wrong person because companies share an employee number."""
    return find_cross_company_deductions(
        *Payroll(spark, data_dir).report_sources(), plan
    )


def ytd_hours_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    plan: Plan = PLAN,
) -> DataFrame:
    """Compare the report's year-to-date hours with the recorded ones."""
    window = ReportWindow.for_run(run_date)
    sources = read_reported(spark, data_dir, window.year_to_date, plan)
    return reconcile_ytd_hours(*sources, window, plan)
