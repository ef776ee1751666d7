"""Per-employee aggregates of hours and deductions, and the legacy report built from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from planremit.functions.dates import in_check_date_range
from planremit.functions.employee import in_reported_company
from planremit.functions.measures import (
    cast_to_total_type,
    check_hours,
    is_contribution,
    is_loan_payment,
    is_plan_deduction,
    sum_or_null,
)
from planremit.operators.skew import (
    join_employee_records,
    two_sided_salted_join,
    get_salt_count,
)
from planremit.settings import DEFAULT_RUN_DATE, PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.reported import read_reported
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY
from planremit.window import ReportWindow

# Maximum precision and scale of an amount field in the provider's file.
FIELD_AMOUNT_TYPE = "decimal(10,2)"


def compute_service_hours(history: DataFrame, window: ReportWindow) -> DataFrame:
    """Sum year-to-date and trailing-year hours for each employee paid in the trailing year.

    A sum is null when no check in its date range has non-null hours. `null_hour_rows` counts how
    many of the `check_rows` have null hours.
    """
    hours = check_hours()
    return (
        history.filter(in_check_date_range(window.trailing_year))
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            sum_or_null(hours, in_check_date_range(window.year_to_date)).alias(
                "ytd_hours"
            ),
            sum_or_null(hours).alias("annual_hours"),
            count("*").alias("check_rows"),
            count_if(hours.isNull()).alias("null_hour_rows"),
        )
    )


def compute_code_totals(
    deductions: DataFrame, window: ReportWindow, plan: Plan = PLAN
) -> DataFrame:
    """Sum the week's plan deductions per employee, pay date and deduction code.

    Each total goes in `contribution` or `loan_payment`, depending on its code. Totals that
    overflow the provider's amount field become null.
    """
    return (
        deductions.filter(
            in_reported_company(plan)
            & is_plan_deduction(plan)
            & in_check_date_range(window.week)
        )
        .groupBy(*PAY_DATE_KEY, "ded_no")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").try_cast(FIELD_AMOUNT_TYPE).alias("amount"),
        )
        .select(
            *PAY_DATE_KEY,
            "ded_no",
            "row_count",
            when(is_contribution(plan), col("amount")).alias("contribution"),
            when(is_loan_payment(plan), col("amount")).alias("loan_payment"),
        )
    )


def get_borrower_checks(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    window: ReportWindow,
    plan: Plan = PLAN,
) -> DataFrame:
    """Return year-to-date checks for employees with a contribution and a loan payment this week.

    Each check is repeated for every combination of the employee's contribution and loan totals
    for the week, regardless of their dates. This report is kept for comparison with legacy
    output; use `compute_corrected_figures` for the report sent to the provider.
    """
    history = history.filter(in_reported_company(plan))
    # An employee has at most one total per code and day of the window, so the arrays stay small.
    # Wrap each total in a struct so that collect_list does not drop nulls.
    contribution = struct(col("contribution").alias("cont_amount1"))
    loan_payment = struct(col("loan_payment").alias("loan_pmt1"))
    borrowers = (
        compute_code_totals(deductions, window, plan)
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            collect_list(when(is_contribution(plan), contribution)).alias(
                "contributions"
            ),
            collect_list(when(is_loan_payment(plan), loan_payment)).alias(
                "loan_payments"
            ),
        )
        .filter((size("contributions") > 0) & (size("loan_payments") > 0))
        .join(
            compute_service_hours(history, window).drop("check_rows", "null_hour_rows"),
            EMPLOYEE_KEY,
        )
    )
    records = master.filter(in_reported_company(plan)).select("mst_id", *EMPLOYEE_KEY)
    checks = history.filter(in_check_date_range(window.year_to_date)).select(
        *EMPLOYEE_KEY,
        col("check_date").alias("period"),
        cast_to_total_type(check_hours()).alias("period_hours"),
    )
    salt_counts = get_salt_count(checks, EMPLOYEE_KEY), get_salt_count(
        records, EMPLOYEE_KEY
    )
    return (
        two_sided_salted_join(
            checks,
            join_employee_records(records, borrowers),
            EMPLOYEE_KEY,
            *salt_counts,
        )
        .select("*", inline("contributions"))
        .select(
            "mst_id",
            "employee_no",
            "period",
            "ytd_hours",
            "period_hours",
            "annual_hours",
            lit(plan.source_code).alias("source_code1"),
            "cont_amount1",
            lit("").alias("loan_number1"),
            inline("loan_payments"),
        )
    )


def service_hours_to_date(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    plan: Plan = PLAN,
) -> DataFrame:
    """Sum year-to-date and trailing-year hours for all paid employees, including non-participants."""
    window = ReportWindow.for_run(run_date)
    history = Payroll(spark, data_dir).history(window.trailing_year)
    return compute_service_hours(history.filter(in_reported_company(plan)), window)


def deduction_totals_by_code(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    plan: Plan = PLAN,
) -> DataFrame:
    """Sum the week's contributions and loan payments per employee, pay date and deduction code."""
    window = ReportWindow.for_run(run_date)
    return compute_code_totals(
        Payroll(spark, data_dir).deductions(window.week), window, plan
    )


def preaggregated_report_as_written(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    plan: Plan = PLAN,
) -> DataFrame:
    """List year-to-date checks for employees with a contribution and a loan payment this week."""
    window = ReportWindow.for_run(run_date)
    sources = read_reported(spark, data_dir, window.trailing_year, plan, window.week)
    return get_borrower_checks(*sources, window, plan)
