"""Detection of missed plan loan repayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lead,
    max_by,
    when,
)

from planremit.functions.measures import cast_to_total_type, is_loan_payment, total
from planremit.operators.postings import filter_valid_dates, union_postings
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, EMPLOYEE_CODE_KEY, PAY_DATE_KEY

# Payroll has no loan numbers, so a loan is identified by employee and loan deduction code.
LOAN_KEY = EMPLOYEE_CODE_KEY

MIN_MISSED_DATES = 2


def find_repayment_gaps(
    history: DataFrame,
    deductions: DataFrame,
    plan: Plan = PLAN,
    min_missed: int = MIN_MISSED_DATES,
) -> DataFrame:
    """Find gaps of at least `min_missed` consecutive missed pay dates following a repayment.

    A pay date has a repayment when its net deductions under the loan's code are positive.
    `resumed_on` is null while the gap is still open.
    """
    payments = deductions.filter(is_loan_payment(plan))
    loans = payments.filter(col("amount") > 0).select(*LOAN_KEY).distinct()
    paid_columns = {code: f"paid_{code}" for code in plan.loan_codes}
    code_totals = [
        total("amount", col("ded_no") == code).alias(paid_columns[code])
        for code in paid_columns
    ]
    pay_dates = (
        filter_valid_dates(union_postings(history, payments))
        .groupBy(*PAY_DATE_KEY)
        .agg(bool_or("is_check").alias("has_check"), *code_totals)
        .filter("has_check")
    )

    payment_exprs = [
        when(col("ded_no") == code, col(paid_columns[code])) for code in paid_columns
    ]
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("check_date")
    has_repayment = col("paid") > 0
    missed_date = when(~has_repayment, col("check_date"))
    return (
        pay_dates.join(loans, EMPLOYEE_KEY)
        .withColumn("paid", coalesce(*payment_exprs, cast_to_total_type(0)))
        # Gaps and islands: the running count groups each repayment with the missed dates after it.
        .withColumns(
            {
                "repayments": count_if(has_repayment).over(loan_window),
                "next_date": lead("check_date").over(loan_window),
            }
        )
        .filter(col("repayments") > 0)
        .groupBy(*LOAN_KEY, "repayments")
        .agg(
            F.min(missed_date).alias("first_missed"),
            F.max(missed_date).alias("last_missed"),
            count(missed_date).alias("missed_dates"),
            F.max("paid").alias("last_payment"),
            max_by("next_date", "check_date").alias("resumed_on"),
        )
        .filter(col("missed_dates") >= min_missed)
        .drop("repayments")
    )


def missed_loan_payments(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Find periods in which a borrower was paid but made no loan repayments."""
    payroll = Payroll(spark, data_dir)
    return find_repayment_gaps(payroll.history(), payroll.deductions(), plan)
