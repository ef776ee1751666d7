"""Reproduce the weekly report's check-to-deduction matching without a many-to-many join.

The report joins every check to every plan deduction with the same employee number and date,
regardless of company, and sums over the pairs. For n checks totaling H hours, and k deductions
under one code totaling amount a, those sums are n * a and k * H. Counts and totals per employee
number and date are therefore sufficient, and the n * k pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from planremit.functions.employee import in_reported_company
from planremit.functions.measures import (
    from_hundredths,
    is_contribution,
    is_loan_payment,
    is_plan_deduction,
    null_if_zero,
    sum_hundredths,
)
from planremit.operators.postings import union_postings
from planremit.settings import Plan
from planremit.sources.schemas import PAY_DATE_KEY

MATCH_KEY = ["employee_no", "check_date"]
PERIOD_FIGURES = ("period_hours", "contribution", "loan_payment")


def report_postings(history: DataFrame, deductions: DataFrame, plan: Plan) -> DataFrame:
    """Union checks from the reported companies with plan deductions from all companies."""
    return union_postings(
        history.filter(in_reported_company(plan)),
        deductions.filter(is_plan_deduction(plan)),
    )


def match_checks(
    postings: DataFrame,
    plan: Plan,
    company_measures: Callable[[Column], Sequence[Column]] = lambda is_own_company: (),
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Aggregate the output of `report_postings` to one row per employee and date with a check.

    - `check_rows`, `hours`: the employee's check count and hours, counting each check once;
    - `deduction_rows`: the number of matching plan deductions, which may be zero;
    - `contribution`, `loan_payment`, `paired_hours`: sums over all pairs;
    - `period_hours`: the largest sum of hours over the pairs of one deduction code.

    `company_measures` takes a predicate for the employee's own company and returns extra
    aggregates. `by` lists additional grouping columns. For pre-aggregated postings, `weight`
    names the column holding the source row count.
    """

    def count_rows(condition: Column) -> Column:
        return (
            F.sum(when(condition, col(weight)).otherwise(0))
            if weight
            else count_if(condition)
        )

    def aggregate_company(company_no: int) -> Column:
        is_own_company = col("company_no") == company_no
        return struct(
            lit(company_no).cast("long").alias("company_no"),
            count_rows(is_own_company & col("is_check")).alias("check_rows"),
            zeroifnull(sum_hundredths("hours", is_own_company)).alias("hours"),
            *company_measures(is_own_company),
        )

    totals = postings.groupBy(*MATCH_KEY, *by).agg(
        array(*map(aggregate_company, plan.companies)).alias("companies"),
        array(*[count_rows(col("ded_no") == code) for code in plan.codes]).alias(
            "code_rows"
        ),
        count_rows(isnotnull("ded_no")).alias("deduction_rows"),
        sum_hundredths("amount", is_contribution(plan)).alias("contribution"),
        sum_hundredths("amount", is_loan_payment(plan)).alias("loan_payment"),
    )

    hours = col("hours")
    check_count = col("check_rows")
    # With negative hours (e.g. a voided check), the code with the fewest rows has the largest sum.
    multiplier = when(hours < 0, array_min(array_remove("code_rows", 0)))
    multiplier = coalesce(multiplier, array_max("code_rows"))
    measures = {
        "hours": hours,
        "contribution": zeroifnull("contribution") * check_count,
        "loan_payment": zeroifnull("loan_payment") * check_count,
        "paired_hours": hours * col("deduction_rows"),
        "period_hours": hours * multiplier,
    }
    return (
        totals.select("*", inline("companies"))
        .filter(check_count > 0)
        .withColumns(
            {name: from_hundredths(measure) for name, measure in measures.items()}
        )
        .drop("companies", "code_rows")
    )


def reported_pay_dates(
    postings: DataFrame,
    plan: Plan,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the pay dates included in the report, with PERIOD_FIGURES and `paired_hours`."""
    return (
        match_checks(postings, plan, by=by, weight=weight)
        .filter(col("deduction_rows") > 0)
        .withColumn("period_hours", null_if_zero("period_hours"))
        .select(*PAY_DATE_KEY, *by, *PERIOD_FIGURES, "paired_hours")
    )
