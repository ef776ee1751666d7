"""Expressions for hours and amounts. All totals use one exact decimal type, regardless of input.

Sums are computed in integer hundredths. Spark would widen a decimal sum beyond 64 bits, and an
aggregation with several such sums takes about 50% longer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from planremit.settings import Plan

TOTAL_TYPE = "decimal(18,2)"


def cast_to_total_type(value: Column | int) -> Column:
    """Cast a number to `TOTAL_TYPE`."""
    return lit(value).cast(TOTAL_TYPE)


def check_hours() -> Column:
    """Return a paycheck's total hours; null if any of the three components is null."""
    return col("reg_hours") + col("ovt_hours") + col("oth_hours")


def sum_hundredths(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column with two decimal places, returning integer hundredths."""
    hundredths = ((col(value) if isinstance(value, str) else value) * 100).cast("long")
    return F.sum(hundredths if where is None else when(where, hundredths))


def from_hundredths(hundredths: Column) -> Column:
    """Convert integer hundredths to a `TOTAL_TYPE` decimal."""
    return (hundredths.cast("decimal(18,0)") * expr("0.01")).cast(TOTAL_TYPE)


def sum_or_null(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over rows matching `where`; null if there are no non-null values."""
    return from_hundredths(sum_hundredths(value, where))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over rows matching `where`; zero if there are no non-null values."""
    return from_hundredths(zeroifnull(sum_hundredths(value, where)))


def null_if_zero(col_name: str) -> Column:
    """Replace zero with null, since the provider's file represents zero as an empty field."""
    return when(col(col_name) != 0, col(col_name))


def is_plan_deduction(plan: Plan) -> Column:
    """Return whether a deduction is remitted to the plan."""
    return col("ded_no").isin(*plan.codes)


def is_contribution(plan: Plan) -> Column:
    """Return whether a deduction is a plan contribution."""
    return col("ded_no").isin(*plan.contribution_codes)


def is_loan_payment(plan: Plan) -> Column:
    """Return whether a deduction is a plan loan repayment."""
    return col("ded_no").isin(*plan.loan_codes)


def plan_totals(plan: Plan) -> list[Column]:
    """Return aggregate expressions for a group's `contribution` and `loan_payment` totals."""
    return [
        total("amount", is_contribution(plan)).alias("contribution"),
        total("amount", is_loan_payment(plan)).alias("loan_payment"),
    ]
