"""Reports written in Spark SQL, with the run's dates and the plan's codes as named parameters."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from planremit.settings import DEFAULT_RUN_DATE, PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import TABLES
from planremit.window import DateRange, ReportWindow

COMPANY_WEEK_SQL = """
    WITH postings AS (
        SELECT company_no, employee_no, reg_hours + ovt_hours + oth_hours AS hours,
               'check' AS kind, NULL AS amount
        FROM {pay_history}
        WHERE check_date BETWEEN :window_start AND :window_end
        UNION ALL
        SELECT company_no, employee_no, NULL,
               if(ded_no IN (:loan_codes), 'loan', 'contribution'), amount
        FROM {deductions}
        WHERE check_date BETWEEN :window_start AND :window_end
          AND ded_no IN (:plan_codes)
    ), employees AS (
        SELECT company_no, bool_or(kind = 'check') AS paid, sum(hours) AS hours,
               sum(if(kind = 'contribution', amount, NULL)) AS saved,
               sum(if(kind = 'loan', amount, NULL)) AS repaid
        FROM postings
        GROUP BY company_no, employee_no
    )
    SELECT company_no,
           company_no IN (:companies) AS reported,
           count_if(paid) AS paid_employees,
           count_if(saved > 0) AS contributors,
           count_if(repaid > 0) AS borrowers,
           CAST(coalesce(sum(hours), 0) AS decimal(18,2)) AS hours,
           CAST(coalesce(sum(saved), 0) AS decimal(18,2)) AS contribution,
           CAST(coalesce(sum(repaid), 0) AS decimal(18,2)) AS loan_payment
    FROM employees
    GROUP BY company_no
"""


def run_payroll_sql(
    payroll: Payroll,
    query: str,
    run_date: date,
    plan: Plan = PLAN,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Run a Spark SQL query that references payroll tables as `{table}` placeholders.

    The numeric parameters are `:window_start`, `:window_end`, `:year_start`, `:trailing_start` and
    `:whole_weeks`; the array parameters are `:companies`, `:plan_codes`, `:contribution_codes` and
    `:loan_codes`. Values are bound, never interpolated. Escape literal braces by doubling them.
    `IN (:array)` binds each element separately to allow predicate pushdown. `date_range` filters
    checks and deductions and prunes the partitions of other years.
    """
    window = ReportWindow.for_run(run_date)
    array_parameters = {
        "companies": plan.companies,
        "plan_codes": plan.codes,
        "contribution_codes": plan.contribution_codes,
        "loan_codes": plan.loan_codes,
    }
    parameters = {
        "window_start": window.start,
        "window_end": window.end,
        "year_start": window.year_start,
        "trailing_start": window.trailing_start,
        "whole_weeks": window.whole_weeks,
        **{name: lit(list(values)) for name, values in array_parameters.items()},
    }
    for name, values in array_parameters.items():
        elements = {f"{name}_{index}": value for index, value in enumerate(values)}
        markers = (
            ", ".join(f":{element}" for element in elements) or "SELECT 0 WHERE false"
        )
        query = re.sub(rf"(?i)\bIN\s*\(\s*:{name}\s*\)", f"IN ({markers})", query)
        parameters |= elements
    tables = {
        table.name: payroll.read(
            table, date_range if "check_date" in table.columns else None
        )
        for table in TABLES
        if f"{{{table.name}}}" in query
    }
    return payroll.spark.sql(query, args=parameters, **tables)


def weekly_company_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    plan: Plan = PLAN,
) -> DataFrame:
    """Summarize headcount, hours and plan amounts per company to accompany the weekly file."""
    week = ReportWindow.for_run(run_date).week
    return run_payroll_sql(
        Payroll(spark, data_dir), COMPANY_WEEK_SQL, run_date, plan, week
    )
