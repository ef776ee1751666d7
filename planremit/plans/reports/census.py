"""Plan census reports, covering employees whether or not they contribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from planremit.folders import get_job_output_dir
from planremit.functions.dates import (
    count_distinct_days_in_year,
    is_valid_date,
    year_of,
)
from planremit.functions.employee import (
    PERSON_FIELDS,
    eligibility,
    in_reported_company,
    is_salaried,
    zero_pad_ssn,
    provider_fields,
    normalized_ssn,
)
from planremit.functions.measures import (
    cast_to_total_type,
    is_plan_deduction,
    plan_totals,
    total,
)
from planremit.operators.postings import filter_valid_dates, union_postings
from planremit.operators.skew import join_employee_records
from planremit.settings import PLAN, Plan
from planremit.sinks.csv import write_csv
from planremit.sinks.parquet import write_table
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY

WEEKS_PER_YEAR = 52


def get_participants(master: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Return the reported companies' employee records, mapped to the provider's codes.

    Unlike in the weekly file, hyphenated SSNs are parsed and leading zeros are preserved.
    """
    fields = provider_fields(plan) | {"ssn": zero_pad_ssn(normalized_ssn())}
    return (
        master.filter(in_reported_company(plan))
        .withColumns(fields)
        .select(
            "mst_id",
            "employee_no",
            "location_code",
            "ssn",
            *PERSON_FIELDS,
            "emp_eligibility",
        )
    )


def summarize_plan_years(
    master: DataFrame, history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Return one row per employee record and calendar year with a check or a plan deduction.

    Records that share an employee key each show that employee's full totals. Salaried employees
    are credited with a full year of hours.
    """
    yearly_totals = (
        filter_valid_dates(
            union_postings(history, deductions.filter(is_plan_deduction(plan)))
        )
        .groupBy(*EMPLOYEE_KEY, year_of("check_date").alias("plan_year"))
        .agg(
            count_distinct_days_in_year("check_date", col("is_check")).alias(
                "pay_dates"
            ),
            total("hours").alias("hours"),
            *plan_totals(plan),
        )
    )
    full_year_hours = cast_to_total_type(WEEKS_PER_YEAR * plan.salaried_week_hours)
    return join_employee_records(master, yearly_totals).select(
        "mst_id",
        "plan_year",
        *EMPLOYEE_KEY,
        when(
            is_valid_date("birth_date"), col("plan_year") - year_of("birth_date")
        ).alias("age"),
        eligibility(plan).alias("emp_eligibility"),
        "pay_dates",
        "hours",
        when(is_salaried(plan), full_year_hours)
        .otherwise(col("hours"))
        .alias("credited_hours"),
        "contribution",
        "loan_payment",
    )


def participant_census(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write a CSV census of all employee records in the reported companies, paid or not."""
    census = get_participants(Payroll(spark, data_dir).master(), plan)
    write_csv(
        census,
        f"{get_job_output_dir(spark, output_dir, 'participant_census')}/census.csv",
    )
    return census


def year_end_census(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write each record's age, eligibility, hours and plan deduction totals per calendar year."""
    census = summarize_plan_years(*Payroll(spark, data_dir).report_sources(), plan)
    job_dir = get_job_output_dir(spark, output_dir, "year_end_census")
    return write_table(census, f"{job_dir}/census", partition_by="plan_year")
