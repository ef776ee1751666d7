"""Validate source records and quarantine those that fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    trim,
    when,
)

from planremit.folders import get_job_output_dir
from planremit.functions.dates import is_valid_date, valid_date_or_null
from planremit.functions.employee import (
    is_blank,
    provider_status,
    text_or_empty,
    normalized_ssn,
)
from planremit.operators.lineage import materialize
from planremit.operators.postings import filter_valid_dates, union_postings
from planremit.operators.skew import join_employee_records, salted_join
from planremit.plans.loading.snapshot import ControlTotalError
from planremit.settings import PLAN, Plan
from planremit.sinks.parquet import write_with_quarantine
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import (
    DEDUCTIONS,
    EMPLOYEE_KEY,
    HISTORY,
    MASTER,
    PAY_DATE_KEY,
    TableSchema,
)


def _build_master_rules(plan: Plan) -> dict[str, Column]:
    """Map each validation rule's name to a condition that is true when the rule is violated."""
    term_date = col("term_date")
    is_invalid_term_date = ~is_valid_date("term_date") | (
        term_date < valid_date_or_null("hire_date")
    )
    return {
        "ssn": normalized_ssn().isNull(),
        "name": is_blank("last_name") | is_blank("first_name"),
        "address": is_blank("addr1") | is_blank("city") | is_blank("state"),
        "zip": ~text_or_empty(trim("zip")).rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"),
        "status": provider_status(plan).isNull(),
        "birth_date": ~is_valid_date("birth_date"),
        "hire_date": ~is_valid_date("hire_date"),
        # Payroll uses null or 0 for employees who have not been terminated.
        "term_date": (term_date != 0) & is_invalid_term_date,
        "employee_no": col("employee_no") <= 0,
        "repeated_employee": col("records") > 1,
    }


def with_broken_rules(master: DataFrame, plan: Plan = PLAN) -> DataFrame:
    """Add a `broken_rules` array of the rules each employee record violates (empty if valid)."""
    duplicate_keys = (
        master.groupBy(*EMPLOYEE_KEY)
        .agg(count("*").alias("records"))
        .filter("records > 1")
    )
    violations = array(
        *[
            when(is_violated, name)
            for name, is_violated in _build_master_rules(plan).items()
        ]
    )
    return join_employee_records(master, duplicate_keys, "left").select(
        *master.columns, array_compact(violations).alias("broken_rules")
    )


def with_rejection_reasons(
    master: DataFrame, history: DataFrame, deductions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the first applicable rejection `reason` to each check and deduction (null if valid).

    In order of precedence: `bad_date`, `no_master` (no employee record), `no_check` (no check on
    a deduction's date), `null_value`. Referential integrity is checked per pay date, so the
    detail rows are joined only to the few pay dates that fail.
    """
    employees = master.select(*EMPLOYEE_KEY, lit(True).alias("has_master")).distinct()
    orphan_reason = when(col("has_master").isNull(), "no_master").when(
        ~col("paid"), "no_check"
    )
    orphan_pay_dates = materialize(
        filter_valid_dates(union_postings(history, deductions))
        .groupBy(*PAY_DATE_KEY)
        .agg(bool_or("is_check").alias("paid"))
        .join(employees, EMPLOYEE_KEY, "left")
        .select(*PAY_DATE_KEY, orphan_reason.alias("missing"))
        .filter(col("missing").isNotNull()),
        "faulty-dates",
    )

    def add_reason(df: DataFrame, *required_cols: str) -> DataFrame:
        reason = coalesce(
            when(~is_valid_date("check_date"), "bad_date"),
            "missing",
            when(
                expr(" OR ".join(f"{name} IS NULL" for name in required_cols)),
                "null_value",
            ),
        )
        joined = salted_join(df, orphan_pay_dates, PAY_DATE_KEY, "left")
        return joined.select(*df.columns, reason.alias("reason"))

    return add_reason(history, "reg_hours", "ovt_hours", "oth_hours"), add_reason(
        deductions, "amount"
    )


def master_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Write valid employee records, quarantine the rest, and return one row per rule violation."""
    job_dir = get_job_output_dir(spark, output_dir, "master_validation")
    records = with_broken_rules(Payroll(spark, data_dir).master(), plan)
    _, quarantined = write_with_quarantine(
        records, size("broken_rules") == 0, f"{job_dir}/{MASTER.name}"
    )
    return quarantined.select(
        "mst_id", explode("broken_rules").alias("rule_name"), *EMPLOYEE_KEY
    )


def pay_record_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid checks and deductions, quarantine the rest, and count rejections per pay date."""
    job_dir = get_job_output_dir(spark, output_dir, "pay_record_validation")
    master, history, deductions = Payroll(spark, data_dir).report_sources()

    def write_and_get_rejections(
        table: TableSchema, source: DataFrame, flagged: DataFrame
    ) -> DataFrame:
        path = f"{job_dir}/{table.name}"
        accepted, quarantined = write_with_quarantine(
            flagged, col("reason").isNull(), path
        )
        written_count = accepted.union(quarantined).count()
        source_count = source.count()
        if written_count != source_count:
            raise ControlTotalError(
                f"{table.name}: stored {written_count} of {source_count} rows"
            )
        return quarantined.select(
            lit(table.name).alias("table_name"), *PAY_DATE_KEY, "reason"
        )

    flagged_history, flagged_deductions = with_rejection_reasons(
        master, history, deductions
    )
    return (
        write_and_get_rejections(HISTORY, history, flagged_history)
        .union(write_and_get_rejections(DEDUCTIONS, deductions, flagged_deductions))
        .groupBy("table_name", *PAY_DATE_KEY, "reason")
        .agg(count("*").alias("row_count"))
    )
