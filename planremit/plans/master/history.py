"""Derive the change history of employee records from the master's change journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, trim

from planremit.folders import get_job_output_dir
from planremit.functions.employee import text_or_empty
from planremit.operators.journal import CHANGE_ORDER, is_delete, get_latest_entries
from planremit.operators.timeline import Timeline
from planremit.sinks.parquet import write_table
from planremit.sources.payroll import Payroll

# Columns that determine a record's status, eligibility and salaried hours.
PLAN_ATTRIBUTES = ("status_code", "dept_no", "empl_type", "pay_type")

# Columns the provider needs to contact a participant.
DEMOGRAPHICS = (
    "last_name",
    "first_name",
    "addr1",
    "addr2",
    "city",
    "state",
    "zip",
    "status_code",
)


def build_attribute_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of the PLAN_ATTRIBUTES, numbered per record.

    `valid_to` is exclusive, and null for the current version. A delete closes a version without
    opening a new one. Only the last entry per record and timestamp is kept, so there are no
    zero-length versions.
    """
    state = struct(is_delete().alias("deleted"), *PLAN_ATTRIBUTES).alias("state")
    entries = get_latest_entries(
        changes.select("mst_id", *CHANGE_ORDER, state), ["mst_id", "changed_at"]
    )
    timeline = Timeline(["mst_id"], ["changed_at"])
    transitions = timeline.with_neighbours(
        timeline.in_chunks(entries, changes), col("state")
    )
    transitions = transitions.filter(~col("state").eqNullSafe(col("previous")))
    opens_version = ~col("state.deleted")
    return (
        timeline.with_neighbours(transitions, col("changed_at"), counted=opens_version)
        .filter(opens_version)
        .select(
            "mst_id",
            col("running_count").cast("int").alias("version_no"),
            col("changed_at").alias("valid_from"),
            col("following").alias("valid_to"),
            *[f"state.{name}" for name in PLAN_ATTRIBUTES],
        )
    )


def detect_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per journal entry and demographic field changed since the record's prior entry.

    Differences in padding or between null and empty do not count as changes. Deletes are ignored.
    """
    normalized_cols = [text_or_empty(trim(name)).alias(name) for name in DEMOGRAPHICS]
    entries = (
        changes.filter(~is_delete())
        .select("mst_id", *CHANGE_ORDER, *normalized_cols)
        .distinct()
    )
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(f"previous.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in DEMOGRAPHICS
    ]
    timeline = Timeline(["mst_id"], CHANGE_ORDER)
    return (
        timeline.with_neighbours(
            timeline.in_chunks(entries, changes), struct(*DEMOGRAPHICS)
        )
        .select("mst_id", *CHANGE_ORDER, inline(array(*comparisons)))
        .filter(col("old_value") != col("new_value"))
        .select(
            "change_id", "field_name", "mst_id", "changed_at", "old_value", "new_value"
        )
    )


def employee_master_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each record's status, department, type and pay type."""
    job_dir = get_job_output_dir(spark, output_dir, "employee_master_history")
    return write_table(
        build_attribute_versions(Payroll(spark, data_dir).changes()),
        f"{job_dir}/versions",
    )


def demographic_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes to employee names, addresses and statuses."""
    return detect_field_changes(Payroll(spark, data_dir).changes())
