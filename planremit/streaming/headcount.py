"""Employee record counts by company, status and eligibility, updated from the change journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from planremit.folders import get_job_output_dir
from planremit.functions.employee import eligibility, provider_status, text_or_empty
from planremit.operators.journal import (
    as_baseline_entries,
    is_delete,
    get_superseding_entries,
)
from planremit.settings import PLAN, Plan
from planremit.sinks.incremental import KeyedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import CHANGES, TableSchema
from planremit.streaming.runner import run_available_now

GROUP_KEY_TYPES = {
    "company_no": "bigint",
    "employee_status_code": "string",
    "emp_eligibility": "string",
}
_ENTRY_COLUMNS = ("mst_id", "change_id", "change_type", "changed_at")
RECORDS = TableSchema(
    "records",
    {name: CHANGES.columns[name] for name in _ENTRY_COLUMNS} | GROUP_KEY_TYPES,
)
COUNTS = TableSchema("counts", {**GROUP_KEY_TYPES, "record_count": "bigint"})


class Headcount:
    """Persisted headcount state: the count per group and the latest group of each record."""

    def __init__(self, spark: SparkSession, job_dir: str, plan: Plan = PLAN) -> None:
        self._plan = plan
        self._records = KeyedTable(
            spark, job_dir, RECORDS, ["mst_id"], bucket_by=["mst_id"]
        )
        self._counts = KeyedTable(spark, job_dir, COUNTS, list(GROUP_KEY_TYPES))

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert the changed records, then decrement their old groups and increment their new ones.

        Both steps read the pre-batch state of the tables, so a failure between them is safe.
        """
        entries = changes.select(
            *_ENTRY_COLUMNS,
            coalesce("company_no", lit(0)).alias("company_no"),
            text_or_empty(provider_status(self._plan)).alias("employee_status_code"),
            eligibility(self._plan).alias("emp_eligibility"),
        )
        stored_records = self._records.read(batch_id, scope=changes.select("mst_id"))
        self._records.upsert(batch_id, get_superseding_entries(entries, stored_records))

        def to_deltas(records: DataFrame, delta: int) -> DataFrame:
            return records.filter(~is_delete()).select(
                *GROUP_KEY_TYPES, lit(delta).alias("record_count")
            )

        new_records = self._records.written_by(batch_id)
        old_records = stored_records.join(new_records, "mst_id", "left_semi")
        combined = (
            to_deltas(new_records, 1)
            .union(to_deltas(old_records, -1))
            .union(self._counts.read(batch_id))
        )
        counts = combined.groupBy(*GROUP_KEY_TYPES).agg(
            F.sum("record_count").alias("record_count")
        )
        self._counts.upsert(batch_id, counts)

    def read(self) -> DataFrame:
        """Return the counts of all non-empty groups."""
        return self._counts.read().filter(col("record_count") > 0)


def stream_eligible_headcount(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Update the headcount by company, provider status and eligibility from the change journal."""
    payroll = Payroll(spark, data_dir)
    job_dir = get_job_output_dir(spark, output_dir, "stream_eligible_headcount")
    headcount = Headcount(spark, job_dir, plan)
    # The employee master is loaded as batch 0, so streaming batch IDs are offset by one.
    headcount.apply(0, as_baseline_entries(payroll.master()))
    changes = payroll.stream(CHANGES, files_per_batch)
    run_available_now(
        changes,
        job_dir,
        lambda batch_df, batch_id: headcount.apply(batch_id + 1, batch_df),
    )
    return headcount.read()
