"""Incrementally merge the change journal into the stored employee master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from planremit.folders import get_job_output_dir
from planremit.operators.journal import (
    as_baseline_entries,
    is_delete,
    get_superseding_entries,
)
from planremit.sinks.incremental import KeyedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import CHANGES, MASTER, TableSchema


class StoredMaster:
    """Employee master table that stores the latest journal entry for each record.

    Deletes are kept as tombstones so that an older, late-arriving update cannot restore a deleted
    record. The result is independent of arrival order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = TableSchema("records", CHANGES.columns)
        self._entries = KeyedTable(
            spark, base_dir, schema, ["mst_id"], bucket_by=["mst_id"]
        )

    def start_from(self, master: DataFrame) -> None:
        """Load `master` as the initial snapshot. No-op if the table is already initialized."""
        self._entries.upsert(0, as_baseline_entries(master))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of journal entries, comparing and writing only the affected records."""
        updates = get_superseding_entries(
            changes, self._entries.read(scope=changes.select("mst_id"))
        )
        self._entries.upsert(self._entries.next_batch_no(), updates)

    def read(self) -> DataFrame:
        """Return the current records, each with the `last_change_id` applied to it, if any."""
        current = self._entries.read().filter(~is_delete())
        return current.select(*MASTER.columns, col("change_id").alias("last_change_id"))


def employee_master_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the journal's inserts, updates and deletes to the stored master, and return it."""
    payroll = Payroll(spark, data_dir)
    stored_master = StoredMaster(
        spark, get_job_output_dir(spark, output_dir, "employee_master_merge")
    )
    stored_master.start_from(payroll.master())
    stored_master.merge(payroll.changes())
    return stored_master.read()
