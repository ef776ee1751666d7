"""Process the master table's change journal, whose entries may be duplicated or out of order.

The latest `changed_at` takes precedence, with ties broken by the highest `change_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

CHANGE_ORDER = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return a predicate for delete entries. All other change types are upserts."""
    return col("change_type") == "D"


def as_baseline_entries(master: DataFrame) -> DataFrame:
    """Convert master rows to inserts with null timestamp and id, superseded by any real entry."""
    return master.withColumns(
        {
            "change_id": lit(None).cast("long"),
            "change_type": lit("I"),
            "changed_at": lit(None).cast("timestamp_ntz"),
        }
    )


def get_latest_entries(
    changes: DataFrame, keys: Sequence[str] = ("mst_id",)
) -> DataFrame:
    """Return the latest entry per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in changes.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*CHANGE_ORDER))
    return changes.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def get_superseding_entries(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each record's latest entry, unless `stored` already has that entry or a later one."""
    stored_versions = stored.select(
        "mst_id", struct(*CHANGE_ORDER).alias("stored_order")
    )
    stored_order = col("stored_order")
    return (
        get_latest_entries(changes)
        .join(stored_versions, "mst_id", "left")
        .filter(stored_order.isNull() | (struct(*CHANGE_ORDER) > stored_order))
        .drop("stored_order")
    )
