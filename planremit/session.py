"""Spark session setup and performance tuning. These settings do not affect job results."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even when that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when runtime statistics show small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site per expression slows down building the wide report plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# About 1.5 million checks, which take 6 bytes each in Parquet and 12 in a shuffle.
TASK_BYTES = 8 << 20


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("planremit").config(
        map=SETTINGS | dict(overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _cap_size_config(spark: SparkSession, name: str, limit: int) -> None:
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()).groups()
    if int(size) << 10 * "bkmgtp".index(unit) > limit:
        spark.conf.set(name, limit)


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Update the session config so a large table gets more partitions instead of larger ones.

    Grouping by employee and pay date yields nearly one group per posting, each taking 20 times its
    stored size in a task's hash table. With Spark's defaults, that would be gigabytes per task.
    This is a no-op for small tables, and settings that already give smaller tasks are preserved.
    """
    if table_bytes <= TASK_BYTES:
        return
    _cap_size_config(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES)
    _cap_size_config(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 2 * TASK_BYTES
    )
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = spark.conf.get(initial_partitions_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    # Checks and deductions are often shuffled together.
    if (required_partitions := math.ceil(2 * table_bytes / TASK_BYTES)) > int(
        num_partitions
    ):
        spark.conf.set(initial_partitions_key, required_partitions)
