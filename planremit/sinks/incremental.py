"""Parquet tables updated incrementally in numbered batches.

Each batch is written to a new directory and is committed once Spark writes its `_SUCCESS` marker.
An interrupted write therefore leaves the previous state readable, and a replayed batch is detected
by its number. Only one application may write to a table at a time.

A batch stores only its changes. A full snapshot is written every BATCHES_PER_SNAPSHOT batches, so
a reader opens a bounded number of directories, and older ones may be expired. Within a directory,
rows can be hash-partitioned into buckets so that key lookups read only the matching buckets.
"""

from __future__ import annotations

import json
import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from planremit.folders import glob_paths, read_text, archive_path, write_text
from planremit.operators.skew import lookup_join
from planremit.sinks.parquet import empty_table
from planremit.sources.schemas import TableSchema

log = logging.getLogger(__name__)

BATCHES_PER_SNAPSHOT = 32
# Bucket count for new tables. Existing tables keep the count they were created with.
BUCKETS = 16


class BatchOrderError(ValueError):
    """Raised when an unapplied batch is submitted after a later batch was committed."""


class BatchLog:
    """An append-only table with one directory per batch, partitioned by `bucket` if present."""

    def __init__(self, spark: SparkSession, path: str, table: TableSchema) -> None:
        self._spark = spark
        self._numbered = TableSchema(
            table.name, {**table.columns, "batch_no": "bigint"}
        )
        self._path = path

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        success_markers = glob_paths(self._spark, f"{self._path}/batch_no=*/_SUCCESS")
        batch_numbers = (
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in success_markers
        )
        return sorted(
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        )

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch that is not yet committed, archiving any output of a failed attempt."""
        batch_dir = self._folder(batch_no)
        archive_path(self._spark, batch_dir, self._path)
        writer = df.write.partitionBy(*{"bucket"} & set(df.columns))
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(batch_dir)
        log.info("stored batch %d in %s", batch_no, self._path)

    def read(
        self, batches: Sequence[int], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches with a `batch_no` column, optionally limited to `buckets`."""
        paths = [self._folder(batch_no) for batch_no in batches]
        if paths and buckets is not None:
            batch_glob, bucket_glob = (
                ",".join(map(str, values)) for values in (batches, buckets)
            )
            pattern = f"{self._path}/batch_no={{{batch_glob}}}/bucket={{{bucket_glob}}}"
            paths = glob_paths(self._spark, pattern)
        if not paths:
            return empty_table(self._spark, self._numbered)
        reader = self._spark.read.schema(self._numbered.ddl).option(
            "basePath", self._path
        )
        return self._numbered.conform(reader.parquet(*paths))

    def _folder(self, batch_no: int) -> str:
        return f"{self._path}/batch_no={batch_no}"


class _BatchedTable(ABC):
    """A merge-on-read table made up of the latest snapshot and subsequent batches.

    `bucket_by` names the key columns hashed to assign buckets. `period` names a low-cardinality key
    column, such as a month; files are sorted by it to enable Parquet data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: TableSchema,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        period: str | None = None,
    ) -> None:
        self._spark = spark
        self._table = table
        self._keys = list(keys)
        self._bucket_by = list(bucket_by)
        self._periods = [period] if period else []
        self._path = f"{folder}/{table.name}"
        self._stored = TableSchema(table.name, {**table.columns, **self._own_columns()})
        self._snapshots = BatchLog(spark, f"{self._path}/snapshots", self._stored)

    def _own_columns(self) -> dict[str, str]:
        return {}

    @abstractmethod
    def _combined(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into one stored row per key."""

    def _live(self, df: DataFrame) -> DataFrame:
        return df

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max((last for _, last in self._applied()), default=-1) + 1

    def holds(self, batch_no: int) -> bool:
        """Return whether a batch was applied. Raise `BatchOrderError` if it was skipped."""
        applied_ranges = self._applied()
        if any(first <= batch_no <= last for first, last in applied_ranges):
            return True
        last = applied_ranges[-1][1] if applied_ranges else 0
        if batch_no < last:
            raise BatchOrderError(
                f"{self._table.name}: batch {batch_no} comes after batch {last} and was never "
                f"applied; offer its rows as batch {last + 1}"
            )
        return False

    def read(
        self, before: int | None = None, scope: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        `scope` holds key values to filter on and must include the `bucket_by` and `period` columns.
        It is evaluated more than once, so it should come from a stored table.
        """
        return self._state(before, scope).select(*self._table.columns)

    def written_by(self, batch_no: int) -> DataFrame:
        """Return the rows written by one batch, excluding tombstones."""
        df = self._changes(self._snapshots.batches(batch_no)[-1:]).read([batch_no])
        return self._live(df).select(*self._table.columns)

    def _changes(self, snapshot: list[int]) -> BatchLog:
        name = f"changes_after_{snapshot[0]}" if snapshot else "changes"
        return BatchLog(self._spark, f"{self._path}/{name}", self._stored)

    def _applied(self) -> list[list[int]]:
        """Return all applied batch numbers as ascending, inclusive `[first, last]` ranges."""
        snapshot = self._snapshots.batches()[-1:]
        applied_ranges = self._note(f"applied/{snapshot[0]}") if snapshot else []
        for batch_no in self._changes(snapshot).batches():
            if applied_ranges and applied_ranges[-1][1] == batch_no - 1:
                applied_ranges[-1][1] = batch_no
            else:
                applied_ranges.append([batch_no, batch_no])
        return applied_ranges

    def _note(self, name: str):
        return json.loads(read_text(self._spark, f"{self._path}/{name}.json"))

    def _leave_note(self, name: str, value) -> None:
        write_text(self._spark, f"{self._path}/{name}.json", json.dumps(value))

    def _bucket(self) -> Column:
        keys = (col(name).cast(self._table.columns[name]) for name in self._bucket_by)
        return pmod(xxhash64(*keys), lit(self._note("buckets")))

    def _state(
        self, before: int | None = None, scope: DataFrame | None = None
    ) -> DataFrame:
        snapshot = self._snapshots.batches(before)[-1:]
        change_log = self._changes(snapshot)
        recent_batches = change_log.batches(before)
        buckets = None
        periods = []
        apply_scope = scope is not None and snapshot + recent_batches
        if apply_scope and self._bucket_by:
            # Safe to collect: the lists are bounded by the number of buckets and calendar periods.
            agg_exprs = map(collect_set, [self._bucket(), *self._periods])
            buckets, *periods = scope.agg(*agg_exprs).first()
        df = change_log.read(recent_batches, buckets)
        if snapshot:
            df = df.unionByName(self._snapshots.read(snapshot, buckets))
        for name, values in zip(self._periods, periods):
            df = df.filter(col(name).isin(values))
        if apply_scope:
            df = lookup_join(df, scope.distinct(), scope.columns, "left_semi")
        return self._live(
            self._combined(df) if len(snapshot + recent_batches) > 1 else df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = self._stored.conform(df)
        if not self._bucket_by:
            return df
        df = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        return df.sortWithinPartitions("bucket", *self._periods, *self._bucket_by)

    def _apply(self, batch_no: int, changes: DataFrame) -> bool:
        if self.holds(batch_no):
            log.info("%s already holds batch %d", self._table.name, batch_no)
            return False
        snapshot = self._snapshots.batches()[-1:]
        recent_batches = self._changes(snapshot).batches()
        if not snapshot + recent_batches:
            self._leave_note("buckets", BUCKETS)
        # Snapshot before writing the batch, so a replay can still read the pre-batch state.
        if len(recent_batches) >= BATCHES_PER_SNAPSHOT:
            self._leave_note(f"applied/{recent_batches[-1]}", self._applied())
            self._snapshots.append(recent_batches[-1], self._laid_out(self._state()))
            snapshot = recent_batches[-1:]
        self._changes(snapshot).append(batch_no, self._laid_out(changes))
        return True


class KeyedTable(_BatchedTable):
    """A table that supports upserts and deletes by key. Keys must not be null."""

    def upsert(self, batch_no: int, df: DataFrame) -> bool:
        """Upsert `df`, which must have at most one row per key. Return whether the batch was new."""
        return self._apply(batch_no, df.withColumn("withdrawn", lit(False)))

    def replace(self, batch_no: int, scope: DataFrame, df: DataFrame) -> bool:
        """Replace the rows within `scope` with `df`, writing tombstones for keys missing from it."""
        stored_keys = self.read(before=batch_no, scope=scope).select(*self._keys)
        changes = df.withColumn("withdrawn", lit(False)).join(
            stored_keys, self._keys, "full"
        )
        return self._apply(batch_no, changes.fillna({"withdrawn": True}))

    def _own_columns(self) -> dict[str, str]:
        return {"withdrawn": "boolean"}

    def _combined(self, df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self._keys).orderBy(desc("batch_no"))
        return df.withColumn("age", row_number().over(latest_first_window)).filter(
            "age = 1"
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("withdrawn"))


class SummedTable(_BatchedTable):
    """Per-key totals accumulated across batches. Every non-key column is summed."""

    def add(self, batch_no: int, df: DataFrame) -> bool:
        """Add `df` to the totals without reading them. Return whether the batch was new."""
        return self._apply(batch_no, self._combined(df))

    def _combined(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in self._table.columns if name not in self._keys)
        return df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
