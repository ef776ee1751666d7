"""Ordered window functions for skewed keys that may have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from planremit.operators.lineage import materialize
from planremit.operators.skew import has_skewed_keys, get_salt_count


@dataclass(frozen=True)
class Timeline:
    """Compute `lag`, `lead` and a running count per key. `order` must have no ties within a key.

    Unlike pay dates, timestamps do not bound the number of rows per key, so skewed keys are split
    into chunks of consecutive rows. Windows run within a chunk, and only each chunk's first value,
    last value and count are propagated between chunks. Other keys are not split.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def in_chunks(self, df: DataFrame, source: DataFrame) -> DataFrame:
        """Add a `chunk` id, null unless the key is skewed in `source`, from which `df` derives."""
        unchunked = df.withColumn("chunk", lit(None).cast("int"))
        if not has_skewed_keys(source, self.keys):
            return unchunked
        is_skewed = get_salt_count(source, self.keys) > 1
        partitioned = df.filter(is_skewed).repartitionByRange(*self.keys, *self.order)
        # Spark samples to find range boundaries, so partition ids are stable only once written.
        chunked = materialize(
            partitioned.withColumn("chunk", spark_partition_id()), "chunks"
        )
        return unchunked.filter(~is_skewed).unionByName(chunked)

    def with_neighbours(
        self, df: DataFrame, value: Column, counted: Column | None = None
    ) -> DataFrame:
        """Add `previous` and `following` (lag and lead of `value`) and `running_count`.

        `running_count` counts the rows where `counted` is true. `df` must come from `in_chunks`
        and may have been filtered since. `value` must never be null.
        """
        counted = lit(True) if counted is None else counted
        chunk_keys = [*self.keys, "chunk"]
        sort_key = struct(*self.order)
        key_window = Window.partitionBy(*self.keys).orderBy("chunk")
        chunk_boundaries = (
            df.filter(col("chunk").isNotNull())
            .groupBy(*chunk_keys)
            .agg(
                min_by(value, sort_key).alias("first"),
                max_by(value, sort_key).alias("last"),
                count_if(counted).alias("count"),
            )
            .select(
                *chunk_keys,
                lag("last").over(key_window).alias("before_chunk"),
                lead("first").over(key_window).alias("after_chunk"),
                (F.sum("count").over(key_window) - col("count")).alias("count_before"),
            )
        )
        chunk_window = Window.partitionBy(*chunk_keys).orderBy(*self.order)
        within_chunk_cols = {
            "previous": lag(value).over(chunk_window),
            "following": lead(value).over(chunk_window),
            "running_count": count_if(counted).over(chunk_window),
        }
        cross_chunk_cols = {
            "previous": coalesce("previous", "before_chunk"),
            "following": coalesce("following", "after_chunk"),
            "running_count": col("running_count") + zeroifnull("count_before"),
        }
        return (
            df.withColumns(within_chunk_cols)
            .join(chunk_boundaries, chunk_keys, "left")
            .withColumns(cross_chunk_cols)
            .drop("before_chunk", "after_chunk", "count_before")
        )
