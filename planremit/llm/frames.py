"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from planremit.folders import staging, create_temp_dir
from planremit.operators.lineage import materialize
from planremit.operators.skew import fits_broadcast

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return `text` as a non-null string with invalid UTF-8 sequences replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, `sanitized_text` as `text`, and any `extra_cols`."""
    return documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Build a composite key from `doc_id` and a hash of the text.

    Distinguishes documents with null or duplicate ids. Exact duplicates share a key.
    """
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(sanitized_text())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("row_key")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using `lower` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize_and_clean_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows`, then delete the upstream shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, label)


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` with shuffle cleanup in a temporary directory that is deleted on exit."""
    spark = rows.sparkSession
    with staging(spark, create_temp_dir(spark, label)) as path:
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def most_common(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest counts from a materialized table.

    The cutoff comes from a log-scale histogram (four buckets per doubling, at most 256 rows), and
    only whole buckets are kept. Sorting with a limit would instead send `limit` rows from every
    partition through a single task.
    """
    bucket_expr = floor(4 * log2(count_col))
    total = 0
    for bucket, n_rows in sorted(
        counts.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        total += n_rows
        if total > limit:
            return counts.filter(bucket_expr > bucket)
    return counts


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already set.

    Tasks process smaller chunks anyway, and at Spark's 64 MB default both the JVM and the Python
    worker hold several batches in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rows_by_key(documents: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Anti-join `documents` with `rows_to_drop` on `row_key`, preserving all document columns."""
    key_col = unique_column_name(documents, "row_key")
    keys = materialize_and_clean_shuffle(
        rows_to_drop.select(col("row_key").alias(key_col)), "unwanted"
    )
    keys = broadcast(keys) if fits_broadcast(keys) else keys
    return documents.join(keys, row_key() == col(key_col), "left_anti")
