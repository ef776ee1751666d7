"""Salted and broadcast joins for skewed keys.

Where possible, jobs aggregate before joining, which removes the skew from pooled accounts and
placeholder numbers. These helpers are for joins that must preserve individual rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from planremit.sources.schemas import EMPLOYEE_KEY

KEY_BUCKETS = 16_384
MIN_SLICE_ROWS = 10_000
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 16 << 20


def _bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    # Equal values of different types hash differently, so always cast keys to their types in `df`.
    typed_keys = [
        col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys
    ]
    return pmod(xxhash64(*typed_keys), lit(KEY_BUCKETS)).cast("int")


def _count_salts_per_bucket(df: DataFrame, *buckets: Column) -> DataFrame:
    """Return a single row whose `slices` array holds the salt count for each bucket."""
    hot_buckets = collect_list(
        when(col("count") > MIN_SLICE_ROWS, struct("bucket", "count"))
    )
    rows_per_salt = greatest(F.sum("count") * 2 / KEY_BUCKETS, lit(MIN_SLICE_ROWS))
    salt_count_sql = (
        "int(ceil(coalesce(try_element_at(large, bucket), 1) / slice_rows))"
    )
    bucket = explode(array(*buckets)) if len(buckets) > 1 else buckets[0]
    return (
        df.select(bucket.alias("bucket"))
        .groupBy("bucket")
        .count()
        .agg(
            rows_per_salt.alias("slice_rows"),
            map_from_entries(hot_buckets).alias("large"),
        )
        .selectExpr(
            f"transform(array_repeat(slice_rows, {KEY_BUCKETS}), (_, bucket) -> {salt_count_sql}) AS slices"
        )
    )


def get_salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for a row's key, which is 1 unless the key is skewed in `df`.

    Rows are counted per hash bucket of their key. The counts are combined on the map side, and
    tasks receive one array of KEY_BUCKETS values regardless of table size. A bucket gets one salt
    per two average buckets' worth of rows, so the total across all buckets is at most
    1.5 * KEY_BUCKETS salts.

    The result can be used on any DataFrame that has the key columns.
    """
    return get_salt_counts(df, keys)[0]


def get_salt_counts(df: DataFrame, *key_sets: Sequence[str]) -> list[Column]:
    """Compute `get_salt_count` for several sets of keys in a single pass over `df`."""
    buckets = [_bucket(df, keys) for keys in key_sets]
    salt_counts = _count_salts_per_bucket(df, *buckets)
    return [coalesce(get(salt_counts.scalar(), bucket), lit(1)) for bucket in buckets]


def has_skewed_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether `get_salt_count` exceeds 1 for any key. Triggers a Spark job."""
    salt_counts = _count_salts_per_bucket(df, _bucket(df, keys))
    return salt_counts.select(array_max("slices") > 1).first()[0]


def _add_salt(
    df: DataFrame, name: str, slices: Column, spread_by: Sequence[str]
) -> DataFrame:
    salt = pmod(xxhash64(*spread_by, spark_partition_id()), slices)
    return df.withColumn(name, coalesce(salt.cast("int"), lit(0)))


def _explode_salts(df: DataFrame, name: str, slices: Column) -> DataFrame:
    return df.withColumn(name, explode(sequence(lit(0), slices - 1)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    slices: Column | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Compute `df.join(lookup, keys, how)`, salting skewed keys in `df` to spread them over tasks.

    Each row gets one salt, and `lookup` is replicated for every salt of its key. The salt is a
    hash of the `spread_by` columns (all by default) and the input partition id, which separates
    exact duplicates. Neither is random or order-dependent, so task retries assign the same salts.

    Pass `slices` from `get_salt_count` to detect skew from a cheaper DataFrame than `df`.
    `condition` is an additional join predicate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return repeated lookup rows")
    slices = get_salt_count(df, keys) if slices is None else slices
    salted = _add_salt(df, "_slice", slices, spread_by or df.columns)
    key_aliases = {key: f"_lookup_{key}" for key in (*keys, "_slice")}
    replicated = _explode_salts(lookup, "_slice", slices).withColumnsRenamed(
        key_aliases
    )
    on = expr(" AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items()))
    joined = salted.join(replicated, on if condition is None else on & condition, how)
    return joined.drop("_slice", *key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast row and byte limits. Triggers Spark jobs."""
    if df.count() > MAX_BROADCAST_ROWS:
        return False
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if it fits and salting otherwise."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_count: Column,
    right_salt_count: Column,
) -> DataFrame:
    """Perform an inner `salted_join` where keys may be skewed on either or both sides."""
    replicated = _explode_salts(left, "_right_slice", right_salt_count)
    salted = _add_salt(right, "_right_slice", right_salt_count, right.columns)
    joined = salted_join(
        replicated, salted, [*keys, "_right_slice"], slices=left_salt_count
    )
    return joined.drop("_right_slice")


def join_employee_records(
    records: DataFrame, by_employee: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join master records to per-employee rows. Any number of records may share an employee key."""
    return salted_join(records, by_employee, EMPLOYEE_KEY, how, spread_by=["mst_id"])
