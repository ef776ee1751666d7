"""Tests that salting distributes skewed keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from planremit.operators import skew
from planremit.operators.skew import (
    KEY_BUCKETS,
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    two_sided_salted_join,
    salted_join,
    get_salt_count,
)
from planremit.plans.audits.postings import find_duplicate_deductions
from planremit.plans.reports.corrected import compute_employer_figures
from planremit.settings import DEFAULT_RUN_DATE
from planremit.sinks.parquet import empty_table
from planremit.sources.schemas import COMPANIES, DEDUCTIONS, HISTORY, MASTER
from planremit.window import ReportWindow
from tests.support import collect_sorted

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def generate_rows(spark, schema, size: int, **column_exprs: str):
    """Generate `size` rows from SQL expressions over `id`, leaving other columns null."""
    df = spark.range(size).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return schema.conform(
        df.unionByName(empty_table(spark, schema), allowMissingColumns=True)
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 40 + [None] * 20 + [2] * 10 + [3, 4]
    df = spark.createDataFrame(
        [(key, n % 7) for n, key in enumerate(keys)], "key int, value int"
    )
    lookup_df = spark.createDataFrame(
        [(1, 10), (1, 11), (3, None), (None, 12)], "key int, found int"
    )
    joined_df = salted_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns and collect_sorted(
        joined_df
    ) == collect_sorted(expected_df)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("left, right", [("int", "bigint"), ("bigint", "int")])
def test_salted_join_matches_int_and_bigint_keys(spark, left, right):
    df = spark.range(50).selectExpr(f"{left}(1) AS key", "id")
    lookup_df = spark.range(3).selectExpr(f"{right}(id) AS key")
    assert salted_join(df, lookup_df, ["key"]).count() == 50


@pytest.mark.usefixtures("tiny_slices")
def test_two_sided_salted_join_returns_each_pair_once(spark):
    left_df = spark.createDataFrame(
        enumerate([1] * 9 + [2] * 9 + [3, 4]), "a int, key int"
    )
    right_df = spark.createDataFrame(
        enumerate([1] * 7 + [3] * 7 + [2, 5]), "b int, key int"
    )
    salt_counts = get_salt_count(left_df, ["key"]), get_salt_count(right_df, ["key"])
    joined_df = two_sided_salted_join(left_df, right_df, ["key"], *salt_counts)
    assert collect_sorted(joined_df) == collect_sorted(
        left_df.join(right_df, "key"), "a", "key", "b"
    )


def test_fits_broadcast_enforces_row_and_byte_limits(spark):
    assert fits_broadcast(spark.range(0)) and fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(MAX_BROADCAST_ROWS + 1))
    assert not fits_broadcast(spark.range(20).select(repeat(lit("x"), 1 << 20)))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "exact copies"])
def test_salted_join_splits_skewed_key_across_partitions(
    spark, session_settings, value
):
    session_settings(SHUFFLE_JOIN_SETTINGS)
    df = spark.range(900_000, numPartitions=64)
    df = df.selectExpr("if(id % 3 = 0, 999, id % 50000) AS key", f"{value} AS value")
    lookup_df = spark.range(50_000).selectExpr("id AS key")
    partition_sizes = count_rows_per_partition(salted_join(df, lookup_df, ["key"]))
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 90_000


def test_duplicate_detection_splits_skewed_key_across_partitions(
    spark, session_settings, monkeypatch
):
    session_settings(SHUFFLE_JOIN_SETTINGS)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 500)
    key_exprs = dict(
        company_no="1", employee_no="if(id % 3 = 0, 0, id)", check_date="20210813"
    )
    deductions_df = generate_rows(
        spark, DEDUCTIONS, 60_000, **key_exprs, ded_no="401", amount="id + 1"
    )
    history_df = generate_rows(spark, HISTORY, 60_000, **key_exprs)
    partition_sizes = count_rows_per_partition(
        find_duplicate_deductions(history_df, deductions_df.union(deductions_df))
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6000


def test_employer_figures_split_skewed_company_across_partitions(
    spark, session_settings, monkeypatch
):
    session_settings(SHUFFLE_JOIN_SETTINGS)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 500)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    key_exprs = dict(
        company_no="if(id % 3 = 0, 0, id % 200)",
        employee_no="id",
        check_date="20210813",
    )
    tables = (
        generate_rows(spark, MASTER, 60_000, **key_exprs, mst_id="id"),
        generate_rows(spark, HISTORY, 60_000, **key_exprs),
        generate_rows(spark, DEDUCTIONS, 60_000, **key_exprs, ded_no="401"),
        generate_rows(spark, COMPANIES, 200, company_no="id"),
    )
    partition_sizes = count_rows_per_partition(
        compute_employer_figures(*tables, ReportWindow.for_run(DEFAULT_RUN_DATE))
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6000


@pytest.mark.usefixtures("tiny_slices")
def test_only_skewed_keys_get_multiple_salts(spark):
    df = spark.range(60 * KEY_BUCKETS).selectExpr("if(id % 3 = 0, 1, id) AS key")
    salt_counts = dict(
        collect_sorted(
            spark.range(1, 50).toDF("key").select("key", get_salt_count(df, ["key"]))
        )
    )
    assert salt_counts.pop(1) == pytest.approx(KEY_BUCKETS / 6, abs=2)
    assert set(salt_counts.values()) == {1}
