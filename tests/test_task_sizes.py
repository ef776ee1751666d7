"""Tests that partition counts scale with table size so task sizes stay bounded."""

import pytest

from planremit import session
from planremit.catalog import JOBS
from planremit.folders import get_total_size
from tests.support import sample_dir

TASK_BYTES = 16 << 10
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
JOBS_GROUPED_BY_PAY_DATE = [
    "contribution_changes",
    "anniversary_year_hours",
    "stream_report_figures",
    "trailing_year_hours",
]


@pytest.mark.parametrize("name", JOBS_GROUPED_BY_PAY_DATE)
def test_scan_and_shuffle_partition_counts_scale_with_table_size(
    spark, monkeypatch, name
):
    monkeypatch.setattr(session, "TASK_BYTES", TASK_BYTES)
    isolated_spark = spark.newSession()
    data_dir = sample_dir("sf0.001")
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 1)
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    JOBS[name](isolated_spark, data_dir)
    path = f"{data_dir}/pay_history.parquet"
    history_df = isolated_spark.read.parquet(path)
    min_partitions = get_total_size(isolated_spark, path) / TASK_BYTES
    assert history_df.rdd.getNumPartitions() >= min_partitions > 1
    assert history_df.distinct().rdd.getNumPartitions() >= min_partitions


@pytest.mark.parametrize("table_bytes, chosen", [(1 << 20, "1g"), (1 << 40, "512KB")])
def test_tuning_preserves_split_size_for_small_tables_or_smaller_splits(
    spark, table_bytes, chosen
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(SPLIT_BYTES, chosen)
    session.tune_partition_sizes(isolated_spark, table_bytes)
    assert isolated_spark.conf.get(SPLIT_BYTES) == chosen
