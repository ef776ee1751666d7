"""Test tables that are updated incrementally in numbered batches."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from planremit.sinks import incremental
from planremit.sinks.incremental import BatchOrderError, KeyedTable, SummedTable
from planremit.sources.schemas import TableSchema
from tests.support import read_data_files, collect_sorted

ITEMS = TableSchema("items", {"owner": "int", "item": "int", "value": "string"})


@pytest.fixture
def table(spark, output_dir):
    return KeyedTable(spark, output_dir, ITEMS, ["owner", "item"])


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ITEMS.ddl).coalesce(1)


def test_new_table_is_empty(table):
    assert table.read().dtypes == list(ITEMS.columns.items())
    assert collect_sorted(table.read()) == [] and table.next_batch_no() == 0


def test_upsert_keeps_latest_values_and_ignores_replayed_batch(table, items):
    assert table.upsert(0, items((1, 1, "old"), (1, 2, "kept")))
    assert table.upsert(1, items((1, 1, None), (2, 1, "new")))
    assert not table.upsert(1, items((1, 2, "ignored")))
    assert collect_sorted(table.read()) == [(1, 1, None), (1, 2, "kept"), (2, 1, "new")]
    assert collect_sorted(table.read(before=1)) == [(1, 1, "old"), (1, 2, "kept")]


def test_replace_deletes_only_rows_in_scope(table, items):
    table.upsert(0, items((1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")))
    scope = items((1, 0, ""), (2, 0, "")).select("owner")
    table.replace(1, scope, items((1, 2, "B"), (1, 3, "E")))
    assert collect_sorted(table.read()) == [(1, 2, "B"), (1, 3, "E"), (3, 1, "d")]


def test_uncommitted_batch_is_not_visible_and_can_be_retried(table, items, output_dir):
    table.upsert(0, items((1, 1, "safe")))
    failing_df = items((1, 1, "lost")).withColumn("value", raise_error("executor lost"))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(1, failing_df)
    # Simulate an interrupted Spark commit, which leaves data files but no _SUCCESS marker.
    uncommitted_dir = Path(output_dir, "items/changes/batch_no=1")
    uncommitted_dir.mkdir(exist_ok=True)
    (uncommitted_dir / "part-00000.parquet").write_text("cut off")
    assert (
        collect_sorted(table.read()) == [(1, 1, "safe")] and table.next_batch_no() == 1
    )

    table.upsert(1, items((1, 1, "redone")))
    assert collect_sorted(table.read()) == [(1, 1, "redone")]
    assert list(
        read_data_files(f"{output_dir}/items/changes/_superseded").values()
    ) == [b"cut off"]


def test_snapshot_supersedes_older_batches(table, items, monkeypatch):
    monkeypatch.setattr(incremental, "BATCHES_PER_SNAPSHOT", 2)
    table.upsert(0, items((1, 1, "a"), (2, 1, "gone")))
    table.replace(1, items((2, 0, "")).select("owner"), items())
    table.upsert(2, items((1, 1, "b"), (3, 1, "c")))

    assert collect_sorted(table.read()) == [(1, 1, "b"), (3, 1, "c")]
    assert collect_sorted(table.read(before=2)) == [(1, 1, "a")]
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {"snapshots/batch_no=1", "changes_after_1/batch_no=2"}
    assert not table.upsert(0, items((9, 9, "ignored")))


def test_rejects_out_of_order_batch_before_and_after_snapshot(
    table, items, monkeypatch
):
    monkeypatch.setattr(incremental, "BATCHES_PER_SNAPSHOT", 2)
    table.upsert(0, items((0, 1, "a")))
    for batch_no in (2, 3, 4, 5):
        table.upsert(batch_no, items((batch_no, 1, "a")))
        with pytest.raises(
            BatchOrderError, match=f"batch 1 comes after batch {batch_no}"
        ):
            table.upsert(1, items((1, 1, "late")))
    assert all(
        table.holds(batch_no) for batch_no in (0, 2, 3, 4, 5)
    ) and not table.holds(6)


def test_totals_accumulate_across_snapshots_and_keep_bucket_count(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "BATCHES_PER_SNAPSHOT", 2)
    schema = TableSchema(
        "sums", {"owner": "bigint", "month": "int", "amount": "bigint"}
    )
    table = SummedTable(
        spark, output_dir, schema, ["owner", "month"], ["owner"], period="month"
    )
    df = spark.range(24).selectExpr(
        "id % 6 AS owner", "id DIV 12 AS month", "1 AS amount"
    )
    for batch_no in (0, 1, 1, 2):
        table.add(batch_no, df)
        monkeypatch.setattr(incremental, "BUCKETS", 5)
    scope = spark.sql("SELECT 4 AS owner, 1 AS month")
    assert collect_sorted(table.read(scope=scope)) == [(4, 1, 6)]
    assert collect_sorted(table.read(before=2, scope=scope)) == [(4, 1, 4)]
    assert collect_sorted(table.read(scope=scope.limit(0))) == []
