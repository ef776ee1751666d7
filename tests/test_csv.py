"""Test that arbitrary text round-trips through the provider's CSV dialect with minimal quoting."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import raise_error

from planremit.sinks import csv as csv_sink
from planremit.sinks.csv import parse_csv_files, read_csv, write_csv
from tests.support import read_data_files, collect_sorted

HEADER = ["id", "left", "right"]
texts = st.text(" ,\"\\\n\r\t#'aé 𠮷", max_size=6)


def quoted(field: str) -> str:
    return '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n\r') else field


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(pairs=st.lists(st.tuples(texts, texts), min_size=40, max_size=40))
def test_round_trip(spark, tmp_path_factory, pairs):
    rows = [(f"{n:02}", *pair) for n, pair in enumerate(pairs)]
    path = str(tmp_path_factory.mktemp("csv") / "out.csv")
    write_csv(spark.createDataFrame(rows, HEADER).coalesce(1), path)

    (content,) = read_data_files(path).values()
    assert content.decode() == "".join(
        ",".join(map(quoted, row)) + "\n" for row in [HEADER, *rows]
    )
    assert collect_sorted(read_csv(spark, path, HEADER)) == rows
    assert (
        collect_sorted(
            parse_csv_files(spark.read.format("binaryFile").load(path), HEADER)
        )
        == rows
    )


def test_splits_large_output_into_part_files_with_headers(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(csv_sink, "ROWS_PER_PART", 2)
    write_csv(spark.range(5, numPartitions=1), output_dir)
    assert sorted(read_data_files(output_dir).values()) == [
        b"id\n0\n1\n",
        b"id\n2\n3\n",
        b"id\n4\n",
    ]


def test_writes_header_for_empty_dataframe(spark, output_dir):
    write_csv(spark.range(5).filter("id < 0"), output_dir)
    assert list(read_data_files(output_dir).values()) == [b"id\n"]


def test_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,right,left\n1,a,b\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), HEADER).collect()


def test_failed_write_preserves_previous_output(spark, tmp_path, output_dir):
    write_csv(spark.range(2, numPartitions=1), output_dir)
    with pytest.raises(Exception, match="disk full"):
        write_csv(
            spark.range(2).select(raise_error("disk full").cast("string")), output_dir
        )
    assert list(read_data_files(tmp_path).values()) == [b"id\n0\n1\n"]
