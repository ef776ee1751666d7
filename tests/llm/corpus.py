"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    """count digest held_out holder key length n_dropped n_lines n_words numbers offset
position result row row_key score sequence_id shingle spans training words""".split()
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(3, 9))) for _ in range(count)
    ]


def joined(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, special characters, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "x"),
        (9005, joined(generate_words(9005, long_words))),
        (9006, "w" * 50_000),
        (9007, "ÉTÉ İ ẞ ΣΑΣ K été   😀😀\x00 漢字\r\n\u0085 end "),
        (9008, "a row that the table holds twice over"),
        (9008, "a row that the table holds twice over"),
        (9009, "one of two texts under one id"),
        (9009, "the other text, which has that id too"),
        (None, "a text that has lost its id on the way"),
        (None, None),
        (-(2**63), "the smallest id there is"),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a two-partition DataFrame with `columns` (default: `doc_id`, `text`) plus CONFLICTING_COLUMNS."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
