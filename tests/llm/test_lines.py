"""Tests for line deduplication on both the broadcast and shuffle-join paths."""

from collections import defaultdict

import numpy as np
import pytest

from planremit.llm import lines
from planremit.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    ascii_lower,
    make_df,
    sort_rows,
    joined,
    make_edge_case_rows,
    generate_words,
)

ROWS = [
    (5, "Accept all cookies\nown line of five\naccept all cookies"),
    (7, " \tACCEPT ALL COOKIES\r\n\nown line of seven\nAccept all cookies\n"),
    (
        8,
        "ninechars\ntencharsxx\nééééééééé\néééééééééé\nonly here twice\nonly here twice",
    ),
    (9, "ninechars\ntencharsxx\nééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n tencharsxx"),
    (None, "accept all cookies"),
    (10, "\n".join(["a line, again and again"] * 20_000)),
    (11, "\n".join(["a line, again and again", "so short"] * 20_000)),
    *(
        (100 + n, "\n".join(joined(generate_words(n * k % 211, 4)) for k in (0, 1, 3)))
        for n in range(150)
    ),
    *make_edge_case_rows(),
]


def brute_force(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in {normalize(line) for line in (text or "").split("\n")}:
            docs_by_line[line_key].append((doc_id is None, doc_id))
    first_doc_ids = {
        k: min(v)[1]
        for k, v in docs_by_line.items()
        if len(k) >= 10 and len(v) >= min_documents
    }
    for doc_id, text in rows:
        input_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in input_lines
            if first_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(input_lines), len(
            input_lines
        ) - len(retained_lines)


@pytest.mark.parametrize("size", [1, 2, 64, 20_000])
def test_perfect_hash_is_collision_free_and_compact(size):
    high, low = np.random.default_rng(size).integers(
        2**64, size=(2, size), dtype=np.uint64
    )
    high[: size // 2] = 7
    table = PerfectHash.build(high, low)
    assert sorted(table.slots(high, low)) == list(range(size))
    assert table.slots(low, high).max() < size
    assert 8 * len(table.bits) <= 3.5 * size + 256


@pytest.mark.parametrize(
    "small_index, min_documents", [(True, 2), (True, 3), (False, 2)]
)
def test_matches_brute_force(spark, monkeypatch, small_index, min_documents):
    monkeypatch.setattr(lines, "SHARD_LINES", 16)
    if not small_index:
        monkeypatch.setattr(lines, "MAX_BROADCAST_LINES", 0)
        monkeypatch.setattr(lines, "PROBES_PER_TILE", 5000)
    documents_df = make_df(spark, ROWS)
    cleaned_df = lines.drop_repeated_lines(documents_df, min_documents=min_documents)
    assert cleaned_df.columns == documents_df.columns
    actual = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "key"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (*row, "extra") for row in brute_force(ROWS, min_documents)
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing recurs here")]])
def test_empty_table_and_empty_index(spark, rows):
    cleaned_df = lines.drop_repeated_lines(make_df(spark, rows))
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == rows


def test_large_index_hashes_lines_once_and_drops_them_without_sort_or_python_udf(
    spark, monkeypatch, capsys
):
    hashed_text_count = spark.sparkContext.accumulator(0)
    hash_lines = lines._hash_lines

    def hash_lines_spy(texts, min_length):
        hashed_text_count.add(len(texts))
        return hash_lines(texts, min_length)

    monkeypatch.setattr(lines, "_hash_lines", hash_lines_spy)
    monkeypatch.setattr(lines, "MAX_BROADCAST_LINES", 0)
    lines.drop_repeated_lines(make_df(spark, ROWS[:5])).explain()
    plan = capsys.readouterr().out
    assert hashed_text_count.value == 5
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Python" not in plan
