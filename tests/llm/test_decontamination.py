"""Tests for exact matching of benchmark n-grams, including short, frequent and overlapping ones."""

import random
import re

import pyarrow as pa
import pytest

from planremit.llm import decontamination, frames
from planremit.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    ascii_lower,
    make_df,
    sort_rows,
    joined,
    make_edge_case_rows,
    generate_words,
)

ITEM = generate_words(1, 40)
RNG = random.Random(5)
ITEMS = [
    (2, joined(ITEM)),
    (10, joined(ITEM[20:], generate_words(2, 5))),
    (10, joined(ITEM[20:], generate_words(2, 5))),
    (3, "Été, déjà!"),
    (4, "solitary"),
    (5, joined(generate_words(3, 12))),
    (6, "?!"),
    (7, None),
    (None, joined(generate_words(4, 13))),
    *((20 + n, joined(RNG.choices("yz", k=7 + n))) for n in range(12)),
]
ROWS = [
    (1, joined(ITEM)),
    (2, joined(generate_words(11, 247), ITEM[:13])),
    (3, joined(generate_words(12, 248), ITEM[:13])),
    (4, joined(ITEM[:12], ["gap"], ITEM[13:25])),
    (5, "-_\n".join(ITEM[22:38]).upper()),
    (6, "Été déjà, été déjà; SOLITARY"),
    (7, joined(generate_words(3, 12), generate_words(3, 11))),
    (8, joined(generate_words(4, 13))),
    (9, joined(ITEM * 200)),
    (9, joined(ITEM * 200)),
    (9, "a clean text under the id of a contaminated one"),
    (None, joined(ITEM[5:20])),
    *((100 + n, joined(RNG.choices("yz", k=5 * n))) for n in range(40)),
    *make_edge_case_rows(),
]


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 12, bool(tokenize(text)))):
            ngram_index.setdefault(tokenize(text)[start : start + 13], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hits.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hits), item_ids, sorted(hits), 0 < len(
            words
        ) <= 20 * len(hits)


def expand_spans(result):
    for row in result.collect():
        yield *row[:4], [
            position for span in row.spans for position in range(*span)
        ], row.contaminated


def test_matches_brute_force(spark):
    result = find_contamination(make_df(spark, ROWS), make_benchmark_df(spark, ITEMS))
    assert sort_rows(expand_spans(result)) == sort_rows(brute_force(ROWS, ITEMS))


@pytest.mark.usefixtures("tiny_slices")
def test_preserves_clean_rows_with_saturated_filter_and_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_SLOTS", 2)
    documents = make_df(spark, ROWS)
    result = drop_contaminated(documents, make_benchmark_df(spark, ITEMS))
    expected = [
        row
        for row, reference in zip(ROWS, brute_force(ROWS, ITEMS))
        if not reference[-1]
    ]
    assert result.columns == documents.columns
    assert sort_rows(result.select("doc_id", "text").collect()) == sort_rows(expected)


@pytest.mark.parametrize("rows, items", [([], ITEMS), (ROWS[:3], [])])
def test_empty_tables(spark, rows, items):
    result = find_contamination(make_df(spark, rows), make_benchmark_df(spark, items))
    assert sort_rows(expand_spans(result)) == sort_rows(brute_force(rows, items))


def test_tokenizes_each_character_in_leading_inner_and_trailing_positions(spark):
    chars = [*map(chr, range(256)), "\u2003", "\u212a", "😀"]
    rows = [
        (n, f"{char}Ab{char}cd{char}{char}ef{char}") for n, char in enumerate(chars)
    ]
    rows += make_edge_case_rows(long_words=10)
    items = [(1, " ab, cd ef."), (2, "kabkcdkkefk")]
    result = find_contamination(make_df(spark, rows), make_benchmark_df(spark, items))
    assert sort_rows(expand_spans(result)) == sort_rows(brute_force(rows, items))


def test_scan_splits_texts_and_builds_strings_only_after_the_filter(spark, capsys):
    windows = frames.materialize_and_clean_shuffle(
        decontamination._build_benchmark_windows(make_benchmark_df(spark, ITEMS), 13),
        "windows",
    )
    decontamination._scan_candidate_shingles(
        frames.materialize_and_clean_shuffle(make_df(spark, ROWS[:3]), "texts"), windows
    ).explain()
    after_filter, _, before_filter = capsys.readouterr().out.partition(
        "BroadcastHashJoin"
    )
    assert "concat_ws" in after_filter and "posexplode" in before_filter
    assert not re.search("concat_ws|regexp_extract_all", before_filter)
