"""Tests that pieces preserve token IDs and are packed contiguously with little unused capacity."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from planremit.llm import tokenizer
from planremit.llm.packing import (
    TOKENIZER_FILE,
    SumOfSquaresPacker,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpus import (
    make_df,
    sort_rows,
    joined,
    make_edge_case_rows,
    generate_words,
)

FRAGMENTS = [*"a Z9.,'|<\n\t\r \u0085 　éж漢😀", "'s", "'ll", "  ", "<|endoftext|>"]


def read_tokenizer_file(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_str(read_tokenizer_file(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.CachedEncoder(read_tokenizer_file(TOKENIZER_FILE))


def assert_same_ids(encoder, reference_tokenizer, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_encoder_matches_reference_tokenizer(encoder, plain, texts):
    assert_same_ids(encoder, plain, texts)


def test_encoding_is_correct_after_cache_eviction(encoder, plain, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_CACHED_WORDS", 40)
    for seed in (1, 2, 1, 3):
        assert_same_ids(encoder, plain, [joined(generate_words(seed, 300))])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    assert_same_ids(
        tokenizer.CachedEncoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["Two  Words.", ""],
    )


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for length in (rng.randint(1, 20) for _ in range(600)):
        costs = [
            sum_of_squares(gaps | {seq_id: gap - length})
            for seq_id, gap in gaps.items()
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert (sequence_id in gaps) == bool(costs) and offset == 20 - gaps.get(
            sequence_id, 20
        )
        gaps[sequence_id] = 20 - offset - length
        assert not costs or sum_of_squares(gaps) == min(costs)
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(21)


def test_pieces_cover_every_row_and_pack_efficiently(spark, plain):
    rows = [
        (n, joined(generate_words(n, n * 7 % 400))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(1000 + n, " the" * n) for n in (1022, 1023, 1024, 2047)]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        ends = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )

    packed = pack_pieces(tokenize_and_split(make_df(spark, rows)), shards=2).collect()
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 1024


def test_documents_round_trip_through_packed_sequences(spark, plain):
    texts = {n: joined(generate_words(n, n)) for n in range(30)}
    pieces_by_doc = defaultdict(dict)
    for sequence in pack_documents(
        make_df(spark, list(texts.items())), capacity=32
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 32
        for span in sequence.pieces:
            pieces_by_doc[span.doc_id][span.piece] = ids[
                span.offset : span.offset + span.length
            ]
    tokens_by_doc = {
        n: sum((pieces[i] for i in sorted(pieces)), [])
        for n, pieces in pieces_by_doc.items()
    }
    assert {n: plain.decode(ids[:-1]) for n, ids in tokens_by_doc.items()} == texts


def test_invalid_utf8_bytes_are_replaced(spark, plain):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(x'61FF62') AS text")
    ids = np.frombuffer(tokenize_and_split(malformed_df).first().ids, "<u4").tolist()
    assert plain.decode(ids[:-1]) == "a\ufffdb"


def test_empty_table(spark):
    assert pack_documents(make_df(spark, [])).collect() == []
