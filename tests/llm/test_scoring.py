"""Test that counts are exact, probabilities are normalised, and the model learns word order."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from planremit.llm import scoring
from planremit.llm.log_bilinear import LogBilinear
from planremit.llm.scoring import score_documents
from tests.llm.corpus import (
    make_df,
    joined,
    make_edge_case_rows,
    generate_words,
    split_words,
)

WORDS = generate_words(1, 40)


def generate_markov_words(seed: int, length: int = 200) -> list[str]:
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng, state, words = random.Random(seed), seed, []
    for _ in range(length):
        state = (3 * state + rng.choice((1, 8))) % len(WORDS)
        words.append(WORDS[state])
    return words


def test_model_is_normalised_and_learns_from_both_context_positions():
    rng = np.random.default_rng(0)
    contexts = rng.integers(4, size=(200_000, 2))
    model = LogBilinear(np.full(16, 1 / 16))
    model.learn(contexts, contexts[:, 0] * 4 + contexts[:, 1], rng)
    for context in ([0, 0], [3, 1], [16, 16]):
        probabilities = np.exp(
            model.log_probabilities(np.array([context] * 16), np.arange(16))
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)
        assert context[0] == 16 or probabilities[context[0] * 4 + context[1]] > 0.9


@pytest.mark.parametrize("common_tokens", [0, 30, 1_000_000])
def test_counts_match_brute_force_for_any_common_token_limit(
    spark, monkeypatch, common_tokens
):
    monkeypatch.setattr(scoring, "MAX_COMMON_TOKENS", common_tokens)
    rows = [
        (n, joined(generate_markov_words(n, n), generate_words(n % 7, 9)))
        for n in range(50)
    ] + make_edge_case_rows()
    rows += [
        (101, "é" * 40 + "A " + "x" * 64 + " " + "x" * 65),
        (102, "é" * 40 + "a É" + "x" * 64),
    ]
    tokenized = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for n, tokens in tokenized if n is not None and n % 2 for token in tokens
    )
    total = counts.total()
    expected = sorted(
        (
            repr(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    )
    scored = score_documents(make_df(spark, rows), col("doc_id") % 2 == 1).collect()
    actual = sorted((repr(row.doc_id), *row[1:5]) for row in scored)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_held_out_text_outscores_shuffled_text_and_does_not_affect_training(spark):
    rows = [(n, joined(generate_markov_words(n))) for n in range(500)]
    shuffled = generate_markov_words(-1)
    random.Random(0).shuffle(shuffled)

    def score_held_out(*texts):
        documents = make_df(spark, rows).union(
            make_df(spark, list(zip((-1, -2), map(joined, texts))))
        )
        scored = score_documents(documents, col("doc_id") >= 0).filter("doc_id < 0")
        return sorted(scored.collect(), reverse=True)

    ordered_row, shuffled_row = score_held_out(generate_markov_words(-1), shuffled)
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        ordered_row.score > ordered_row.base_score / 2
        and shuffled_row.score < shuffled_row.base_score
    )
    rescored_row, _ = score_held_out(generate_markov_words(-1), ["stranger"] * 5000)
    assert rescored_row.score == pytest.approx(ordered_row.score, rel=1e-4)


def test_empty_table_and_empty_training_set(spark):
    assert score_documents(make_df(spark, [])).collect() == []
    row = score_documents(make_df(spark, [(1, "two words")]), lit(False)).first()
    assert row[:5] == (1, 3, 0, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(scoring.ENDING_CLASSES))
