"""Tests that gapped-seed candidate pruning reduces comparisons without dropping matches."""

import numpy as np
import pyarrow as pa

from planremit.llm import gapped_seeds

HEAD = 4
REACH = 96
MIN_WORDS = 50
WORDS_PER_EDIT = 5


def find_pairs(contexts):
    ids = np.arange(len(contexts))
    seeds = dict(
        head=ids * 0,
        tail=ids * 0,
        before=ids,
        doc_id=ids,
        position=ids,
        role=ids * 0 + 1,
    )
    columns = {
        name: seeds[name].astype(dtype) for name, dtype in gapped_seeds._FIELDS.items()
    }
    table = pa.table(
        columns
        | {"context": [context.astype(np.uint16).tobytes() for context in contexts]}
    )
    matches = gapped_seeds._match_tile(
        table, table, HEAD, REACH, MIN_WORDS, WORDS_PER_EDIT
    )
    return sorted(zip(matches["doc_id"].to_pylist(), matches["source_id"].to_pylist()))


def test_documents_sharing_a_common_line_are_not_compared_pairwise(monkeypatch):
    contexts = np.random.default_rng(1).integers(1, 4096, (1500, 2, REACH))
    contexts[:, 1, :9] = contexts[0, 1, :9]
    contexts[1400, 1, :50] = contexts[3, 1, :50]
    comparison_counts = []
    counted_scores = gapped_seeds._counted_scores

    def counted_scores_spy(gains):
        comparison_counts.append(gains[0].size)
        return counted_scores(gains)

    monkeypatch.setattr(gapped_seeds, "_counted_scores", counted_scores_spy)
    assert find_pairs(contexts) == [(1400, 3)]
    assert sum(comparison_counts) < 10 * len(contexts)


def test_bigram_filter_has_no_false_negatives(monkeypatch):
    # Synthetic texts, each paired with a copy that has random deletions and substitutions.
    rng, contexts = np.random.default_rng(2), []
    for _ in range(400):
        source = rng.integers(1, 4096, (2, 3 * REACH))
        copy = source[:, rng.random(3 * REACH) > rng.uniform(0, 0.35)][:, :REACH]
        edit_mask = rng.random(copy.shape) < rng.choice([0, 0.1, 0.3])
        contexts += [source[:, :REACH], np.where(edit_mask, 1, copy)]
    actual = find_pairs(contexts)
    monkeypatch.setattr(
        gapped_seeds, "_hopeful", lambda probes, *_: np.arange(len(probes["head"]))
    )
    assert actual == find_pairs(contexts) and 100 < len(actual) < 400


def test_skips_alignment_for_runs_of_different_lengths(monkeypatch):
    # Synthetic data: each long run contains all the words of a short one, but too far away to align.
    contexts = np.zeros((400, 2, REACH), int)
    for n, context in enumerate(contexts):
        words = [1] * (66 if n < 200 else 20) + [2 + 16 * (n % 200)] * 30
        context[1, : len(words)] = words
    short_run_counts = []
    aligned_scores = gapped_seeds._aligned_scores

    def aligned_scores_spy(words, *args):
        short_run_counts.append(np.count_nonzero((words[0] == 1) & (words[20] != 1)))
        return aligned_scores(words, *args)

    monkeypatch.setattr(gapped_seeds, "_aligned_scores", aligned_scores_spy)
    assert find_pairs(contexts) == [
        (n, source_id) for n in range(200) for source_id in range(n)
    ]
    assert sum(short_run_counts) == 0


def test_block_count_filter_reduces_comparisons_without_false_negatives(monkeypatch):
    # Synthetic texts: runs drawn from a small vocabulary, possibly shorter than the context window.
    rng = np.random.default_rng(3)
    contexts = np.zeros((250, 2, REACH), int)
    for side in contexts.reshape(-1, REACH):
        words = np.repeat(
            rng.integers(1, 9, 30), rng.integers(1, rng.integers(3, 50), 30)
        )
        words = words[: min(rng.integers(2 * REACH), REACH)]
        side[: len(words)] = words
    comparison_counts = []
    counted_scores = gapped_seeds._counted_scores

    def counted_scores_spy(gains):
        comparison_counts.append(gains[0].size)
        return counted_scores(gains)

    def assume_all_shared(probes, sources, pairs, dtype):
        return np.tile(gapped_seeds._block_ends(REACH, dtype), (1, 2, len(pairs)))

    def filter_by_count_only(probes, source_codes, pairs, size, min_words, cost):
        slots = gapped_seeds._numbered_slots(probes, pairs[:, 0])
        scores = counted_scores(
            1 - cost * ~gapped_seeds._source_has_codes(slots, source_codes, pairs[:, 1])
        )
        return pairs[
            gapped_seeds._has_viable_score(scores[:, 0], scores[:, 1], size, min_words)
        ]

    monkeypatch.setattr(gapped_seeds, "_counted_scores", counted_scores_spy)
    actual = find_pairs(contexts)
    assert sum(comparison_counts) < len(contexts) ** 2 / 3
    monkeypatch.setattr(
        gapped_seeds, "_alike_in_blocks", lambda *args: np.nonzero(args[2])
    )
    monkeypatch.setattr(gapped_seeds, "_shared_nearby", assume_all_shared)
    monkeypatch.setattr(gapped_seeds, "_alike_word_by_word", filter_by_count_only)
    assert actual == find_pairs(contexts) and len(actual) > 100
