"""Tests that signatures have no false negatives and connected components match brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from planremit.llm import arrays, near_duplicates
from planremit.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from planremit.llm.partenum import compute_signatures
from tests.llm.corpus import (
    make_df,
    sort_rows,
    joined,
    make_edge_case_rows,
    generate_words,
    split_words,
)


def make_corpus():
    rng = random.Random(6)
    base_words = generate_words(1, 90)
    long_doc_words = generate_words(2, 400)
    texts = [joined(long_doc_words[start : start + 60]) for start in range(0, 120, 6)]
    # Use few distinct edits so that copies share them and match each other, not just the original.
    for _ in range(150):
        edit_positions = rng.sample(range(3, 90, 6), rng.randint(0, 6))
        texts.append(
            joined(
                [
                    "edit" if i in edit_positions else word
                    for i, word in enumerate(base_words)
                ]
            )
        )
    texts += [
        joined(generate_words(3, 60), generate_words(100 + n, 3 + n)) for n in range(40)
    ]
    texts += [joined(generate_words(4, count)) for count in (7, 8)]
    texts += [joined(generate_words(5, count)) for count in (79, 104)]
    texts += [joined(generate_words(6, count)) for count in (78, 104)]
    texts += ["Two words", "two\tWORDS\n", "two words more", "É", "é", "", " "]
    texts += [joined(generate_words(9005, 55_000))]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, joined(base_words)), *make_edge_case_rows()]


def get_shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(sets):
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 4 * overlap >= 3 * (len(sets[i]) + len(sets[j]) - overlap):
            yield i, j


def brute_force(rows):
    """Yield each row's shingle count and its component's row indices, sorted by ID (nulls last)."""
    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    for i, j in find_similar_pairs(shingle_sets):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    for shingles, component in zip(shingle_sets, components):
        yield len(shingles), sorted(
            component, key=lambda idx: (rows[idx][0] is None, rows[idx][0], idx)
        )


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 40)] * 8 + [*range(40, 900, 7)]:
        # Skew some sets into a few partitions of the domain.
        upper_bound = 2 ** int(rng.choice([64, 64, 58]))
        elements = rng.integers(upper_bound, size=union_size, dtype=np.uint64)
        is_rare = rng.random(union_size) < rng.choice([0, 0.3, 0.6, 1])
        diff_size = union_size * (100 - percent) // 100
        num_right_only = rng.integers(diff_size + 1)
        indices = np.r_[
            num_right_only:union_size, 0:num_right_only, diff_size:union_size
        ]
        bounds = np.array([0, union_size - num_right_only, len(indices)])
        signatures, set_ids = compute_signatures(
            elements[indices], bounds, is_rare[indices], percent
        )
        assert set(signatures[set_ids == 0]) & set(signatures[set_ids == 1])


def test_sets_that_share_only_boilerplate_share_no_signature():
    elements = np.random.default_rng(0).integers(
        2**64, size=(500, 200), dtype=np.uint64
    )
    elements[:, :30] = elements[0, :30]
    is_rare = np.tile(np.arange(200) >= 30, 500)
    signatures, _ = compute_signatures(
        elements.ravel(), np.arange(501) * 200, is_rare, 75
    )
    assert len(np.unique(signatures)) == len(signatures)


def test_components_match_brute_force(spark):
    rows = make_corpus()
    expected = [
        (doc_id, size, rows[component[0]][0], len(component))
        for (doc_id, _), (size, component) in zip(rows, brute_force(rows))
    ]
    assert sort_rows(
        near_duplicate_components(make_df(spark, rows)).collect()
    ) == sort_rows(expected)


@pytest.mark.usefixtures("tiny_slices")
def test_keeps_one_row_per_component_with_small_tiles_and_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 3000)
    rows = make_corpus()
    documents_df = make_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    expected = [
        rows[idx] for idx in {component[0] for _, component in brute_force(rows)}
    ]
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_jaccard_join_counts_each_pair_once_across_candidate_groups_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 3000)
    rows = make_corpus()
    pairs = find_similar_pairs([get_shingles(text) for _, text in rows])
    degrees = Counter(idx for pair in pairs for idx in pair)
    expected = [
        (rows[idx][0], size, rows[component[0]][0], len(component), degrees[idx])
        for idx, (size, component) in enumerate(brute_force(rows))
    ]
    assert sort_rows(jaccard_join(make_df(spark, rows)).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("operator", [near_duplicate_components, jaccard_join])
def test_empty_table(spark, operator):
    assert operator(make_df(spark, [])).collect() == []
