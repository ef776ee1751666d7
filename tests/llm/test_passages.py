"""Tests that chaining is optimal and that only exact and fuzzy duplicate passages are removed."""

import random
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from planremit.folders import get_shared_dir, get_total_size
from planremit.llm import arrays, chaining
from planremit.llm.chaining import (
    GAP_COST,
    Match,
    align_passages,
    build_collinear_chains,
    edit_distance,
)
from planremit.llm.passages import _excerpts, remove_repeated_passages
from tests.llm.corpus import (
    make_df,
    sort_rows,
    joined,
    make_edge_case_rows,
    generate_words,
    split_words,
)

PASSAGE = generate_words(1, 50)
PATCHWORK = generate_words(2, 56)
FUZZY = generate_words(3, 200)
ROWS = [
    (1, joined(generate_words(11, 30), PASSAGE, generate_words(12, 30))),
    (2, f"Kept start.\n{joined(PASSAGE).upper()}\n  Kept end, é."),
    (3, joined(generate_words(13, 20), PASSAGE[:49], generate_words(14, 20))),
    # Every PATCHWORK seed first occurs in a document whose overlap is below the minimum length.
    (4, joined(generate_words(15, 9), PATCHWORK[:45], generate_words(16, 9))),
    (5, joined(generate_words(17, 9), PATCHWORK[11:], generate_words(18, 9))),
    (6, joined(PATCHWORK)),
    (7, joined(generate_words(19, 40), PATCHWORK, generate_words(20, 40))),
    (8, joined(FUZZY)),
    (
        9,
        joined(
            FUZZY[:40], ["new"], FUZZY[41:80], FUZZY[83:120], ["a", "b"], FUZZY[120:160]
        ),
    ),
    (10, joined(generate_words(21, 80) * 3)),
    (11, joined(["again"] * 400)),
    (12, joined(generate_words(22, 5), ["again"] * 900)),
    (13, joined(generate_words(9005, 60_000)[100:50_100])),
    *((100 + n, joined(generate_words(100 + n, n), PASSAGE)) for n in range(30)),
    (129, joined(generate_words(129, 29), PASSAGE)),
    (None, joined(PASSAGE)),
    (200, joined(PASSAGE)),
    (200, "another text under the same id"),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_passages(make_df(spark, ROWS)).collect()


@given(
    st.lists(
        st.tuples(st.integers(0, 90), st.integers(0, 90), st.integers(1, 12)),
        min_size=1,
    )
)
def test_first_chain_has_optimal_score(spans):
    def score_gap(first, second):
        gaps = second.start - first.end, second.source_start - first.source_end
        return -GAP_COST * sum(gaps) if min(gaps) >= 0 else -1e9

    matches = sorted(
        Match(pos, pos + size, source_pos, source_pos + size)
        for pos, source_pos, size in spans
    )
    best_scores = []
    for match in matches:
        prefix_scores = (
            score + score_gap(previous, match)
            for previous, score in zip(matches, best_scores)
        )
        best_scores.append(match.end - match.start + max([0, *prefix_scores]))
    chains = build_collinear_chains(matches)
    matched_length = sum(match.end - match.start for match in chains[0])
    assert matched_length + sum(
        score_gap(*pair) for pair in pairwise(chains[0])
    ) == max(best_scores)
    assert sorted(match for chain in chains for match in chain) == matches


@given(*[st.lists(st.integers(0, 2), max_size=9)] * 2)
def test_edit_distance_matches_full_dp_table(words, source):
    row = list(range(len(source) + 1))
    for word in words:
        prev_row, row = row, [row[0] + 1]
        for i, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[i] + (word != source_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(words, source, 4) == (row[-1] if row[-1] <= 4 else None)


def test_alignment_never_underestimates_edit_distance():
    rng, num_alignments = random.Random(2), 0
    for _ in range(200):
        source = rng.choices(range(30), k=120)
        words = list(source)
        for _ in range(rng.randrange(20)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                range(30), k=rng.randrange(3)
            )
        seed_index = {tuple(source[pos : pos + 6]): pos for pos in range(115)}
        seeds = (
            (pos, seed_index.get(tuple(words[pos : pos + 6])))
            for pos in range(0, len(words), 7)
        )
        matches = [
            Match(pos, pos + 6, source_pos, source_pos + 6)
            for pos, source_pos in seeds
            if source_pos is not None
        ]
        for passage in align_passages(
            build_collinear_chains(matches), words, source, 50, 5
        ):
            segments = (
                words[passage.start : passage.end],
                source[passage.source_start : passage.source_end],
            )
            assert edit_distance(*segments, passage.edits) is not None
            assert max(50, 5 * passage.edits) <= passage.end - passage.start
            num_alignments += 1
    assert num_alignments > 150


def test_removes_duplicate_passages_from_all_but_first_document(cleaned):
    removed_counts = {2: 50, 7: 56, 9: 159, 12: 900, 9005: 50_000} | dict.fromkeys(
        range(100, 130), 50
    )
    expected = [
        (n, len(split_words(text)), removed_counts.get(n, 0)) for n, text in ROWS
    ]
    actual = [(row.doc_id, row.n_words, row.n_removed) for row in cleaned]
    assert sort_rows(actual) == sort_rows(expected)
    unchanged = [(row.doc_id, row.text) for row in cleaned if not row.n_removed]
    assert sort_rows(unchanged) == sort_rows(
        (n, text or "") for n, text in ROWS if n not in removed_counts
    )


def test_passages_report_source_and_edit_count(cleaned):
    rows_by_id = {row.doc_id: row for row in cleaned}
    assert rows_by_id[2].text == "Kept start.\nKept end, é."
    assert sort_rows(rows_by_id[2].passages) == [(2, 52, 30, 80, 0, 1)]
    assert sort_rows(rows_by_id[9].passages) == [(0, 159, 0, 160, 6, 8)]


@pytest.mark.usefixtures("tiny_slices")
def test_covers_all_exact_duplicates_in_texts_built_from_shared_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 5000)
    rng = random.Random(8)
    blocks = [generate_words(n, 8 + 3 * n) for n in range(6)]
    rows = [(n, joined(*rng.choices(blocks, k=9))) for n in range(60)]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    }
    seen_windows, num_duplicates = set(), 0
    for doc_id, text in rows:
        words = split_words(text)
        windows = [tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        covered = {
            pos
            for passage in rows_by_id[doc_id].passages
            for pos in range(passage.start, passage.end)
        }
        for pos in (
            pos for pos, window in enumerate(windows) if window in seen_windows
        ):
            assert covered >= set(range(pos, pos + 50))
            num_duplicates += 1
        retained_words = [word for pos, word in enumerate(words) if pos not in covered]
        assert split_words(rows_by_id[doc_id].text) == retained_words
        seen_windows.update(windows)
    assert num_duplicates > 100


def test_empty_table(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_first_document_keeps_passage_and_is_flagged_as_sharing_it(spark):
    rows = [
        (
            n,
            joined(
                generate_words(n, 30),
                generate_words(0, 60),
                generate_words(100 + n, 30),
            ),
        )
        for n in (1, 2, 3)
    ]
    rows += [(4, joined(generate_words(4, 120))), (None, None)]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    }
    actual = {
        doc_id: (row.n_removed, row.shares_passage)
        for doc_id, row in rows_by_id.items()
    }
    assert actual == {
        1: (0, True),
        2: (60, True),
        3: (60, True),
        4: (0, False),
        None: (0, False),
    }
    assert rows_by_id[1].text == rows[0][1]


def test_detects_fuzzy_duplicates_up_to_max_edit_rate(spark):
    # Synthetic passages, each paired with an edited copy.
    rng, rows, copy_lengths = random.Random(5), [], {}
    cases = [
        (60, rng.sample(range(1, 59), num_edits)) for num_edits in (3, 4, 6, 9, 10) * 12
    ]
    cases += [(504, range(4, 504, 5)), (54, range(4, 54, 5)), (50, range(3, 40, 4))]
    cases += [(60, range(24, 36)), (50, [1]), (110, range(44, 66))]
    for n, (size, edit_positions) in enumerate(cases):
        copy = generate_words(n, size)
        for pos in sorted(edit_positions, reverse=True):
            copy[pos : pos + 1] = (
                rng.choice([["x"], [], ["x", copy[pos]]]) if n < 60 else ["x"]
            )
        rows.append(
            (
                2 * n,
                joined(
                    generate_words(1000 + n, n),
                    generate_words(n, size),
                    generate_words(2000 + n, n % 3),
                ),
            )
        )
        rows.append(
            (
                2 * n + 1,
                joined(
                    generate_words(3000 + n, n % 7),
                    copy,
                    generate_words(4000 + n, n % 5),
                ),
            )
        )
        copy_lengths[2 * n + 1] = len(copy)
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in rows_by_id.items() if row.n_removed} == set(
        copy_lengths
    )
    assert rows_by_id[121].n_removed == 504
    for doc_id, size in copy_lengths.items():
        assert 50 <= rows_by_id[doc_id].n_removed <= size
        for passage in rows_by_id[doc_id].passages:
            words = split_words(rows[doc_id][1])[passage.start : passage.end]
            source = split_words(rows[passage.source_id][1])[
                passage.source_start : passage.source_end
            ]
            assert edit_distance(words, source, len(words) // 5) is not None


def test_detects_fuzzy_duplicate_when_earlier_documents_partially_overlap(spark):
    # The substituted word falls inside every 50-word window, which rules out an exact match.
    edited = joined(
        generate_words(19, 40),
        PATCHWORK[:28],
        ["changed"],
        PATCHWORK[29:],
        generate_words(20, 40),
    )
    rows = [*(row for row in ROWS if row[0] in (4, 5, 6)), (7, edited)]
    actual = remove_repeated_passages(make_df(spark, rows)).collect()
    passages = {row.doc_id: sort_rows(row.passages) for row in actual}
    assert passages == {4: [], 5: [], 6: [], 7: [(40, 96, 0, 56, 1, 6)]}


@pytest.fixture
def pair_counts(monkeypatch):
    counts = []

    def excerpts_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return _excerpts(pairs_df, *args)

    monkeypatch.setattr("planremit.llm.passages._excerpts", excerpts_spy)
    return counts


def test_near_duplicates_avoid_all_pairs_comparison_and_leave_no_seed_files(
    spark, pair_counts
):
    # Replace every eighth word so that no matching run is long enough for a contiguous seed.
    words = list(enumerate(generate_words(5, 63), 1))
    rows = [
        (n, joined([word if pos % 8 else f"x{n}" for pos, word in words]))
        for n in range(200)
    ]
    actual = remove_repeated_passages(make_df(spark, rows)).collect()
    expected = {0: []} | {n: [(0, 63, 0, 63, 7, 0)] for n in range(1, 200)}
    assert {row.doc_id: sort_rows(row.passages) for row in actual} == expected
    assert sum(pair_counts) < 10 * len(rows)
    assert get_total_size(spark, f"{get_shared_dir(spark)}/planremit/seeds-*") == 0


def test_seed_falls_back_to_remaining_sources_when_first_candidates_fail(
    spark, pair_counts
):
    # The synthetic decoys differ from the copy in 30 words, which exceeds the edit limit.
    original = generate_words(6, 100)
    copy = [word if pos % 9 else "x" for pos, word in enumerate(original, 1)]
    rows = [
        (n, joined(copy[:8], generate_words(50 + n, 30), copy[38:])) for n in range(12)
    ]
    rows += [(20, joined(original)), (21, joined(copy))]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    }
    suffix_matches = [(38, 100, 38, 100, 0, decoy_id) for decoy_id in (0, 1)]
    assert sort_rows(rows_by_id[21].passages) == [
        (0, 98, 0, 98, 10, 20),
        *suffix_matches,
    ]
    assert len(pair_counts) == 3


@pytest.mark.parametrize("words_per_edit", [5, 3.3])
def test_word_count_filter_reduces_alignments_without_false_negatives(
    monkeypatch, words_per_edit
):
    rng = random.Random(3)
    seed_match = Match(70, 74, 70, 74)
    cases = []

    def generate_runs():
        return [
            word for _ in range(9) for word in [rng.randrange(9)] * rng.randint(8, 40)
        ]

    for _ in range(300):
        texts = [
            generate_runs()[:70] + [0] * 4 + generate_runs()[:70] for _ in range(2)
        ]
        cases.append((seed_match, *texts, 50, words_per_edit))
    calls, original_reaches = [], chaining._reaches
    monkeypatch.setattr(
        chaining, "_reaches", lambda *args: calls.append(1) or original_reaches(*args)
    )
    actual = [chaining.find_fuzzy_passage(*case) for case in cases]
    assert len(calls) < len(cases)
    monkeypatch.setattr(chaining, "_enough_words", lambda *_: True)
    assert actual == [chaining.find_fuzzy_passage(*case) for case in cases] and any(
        actual
    )


def test_skips_alignment_when_shared_words_are_too_far_apart(monkeypatch):
    monkeypatch.setattr(chaining, "_reaches", lambda *_: pytest.fail("aligned in vain"))
    words = [1] * 24 + [2] * 30
    source = [1] * 70 + [2] * 30
    assert chaining.find_fuzzy_passage(Match(0, 4, 0, 4), words, source, 50, 5) is None
