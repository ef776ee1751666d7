"""Tests that the scan finds notices anywhere, distinguishes similar licenses and ignores prose."""

import random

from pyspark.sql.functions import lit

from planremit.llm.license_templates import TEMPLATES
from planremit.llm.licenses import ROWS_PER_BAND, bands_needed, scan_licenses
from tests.llm.corpus import (
    make_df,
    sort_rows,
    joined,
    make_edge_case_rows,
    generate_words,
)


def test_band_count_is_minimal_for_target_miss_probability(spark):
    similarities = [0.05, 0.3, 0.9, 1.0]
    band_counts_df = spark.range(1).select(
        [bands_needed(lit(value), 1e-4) for value in similarities]
    )
    for similarity, bands in zip(similarities, band_counts_df.first()):
        band_miss_prob = 1 - similarity**ROWS_PER_BAND
        assert band_miss_prob**bands <= 1e-4 < band_miss_prob ** (bands - 1)


def test_each_notice_matches_only_its_own_license(spark):
    cases = [
        (
            f"{joined(generate_words(n, n))}\n{notice}\n{joined(generate_words(-n, 20))}",
            [license_id],
        )
        for n, (license_id, notice) in enumerate(TEMPLATES)
    ]
    cases += [
        (
            joined(generate_words(1, 50_000))
            + " // RELEASED under\n// the mit license",
            ["MIT"],
        ),
        ("Released under the MIT License. " * 3000, ["MIT"]),
        (
            "Licensed under the Apache License, Version 2.0 or licensed under the MIT License.",
            ["Apache-2.0", "MIT"],
        ),
        ("/* SPDX-License-Identifier: GPL-2.0-only */ int main;", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: Zlib", []),
        (
            "He was licensed under the old rules; all rights were reserved to the MIT board.",
            [],
        ),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    expected = [(n, licenses) for n, (_, licenses) in enumerate(cases)]
    rows += [
        (None, "Released under CC0 1.0"),
        (9009, "Released under CC0 1.0"),
        *make_edge_case_rows(),
    ]
    expected += [
        (None, ["CC0-1.0"]),
        (9009, ["CC0-1.0"]),
        *((n, []) for n, _ in make_edge_case_rows()),
    ]
    actual = scan_licenses(make_df(spark, rows)).select("doc_id", "licenses").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_scan_of_edited_notices_matches_brute_force(spark, tiny_slices):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(9)
    notices = {f"L{size}": generate_words(size, size) for size in (3, 12, 27, 70)}
    rows, expected = [], []
    for doc_id in range(120):
        name = rng.choice(list(notices))
        edited = list(notices[name])
        for _ in range(rng.randint(0, 1 + len(edited) // 12)):
            edited[rng.randrange(len(edited))] = "x"
        words = (
            generate_words(1000 + doc_id, doc_id)
            + edited
            + generate_words(2000 + doc_id, 9)
        )
        rows.append((doc_id, joined(words)))
        notice_shingles = get_shingles(notices[name])
        positions = [
            i for i in range(len(words)) if tuple(words[i : i + 3]) in notice_shingles
        ]
        is_match = len(positions) >= 0.8 * len(notice_shingles)
        match = (
            (
                positions[0],
                positions[-1] + 3,
                name,
                len(positions) / len(notice_shingles),
            )
            if is_match
            else None
        )
        expected.append((doc_id, [match] * is_match))
    templates = [(name, joined(words)) for name, words in notices.items()]
    templates += [
        templates[0],
        ("short", "x"),
        ("empty", None),
        (None, joined(notices["L12"])),
    ]
    actual = scan_licenses(make_df(spark, rows), templates).collect()
    assert sorted((row.doc_id, sort_rows(row.matches)) for row in actual) == expected
    assert 30 < sum(len(matches) for _, matches in expected) < 110


def test_every_occurrence_of_a_notice_has_its_own_span(spark):
    bsd2_notice, bsd3_notice = (
        max((text for name, text in TEMPLATES if name == f"BSD-{n}-Clause"), key=len)
        for n in (2, 3)
    )
    gaps = (0, 1, 4, 300)
    notice = "Released under the MIT License."
    rows = [(gap, f"{notice} {joined(generate_words(gap, gap))} " * 20) for gap in gaps]
    rows += [
        (1000 + gap, f"{bsd2_notice} {joined(generate_words(gap, gap))} {bsd3_notice}")
        for gap in (0, 2000)
    ]
    matches_by_id = {
        row.doc_id: row.matches for row in scan_licenses(make_df(spark, rows)).collect()
    }
    for gap in gaps:
        starts = range(0, 20 * (5 + gap), 5 + gap)
        assert list(map(tuple, matches_by_id[gap])) == [
            (start, start + 5, "MIT", 1.0) for start in starts
        ]
    for doc_id in (1000, 3000):
        assert [match.license for match in matches_by_id[doc_id]] == [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ]
        assert matches_by_id[doc_id][0].end <= matches_by_id[doc_id][1].start


def test_empty_table_without_templates(spark):
    assert scan_licenses(make_df(spark, []), templates=()).collect() == []
