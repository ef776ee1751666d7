"""Test pattern- and entropy-based secret detection. All credentials here are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from planremit.llm.secret_scan import peak_entropy, scan_secrets
from tests.llm.corpus import make_df, sort_rows, make_edge_case_rows

# Secret kind -> (regex, capture group to measure, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *":= '\"\n😀é",
    "Token",
    "api_key",
    "ſecret",
    "passwd=",
    "AKIA",
    "Q7ZX29M",
    "0f3a9c1e",
]


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, range(1, 16), k=40))) for n in range(300)
    ]
    rows += [
        (400, "token=secret: abcdefghijklmn"),
        (401, 'PASSWORD\' = "elevenchars" apikey:twelve_chars'),
        (402, "0f3a9c1e0f3a9c1e " * 20_000),
        *make_edge_case_rows(),
    ]
    findings = scan_secrets(make_df(spark, rows)).collect()
    actual = [
        (n, [tuple(span) for span in spans if span.kind in RULES])
        for n, spans in findings
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_pattern_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(RULES)


def test_peak_entropy_matches_maximum_over_sliding_windows(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh"[: 1 + n % 8], k=8 + n)) for n in range(60)]
    entropy_df = make_df(spark, list(enumerate(texts))).select(
        "text", peak_entropy(col("text"), "abcdefgh", 8)
    )
    for text, peak in entropy_df.collect():
        expected = max(
            entropy(text[start : start + 8]) for start in range(len(text) - 7)
        )
        assert peak == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_unknown_key_formats_and_allowlist_suppresses_false_positives(
    spark,
):
    key = "zQ8vN2kLp5XwR7mY4tBj9HsG"
    texts = [
        f"é bearer {key}.",
        f"{'x' * 90}{key}{'x' * 90}",
        "9F3B7A1C5E08D2649BD7F3A1",
        f"sha256-{key}",
        "3f2b8c1e-9a47-4d05-b6e2-7c1f0a9d8e35",
        "uncopyrightablewxzjkvfq getQuickBrownFoxJumpsLazyDog 73061584927-30615849273",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
    ]
    documents = make_df(spark, list(enumerate(texts)))
    findings = {
        n: list(map(tuple, spans))
        for n, spans in scan_secrets(documents).collect()
        if spans
    }
    assert findings.pop(2)[0] == ("entropy_hex", 0, 24)
    assert findings == {0: [("entropy_base64", 9, 33)], 1: [("entropy_base64", 0, 204)]}
    assert all(spans for _, spans in scan_secrets(documents, allowed=()).collect())


def test_empty_table(spark):
    assert scan_secrets(make_df(spark, [])).collect() == []
