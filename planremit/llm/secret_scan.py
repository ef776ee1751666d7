"""Credential detection using regex patterns and sliding-window Shannon entropy.

The scan is a single Spark SQL expression per text, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from planremit.llm.frames import select_texts


@dataclass(frozen=True)
class SecretPattern:
    """Rule that flags matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Rule that flags runs of `alphabet` in which a sliding `window` reaches `min_bits` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# A random 20-character string has about 3.4 bits of entropy per character in hex, 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOWLIST_PATTERNS = (
    r"^[0-9_/-]+$",  # numbers and dates
    r"^(?!.*[A-Z]{2})[A-Za-z_/-]+$",  # words, paths and camel-case names
    r"^[A-Z_/-]+$",  # constants and all-caps text
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|0123456789|abcdefghij",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), body)[0]


def _prefix_sums(numbers: Column, size: Column) -> Column:
    """Compute prefix sums by doubling, since appending to an array in a fold is quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(sequence(lit(0), log2(size).cast("int")), numbers, add_shifted)


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return code point spans of the leftmost non-overlapping matches that satisfy `predicate`."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )

        def build_span(end: Column, value: Column) -> Column:
            start = end - length(value)
            span = struct(
                lit(kind).alias("kind"), start.alias("start"), end.alias("end")
            )
            return when(predicate(value), span)

        spans = zip_with(
            _prefix_sums(segment_lengths, F.size(matches)), matches, build_span
        )
        valid_spans = F.filter(spans, lambda span: span.isNotNull())
        return when(F.size(matches) > 0, valid_spans).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive characters.

    Counts are updated incrementally as characters enter and leave the window. The entropy is
    `log2(window) - load / window`, where `load` is the sum of `c * log2(c)` over the counts `c`.
    """

    def compute_load_increment(count: Column) -> Column:
        return (count + 1) * log2(count + 1) - count * log2(greatest(count, lit(1)))

    def slide_window(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        counts = transform(
            state["counts"],
            lambda n, code: n
            + (code == entering).cast("int")
            - (code == leaving).cast("int"),
        )
        decrement = when(
            leaving >= 0, compute_load_increment(get(state["counts"], leaving) - 1)
        ).otherwise(0.0)
        delta = compute_load_increment(get(state["counts"], entering)) - decrement
        load = state["load"] + when(entering != leaving, delta).otherwise(0.0)
        min_load = least(state["least"], when(step["full"], load))
        return struct(
            counts.alias("counts"), load.alias("load"), min_load.alias("least")
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("entering"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaving"),
                (i >= window - 1).alias("full"),
            ),
        )

    codes = transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1)
    initial_state = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0.0).alias("load"),
        lit(None).cast("double").alias("least"),
    )
    return (
        math.log2(window)
        - aggregate(_let(codes, build_steps), initial_state, slide_window)["least"]
        / window
    )


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return an array of (`kind`, `start`, exclusive `end`) spans, sorted by start then rule order.

    The `allowed` patterns suppress entropy findings only; secret pattern matches are always
    reported. Spans of different kinds may overlap.
    """

    def find_pattern_spans(rule: SecretPattern) -> Column:
        def meets_min_length(value: Column) -> Column:
            return (
                length(regexp_extract(value, rule.pattern, rule.group))
                >= rule.min_length
            )

        return _find_match_spans(text, rule.kind, rule.pattern, meets_min_length)

    def find_entropy_spans(rule: CharacterClass) -> Column:
        def is_likely_secret(value: Column) -> Column:
            is_allowlisted = value.rlike(
                "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"
            )
            return ~is_allowlisted & (
                peak_entropy(value, rule.alphabet, rule.window) >= rule.min_bits
            )

        return _find_match_spans(
            text,
            rule.kind,
            f"[{re.escape(rule.alphabet)}]{{{rule.window},}}",
            is_likely_secret,
        )

    spans = concat(
        *map(find_pattern_spans, patterns), *map(find_entropy_spans, char_classes)
    )
    indexed_spans = transform(
        spans, lambda span, i: struct(span["start"], i.alias("at"), span.alias("span"))
    )
    return sort_array(indexed_spans)["span"]


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return `doc_id` and `spans` (see `secret_spans`) for every row, regardless of its id.

    Null or empty texts have no spans. Texts are scanned in full, without truncation.
    """
    spans = secret_spans(col("text"), patterns, char_classes, allowed)
    return select_texts(documents).select("doc_id", spans.alias("spans"))
