"""Detect license notices with MinHash LSH over sliding windows, using only Spark SQL.

Templates are grouped into size classes, each with a `stride` of at least the template length.
Windows are two strides long and advance by one stride, so every notice fits entirely in one window.
Each window keeps only the shingles in its size class's template vocabulary, since other shingles do
not affect containment. This eliminates nearly all windows and gives a lower bound on the Jaccard
similarity of a true match, which determines the number of LSH bands.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    log1p,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from planremit.llm.frames import row_key, materialize_and_clean_shuffle, sanitized_text
from planremit.llm.license_templates import TEMPLATES
from planremit.operators.skew import lookup_join

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
# A notice can be longer than its template by this factor and still fit in one window.
INSERTION_ALLOWANCE = 1.25


def _words() -> Column:
    return regexp_extract_all(lower(sanitized_text()), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _hash_shingle(position: Column) -> Column:
    return xxhash64(
        *(get("words", position + offset) for offset in range(SHINGLE_WORDS))
    )


def bands_needed(similarity: Column, miss_probability: float) -> Column:
    """Return the minimum band count for a miss rate of at most `miss_probability` at `similarity`."""
    bands = math.log(miss_probability) / log1p(-F.pow(similarity, ROWS_PER_BAND))
    return when(similarity < 1, ceil(bands)).otherwise(1).cast("int")


def _prepare_templates(templates: DataFrame, min_containment: float) -> DataFrame:
    """Shingle each template and compute its `stride`.

    `wording` holds all shingles in order, `wanted` holds the distinct shingles, and `needed` is the
    minimum number of distinct shingles for a match.
    """
    word_count = size("words")
    shingles = transform(sequence(lit(0), word_count - SHINGLE_WORDS), _hash_shingle)
    stride = F.pow(lit(2), ceil(log2(word_count * INSERTION_ALLOWANCE))).cast("int")
    return (
        templates.select("license", _words())
        .filter(col("license").isNotNull() & (word_count >= SHINGLE_WORDS))
        .distinct()
        .select(
            xxhash64("license", "words").alias("template"),
            "license",
            shingles.alias("wording"),
            array_distinct(shingles).alias("wanted"),
            stride.alias("stride"),
        )
        .withColumn("needed", ceil(size("wanted") * min_containment - 1e-9))
    )


def _build_size_classes(
    templates: DataFrame, vocabulary: DataFrame, miss_probability: float
) -> DataFrame:
    """Compute each stride's minimum shingle count (`fewest`) and worst-case number of `bands`."""
    max_window_size = least(2 * col("stride"), col("count"))
    similarity = col("needed") / (max_window_size + size("wanted") - col("needed"))
    return (
        templates.join(vocabulary.groupBy("stride").count(), "stride")
        .groupBy("stride")
        .agg(
            F.min("needed").alias("fewest"),
            bands_needed(F.min(similarity), miss_probability).alias("bands"),
        )
    )


def _find_candidate_windows(
    documents: DataFrame, vocabulary: DataFrame, size_classes: DataFrame
) -> DataFrame:
    """Return windows with enough template `shingles` to match, with their positions in `places`."""
    stride_index = floor(col("position") / col("stride"))
    shingles = (
        documents.select(row_key(), _words())
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("row_key", "position", _hash_shingle(col("position")).alias("shingle"))
    )
    return (
        lookup_join(shingles, vocabulary, ["shingle"])
        .withColumn("window", explode(array(stride_index - 1, stride_index)))
        .groupBy("row_key", "stride", "window")
        .agg(collect_set(struct("position", "shingle")).alias("places"))
        .withColumn("shingles", sort_array(array_distinct("places.shingle")))
        .join(
            broadcast(size_classes), "stride"
        )  # Small table: one row per power of two
        .filter(size("shingles") >= col("fewest"))
        .select("row_key", "stride", "bands", "shingles", "places")
    )


def _explode_band_keys(shingle_sets: DataFrame, column: str) -> DataFrame:
    """Explode each set into one row per LSH band, hashing its MinHash values into `band_key`."""

    def minhash(row: int) -> Column:
        return array_min(transform(column, lambda x: xxhash64("band", lit(row), x)))

    return (
        shingle_sets.withColumn("band", explode(sequence(lit(1), "bands")))
        .withColumn("band_key", xxhash64("stride", *map(minhash, range(ROWS_PER_BAND))))
        .drop("band", "bands")
    )


def _verify_windows(
    windows: DataFrame, templates: DataFrame, size_classes: DataFrame
) -> DataFrame:
    """Match templates to deduplicated windows, so a common notice is looked up only once."""
    index = _explode_band_keys(
        templates.join(broadcast(size_classes), "stride"), "wanted"
    )
    index = materialize_and_clean_shuffle(
        index.select("band_key", "template"), "license-bands"
    )
    probes = _explode_band_keys(
        windows.select("stride", "bands", "shingles").distinct(), "shingles"
    )
    candidates = (
        lookup_join(probes, index, ["band_key"])
        .select("shingles", "template")
        .distinct()
    )
    return (
        lookup_join(candidates, templates, ["template"])
        .withColumn("found", array_intersect("wanted", "shingles"))
        .filter(size("found") >= col("needed"))
        .select("stride", "shingles", "template", "license", "wording", "needed")
    )


def _split_occurrences() -> Column:
    """Split a window's shingle hits (`places`) wherever the template restarts after a match."""

    def has_enough_shingles(hits: Column) -> Column:
        return size(array_distinct(hits["shingle"])) >= col("needed")

    def make_state(completed: Column, current: Column) -> Column:
        return struct(completed.alias("done"), current.alias("current"))

    def add_hit(acc: Column, hit: Column) -> Column:
        completed, current = acc["done"], acc["current"]
        last_position = array_position(
            "wording", try_element_at(current, lit(-1))["shingle"]
        )
        remaining = F.slice("wording", last_position.cast("int") + 1, size("wording"))
        is_restart = ~array_contains(remaining, hit["shingle"]) & has_enough_shingles(
            current
        )
        split_state = make_state(array_append(completed, current), array(hit))
        return when(is_restart, split_state).otherwise(
            make_state(completed, array_append(current, hit))
        )

    def finish(acc: Column) -> Column:
        completed, trailing = acc["done"], acc["current"]
        last = try_element_at(completed, lit(-1))
        # Trailing hits that share no shingles with the last notice are an out-of-order part of it.
        merged = array_append(
            F.slice(completed, 1, size(completed) - 1), concat(last, trailing)
        )
        return (
            when(has_enough_shingles(trailing), array_append(completed, trailing))
            .when(arrays_overlap(last["shingle"], trailing["shingle"]), completed)
            .otherwise(merged)
        )

    initial_state = make_state(F.slice(array("places"), 1, 0), F.slice("places", 1, 0))
    return aggregate("places", initial_state, add_hit, finish)


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return one `match` struct per template occurrence in each matching window."""

    def is_not_excess_repeat(hit: Column, index: Column) -> Column:
        def count_occurrences(shingles: Column) -> Column:
            return size(shingles) - size(array_remove(shingles, hit["shingle"]))

        suffix = F.slice("places.shingle", index + 1, size("places"))
        return count_occurrences(suffix) <= count_occurrences(col("wording"))

    template_hits = F.filter(
        "places", lambda hit: array_contains("wording", hit["shingle"])
    )
    matched_shingles = sort_array(array_distinct("places.shingle"))
    match = struct(
        F.filter("places", is_not_excess_repeat)[0]["position"].alias("start"),
        (array_max("places.position") + SHINGLE_WORDS).alias("end"),
        "license",
        (size(matched_shingles) / size(array_distinct("wording"))).alias("containment"),
        matched_shingles.alias("found"),
        "template",
    )
    return (
        matches.withColumn("places", sort_array(template_hits))
        .withColumn("places", explode(_split_occurrences()))
        .select("row_key", match.alias("match"))
    )


def _spans_overlap(left: Column, right: Column) -> Column:
    return (left["start"] < right["end"]) & (right["start"] < left["end"])


def _deduplicate_overlapping_matches(matches: Column) -> Column:
    """Deduplicate overlapping matches of the same template.

    Prefer the highest containment, then the shortest span, then the earliest start.
    """

    def sort_key(match: Column) -> Column:
        return struct(
            -match["containment"], match["end"] - match["start"], match.alias("match")
        )

    def append_if_unique(acc: Column, match: Column) -> Column:
        is_duplicate = exists(
            acc,
            lambda x: (x["template"] == match["template"]) & _spans_overlap(x, match),
        )
        return when(is_duplicate, acc).otherwise(array_append(acc, match))

    ranked = sort_array(transform(matches, sort_key))["match"]
    return aggregate(ranked, F.slice(matches, 1, 0), append_if_unique)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Collect each document's template matches, dropping those subsumed by a stronger match."""

    def score(match: Column) -> Column:
        return struct(
            match["containment"].alias("share"), size(match["found"]).alias("size")
        )

    def is_not_subsumed(match: Column) -> Column:
        def is_subsumed_by(other: Column) -> Column:
            shared_count = size(array_intersect(match["found"], other["found"]))
            exclusive_count = size(match["found"]) - shared_count
            # A partial match needs more exclusive shingles than one incidental word would add.
            tolerance = when(match["containment"] < 1, SHINGLE_WORDS - 1).otherwise(0)
            is_outranked = _spans_overlap(match, other) & (score(other) > score(match))
            return is_outranked & (shared_count > 0) & (exclusive_count <= tolerance)

        return ~exists("matches", is_subsumed_by)

    best_matches = transform(
        F.filter("matches", is_not_subsumed),
        lambda x: x.dropFields("found", "template"),
    )
    # Gaps and islands: compare matches only within a group of overlapping spans.
    window_spec = Window.partitionBy("row_key").orderBy("match.start")
    prev_max_end = F.max("match.end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _locate_matches(matches)
        .withColumn("apart", col("match.start") >= prev_max_end)
        .withColumn("stretch", count_if("apart").over(window_spec))
        .groupBy("row_key", "stretch")
        .agg(collect_set("match").alias("matches"))
        .withColumn("matches", _deduplicate_overlapping_matches(col("matches")))
        .select("row_key", explode(best_matches).alias("match"))
        .groupBy("row_key")
        .agg(sort_array(collect_set("match")).alias("matches"))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Detect license notices in each document using (license, notice text) templates.

    A window matches if it contains at least `min_containment` of a template's three-word shingles,
    ignoring case and punctuation. The LSH false negative rate is at most `miss_probability`.

    Returns one row per input row, regardless of its id, with `doc_id`, the sorted `licenses` and
    `matches`. Each match has `start` and `end` word offsets, `license` and `containment`. Every
    non-overlapping occurrence of a template is reported, as are all templates tied for a location.
    Null and empty texts have no matches. Templates with a null license or fewer than three words
    are ignored.
    """
    pairs = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = documents.sparkSession.range(1).select(explode(pairs).alias("pair"))
    templates_df = templates_df.selectExpr("pair[0] AS license", "pair[1] AS text")
    prepared = materialize_and_clean_shuffle(
        _prepare_templates(templates_df, min_containment), "license-templates"
    )
    vocabulary = prepared.select(
        "stride", explode("wanted").alias("shingle")
    ).distinct()
    vocabulary = materialize_and_clean_shuffle(vocabulary, "license-shingles")
    size_classes = materialize_and_clean_shuffle(
        _build_size_classes(prepared, vocabulary, miss_probability), "license-classes"
    )
    windows = materialize_and_clean_shuffle(
        _find_candidate_windows(documents, vocabulary, size_classes), "license-windows"
    )
    verified = materialize_and_clean_shuffle(
        _verify_windows(windows, prepared, size_classes), "license-matches"
    )
    best_matches = _select_best_matches(
        lookup_join(windows, verified, ["stride", "shingles"])
    )
    return (
        documents.select(row_key())
        .join(best_matches, "row_key", "left")
        .withColumn("matches", coalesce("matches", array()))
        .select(
            "row_key.doc_id",
            sort_array(array_distinct("matches.license")).alias("licenses"),
            "matches",
        )
    )
