"""Detect benchmark contamination in a corpus with a prefix-filtered set join in pure Spark SQL.

A benchmark window is a sequence of word shingles. A document contains the window only if it
contains every shingle, so with shingles ordered by corpus frequency the prefix filter needs only
the rarest one as the join key. Length and positional filters then prune candidates where the
document's run of benchmark shingles cannot fit the window, and the rest are verified shingle by
shingle. The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from planremit.llm.frames import (
    ascii_lower,
    row_key,
    materialize_and_clean_shuffle,
    sanitized_text,
    drop_rows_by_key,
)
from planremit.operators.skew import lookup_join, salted_join

# All non-alphanumeric ASCII characters. Java regexes match a character list faster than ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WINDOW_WORDS = 13
MIN_PERCENT = 5
SHINGLE_WORDS = 5
# Bloom filter rows, 64 bits each. The false positive rate is about 1% at five million shingles.
FILTER_SLOTS = 1 << 20


def _words() -> Column:
    tokens = split(ascii_lower(sanitized_text()), f"[{SEPARATORS}]+")
    return array_remove(tokens, "").alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each `item`'s distinct windows as a `window` key and `shingles` of `width` words."""
    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
    width = least(size(words), lit(SHINGLE_WORDS))
    shingles = transform(
        sequence(lit(1), size(words) - width + 1),
        lambda start: concat_ws(" ", F.slice(words, start, width)),
    )
    return (
        benchmark.select(col("item_id").cast("string").alias("item"), _words())
        .filter(size(words) > 0)
        .select("item", words, explode(starts).alias("start"))
        .select("item", F.slice(words, col("start"), window_words).alias("words"))
        .distinct()
        .select(
            "item",
            unhex(md5(concat_ws(" ", words))).alias("window"),
            width.alias("width"),
            shingles.alias("shingles"),
        )
    )


def _bloom_filter_probe(words: Column) -> dict[str, Column]:
    """Hash a shingle's `words` to a Bloom filter `slot` and a `mask` with up to four bits set."""
    hashed = xxhash64(words)
    bit_positions = (
        shiftright(hashed, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return {"slot": pmod(hashed, lit(FILTER_SLOTS)), "mask": mask}


def _scan_candidate_shingles(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Scan the corpus once for candidate benchmark shingles, plus one `head` row per document.

    The Bloom filter has at most FILTER_SLOTS rows for any benchmark, so it is broadcast and no text
    is shuffled. It is probed with word arrays, and only hits are concatenated into strings.
    """
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [1]
    bloom_filter = (
        windows.select(explode("shingles").alias("shingle"))
        .withColumns(_bloom_filter_probe(split("shingle", " ")))
        .groupBy("slot")
        .agg(bit_or("mask").alias("bits"))
    )
    position = col("position")
    width = col("width")
    shingle_words = F.slice("words", position + 1, width)
    in_filter = col("bits").bitwiseAND(col("mask")) == col("mask")
    is_candidate = in_filter & (position + width <= col("n_words"))
    is_head = (coalesce(position, lit(0)) == 0) & (width == widths[0])
    return (
        documents.select(row_key(), _words())
        .select("*", explode(lit(widths)).alias("width"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("n_words", size("words").cast("long"))
        .withColumns(_bloom_filter_probe(shingle_words))
        .join(broadcast(bloom_filter), "slot", "left")
        .filter(is_candidate | is_head)
        .select(
            "row_key",
            "n_words",
            width,
            position,
            when(is_candidate, concat_ws(" ", shingle_words)).alias("shingle"),
            is_head.alias("head"),
        )
    )


def _select_rarest_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return the rarest `shingle` and its `offset` per distinct window whose shingles all occur."""
    window_shingles = (
        windows.select("window", "shingles")
        .distinct()
        .select("*", posexplode("shingles").alias("offset", "shingle"))
    )
    with_counts = salted_join(
        window_shingles, shingles.groupBy("shingle").count(), ["shingle"]
    )
    return (
        with_counts.groupBy("window", "shingles")
        .agg(
            F.min(struct("count", "shingle", "offset")).alias("rarest"),
            count("*").alias("n"),
        )
        .filter(col("n") == size("shingles"))
        .select("window", "shingles", "rarest.shingle", "rarest.offset")
    )


def _find_window_occurrences(
    shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the `start` and `end` word offsets of every full window match in each document."""
    radius = max(window_words - SHINGLE_WORDS, 0)
    doc_spec = Window.partitionBy("row_key", "width").orderBy("position")
    run_spec = Window.partitionBy("row_key", "width", "run").orderBy("position")
    with_context = (
        shingles.select("row_key", "width", "position", "shingle")
        .distinct()
        .withColumn("run", col("position") - row_number().over(doc_spec))
        .withColumn("before", least(row_number().over(run_spec) - 1, lit(radius)))
        .withColumn(
            "context",
            collect_list("shingle").over(run_spec.rowsBetween(-radius, radius)),
        )
    )
    n_shingles = size("shingles")
    context_size = size("context")
    first_idx = col("before") - col("offset")
    start = col("position") - col("offset")
    within_bounds = (
        (n_shingles <= context_size)
        & (first_idx >= 0)
        & (first_idx + n_shingles <= context_size)
    )
    is_match = F.slice("context", first_idx + 1, n_shingles) == col("shingles")
    return (
        lookup_join(with_context, prefixes, ["shingle"])
        .filter(when(within_bounds, is_match))
        .select(
            "row_key",
            "window",
            start.alias("start"),
            (start + n_shingles + col("width") - 1).alias("end"),
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences into disjoint `spans` and count the words they cover."""
    doc_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", coalesce(col("start") > prev_max_end, lit(True))
        )
        .withColumn("span", count_if("opens").over(doc_spec))
        .groupBy("row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _compute_overlap(
    documents: DataFrame, benchmark: DataFrame, window_words: int, min_percent: int
) -> DataFrame:
    windows = materialize_and_clean_shuffle(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    scanned = materialize_and_clean_shuffle(
        _scan_candidate_shingles(documents, windows), "benchmark-shingles"
    )
    shingles = scanned.filter(col("shingle").isNotNull())
    prefixes = materialize_and_clean_shuffle(
        _select_rarest_shingles(windows, shingles), "benchmark-prefixes"
    )
    occurrences = materialize_and_clean_shuffle(
        _find_window_occurrences(shingles, prefixes, window_words),
        "benchmark-occurrences",
    )
    matched_items = (
        lookup_join(occurrences, windows.select("window", "item"), ["window"])
        .groupBy("row_key")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        scanned.filter("head")
        .join(_merge_spans(occurrences), "row_key", "left")
        .join(matched_items, "row_key", "left")
        .select(
            "row_key",
            "row_key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array()).alias("items"),
            coalesce("spans", array()).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Measure each document's benchmark overlap, matching on `window_words` consecutive words.

    `benchmark` has columns `item_id` and `text`; an item shorter than `window_words` is a single
    window. Returns one row per input row with `doc_id`, `n_words`, `n_hit` (words covered by a
    match), `items` (matched item ids as sorted strings), `spans` (word offsets, end exclusive) and
    `contaminated` (whether at least `min_percent` of the words match).

    Null and empty texts in either input have no words and never match. An item with a null id
    counts toward `n_hit` but is omitted from `items`, and duplicate items are listed once.
    Documents with null or duplicate ids are each evaluated on their own text.
    """
    return _compute_overlap(documents, benchmark, window_words, min_percent).drop(
        "row_key"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    overlap = _compute_overlap(documents, benchmark, window_words, min_percent)
    return drop_rows_by_key(documents, overlap.filter("contaminated"))
