"""Substring deduplication using the seed-chain-align approach of genome aligners.

Seeds are the minimizers of a text's word n-grams (n = SEED_WORDS). Each is joined to its first
occurrence in the corpus, so the number of anchors grows linearly, not quadratically, with the
number of copies. Anchors are chained per document pair, and the chains are aligned word by word.

Joining only to first occurrences can miss a passage if each of its seeds also occurs in an earlier
text that contains just part of it. So where a range is fully anchored but not by a single match,
its passage-length windows are also joined, as long seeds.

This handles exact and lightly edited copies cheaply. The remaining text is matched against all
earlier documents using gapped seeds, at least one of which survives even at the maximum edit rate.
Each seed is checked against its first few sources, and joined to the rest only if still uncovered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from planremit.llm.anchors import PACKED_SEEDS_SCHEMA, find_earliest_anchors, pack_seeds
from planremit.llm.arrays import (
    TokenizedTexts,
    sizes_to_bounds,
    chunks,
    from_binary,
    mix64,
    bounds_to_segment_ids,
    phrase_hashes,
    concat_ranges,
    run_bounds,
    split_words,
    to_binary,
    find_word_offsets,
)
from planremit.llm.chaining import (
    Match,
    align_passages,
    build_collinear_chains,
    find_fuzzy_passage,
)
from planremit.llm.frames import (
    materialize_and_clean_shuffle,
    select_texts,
    use_small_arrow_batches,
)
from planremit.llm.gapped_seeds import (
    SEEDS_PER_BUCKET,
    find_gapped_anchors,
    compute_head_length,
    find_matched_seeds,
)
from planremit.llm.records import map_batches, map_records
from planremit.operators.skew import (
    fits_broadcast,
    lookup_join,
    salted_join,
    get_salt_count,
)

# One seed is selected per window of SEED_WORDS n-grams, so seeds cover a copy without gaps.
SEED_WORDS = 10
MIN_WORDS = 50
WORDS_PER_EDIT = 5
# How far an alignment may extend past its chains, in multiples of the minimum passage length.
MARGIN_PASSAGES = 4
# A gapped seed still uncovered after this many sources is joined to all remaining sources.
FIRST_SOURCES = 8

_MATCH_SCHEMA = ", ".join(f"{field} int" for field in Match._fields)
_CHAINS_SCHEMA = (
    f"doc_id long, source_id long, chains array<array<struct<{_MATCH_SCHEMA}>>>"
)
_PASSAGES_SCHEMA = f"doc_id long, source_id long, {_MATCH_SCHEMA}"
_WORD_BYTES = 4


def _pack_minimizers(
    words: TokenizedTexts, doc_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    counts = (np.diff(words.bounds) - SEED_WORDS + 1).clip(min=0)
    starts = concat_ranges(words.bounds[:-1], counts)
    bounds = sizes_to_bounds(counts)
    hashes = phrase_hashes(words.hashes, starts, starts + SEED_WORDS)
    # Store the position in the low 32 bits so that ties resolve to the leftmost minimum hash.
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    min_keys = keys.copy()
    for shift in range(1, SEED_WORDS):
        np.minimum(min_keys[:-shift], keys[shift:], out=min_keys[:-shift])
    minimizers = min_keys[
        concat_ranges(bounds[:-1], (counts - SEED_WORDS + 1).clip(min=0))
    ].astype(np.uint32)
    minimizers = minimizers[run_bounds(minimizers)[:-1]]
    doc_indices = bounds_to_segment_ids(np.searchsorted(minimizers, bounds))
    return pack_seeds(
        hashes[minimizers],
        doc_ids[doc_indices],
        minimizers - bounds[doc_indices],
        num_buckets,
    )


def _merge_anchors(anchors: pa.ListArray) -> Iterator[list[list[int]]]:
    """Merge each document's overlapping or adjacent anchors that share a source and diagonal."""
    bounds = sizes_to_bounds(anchors.value_lengths().to_numpy() // 4)
    rows = anchors.flatten().to_numpy().reshape(-1, 4)
    doc_indices = bounds_to_segment_ids(bounds)
    rows = rows[np.lexsort([rows[:, 1] << 32 | rows[:, 2], rows[:, 0], doc_indices])]
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = np.diff(doc_indices) | np.diff(rows[:, 0]) | np.diff(rows[:, 1])
    diagonals = np.cumsum(is_run_start) << 32
    is_run_start[1:] = (diagonals | rows[:, 2])[1:] > np.maximum.accumulate(
        diagonals | rows[:, 3]
    )[:-1]
    run_starts = np.flatnonzero(is_run_start)
    merged = np.column_stack(
        [rows[run_starts, :3], np.maximum.reduceat(rows[:, 3], run_starts)]
    )
    return (
        merged[start:end].tolist()
        for start, end in pairwise(np.searchsorted(run_starts, bounds))
    )


def _find_anchored_ranges(matches: list[list[int]], min_words: int) -> list[list[int]]:
    """Return ranges of at least `min_words` words in which every seed may have occurred earlier."""
    covered: list[list[int]] = []
    for start, end in sorted(match[2:] for match in matches):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    padded = (
        [max(start - SEED_WORDS + 1, 0), end + SEED_WORDS - 1] for start, end in covered
    )
    return [span for span in padded if span[1] - span[0] >= min_words]


def _pack_long_seeds(
    chunk: pa.RecordBatch, min_words: int, num_buckets: int
) -> pa.RecordBatch:
    words, bounds = from_binary(chunk["words"], np.uint32)
    seed_mask = np.zeros(len(words), bool)
    for (doc_start, doc_end), matches in zip(
        pairwise(bounds.tolist()), _merge_anchors(chunk["anchors"])
    ):
        needs_long_seed = seed_mask[doc_start : max(doc_end - min_words + 1, doc_start)]
        for start, end in _find_anchored_ranges(matches, min_words):
            needs_long_seed[start : end - min_words + 1] = True
        for _, _, start, end in matches:
            if end - start >= min_words:
                needs_long_seed[start : end - min_words + 1] = False
    starts = np.flatnonzero(seed_mask)
    doc_indices = bounds_to_segment_ids(np.searchsorted(starts, bounds))
    seeds = phrase_hashes(mix64(words.astype(np.uint64)), starts, starts + min_words)
    return pack_seeds(
        seeds,
        chunk["doc_id"].to_numpy()[doc_indices],
        starts - bounds[doc_indices],
        num_buckets,
    )


def _chain_anchors(batch: pa.RecordBatch) -> Iterator[dict]:
    """Build collinear anchor chains for each (document, source) pair."""
    for doc_id, matches in zip(
        batch["doc_id"].to_pylist(), _merge_anchors(batch["anchors"])
    ):
        by_source = defaultdict(list)
        for source_id, shift, start, end in matches:
            if source_id != doc_id:
                by_source[source_id].append(
                    Match(start, end, start + shift, end + shift)
                )
        for source_id, source_matches in by_source.items():
            yield {
                "doc_id": doc_id,
                "source_id": source_id,
                "chains": build_collinear_chains(source_matches),
            }


def _to_relative_chains(
    chains: pa.ListArray, origins: np.ndarray
) -> Iterator[list[list[Match]]]:
    """Yield each row's chains relative to `origins`, avoiding Arrow's slow nested-list conversion."""
    flat_chains = chains.flatten()
    row_bounds, bounds = (
        sizes_to_bounds(lists.value_lengths().to_numpy())
        for lists in (chains, flat_chains)
    )
    positions = np.column_stack(flat_chains.flatten().flatten())
    for origin, (row_start, row_end) in zip(origins, pairwise(row_bounds)):
        matches = list(
            map(
                Match._make,
                (positions[bounds[row_start] : bounds[row_end]] - origin).tolist(),
            )
        )
        chain_bounds = (bounds[row_start : row_end + 1] - bounds[row_start]).tolist()
        yield [matches[start:end] for start, end in pairwise(chain_bounds)]


def _unpack_excerpt_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the ids, `Match` field offsets, relative chains and texts of each excerpt pair."""
    for chunk in chunks([batch], "words"):
        doc_origins = chunk["origin"].to_numpy()
        source_origins = chunk["source_origin"].to_numpy()
        origins = np.column_stack(
            Match(
                doc_origins,
                doc_origins,
                source_origins,
                source_origins,
                np.zeros_like(doc_origins),
            )
        )
        pairs = chunk.select(
            ["doc_id", "source_id", "words", "source_words"]
        ).to_pylist()
        relative_chains = _to_relative_chains(chunk["chains"], origins)
        for pair, origin, chains in zip(pairs, origins.tolist(), relative_chains):
            texts = [
                memoryview(pair.pop(column)).cast("I")
                for column in ("words", "source_words")
            ]
            yield pair, origin, chains, texts


def _align_batch(
    batch: pa.RecordBatch, min_words: int, words_per_edit: float
) -> Iterator[dict]:
    for pair, origin, chains, texts in _unpack_excerpt_pairs(batch):
        for passage in align_passages(chains, *texts, min_words, words_per_edit):
            yield pair | dict(zip(Match._fields, map(add, passage, origin)))


def _slice_excerpt(prefix: str, margin: int) -> dict[str, Column]:
    """Slice one side's `words` to its chains plus `margin`; `origin` is the slice's word offset."""
    matches = flatten("chains")
    origin = greatest(array_min(matches[f"{prefix}start"]) - margin, lit(0))
    length = array_max(matches[f"{prefix}end"]) + margin - origin
    words = substring(f"{prefix}words", origin * _WORD_BYTES + 1, length * _WORD_BYTES)
    return {f"{prefix}origin": origin, f"{prefix}words": words}


def _excerpts(pairs: DataFrame, words: DataFrame, margin: int) -> DataFrame:
    """Join each document pair's chains to the surrounding words from both documents."""
    pairs = materialize_and_clean_shuffle(pairs, "chains")

    def prefilter_words(id_col: str) -> DataFrame:
        ids = materialize_and_clean_shuffle(
            pairs.select(col(id_col).alias("doc_id")).distinct(), "paired-ids"
        )
        return (
            words.join(broadcast(ids), "doc_id", "left_semi")
            if fits_broadcast(ids)
            else words
        )

    return salted_join(
        pairs.join(prefilter_words("doc_id"), "doc_id").withColumns(
            _slice_excerpt("", margin)
        ),
        prefilter_words("source_id").toDF("source_id", "source_words"),
        ["source_id"],
        spread_by=["doc_id"],
        slices=get_salt_count(pairs, ["source_id"]),
    ).withColumns(_slice_excerpt("source_", margin))


def _align_uncovered_heads(
    heads: DataFrame, words: DataFrame, min_words: int, words_per_edit: float
) -> DataFrame:
    """Align the seed heads not yet covered by a passage, trying each document's sources in order.

    Alignment stops early for a document when a head stays uncovered and may have `more` sources.
    Each such head then produces an `unsettled` row with its position as `start`.
    """
    head_length = compute_head_length(min_words, words_per_edit)
    doc_id, covered, stopped_early = None, set(), False

    def is_uncovered(position: int) -> bool:
        return not covered.issuperset(range(position, position + head_length))

    def align(batch: pa.RecordBatch) -> Iterator[dict]:
        nonlocal doc_id, stopped_early
        for (pair, origin, chains, texts), truncated_heads in zip(
            _unpack_excerpt_pairs(batch), batch["more"].to_pylist()
        ):
            if pair["doc_id"] != doc_id:
                doc_id, stopped_early = pair["doc_id"], False
                covered.clear()
            matches = [] if stopped_early else chains[0]
            for match in (
                match for match in matches if is_uncovered(origin[0] + match.start)
            ):
                if passage := find_fuzzy_passage(
                    match, *texts, min_words, words_per_edit
                ):
                    covered.update(
                        range(origin[0] + passage.start, origin[0] + passage.end)
                    )
                    match_fields = dict(zip(Match._fields, map(add, passage, origin)))
                    yield pair | match_fields | {"unsettled": False}
            for position in filter(is_uncovered, truncated_heads):
                stopped_early = True
                yield pair | {"start": position, "unsettled": True}

    doc_pos, source_pos = col("position"), col("source_position")
    match = struct(
        doc_pos, doc_pos + head_length, source_pos, source_pos + head_length, lit(0)
    ).cast(f"struct<{_MATCH_SCHEMA}>")
    pairs = heads.groupBy("doc_id", "source_id").agg(
        array(sort_array(collect_list(match))).alias("chains"),
        collect_set(when(col("more"), doc_pos)).alias("more"),
    )
    excerpts = _excerpts(pairs, words, MARGIN_PASSAGES * min_words)
    sorted_excerpts = excerpts.repartition("doc_id").sortWithinPartitions(
        "doc_id", "source_id"
    )
    return materialize_and_clean_shuffle(
        map_records(sorted_excerpts, align, f"{_PASSAGES_SCHEMA}, unsettled boolean"),
        "fuzzy-passages",
    )


def _find_fuzzy_passages(
    seeds: DataFrame, words: DataFrame, min_words: int, words_per_edit: float
) -> DataFrame:
    """Align each gapped seed against its sources in order, until it is covered or none remain."""
    thresholds = (min_words, words_per_edit)
    seed_keys = ["doc_id", "position"]
    heads = find_gapped_anchors(seeds, seeds, *thresholds, first=FIRST_SOURCES)
    first_pass = _align_uncovered_heads(heads, words, *thresholds)
    unresolved = (
        first_pass.filter("unsettled").select("doc_id", "start").toDF(*seed_keys)
    )
    if unresolved.isEmpty():
        return first_pass.drop("unsettled")

    retry_ids = materialize_and_clean_shuffle(
        unresolved.select("doc_id").distinct(), "unsettled-ids"
    )
    heads = lookup_join(heads, retry_ids, ["doc_id"], "left_semi").withColumn(
        "more", lit(False)
    )
    all_source_heads = find_gapped_anchors(
        lookup_join(seeds, unresolved, seed_keys, "left_semi"), seeds, *thresholds
    )
    heads = lookup_join(heads, unresolved, seed_keys, "left_anti").unionByName(
        all_source_heads
    )
    resolved = lookup_join(first_pass, retry_ids, ["doc_id"], "left_anti")
    return resolved.unionByName(_align_uncovered_heads(heads, words, *thresholds)).drop(
        "unsettled"
    )


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    words_per_edit: float = WORDS_PER_EDIT,
) -> DataFrame:
    """Find passages of at least `min_words` words that also occur in a document with a lower id.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A passage may have one
    insertion, deletion or substitution per `words_per_edit` words. Exact duplicates are found in
    full. A fuzzy duplicate starts and ends with unchanged words and is found wherever its edits
    fall, excluding any ends that exceed the edit rate on their own or are too short to hold a seed
    next to a passage already found. Returns `doc_id`, `source_id`, the word offsets `start` and
    `end` (exclusive), `source_start`, `source_end` and `edits`. Passages may overlap.

    Repeats within a document are ignored, and null or short texts have no passages. Duplicate rows
    count once. Rows with a null id, or an id that maps to several distinct texts, are excluded.
    """
    if min_words < 3 * SEED_WORDS or words_per_edit <= 1:
        raise ValueError(
            f"need {3 * SEED_WORDS} words a passage and more than one word an edit"
        )
    use_small_arrow_batches(documents.sparkSession)
    texts = select_texts(documents).filter(isnotnull("doc_id"))
    version_counts = (
        texts.select("doc_id", xxhash64("text")).distinct().groupBy("doc_id").count()
    )
    ambiguous_ids = materialize_and_clean_shuffle(
        version_counts.filter("count > 1").select("doc_id"), "ambiguous-ids"
    )
    texts = lookup_join(texts, ambiguous_ids, ["doc_id"], "left_anti")

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = split_words(chunk["text"])
            packed = to_binary(words.hashes.astype(np.uint32), words.bounds)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "words": packed})

    words = materialize_and_clean_shuffle(
        map_batches(texts, hash_words, "doc_id long, words binary").distinct(), "words"
    )
    total_words = (
        words.select(F.sum(octet_length("words"))).first()[0] or 0
    ) // _WORD_BYTES
    # Minimizer density is about 2 / SEED_WORDS.
    num_buckets = 2 * total_words // (SEED_WORDS * SEEDS_PER_BUCKET) + 1

    def extract_short_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield _pack_minimizers(
                split_words(chunk["text"]), chunk["doc_id"].to_numpy(), num_buckets
            )

    def extract_long_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pack_long_seeds(chunk, min_words, num_buckets)
            for chunk in chunks(batches, "words")
        )

    anchors = find_earliest_anchors(
        map_batches(texts, extract_short_seeds, PACKED_SEEDS_SCHEMA), SEED_WORDS
    )
    long_seeds = map_batches(
        words.join(anchors, "doc_id"), extract_long_seeds, PACKED_SEEDS_SCHEMA
    )
    long_anchors = find_earliest_anchors(long_seeds, min_words)
    anchors = anchors.join(
        long_anchors.toDF("doc_id", "further"), "doc_id", "left"
    ).select("doc_id", concat("anchors", coalesce("further", array())).alias("anchors"))
    margin = MARGIN_PASSAGES * min_words
    excerpts = _excerpts(
        map_records(anchors, _chain_anchors, _CHAINS_SCHEMA), words, margin
    )
    near_exact = map_records(
        excerpts, lambda x: _align_batch(x, min_words, words_per_edit), _PASSAGES_SCHEMA
    )
    near_exact = materialize_and_clean_shuffle(near_exact, "close-passages")

    covered = near_exact.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("covered")
    )
    seeds = find_matched_seeds(
        words,
        total_words,
        materialize_and_clean_shuffle(covered, "covered"),
        min_words,
        words_per_edit,
    )
    return near_exact.unionByName(
        _find_fuzzy_passages(seeds, words, min_words, words_per_edit)
    )


def _remove_passages(batch: pa.RecordBatch) -> Iterator[dict]:
    for chunk in chunks([batch]):
        (bounds, _, starts, _), text_offset = find_word_offsets(chunk["text"]), 1
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        rows = chunk.drop_columns("text").to_pylist()
        for row, text, (doc_start, doc_end) in zip(
            rows, texts, pairwise(bounds.tolist())
        ):
            segments = []
            byte_pos = 0
            word_pos = 0
            n_removed = 0
            for passage in row["passages"]:
                start = max(passage["start"], word_pos)
                end = passage["end"]
                if start < end:
                    segments.append(
                        text[byte_pos : starts[doc_start + start] - text_offset]
                    )
                    byte_pos = (
                        starts[doc_start + end] - text_offset
                        if doc_start + end < doc_end
                        else len(text)
                    )
                    word_pos, n_removed = end, n_removed + end - start
            text_offset += len(text) + 2
            text = b"".join([*segments, text[byte_pos:]])
            yield row | {
                "text": text,
                "n_words": doc_end - doc_start,
                "n_removed": n_removed,
            }


def _group_by_document(passages: DataFrame) -> DataFrame:
    """Collect the duplicate `passages` per `doc_id`; source-only documents get an empty list."""
    passage = struct(*Match._fields, "source_id").alias("passage")
    source_row = struct(col("source_id").alias("doc_id"), lit(None).alias("passage"))
    return (
        passages.select(inline(array(struct("doc_id", passage), source_row)))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("passage")).alias("passages"))
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    words_per_edit: float = WORDS_PER_EDIT,
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, including their trailing whitespace.

    For every row, returns `doc_id`, the remaining `text` (empty for null), `n_words` before
    removal, `n_removed`, the sorted `passages`, and `shares_passage`. The flag is true for both
    documents in a match, including the earliest one, which keeps its text.
    """
    passages = find_repeated_passages(documents, min_words, words_per_edit)
    passages = materialize_and_clean_shuffle(_group_by_document(passages), "passages")
    texts = salted_join(
        select_texts(documents), passages, ["doc_id"], "left", spread_by=["doc_id"]
    )
    passages_type = passages.schema["passages"].dataType.simpleString()
    texts = texts.withColumn("shares_passage", isnotnull("passages"))
    return map_records(
        texts.withColumn("passages", coalesce("passages", array())),
        _remove_passages,
        "doc_id long, text string, n_words long, n_removed long, "
        f"passages {passages_type}, shares_passage boolean",
    )
