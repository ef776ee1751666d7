"""Gapped seed matching: find earlier sources of passages that match within a given edit rate.

A seed is a *head* of a few exactly matching words followed by a *tail* of the same length with at
most one edit. A passage with no seed needs one edit per head length, except for the last two. The
head is chosen short enough that this exceeds the edit rate, so every qualifying passage contains a
seed. Two tails match if they are equal after deleting one word from each.

Seeds from all positions are shuffled into buckets, where unmatched seeds are dropped. The rest are
joined in tiles together with their context words. Within a tile, each probe is first checked
against hundreds of sources at once with a bigram filter. The remaining pairs pass through
increasingly precise word-count filters and are finally verified by edit distance. The cost is
quadratic in the occurrences of a line, or a run of one repeated word, that is too short to be a
passage. A probe can be limited to its first few sources to avoid an all-pairs comparison within a
group of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    dense_rank,
    lit,
    pmod,
    struct,
)

from planremit.llm.arrays import (
    GOLDEN_RATIO_64,
    chunks,
    from_binary,
    loads,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    run_bounds,
    to_binary,
)
from planremit.llm.frames import materialize_and_clean_shuffle
from planremit.llm.records import map_batches
from planremit.llm.tiles import apply_in_tiles
from planremit.operators.skew import fits_broadcast

# A tail is packed into 32 bits, one byte per word. A shorter head than necessary loses no matches.
MAX_HEAD_WORDS = 4
# Buckets are shuffled in several passes so that only a fraction of the seeds is on disk at a time.
NUM_PASSES = 4
SEEDS_PER_BUCKET = 250_000
KEY_ROWS = 1024
TILE_ROWS = 16_384

_STEP_ROWS = 512
_CODES = 4096
_BIGRAM_BITS = 21
# Words are counted in blocks short enough for each count to fit in four bits.
_BLOCK_WORDS = 15
_BINS = 16
# A probe searches for earlier occurrences. An opening probe has no probe immediately before it.
_PROBE, _OPENING = 1, 2
_FIELDS = {
    "head": np.int32,
    "tail": np.int32,
    "before": np.int32,
    "doc_id": np.int64,
    "position": np.int32,
    "role": np.int8,
}
_PACKED_SEEDS_SCHEMA = "bucket long, " + ", ".join(f"{name} binary" for name in _FIELDS)
_MATCHED_SEEDS_SCHEMA = "head int, tail int, before int, doc_id long, position int, role byte, source boolean"
_PAIRS_SCHEMA = "doc_id long, position int, source_id long, source_position int"
_EMPTY_PAIRS = pa.schema(
    dict(
        doc_id=pa.int64(),
        position=pa.int32(),
        source_id=pa.int64(),
        source_position=pa.int32(),
    )
).empty_table()


def compute_head_length(min_words: int, words_per_edit: float) -> int:
    """Return the longest head length that guarantees a seed in any passage within the edit rate."""
    exclusive_limit = math.ceil((min_words + 1) / (min_words / words_per_edit + 2))
    return min(max(exclusive_limit - 1, 1), MAX_HEAD_WORDS)


def _pack_gapped_seeds(
    chunk: pa.RecordBatch, size: int, pass_index: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack the seeds of one pass by bucket. Seeds whose head is outside `covered` are probes."""
    words, bounds = from_binary(chunk["words"], np.uint32)
    count = max(len(words) - size + 1, 0)
    covered = np.zeros(len(words), bool)
    for doc_start, spans in zip(bounds, chunk["covered"].to_pylist()):
        for start, end in spans or ():
            covered[doc_start + max(start - size + 1, 0) : doc_start + end] = True
    sums = reduce(np.add, (words[offset : offset + count] for offset in range(size)))
    starts = np.flatnonzero((sums >> 16) * NUM_PASSES >> 16 == pass_index)
    heads = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        heads += words[offset:][starts]
        heads *= GOLDEN_RATIO_64
    doc_index = bounds_to_segment_ids(np.searchsorted(starts, bounds))
    heads = mix64(heads)
    bucket = ((heads >> 32) * num_buckets >> 32).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    order = order[(starts + 2 * size - 1 <= bounds[1:][doc_index])[order]]
    starts = starts[order]
    bucket = bucket[order]
    doc_index = doc_index[order]
    positions = starts - bounds[doc_index]
    is_opening = (positions == 0) | covered[starts - 1]
    seeds = {
        "head": heads[order],
        "tail": loads(np.pad(words.astype(np.uint8), (0, 1)), "<u4")[starts + size],
        "before": words[starts - 1],
        "doc_id": chunk["doc_id"].to_numpy()[doc_index],
        "position": positions,
        "role": np.where(is_opening, _OPENING, _PROBE) * ~covered[starts],
    }
    bucket_bounds = run_bounds(bucket)
    packed = {
        name: to_binary(seeds[name].astype(dtype), bucket_bounds)
        for name, dtype in _FIELDS.items()
    }
    return pa.record_batch(
        {"bucket": bucket[bucket_bounds[:-1]].astype(np.int64)} | packed
    )


def _deletion_variants(tails: np.ndarray, size: int) -> list[np.ndarray]:
    """Return the tails with one word deleted, as one array per deleted position."""
    masks = [(1 << 8 * count) - 1 for count in range(size)]
    return [
        (tails & low_mask | tails >> 8 & ~low_mask) & masks[-1] for low_mask in masks
    ]


def _match_bucket_seeds(packed_seeds: pa.Table, size: int) -> pa.Table:
    """Return a bucket's probes that have an earlier match, and each `source` of a later probe."""
    seeds = {
        name: from_binary(packed_seeds[name], dtype)[0]
        for name, dtype in _FIELDS.items()
    }
    heads = seeds["head"].astype(np.int64) << 32
    by_head = np.sort(heads | np.arange(len(heads)))
    head_counts = np.diff(run_bounds(by_head >> 32))
    shared_rows = by_head[np.repeat(head_counts > 1, head_counts)].astype(np.uint32)
    keys = (
        heads[shared_rows]
        | np.array(_deletion_variants(seeds["tail"][shared_rows], size))
    ).ravel()
    order = np.argsort(keys)
    rows = np.tile(shared_rows, size)[order]
    bounds = run_bounds(keys[order])

    def reduce_per_key(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, bounds[:-1]), np.diff(bounds))

    ids, role, before = (seeds[name][rows] for name in ("doc_id", "role", "before"))
    # Seeds with the same preceding word were already matched at that position.
    is_new = reduce_per_key(
        np.logical_or,
        (role == _OPENING) | (before != reduce_per_key(np.minimum, before)),
    )
    min_ids = reduce_per_key(np.minimum, ids)
    is_probe, is_source = np.zeros((2, len(heads)), bool)
    is_probe[rows[is_new & (role > 0) & (ids > min_ids)]] = True
    is_source[
        rows[
            is_new
            & (ids < reduce_per_key(np.maximum, np.where(role > 0, ids, min_ids)))
        ]
    ] = True
    seeds |= {"role": seeds["role"] * is_probe, "source": is_source}
    matched_rows = np.flatnonzero(is_probe | is_source)
    return pa.table({name: values[matched_rows] for name, values in seeds.items()})


def _with_context(
    batch: pa.RecordBatch, size: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Attach the codes of the `width` words on each side of every head, zero-padded at the ends."""
    offsets = np.concatenate([-1 - np.arange(width), size + np.arange(width)])
    for chunk in chunks([batch], "words"):
        words, bounds = from_binary(chunk["words"], np.uint32)
        doc_starts = bounds + width * np.arange(1, len(bounds) + 1)
        codes = np.zeros(doc_starts[-1], np.uint16)
        codes[concat_ranges(doc_starts[:-1], np.diff(bounds))] = (
            words % (_CODES - 1) + 1
        )
        doc_starts = np.repeat(
            doc_starts[:-1], chunk["seeds"].value_lengths().to_numpy()
        )
        seeds = pa.RecordBatch.from_struct_array(chunk["seeds"].flatten())
        starts = doc_starts + seeds["position"].to_numpy()
        for batch_start in range(0, len(starts), KEY_ROWS):
            context_codes = codes[
                starts[batch_start : batch_start + KEY_ROWS, None] + offsets
            ]
            context = to_binary(
                context_codes.ravel(), np.arange(len(context_codes) + 1) * len(offsets)
            )
            yield seeds.slice(batch_start, KEY_ROWS).append_column("context", context)


def _accumulate_in_place(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Accumulate along axis 0 in place. NumPy's `accumulate` is far slower for wide rows."""
    if values[0].size < 256:
        return ufunc.accumulate(values, dtype=values.dtype, out=values)
    for prev_row, row in pairwise(values):
        ufunc(prev_row, row, out=row)
    return values


def _has_viable_score(
    before: np.ndarray, after: np.ndarray, size: int, min_words: int
) -> np.ndarray:
    """Check whether a passage can score at least zero, given per-length scores for both sides."""
    for side in (before, after):
        # Words beyond the context window that score more than this form a passage on their own.
        side[-1] += min_words
        side[min_words - size] = side[min_words - size :].max(axis=0)
    best_after = _accumulate_in_place(np.maximum, after[min_words - size :: -1].copy())
    return (before[: len(best_after)] + best_after).max(axis=0) + size >= 0


def _cumulative_gains(gains: np.ndarray) -> np.ndarray:
    """Return the prefix sums of the per-word gains, starting at length zero."""
    return _accumulate_in_place(
        np.add, np.concatenate([np.zeros_like(gains[:1]), gains])
    )


def _counted_scores(gains: np.ndarray) -> np.ndarray:
    """Return the prefix sums of the gains, heavily penalising those that end in a missing word."""
    scores = _cumulative_gains(gains)
    scores[1:-1] += (gains[:-1] < 1) * gains.dtype.type(np.iinfo(gains.dtype).min // 4)
    return scores


def _aligned_scores(
    words: np.ndarray, sources: np.ndarray, edit_cost: float
) -> np.ndarray:
    """Return the score of the best alignment ending in a word match, per length and pair.

    The edit distance matrix is filled by antidiagonals, whose cells are independent of each other.
    """
    width, count = words.shape
    dtype = np.min_scalar_type(2 * width + 1).type
    reversed_sources = sources[::-1].copy()
    prev2, prev, curr, edits = np.full((4, width + 1, count), width, dtype)
    prev2[0], prev[:2], edits[0], edits[1:-1] = 0, 1, 0, 2 * width
    for diagonal in range(2, 2 * width + 1):
        low = max(diagonal - width, 1)
        high = min(diagonal, width + 1)
        cells = slice(low, high)
        above = slice(low - 1, high - 1)
        source_words = reversed_sources[
            width - diagonal + low : width - diagonal + high
        ]
        mismatch = (words[above] != source_words).view(np.uint8)
        np.minimum(
            edits[cells], prev2[above] + mismatch * dtype(width), out=edits[cells]
        )
        np.minimum(
            np.minimum(prev[above], prev[cells]) + 1,
            prev2[above] + mismatch,
            out=curr[cells],
        )
        if diagonal <= width:
            curr[0] = curr[diagonal] = diagonal
        else:
            # Source words beyond the context window are unknown, so treat them as wildcards.
            np.minimum(curr[low], prev[low - 1], out=curr[low])
            np.minimum(edits[low], prev[low - 1], out=edits[low])
            np.minimum(edits[-1], curr[-1], out=edits[-1])
        prev2, prev, curr = prev, curr, prev2
    return np.arange(width + 1)[:, None] - float(edit_cost) * edits


def _numbered(contexts: np.ndarray) -> np.ndarray:
    """Recode each repeat of a word within one side, so that sets of codes act as word multisets."""
    positions = np.arange(contexts.shape[-1], dtype=np.uint32)
    bits = contexts.shape[-1].bit_length()
    keys = np.sort(contexts.astype(np.uint32) << bits | positions)
    codes = keys >> bits
    run_starts = np.zeros_like(keys)
    np.multiply(
        codes[..., 1:] != codes[..., :-1], positions[1:], out=run_starts[..., 1:]
    )
    numbered = codes + (positions - np.maximum.accumulate(run_starts, axis=-1)) * (
        2 * codes + 1
    )
    numbered -= numbered // (_CODES - 3) * (_CODES - 3)
    numbered += (keys & (1 << bits) - 1) * _CODES
    return ((np.sort(numbered).astype(np.uint16) & _CODES - 1) + 1) * (contexts > 0)


def _build_tile_columns(rows: pa.Table, width: int) -> dict[str, np.ndarray]:
    """Build one side of a tile. `numbered` and `histograms` are lazy, as few rows need them."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("head", "before", "role", "doc_id")]
    )
    contexts = from_binary(rows["context"], np.uint16)[0].reshape(-1, 2, width)
    histogram_shape = rows.num_rows, math.ceil(width / _BLOCK_WORDS), 2, _BINS
    return {name: rows[name].to_numpy() for name in _FIELDS} | {
        "context": contexts,
        "numbered": np.empty_like(contexts),
        "numbered_pending": np.ones(rows.num_rows, bool),
        "histograms": np.empty(histogram_shape, np.min_scalar_type(width)),
        "histograms_pending": np.ones(rows.num_rows, bool),
    }


def _build_histograms(contexts: np.ndarray) -> np.ndarray:
    """Build a histogram of the words up to the end of each block, per row, block and side."""
    count, _, width = contexts.shape
    num_blocks = math.ceil(width / _BLOCK_WORDS)
    cells = (np.arange(width) // _BLOCK_WORDS * 2 + np.arange(2)[:, None]) * count
    cells = (cells + np.arange(count)[:, None, None]) * _BINS + (contexts & _BINS - 1)
    counts = np.bincount(cells[contexts > 0], minlength=num_blocks * 2 * count * _BINS)
    counts = counts.astype(np.min_scalar_type(width)).reshape(
        num_blocks, 2, count, _BINS
    )
    return _accumulate_in_place(np.add, counts).transpose(2, 0, 1, 3)


def _get_or_compute_column(
    seeds: dict, name: str, compute: Callable, rows: np.ndarray
) -> np.ndarray:
    """Return rows of a lazy column, computing them from their contexts on first access."""
    pending = seeds[f"{name}_pending"]
    if len(missing_rows := rows[pending[rows]]):
        missing_rows = np.flatnonzero(np.bincount(missing_rows))
        seeds[name][missing_rows], pending[missing_rows] = (
            compute(seeds["context"][missing_rows]),
            False,
        )
    return seeds[name][rows]


def _lookup_slots(codes: np.ndarray) -> np.ndarray:
    """Map codes to slots of the `held` word index, with shape (distance from head, side, row)."""
    slots = codes.T.astype(np.intp, order="C")
    slots[:, 1] += _CODES
    return slots


def _numbered_slots(seeds: dict, rows: np.ndarray) -> np.ndarray:
    return _lookup_slots(_get_or_compute_column(seeds, "numbered", _numbered, rows))


def _index_source_words(source_cols: dict, rows: np.ndarray) -> None:
    """Add sources to the `held` word index: a 4-bit presence flag per side, code and source."""
    if "held" not in source_cols:
        source_cols["held"] = np.zeros(
            (2 * _CODES, math.ceil(len(source_cols["head"]) / 16) * 8), np.uint8
        )
    word_index = source_cols["held"]
    rows = rows[source_cols["numbered_pending"][rows]]
    for nibble in range(2):
        if len(subset := rows[rows % 2 == nibble]):
            word_index.ravel()[
                _numbered_slots(source_cols, subset) * word_index.shape[1] + subset // 2
            ] |= (1 << 4 * nibble)
    word_index[::_CODES] = 0


def _integer_edit_cost(edit_cost: float, min_words: int) -> np.integer:
    """Round the edit cost down and cast it to the smallest type that can hold the scores."""
    cost = int(min(edit_cost, 2 * min_words))
    return np.min_scalar_type(-16 * min_words * (cost + 1)).type(cost)


def _source_has_codes(
    slots: np.ndarray, word_index: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Check whether each pair's source contains the codes in its `slots`."""
    nibble_masks = (1 << sources % 2 * 4).astype(np.uint8)
    return (
        word_index.take(slots * word_index.shape[1] + sources // 2) & nibble_masks != 0
    )


def _iter_batches(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _filter_in_batches(
    filter_fn: Callable[[np.ndarray], np.ndarray], rows: np.ndarray, size: int
) -> np.ndarray:
    """Apply `filter_fn` to batches of `size` rows and concatenate the results."""
    return np.concatenate([rows[:0], *map(filter_fn, _iter_batches(rows, size))])


def _coalesce_batches(batches: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate batches into arrays of at least `size` rows. The last may be smaller."""
    buffer, count = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (count := count + len(batch)) >= size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _split_context_sides(contexts: np.ndarray) -> np.ndarray:
    """Transpose contexts to shape (side, distance from head, row)."""
    return np.ascontiguousarray(contexts.transpose(1, 2, 0))


def _hash_bigrams(heads: np.ndarray, contexts: np.ndarray, distance: int) -> np.ndarray:
    """Hash each pair of words `distance` apart to a slot, salted with their head and side."""
    multiplier = np.uint32(0x9E3779B1)
    codes = contexts.astype(np.uint32)
    salts = (
        heads.view(np.uint32)[:, None] + np.arange(2, dtype=np.uint32)
    ) * multiplier
    bigrams = codes[..., :-distance] << 16 | codes[..., distance:]
    return (bigrams + salts[..., None]) * multiplier >> 32 - _BIGRAM_BITS


def _first_source_ranks(source_cols: dict) -> np.ndarray:
    """Return the rank of the earliest source for each bigram slot, allowing a one-word gap."""
    min_ranks = np.full(1 << _BIGRAM_BITS, _STEP_ROWS, np.uint16)
    ranks = np.searchsorted(
        np.sort(source_cols["doc_id"]), source_cols["doc_id"]
    ).astype(np.uint16)
    contexts = np.where(source_cols["context"] == 0, _CODES, source_cols["context"])
    for distance in (1, 2):
        slots = _hash_bigrams(source_cols["head"], contexts, distance)
        np.minimum.at(min_ranks, slots.ravel(), np.repeat(ranks, slots[0].size))
    return min_ranks


def _hopeful(
    probe_cols: dict, source_cols: dict, size: int, min_words: int, edit_cost: float
) -> np.ndarray:
    """Return the indices of probes whose bigrams allow a passage shared with an earlier source.

    A bigram missing from all earlier sources implies one new word or two deletions. Counting it as
    one edit leaves enough slack for words that deletions push beyond a source's context window, so
    these scores are an upper bound on those of `_aligned_scores`.
    """
    same_prev_word = (probe_cols["before"] == source_cols["before"][0]) & (
        np.ptp(source_cols["before"]) == 0
    )
    eligible = ((probe_cols["role"] == _OPENING) | ~same_prev_word) & (
        probe_cols["below"] > source_cols["doc_id"].min()
    )
    heads = source_cols["head"]
    rows = np.flatnonzero(
        eligible & (probe_cols["head"] >= heads[0]) & (probe_cols["head"] <= heads[-1])
    )
    if not len(rows):
        return rows
    first_source_ranks = _first_source_ranks(source_cols)
    ids = np.sort(source_cols["doc_id"])

    def filter_by_bigrams(rows: np.ndarray) -> np.ndarray:
        num_earlier = np.searchsorted(ids, probe_cols["below"][rows]).astype(np.uint16)
        ranks = first_source_ranks.take(probe_cols["bigrams"][rows])
        missing = np.ascontiguousarray((ranks >= num_earlier[:, None, None]).T)
        # A single edit can account for two overlapping missing bigrams.
        for prev_row, row in pairwise(missing):
            np.greater(row, prev_row, out=row)
        gains = 1 - _integer_edit_cost(edit_cost, min_words) * missing
        scores = _cumulative_gains(np.concatenate([np.ones_like(gains[:1]), gains]))
        return rows[_has_viable_score(scores[:, 0], scores[:, 1], size, min_words)]

    return _filter_in_batches(filter_by_bigrams, rows, _STEP_ROWS)


def _block_ends(width: int, kind: np.dtype) -> np.ndarray:
    ends = np.arange(_BLOCK_WORDS, width + _BLOCK_WORDS, _BLOCK_WORDS, dtype=kind)
    return np.minimum(ends, width)[:, None, None]


def _passes_block_filter(
    overlap: np.ndarray,
    can_end: np.ndarray,
    size: int,
    min_words: int,
    cost: np.integer,
) -> np.ndarray:
    """Check whether a passage is feasible, assuming unedited words come first in each block.

    Both arrays have shape (block, side, pair). `overlap` is an upper bound on the words shared up
    to the end of the block, and `can_end` marks the blocks in which a passage can end.
    """
    width = _context_width(size, min_words)
    lengths = _block_ends(width, cost.dtype)
    edits = _accumulate_in_place(np.maximum, lengths - overlap)
    overlap = lengths - edits
    scores = overlap.copy()
    scores[1:] -= (cost - 1) * edits[:-1]
    np.maximum(scores[-1], width + min_words - cost * edits[-1], out=scores[-1])
    usable = scores >= -size - scores.max(axis=0)[::-1]
    usable[:-1] &= can_end[:-1]
    max_overlap, max_length = (
        np.add(*(counts * usable).max(axis=0)) + size for counts in (overlap, lengths)
    )
    return (cost * max_overlap >= (cost - 1) * min_words) & (max_length >= min_words)


def _alike_in_blocks(
    slots: np.ndarray,
    word_index: np.ndarray,
    pair_mask: np.ndarray,
    size: int,
    min_words: int,
    cost: np.integer,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and source indices in `pair_mask` with enough word overlap per block.

    Each addition counts a word for sixteen sources. Never drops a pair `_counted_scores` accepts.
    """
    blocks = _iter_batches(slots, _BLOCK_WORDS)
    packed = np.array(
        [word_index.view(np.uint64).take(block, axis=0).sum(axis=0) for block in blocks]
    )
    packed = packed.view(np.uint8).reshape(2 * len(packed), -1)
    dtype = np.min_scalar_type(2 * len(slots))
    totals = np.column_stack(
        [nibbles.sum(axis=0, dtype=dtype) for nibbles in (packed & 15, packed >> 4)]
    )
    totals = totals.reshape(len(pair_mask), -1)[:, : pair_mask.shape[1]]
    candidates = np.flatnonzero(
        pair_mask & (totals >= min_words - min_words // int(cost) - size)
    )
    probes, sources = np.divmod(candidates, pair_mask.shape[1])
    if not len(candidates):
        return probes, sources
    counts = packed.take(probes * word_index.shape[1] + sources // 2, axis=1)
    counts = (counts >> (sources & 1).astype(np.uint8) * 4 & 15).reshape(
        -1, 2, len(candidates)
    )
    overlap = _accumulate_in_place(np.add, counts.astype(cost.dtype))
    is_viable = _passes_block_filter(overlap, counts > 0, size, min_words, cost)
    return probes[is_viable], sources[is_viable]


def _shared_nearby(
    probe_cols: dict, source_cols: dict, pairs: np.ndarray, kind: np.dtype
) -> np.ndarray:
    """Return an upper bound on the words shared up to each block's end, per block, side and pair.

    Every other word costs an edit: it is either edited itself or matched further on by deleting a
    source word. This distinguishes different-length runs of a repeated word, and never counts more
    edits than `_aligned_scores` does.
    """
    histograms = (
        _get_or_compute_column(cols, "histograms", _build_histograms, rows)
        for cols, rows in zip((probe_cols, source_cols), pairs.T)
    )
    return (
        np.einsum("pbsw->pbs", np.minimum(*histograms))
        .transpose(1, 2, 0)
        .astype(kind, order="C")
    )


def _alike_word_by_word(
    probe_cols: dict,
    word_index: np.ndarray,
    pairs: np.ndarray,
    size: int,
    min_words: int,
    cost: np.integer,
) -> np.ndarray:
    """Return the pairs that are viable when only words missing from the source count as edits."""
    gains = 1 - cost * ~_source_has_codes(
        _numbered_slots(probe_cols, pairs[:, 0]), word_index, pairs[:, 1]
    )
    scores = _counted_scores(gains)
    if not (
        is_viable := _has_viable_score(scores[:, 0], scores[:, 1], size, min_words)
    ).any():
        return pairs[is_viable]
    # A run of one word produces many codes, some of which collide. The last word must therefore
    # also match on its base code, unless the source's context window ends before it.
    pairs = pairs[is_viable]
    scores = _cumulative_gains(gains.compress(is_viable, axis=2))
    base_slots = _lookup_slots(
        probe_cols["context"][pairs[:, 0], :, :-1] % (_CODES - 3) + 1
    )
    lengths = np.arange(1, len(gains), dtype=cost.dtype)[:, None, None]
    past_window_scores = lengths - cost * (len(gains) - lengths)
    scores[1:-1] -= np.maximum(
        scores[1:-1] - past_window_scores, 0
    ) * ~_source_has_codes(base_slots, word_index, pairs[:, 1])
    return pairs[_has_viable_score(scores[:, 0], scores[:, 1], size, min_words)]


def _generate_candidate_pairs(
    probe_cols: dict,
    rows: np.ndarray,
    source_cols: dict,
    size: int,
    min_words: int,
    edit_cost: float,
) -> Iterator[np.ndarray]:
    """Pair the probes in `rows` with the sources that share a seed and enough context words."""
    cost = _integer_edit_cost(edit_cost, min_words)
    source_tails, source_inverse = np.unique(source_cols["tail"], return_inverse=True)

    def find_candidates(rows: np.ndarray) -> np.ndarray:
        probe_tails, probe_inverse = np.unique(
            probe_cols["tail"][rows], return_inverse=True
        )
        variant_pairs = product(
            _deletion_variants(probe_tails, size),
            _deletion_variants(source_tails, size),
        )
        pair_mask = reduce(
            np.logical_or, (left[:, None] == right for left, right in variant_pairs)
        )
        pair_mask = pair_mask.take(source_inverse, axis=1)[probe_inverse]
        pair_mask &= probe_cols["head"][rows, None] == source_cols["head"]
        pair_mask &= probe_cols["below"][rows, None] > source_cols["doc_id"]
        is_opening = probe_cols["role"][rows, None] == _OPENING
        pair_mask &= (
            probe_cols["before"][rows, None] != source_cols["before"]
        ) | is_opening
        if not (has_match := pair_mask.any(axis=1)).any():
            return np.zeros((0, 2), int)
        _index_source_words(source_cols, np.flatnonzero(pair_mask.any(axis=0)))
        slots = _numbered_slots(probe_cols, rows[has_match])
        probes, sources = _alike_in_blocks(
            slots, source_cols["held"], pair_mask[has_match], size, min_words, cost
        )
        return np.column_stack([rows[has_match][probes], sources])

    def filter_by_histograms(pairs: np.ndarray) -> np.ndarray:
        overlap = _shared_nearby(probe_cols, source_cols, pairs, cost.dtype)
        return pairs[
            _passes_block_filter(
                overlap, np.ones(overlap.shape, bool), size, min_words, cost
            )
        ]

    def filter_by_words(pairs: np.ndarray) -> np.ndarray:
        return _alike_word_by_word(
            probe_cols, source_cols["held"], pairs, size, min_words, cost
        )

    for pairs in _coalesce_batches(
        map(find_candidates, _iter_batches(rows, _STEP_ROWS // 4)), 16 * _STEP_ROWS
    ):
        yield _filter_in_batches(
            filter_by_words,
            _filter_in_batches(filter_by_histograms, pairs, 4 * _STEP_ROWS),
            _STEP_ROWS,
        )


def _record_earliest_sources(
    probe_cols: dict, probes: np.ndarray, ids: np.ndarray
) -> None:
    """Merge source ids into each probe's `firsts`, tightening its `below` bound once that is full.

    Empty slots hold the probe's own id as a sentinel, since it is greater than any source id.
    """
    earliest_ids = probe_cols["firsts"]
    rows = np.unique(probes)
    probes = np.append(probes, np.repeat(rows, earliest_ids.shape[1]))
    ids = np.append(ids, earliest_ids[rows])
    order = np.lexsort([ids, probes])
    order = order[np.union1d(run_bounds(probes[order]), run_bounds(ids[order]))[:-1]]
    probes, ids = probes[order], ids[order]
    ranks = np.arange(len(probes)) - np.searchsorted(probes, probes)
    within_limit = ranks < earliest_ids.shape[1]
    earliest_ids[probes[within_limit], ranks[within_limit]] = ids[within_limit]
    probe_cols["below"] = earliest_ids[:, -1] + (
        earliest_ids[:, -1] < probe_cols["doc_id"]
    )


def _verify_candidate_pairs(
    probe_cols: dict,
    source_cols: dict,
    candidates: np.ndarray,
    size: int,
    min_words: int,
    edit_cost: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs that pass the edit distance check, earliest sources first."""
    candidates = candidates[
        np.argsort(source_cols["doc_id"][candidates[:, 1]], kind="stable")
    ]
    while len(
        candidates := candidates[
            source_cols["doc_id"][candidates[:, 1]]
            < probe_cols["below"][candidates[:, 0]]
        ]
    ):
        pairs, candidates = np.split(candidates, [2 * _STEP_ROWS])
        contexts = _split_context_sides(
            probe_cols["context"][pairs[:, 0]]
        ), _split_context_sides(source_cols["context"][pairs[:, 1]])
        contexts[1][contexts[1] == 0] = _CODES
        scores = np.hsplit(_aligned_scores(*map(np.hstack, contexts), edit_cost), 2)
        yield pairs[_has_viable_score(*scores, size, min_words)].T


def _match_tile(
    probes: pa.Table,
    sources: pa.Table,
    size: int,
    width: int,
    min_words: int,
    edit_cost: float,
    first: int | None = None,
) -> pa.Table:
    """Match each probe to all its sources, or only to the `first` sources with the smallest ids."""
    probe_cols = _build_tile_columns(probes, width)
    source_cols = _build_tile_columns(sources, width)
    probe_cols["below"], probe_cols["bigrams"] = probe_cols["doc_id"], _hash_bigrams(
        probe_cols["head"], probe_cols["context"], 1
    )
    probe_cols["firsts"] = np.repeat(probe_cols["doc_id"][:, None], first or 0, axis=1)

    def iter_candidate_pairs() -> Iterator[np.ndarray]:
        for start in range(0, sources.num_rows, _STEP_ROWS):
            source_batch = {
                name: values[start : start + _STEP_ROWS]
                for name, values in source_cols.items()
            }
            rows = _hopeful(probe_cols, source_batch, size, min_words, edit_cost)
            for pairs in _generate_candidate_pairs(
                probe_cols, rows, source_batch, size, min_words, edit_cost
            ):
                yield pairs + [0, start]

    verified, results = [], [_EMPTY_PAIRS]
    for candidates in _coalesce_batches(iter_candidate_pairs(), _STEP_ROWS):
        for probe_rows, source_rows in _verify_candidate_pairs(
            probe_cols, source_cols, candidates, size, min_words, edit_cost
        ):
            verified.append(
                (
                    probe_rows,
                    source_cols["doc_id"][source_rows],
                    source_cols["position"][source_rows],
                )
            )
            if first:
                _record_earliest_sources(
                    probe_cols, probe_rows, source_cols["doc_id"][source_rows]
                )
    for probe_rows, ids, positions in verified:
        columns = [
            probe_cols["doc_id"][probe_rows],
            probe_cols["position"][probe_rows],
            ids,
            positions,
        ]
        results.append(
            pa.table(columns, schema=_EMPTY_PAIRS.schema).filter(
                ids < probe_cols["below"][probe_rows]
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _context_width(size: int, min_words: int) -> int:
    return 2 * min_words - size


def find_matched_seeds(
    words: DataFrame,
    total_words: int,
    covered: DataFrame,
    min_words: int,
    words_per_edit: float,
) -> DataFrame:
    """Return a materialized DataFrame of matched probes and sources with their context words.

    Both inputs must be materialized and keyed by `doc_id`. `words` holds the hashed words, and
    `covered` holds the spans that no longer need a source. `total_words` is the corpus word count.
    """
    size = compute_head_length(min_words, words_per_edit)
    width = _context_width(size, min_words)
    covered = broadcast(covered) if fits_broadcast(covered) else covered
    documents = words.join(covered, "doc_id", "left")
    num_buckets = total_words // (NUM_PASSES * SEEDS_PER_BUCKET) + 1

    def run_pass(pass_index: int) -> DataFrame:
        def pack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pack_gapped_seeds(chunk, size, pass_index, num_buckets)
                for chunk in chunks(batches, "words")
            )

        def match_bucket(packed_seeds: pa.Table) -> pa.Table:
            return _match_bucket_seeds(packed_seeds, size)

        by_bucket = map_batches(documents, pack_seeds, _PACKED_SEEDS_SCHEMA).groupBy(
            "bucket"
        )
        return materialize_and_clean_shuffle(
            by_bucket.applyInArrow(match_bucket, _MATCHED_SEEDS_SCHEMA), "gapped-seeds"
        )

    def attach_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _with_context(batch, size, width)

    seeds = reduce(DataFrame.union, map(run_pass, range(NUM_PASSES)))
    join_key = pmod("head", lit(seeds.count() // KEY_ROWS + 1))
    seeds = seeds.groupBy("doc_id").agg(
        collect_list(struct(*seeds.columns)).alias("seeds")
    )
    seeds = map_batches(
        seeds.join(words, "doc_id"),
        attach_context,
        f"{_MATCHED_SEEDS_SCHEMA}, context binary",
    )
    return materialize_and_clean_shuffle(
        seeds.withColumn("key", join_key), "seed-contexts"
    )


def find_gapped_anchors(
    probes: DataFrame,
    sources: DataFrame,
    min_words: int,
    words_per_edit: float,
    first: int | None = None,
) -> DataFrame:
    """Return candidate passage anchors as `doc_id`, `position`, `source_id`, `source_position`.

    Both inputs hold rows from `find_matched_seeds`. If `first` is set, each probe keeps that many
    sources, smallest ids first, and `more` is true on the last one if further sources may exist.
    """
    size = compute_head_length(min_words, words_per_edit)
    width = _context_width(size, min_words)

    def match_tile(tile_probes: pa.Table, tile_sources: pa.Table) -> pa.Table:
        return _match_tile(
            tile_probes, tile_sources, size, width, min_words, words_per_edit, first
        )

    probes = probes.filter("role > 0")
    sources = sources.filter("source")
    row_weight = lit(1 / TILE_ROWS)
    anchors = apply_in_tiles(
        probes, sources, "key", row_weight, row_weight, match_tile, _PAIRS_SCHEMA
    )
    if not first:
        return materialize_and_clean_shuffle(
            anchors.withColumn("more", lit(False)), "heads"
        )
    rank = dense_rank().over(
        Window.partitionBy("doc_id", "position").orderBy("source_id")
    )
    anchors = anchors.withColumn("rank", rank).filter(col("rank") <= first)
    return materialize_and_clean_shuffle(
        anchors.withColumn("more", col("rank") == first).drop("rank"), "heads"
    )
