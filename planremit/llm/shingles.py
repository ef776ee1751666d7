"""Build word shingle sets and count the shingles each text shares with other texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planremit.llm.arrays import (
    sizes_to_bounds,
    chunks,
    from_binary,
    bounds_to_segment_ids,
    phrase_hashes,
    concat_ranges,
    run_bounds,
    split_words,
    to_binary,
)

SHINGLES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 256

# Sentinels: the fingerprint of a shingle known to be shared, and the holder id for multiple texts.
_SHARED = 0
_SEVERAL = 0


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of each text's `width`-word shingles, and their offsets.

    A text shorter than `width` words yields a single shingle. A text with no words yields none.
    """
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    bounds = sizes_to_bounds(counts)
    ends = starts + np.repeat(lengths.clip(max=width), counts)
    hashes = phrase_hashes(words.hashes, starts, ends)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[run_bounds(hashes)] = is_first[bounds] = True
    return hashes[is_first[:-1]], sizes_to_bounds(is_first[:-1])[bounds]


def _bucket_shingles(batches: Iterator[pa.RecordBatch], width: int, num_buckets: int):
    """Pack each chunk's shingles by bucket, as 32-bit fingerprints with their holder ids.

    A shingle repeated within a chunk is sent to its bucket once per task, regardless of frequency.
    """
    seen: set[bytes] = set()
    emitted = np.zeros(0, np.uint64)
    for chunk_id, chunk in enumerate(
        chunks(batches), TaskContext.get().partitionId() << 24
    ):
        indices = {digest: i for i, digest in enumerate(chunk["digest"].to_pylist())}
        chunk = chunk.take(
            np.array([indices[digest] for digest in indices if digest not in seen], int)
        )
        seen.update(indices)
        hashes, bounds = shingle_sets(chunk["text"], width)
        order = np.argsort(hashes)
        runs = run_bounds(hashes[order])
        counts = np.diff(runs)
        is_repeated = np.empty(len(hashes), bool)
        is_repeated[order] = np.repeat(counts > 1, counts)
        to_emit = np.setdiff1d(
            hashes[order[runs[:-1][counts > 1]]], emitted, assume_unique=True
        )
        emitted = np.concatenate([emitted, to_emit])[:SHINGLES_PER_BUCKET]

        holder_ids = np.repeat(chunk["holder"].to_numpy(), np.diff(bounds))
        holder_ids = np.concatenate([holder_ids, np.full(len(to_emit), _SEVERAL)])
        hashes = np.concatenate([hashes, to_emit])
        shared_idx = np.flatnonzero(is_repeated)
        fingerprints = hashes.astype(np.uint32) | 1
        bucket = (hashes >> 32) * np.uint64(num_buckets) >> 32
        fingerprints[shared_idx], bucket[shared_idx] = (
            _SHARED,
            hash((chunk_id,)) % num_buckets,
        )
        order = np.argsort(
            bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        runs = run_bounds(bucket[order])
        yield pa.record_batch(
            {
                "bucket": bucket[order[runs[:-1]]].view(np.int64),
                "chunk": np.full(len(runs) - 1, chunk_id),
                "marks": to_binary(fingerprints[order], runs),
                "holders": to_binary(holder_ids[order], runs),
            }
        )


def _count_shared(bucket: pa.Table) -> pa.Table:
    fingerprints, bounds = from_binary(bucket["marks"], np.uint32)
    holder_ids, _ = from_binary(bucket["holders"], np.int64)
    order = np.argsort(fingerprints)
    runs = run_bounds(fingerprints[order])
    ordered_ids = holder_ids[order]
    id_changes = sizes_to_bounds(ordered_ids[1:] != ordered_ids[:-1])
    is_shared = fingerprints == _SHARED
    is_shared[order] |= np.repeat(
        id_changes[runs[1:] - 1] > id_changes[runs[:-1]], np.diff(runs)
    )
    is_shared &= holder_ids != _SEVERAL
    columns = {
        "holder": holder_ids[is_shared],
        "chunk": bucket["chunk"].take(bounds_to_segment_ids(bounds)[is_shared]),
    }
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns([*columns, "shared"])


def count_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return an upper bound on the number of shingles each `holder` shares with other texts.

    `texts` must have `text`, its `digest` and a 64-bit `holder` id derived from the digest. Holders
    with no shared shingles are omitted. Shingles are shuffled packed, at about seven bytes each.
    """
    num_buckets = max(MIN_BUCKETS, total_shingles // SHINGLES_PER_BUCKET)

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bucket_shingles(batches, width, num_buckets)

    # Sort so that a retried task produces the same chunks regardless of input row order.
    return (
        texts.sortWithinPartitions("holder")
        .mapInArrow(
            bucket_partition, "bucket long, chunk long, marks binary, holders binary"
        )
        .groupBy("bucket")
        .applyInArrow(_count_shared, "holder long, chunk long, shared long")
        .groupBy("holder", "chunk")
        .agg(F.sum("shared").alias("shared"))
        .groupBy("holder")
        .agg(F.max("shared").alias("shared"))
    )
