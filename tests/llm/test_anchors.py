"""Tests that seeds resolve to their first occurrence and frequent seeds do not skew the buckets."""

import numpy as np
import pyarrow as pa

from planremit.llm.anchors import find_earliest_anchors, pack_seeds
from planremit.llm.arrays import mix64


def test_seeds_resolve_to_first_occurrence_across_chunks(spark):
    rng = np.random.default_rng(1)
    ids, positions = np.divmod(rng.permutation(3000) - 1000, 100)
    hashes = mix64(rng.integers(0, rng.choice([2, 300, 10**9], 3000)).astype(np.uint64))
    # The last chunk is empty, and the one before it contains duplicate rows.
    chunks = [*np.split(np.arange(3000), 6), np.arange(200) // 2, np.arange(0)]
    batches = [
        pack_seeds(hashes[indices], ids[indices], positions[indices], 5)
        for indices in chunks
    ]
    result = find_earliest_anchors(
        spark.createDataFrame(pa.Table.from_batches(batches)), 10
    ).collect()

    first_occurrences, expected = {}, set()
    for doc_id, start, seed in sorted(
        zip(ids.tolist(), positions.tolist(), hashes.tolist())
    ):
        source_id, source_start = first_occurrences.setdefault(seed, (doc_id, start))
        if (source_id, source_start) != (doc_id, start):
            expected.add((doc_id, source_id, source_start - start, start, start + 10))
    anchors = {
        (row.doc_id, *anchor)
        for row in result
        for anchor in np.reshape(row.anchors, (-1, 4))
    }
    assert anchors == expected and len(expected) > 1000


def test_hot_seed_is_distributed_across_buckets():
    batch = pack_seeds(
        np.ones(8000, np.uint64), np.arange(8000), np.zeros(8000, int), 16
    )
    bucket_sizes = [len(roles) for roles in batch["role"].to_pylist()]
    assert sum(bucket_sizes) == 8000 and max(bucket_sizes) < 700
