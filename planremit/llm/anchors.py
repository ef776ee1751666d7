"""Join each seed to its first occurrence in the corpus.

Most seeds occur once, so they are packed by bucket for the shuffle and only shared seeds are
expanded into rows. A chunk sends only its first occurrence of a seed to that seed's bucket. Repeats
get their source from a salted join, so a seed found in every document does not skew one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, flatten

from planremit.llm.arrays import from_binary, mix64, run_bounds, to_binary
from planremit.llm.frames import materialize_and_clean_shuffle, stored_briefly
from planremit.operators.skew import salted_join

# A seed's role within its chunk: the only occurrence, the first of several, or a repeat.
_ALONE, _FIRST, _REPEAT = range(3)
_FIELDS = {"seed": np.int64, "doc_id": np.int64, "position": np.int32, "role": np.int8}
_SHARED_SEEDS_SCHEMA = "seed long, doc_id long, position int, role byte, source_id long, source_position int"
PACKED_SEEDS_SCHEMA = "bucket long, " + ", ".join(f"{name} binary" for name in _FIELDS)


def _find_repeat_occurrences(
    seeds: dict[str, np.ndarray], rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in `rows` that repeat a seed, and the first-occurrence index for each."""
    rows = rows[np.argsort(seeds["seed"][rows])]
    counts = np.diff(run_bounds(seeds["seed"][rows]))
    rows, counts = rows[np.repeat(counts > 1, counts)], counts[counts > 1]

    def group_min(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, np.cumsum(counts) - counts), counts
        )

    doc_ids = seeds["doc_id"][rows]
    sort_keys = seeds["position"][rows].astype(np.int64) << 32 | rows
    first_rows = group_min(
        np.where(doc_ids == group_min(doc_ids), sort_keys, np.iinfo(np.int64).max)
    ).astype(np.uint32)
    return rows[rows != first_rows], first_rows[rows != first_rows]


def pack_seeds(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's seeds by bucket into rows matching `PACKED_SEEDS_SCHEMA`."""
    roles = np.full(len(hashes), _ALONE, np.int8)
    seeds = dict(zip(_FIELDS, [hashes.view(np.int64), doc_ids, positions, roles]))
    repeat_rows, first_rows = _find_repeat_occurrences(seeds, np.arange(len(hashes)))
    roles[first_rows], roles[repeat_rows] = _FIRST, _REPEAT
    keys = hashes.copy()
    keys[repeat_rows] += mix64(repeat_rows.astype(np.uint64))
    # Minimizers are selected for small high bits, so only the low 32 bits are uniform.
    bucket_ids = ((keys & 0xFFFFFFFF) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    packed = {
        name: to_binary(seeds[name][order].astype(dtype), bounds)
        for name, dtype in _FIELDS.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64)} | packed
    )


def _find_shared_seeds(packets: pa.Table) -> pa.Table:
    """Return the shared seeds in one bucket.

    These are later occurrences with their source, within-chunk repeats, and the first occurrence
    of each seed that has such repeats.
    """
    seeds = {
        name: from_binary(packets[name], dtype)[0] for name, dtype in _FIELDS.items()
    }
    keep_mask = seeds["role"] == _REPEAT
    source_rows = np.arange(len(seeds["role"]))
    roles = np.where(keep_mask, _REPEAT, _ALONE).astype(np.int8)
    later_rows, first_rows = _find_repeat_occurrences(seeds, np.flatnonzero(~keep_mask))
    source_rows[later_rows] = first_rows
    lookup_rows = source_rows[seeds["role"] == _FIRST]
    keep_mask[later_rows], keep_mask[lookup_rows], roles[lookup_rows] = (
        True,
        True,
        _FIRST,
    )
    rows = np.flatnonzero(keep_mask)
    source_columns = {
        "source_id": seeds["doc_id"],
        "source_position": seeds["position"],
    }
    return pa.table(
        {name: values[rows] for name, values in (seeds | {"role": roles}).items()}
        | {name: values[source_rows[rows]] for name, values in source_columns.items()}
    )


def find_earliest_anchors(packets: DataFrame, seed_length: int) -> DataFrame:
    """Materialize each document's anchors: (source, shift, start, end) per seed seen earlier."""
    start = col("position")
    shift = col("source_position") - col("position")
    anchor = array("source_id", shift, start, start + seed_length)
    with stored_briefly(
        packets.groupBy("bucket").applyInArrow(
            _find_shared_seeds, _SHARED_SEEDS_SCHEMA
        ),
        "seeds",
    ) as seeds_df:
        later_df, first_df, repeats_df = (
            seeds_df.filter(col("role") == role).drop("role")
            for role in (_ALONE, _FIRST, _REPEAT)
        )
        repeats_df = repeats_df.drop("source_id", "source_position")
        anchors_df = (
            later_df.unionByName(
                salted_join(repeats_df, first_df.drop("doc_id", "position"), ["seed"])
            )
            .filter((col("doc_id") != col("source_id")) | (shift != 0))
            .groupBy("doc_id")
            .agg(flatten(collect_list(anchor)).alias("anchors"))
        )
        return materialize_and_clean_shuffle(anchors_df, "anchors")
