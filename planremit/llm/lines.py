"""Deduplicate lines across documents using a sharded minimal perfect hash index.

Lines are counted by their 128-bit hashes. Each shard of repeated lines has a perfect hash that
indexes three arrays: a fingerprint to reject lines that are not in the index, a document count, and
the id of the document that keeps the line. The index uses 20.4 bytes per line. Python workers
return only hashes and line numbers, and Spark removes the lines from the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from planremit.llm.arrays import chunks
from planremit.llm.frames import (
    row_key,
    materialize_and_clean_shuffle,
    unique_column_name,
    use_small_arrow_batches,
    sanitized_text,
)
from planremit.llm.perfect_hash import PerfectHash
from planremit.llm.records import map_batches
from planremit.llm.tiles import apply_in_tiles

SHARD_LINES = 65_536
PROBES_PER_TILE = 1_000_000
# Limits the broadcast index to about 20 MB in each Python worker.
MAX_BROADCAST_LINES = 1_000_000

_NO_ID = np.iinfo(np.int64).max
_SHARD_DTYPES = {"fingerprint": "<i8", "count": "<u4", "owner": "<i8"}


class _HashedLines(NamedTuple):
    """Text index, line number and hash of each line that meets the minimum length."""

    text: np.ndarray
    number: np.ndarray
    key: np.ndarray
    fingerprint: np.ndarray
    first_in_text: np.ndarray


def _hash_lines(texts: pa.Array, min_length: int) -> _HashedLines:
    occurrences, digests = [], []
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        seen = set()
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                digests.append(xxhash.xxh3_128_digest(key))
                occurrences.append((row, line_number, digests[-1] not in seen))
                seen.add(digests[-1])
    text, line_number, is_first = np.array(occurrences, np.int64).reshape(-1, 3).T
    key, fingerprint = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    return _HashedLines(text, line_number, key, fingerprint, is_first > 0)


def _build_shard(lines: pa.Table) -> pa.Table:
    hash_halves = [
        lines[column].to_numpy().view(np.uint64) for column in ("key", "fingerprint")
    ]
    perfect_hash = PerfectHash.build(*hash_halves)
    slot_order = np.argsort(perfect_hash.slots(*hash_halves))
    shard = {
        "shard": lines["shard"][0].as_py(),
        "levels": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
    }
    for name, dtype in _SHARD_DTYPES.items():
        shard[name] = lines[name].to_numpy()[slot_order].astype(dtype).tobytes()
    return pa.Table.from_pylist([shard])


def _is_duplicate_line(
    shard: dict,
    key: np.ndarray,
    fingerprint: np.ndarray,
    doc_id: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Probe a shard and flag lines that meet `min_documents` and are kept by another document."""
    perfect_hash = PerfectHash(shard["levels"], shard["bits"])
    slots = perfect_hash.slots(key.view(np.uint64), fingerprint.view(np.uint64))
    stored_fingerprint, doc_count, owner_id = (
        np.frombuffer(shard[name], _SHARD_DTYPES[name])[slots] for name in _SHARD_DTYPES
    )
    return (
        (slots >= 0)
        & (stored_fingerprint == fingerprint)
        & (doc_count >= min_documents)
        & (owner_id != doc_id)
    )


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("holder")


def _build_line_table(documents: DataFrame, min_length: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            columns = _hash_lines(chunk["text"], min_length)._asdict()
            doc_keys = chunk.select(["row_key", "holder"]).take(columns.pop("text"))
            yield pa.record_batch(
                dict(zip(doc_keys.column_names, doc_keys.columns)) | columns
            )

    return map_batches(
        documents.select(
            row_key(), _doc_id_or_sentinel(), sanitized_text().alias("text")
        ),
        hash_batches,
        "row_key struct<doc_id: long, text_hash: long>, holder long, "
        "number long, key long, fingerprint long, first_in_text boolean",
    )


def _probe_broadcast_index(
    index: DataFrame, shards: int, min_length: int, min_documents: int
) -> Column:
    """Find duplicate line numbers, broadcasting a small index to avoid shuffling the documents."""
    shards_by_id = {shard["shard"]: shard for shard in index.toArrow().to_pylist()}
    broadcast_index = index.sparkSession.sparkContext.broadcast(shards_by_id)

    @arrow_udf("array<int>")
    def find_duplicate_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for chunk in chunks(
            pa.record_batch(list(pair), ["holder", "text"]) for pair in batches
        ):
            lines = _hash_lines(chunk["text"], min_length)
            doc_ids = chunk["holder"].to_numpy()[lines.text]
            shard_ids = lines.key % shards
            duplicates: list[list[int]] = [[] for _ in range(len(chunk))]
            for shard_id, shard in broadcast_index.value.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                probe = lines.key[indices], lines.fingerprint[indices], doc_ids[indices]
                for line_index in indices[
                    _is_duplicate_line(shard, *probe, min_documents)
                ]:
                    duplicates[lines.text[line_index]].append(lines.number[line_index])
            yield pa.array(duplicates, pa.list_(pa.int32()))

    # Mark the UDF as nondeterministic so that predicate pushdown does not evaluate it twice.
    return find_duplicate_lines.asNondeterministic()(
        _doc_id_or_sentinel(), sanitized_text()
    )


def _probe_partitioned_index(
    lines: DataFrame, index: DataFrame, min_documents: int
) -> DataFrame:
    """Shuffle the probes to a large index, replicating shards with hot keys across tasks."""

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        columns = (probes[name].to_numpy() for name in ("key", "fingerprint", "holder"))
        is_duplicate = _is_duplicate_line(shard.to_pylist()[0], *columns, min_documents)
        return probes.select(["row_key", "number"]).filter(is_duplicate)

    schema = "row_key struct<doc_id: long, text_hash: long>, number long"
    row_weights = lit(1 / PROBES_PER_TILE), lit(1.0)
    duplicates = apply_in_tiles(
        lines,
        materialize_and_clean_shuffle(index, "line-index"),
        "shard",
        *row_weights,
        probe_shard,
        schema,
    )
    line_numbers = collect_set(col("number").cast("int"))
    return duplicates.groupBy("row_key").agg(line_numbers.alias("numbers"))


def _remove_lines(documents: DataFrame, line_numbers_col: str) -> DataFrame:
    """Remove the lines listed in the nullable column `line_numbers_col` from each text."""
    dropped_count = coalesce(array_size(line_numbers_col), lit(0))

    def rebuild_text(lines: Column) -> Column:
        retained = array_except(sequence(lit(0), size(lines) - 1), line_numbers_col)
        retained = when(
            dropped_count > 0, transform(retained, lambda i: get(lines, i))
        ).otherwise(lines)
        return struct(
            array_join(retained, "\n").alias("text"), size(lines).alias("n_lines")
        )

    temp_col = unique_column_name(documents, "cut")
    output_columns = {
        "text": col(temp_col)["text"],
        "n_lines": col(temp_col)["n_lines"].cast("long"),
        "n_dropped": dropped_count.cast("long"),
    }
    # The generator blocks predicate pushdown on the new text. With a plain projection, a filter
    # would inline the expression and split the whole text again for every retained line.
    rebuilt = explode(transform(array(split(sanitized_text(), "\n")), rebuild_text))
    return (
        documents.withColumn(temp_col, rebuilt)
        .withColumns(output_columns)
        .drop(temp_col, line_numbers_col)
    )


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate lines that appear in at least `min_documents` documents.

    Only the document with the smallest id keeps the line. Text is split on line feeds, and lines
    are compared ignoring ASCII case and leading or trailing ASCII whitespace. Lines shorter than
    `min_length` code points are always kept.

    Returns all input rows and columns with the updated `text`, plus `n_lines` (before
    deduplication) and `n_dropped`, overwriting any columns with those names. A null or empty text
    counts as one empty line. Null ids sort last. Rows that share an id are counted separately, but
    all keep or all drop a given line.
    """
    use_small_arrow_batches(documents.sparkSession)
    lines = materialize_and_clean_shuffle(
        _build_line_table(documents, min_length), "line-hashes"
    )
    line_counts = (
        lines.filter("first_in_text")
        .groupBy("key", "fingerprint")
        .agg(
            least(count("*"), lit(2**32 - 1)).alias("count"),
            F.min("holder").alias("owner"),
        )
    )
    repeated_lines = materialize_and_clean_shuffle(
        line_counts.filter(col("count") > 1), "recurring-lines"
    )
    repeated_count = repeated_lines.count()
    shards = max(1, math.ceil(repeated_count / SHARD_LINES))
    shard = pmod("key", lit(shards))
    index_schema = (
        "shard long, levels array<long>, bits binary, "
        + " binary, ".join(_SHARD_DTYPES)
        + " binary"
    )
    index = (
        repeated_lines.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(_build_shard, index_schema)
    )

    join_key, line_numbers_col = (
        unique_column_name(documents, name) for name in ("key", "numbers")
    )
    if repeated_count <= MAX_BROADCAST_LINES:
        duplicates = _probe_broadcast_index(index, shards, min_length, min_documents)
        return _remove_lines(
            documents.withColumn(line_numbers_col, duplicates), line_numbers_col
        )

    probes = lines.drop("first_in_text").withColumn("shard", shard)
    duplicates = materialize_and_clean_shuffle(
        _probe_partitioned_index(probes, index, min_documents), "dropped-lines"
    )
    # A sort-merge join would sort the texts and rehash both on each comparison of the computed key.
    duplicates = duplicates.toDF(join_key, line_numbers_col).hint("shuffle_hash")
    joined = (
        documents.withColumn(join_key, row_key())
        .join(duplicates, join_key, "left")
        .drop(join_key)
    )
    return _remove_lines(joined, line_numbers_col)
