"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
Pieces are partitioned into bounded-size shards, each packed as a stream, longest piece first.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from planremit.llm.arrays import chunks, concat_ranges, to_binary
from planremit.llm.frames import select_texts, use_small_arrow_batches
from planremit.llm.tokenizer import CachedEncoder

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
DOCUMENTS_PER_SHARD = 25_000


class SumOfSquaresPacker:
    """Bin packer that minimizes the sum of squared open-sequence counts per remaining capacity.

    A new sequence is opened only if the piece fits in no open one. Ties go to the tightest fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int64)
        self._sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign the next piece to a sequence and return the sequence ID and the piece's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit {self._capacity}"
            )
        counts = self._counts
        residuals = counts[length:].nonzero()[0]
        if len(residuals):
            cost_deltas = (2 * counts[residuals] + (residuals > 0)) - (
                2 * counts[residuals + length] - 1
            )
            free_space = int(residuals[cost_deltas.argmin()]) + length
            sequence_id = self._open[free_space].pop()
            counts[free_space] -= 1
        else:
            free_space = self._capacity
            sequence_id = self._sequences
            self._sequences += 1
        if free_space > length:
            self._open[free_space - length].append(sequence_id)
            counts[free_space - length] += 1
        return sequence_id, self._capacity - free_space


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (token IDs as little-endian uint32).
    The first piece holds the remainder and the others are full. A null or empty text yields one
    piece containing only `end_id`. Rows with null or duplicate IDs are processed like any other.
    `tokenizer_file` is read on the driver and broadcast. It defaults to TOKENIZER_FILE in the
    directory named by the TOKENIZER_DIR environment variable.
    """
    use_small_arrow_batches(documents.sparkSession)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachedEncoder(
                tokenizer_bc.value["definition"]
            )
        for chunk in chunks(batches):
            token_ids, bounds = tokenizer_bc.value["encoder"].encode(chunk["text"])
            token_ids = np.insert(token_ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(
                        token_ids.astype("<u4"), np.append(0, np.cumsum(lengths))
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(documents).mapInArrow(tokenize_partition, schema)


def shard_count(documents: DataFrame) -> int:
    """Return the number of shards needed to pack about DOCUMENTS_PER_SHARD documents in each."""
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = CAPACITY) -> DataFrame:
    """Assign a `sequence_id` and contiguous `offset` to each row from `tokenize_and_split`.

    Existing columns with these names are replaced and all others are preserved. Pieces of equal
    length are placed in ID order, so packing is deterministic across task retries.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            batch = batch.append_column("sequence_id", pa.array(base_id + sequence_ids))
            yield batch.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.repartition(shards, "doc_id", "piece", "length")
        .sortWithinPartitions(desc("length"), "doc_id", "piece", "start")
        .mapInArrow(pack_partition, schema)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Return packed training sequences with `sequence_id`, `length`, `ids` and source `pieces`."""
    pieces_df = tokenize_and_split(documents, tokenizer_file, capacity, end_id)
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pack_pieces(pieces_df, shard_count(documents), capacity)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
