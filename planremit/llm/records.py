"""`mapInArrow` helpers for functions that yield Arrow batches or dictionaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECORDS_PER_BATCH = 512
# Buffered output above this size spills to an anonymous file in the worker's temp directory.
HELD_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def buffer_batches(batches: Batches) -> Batches:
    """Buffer all batches until the iterator is exhausted, then yield them unchanged."""
    if (first := next(batches, None)) is None:
        return
    with SpooledTemporaryFile(HELD_BYTES) as buffer:
        with pa.ipc.new_stream(pa.PythonFile(buffer, "w"), first.schema) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
        buffer.seek(0)
        yield from pa.ipc.open_stream(pa.PythonFile(buffer, "r"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema_ddl: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, buffering its output until it has consumed its input.

    Without buffering, a fast function with large output can fill the worker's socket in both
    directions and deadlock.
    """
    return df.mapInArrow(lambda batches: buffer_batches(func(batches)), schema_ddl)


def map_records(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Use `mapInArrow` to apply a function that yields zero or more dictionaries per batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(func, batches):
            while chunk := list(islice(records, RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_partition, schema_ddl)
