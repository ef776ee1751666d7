"""Cogroup two DataFrames by key in bounded-size tiles, each a pair of left and right blocks."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from planremit.llm.frames import materialize_and_clean_shuffle
from planremit.operators.skew import lookup_join


def _block_counts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_weight: Column,
    right_weight: Column,
) -> DataFrame:
    """Compute the `left_blocks` and `right_blocks` counts for each key present on both sides.

    A weight is the fraction of one block that a row occupies.
    """
    weights = left.select(
        key, left_weight.alias("left"), lit(0.0).alias("right")
    ).unionByName(
        right.select(key, lit(0.0).alias("left"), right_weight.alias("right"))
    )
    block_counts = weights.groupBy(key).agg(
        *(
            ceil(F.sum(side)).cast("int").alias(f"{side}_blocks")
            for side in ("left", "right")
        )
    )
    return materialize_and_clean_shuffle(
        block_counts.filter("left_blocks > 0 AND right_blocks > 0"), "blocks"
    )


def _assign_to_tiles(
    df: DataFrame, block_counts: DataFrame, key: str, side: str
) -> DataFrame:
    """Hash each row to one block on its side and replicate it for every block on the other side."""
    other_side = "right" if side == "left" else "left"
    own_block = pmod(xxhash64(*df.columns), col(f"{side}_blocks")).cast("int")
    other_blocks = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1))
    tiled = lookup_join(df, block_counts, [key]).select(
        *df.columns, own_block, other_blocks
    )
    # Re-alias every column to avoid ambiguous references when both sides come from one table.
    return tiled.toDF(*df.columns, f"{side}_block", f"{other_side}_block")


def apply_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_weight: Column,
    right_weight: Column,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` per tile, covering each left/right row pair with the same key exactly once.

    Regardless of key skew, each call receives about one block per side, and neither is empty.
    """
    block_counts = _block_counts(left, right, key, left_weight, right_weight)
    tile_keys = [key, "left_block", "right_block"]

    def apply_if_nonempty(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        both_nonempty = left_table.num_rows and right_table.num_rows
        return func(left_table, right_table) if both_nonempty else pa.table({})

    return (
        _assign_to_tiles(left, block_counts, key, "left")
        .groupBy(*tile_keys)
        .cogroup(
            _assign_to_tiles(right, block_counts, key, "right").groupBy(*tile_keys)
        )
        .applyInArrow(apply_if_nonempty, schema)
    )
