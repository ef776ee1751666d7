"""Test that a skewed key is split into bounded tiles that cover each pair exactly once."""

import pyarrow as pa
from pyspark.sql.functions import lit

from planremit.llm.tiles import apply_in_tiles


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    left = spark.range(300).selectExpr("if(id % 3 = 0, 0, id % 7) AS key", "id")
    right = left.filter("key < 5 AND id < 200")

    def collect_ids(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        return pa.table(
            {
                "left": [left_tile["id"].to_pylist()],
                "right": [right_tile["id"].to_pylist()],
            }
        )

    row_weight = lit(1 / 20)
    schema = "left array<long>, right array<long>"
    tiles = apply_in_tiles(
        left, right, "key", row_weight, row_weight, collect_ids, schema
    ).collect()
    pairs = sorted(
        (left_id, right_id)
        for tile in tiles
        for left_id in tile.left
        for right_id in tile.right
    )
    assert pairs == sorted(map(tuple, left.join(right, "key").drop("key").collect()))
    assert max(len(side) for tile in tiles for side in tile) <= 40
