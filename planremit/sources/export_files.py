"""Read deduction export files as numbered text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from planremit.operators.lineage import materialize


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into rows of `file_name`, 1-based `line_no` and `line_text`.

    Large files are split into blocks and read in parallel. Each line number is the line's position
    in its block plus the line count of earlier blocks, so no single task has to read a whole file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "export-lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(
            "file_path", "block", (cumulative_lines - col("last_read")).alias("shift")
        )
    )
    return lines.join(block_offsets, ["file_path", "block"]).select(
        "file_name", (col("read_order") + col("shift")).alias("line_no"), "line_text"
    )
