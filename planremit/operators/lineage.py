"""Truncate the lineage of intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from planremit.folders import create_temp_dir


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back for reuse until the application ends.

    The files are on shared storage, so they survive executor loss. Unlike with `checkpoint()`,
    Spark has accurate size statistics when planning joins on the result.
    """
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
