"""Staged Parquet writes: reruns overwrite the previous output, and failed writes leave it intact."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from planremit.folders import (
    exists,
    glob_paths,
    published,
    staging,
    replace_with_staged,
)
from planremit.sources.schemas import TableSchema


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    aside: str | None = None,
) -> DataFrame:
    """Overwrite `path` with `rows` and return a DataFrame that reads the written files."""
    with published(rows.sparkSession, path, aside) as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_with_quarantine(
    rows: DataFrame, is_valid: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the `outcome=accepted` and `outcome=quarantined` partitions in one pass; return both."""
    outcome = when(is_valid, "accepted").otherwise("quarantined")
    written_df = write_table(
        rows.withColumn("outcome", outcome), path, partition_by="outcome"
    )
    return (
        written_df.filter(col("outcome") == "accepted").drop("outcome"),
        written_df.filter(col("outcome") == "quarantined").drop("outcome"),
    )


def empty_table(spark: SparkSession, table: TableSchema) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


class WeeklyStore:
    """A table partitioned by `period_end`, in which each week is overwritten independently."""

    def __init__(self, spark: SparkSession, folder: str, table: TableSchema) -> None:
        self._spark = spark
        self._table = table
        self._folder = folder
        self._path = f"{folder}/{table.name}"

    def read(self) -> DataFrame:
        """Read all stored weeks."""
        if not self._weeks(self._path):
            return empty_table(self._spark, self._table)
        return self._table.conform(
            self._spark.read.schema(self._table.ddl).parquet(self._path)
        )

    def replace_week(self, period_end: int, rows: DataFrame) -> None:
        """Overwrite one week's partition with `rows`, even if `rows` is empty."""
        weekly_df = self._table.conform(rows.withColumn("period_end", lit(period_end)))
        path = f"{self._path}/period_end={period_end}"
        with published(self._spark, path, self._folder) as staging_path:
            weekly_df.drop("period_end").write.parquet(staging_path)

    def replace_weeks(self, period_ends: Iterable[int], rows: DataFrame) -> None:
        """Stage all weeks, then overwrite their partitions. Listed weeks without rows are emptied."""
        spark = self._spark
        weekly_df = self._table.conform(rows).hint("rebalance", "period_end")
        with staging(spark, self._folder) as staging_path:
            weekly_df.write.parquet(staging_path, partitionBy="period_end")
            if not exists(spark, self._path):
                replace_with_staged(spark, staging_path, self._path, self._folder)
                return
            written_weeks = self._weeks(staging_path)
            for partition in (
                f"period_end={period_end}" for period_end in sorted(written_weeks)
            ):
                replace_with_staged(
                    spark,
                    f"{staging_path}/{partition}",
                    f"{self._path}/{partition}",
                    self._folder,
                )
        for period_end in (self._weeks(self._path) & set(period_ends)) - written_weeks:
            self.replace_week(period_end, empty_table(spark, self._table))

    def _weeks(self, path: str) -> set[int]:
        partition_dirs = glob_paths(self._spark, f"{path}/period_end=*")
        return {
            int(partition_dir.rpartition("=")[2]) for partition_dir in partition_dirs
        }
