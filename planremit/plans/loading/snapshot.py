"""Snapshot the three payroll source tables and reconcile them with control totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from planremit.folders import qualify_path, get_job_output_dir
from planremit.functions.dates import UNDATED, year_partition
from planremit.functions.measures import cast_to_total_type, check_hours, total
from planremit.sinks.parquet import write_table
from planremit.sources.payroll import YEAR_PARTITION, Payroll
from planremit.sources.schemas import (
    DEDUCTIONS,
    EMPLOYEE_KEY,
    HISTORY,
    MASTER,
    TableSchema,
)


class ControlTotalError(RuntimeError):
    """Raised when the control totals of the written data do not match the source."""


def compute_source_totals(
    master: DataFrame, history: DataFrame, deductions: DataFrame
) -> DataFrame:
    """Compute the row count, employee count and total hours or amount per table and check year."""

    def compute_table_totals(
        table: TableSchema, df: DataFrame, year: Column, measure: Column
    ) -> DataFrame:
        return (
            df.groupBy(year.alias(YEAR_PARTITION), *EMPLOYEE_KEY)
            .agg(count("*").alias("rows"), total(measure).alias("measure"))
            .groupBy(lit(table.name).alias("table_name"), YEAR_PARTITION)
            .agg(
                F.sum("rows").alias("row_count"),
                count("*").alias("employee_count"),
                total("measure").alias("control_total"),
            )
        )

    return (
        compute_table_totals(MASTER, master, lit(UNDATED), cast_to_total_type(0))
        .union(compute_table_totals(HISTORY, history, year_partition(), check_hours()))
        .union(
            compute_table_totals(
                DEDUCTIONS, deductions, year_partition(), col("amount")
            )
        )
    )


def snapshot_sources(
    master: DataFrame, history: DataFrame, deductions: DataFrame, target: Payroll
) -> DataFrame:
    """Copy the source tables to `target` unchanged and return the snapshot's control totals.

    Checks and deductions are partitioned by year. The target can be used as the data directory
    of any job. Rerunning the load overwrites its three tables.
    """

    def write_partitioned_by_year(table: TableSchema, df: DataFrame) -> DataFrame:
        df = df.withColumn(YEAR_PARTITION, year_partition())
        return write_table(df, target.path(table), partition_by=YEAR_PARTITION)

    snapshot_totals = compute_source_totals(
        write_table(master, target.path(MASTER)),
        write_partitioned_by_year(HISTORY, history),
        write_partitioned_by_year(DEDUCTIONS, deductions),
    )
    snapshot_totals = write_table(snapshot_totals, f"{target.data_dir}/control_totals")
    all_totals = snapshot_totals.union(
        compute_source_totals(master, history, deductions)
    )
    if (
        mismatch := all_totals.groupBy(*snapshot_totals.columns)
        .count()
        .filter("count <> 2")
        .drop("count")
        .first()
    ):
        raise ControlTotalError(f"source and stored copy disagree on {mismatch}")
    return snapshot_totals


def source_snapshot_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the three sources, partitioning by check year, and verify their control totals."""
    job_dir = get_job_output_dir(spark, output_dir, "source_snapshot_load")
    if qualify_path(spark, job_dir) == qualify_path(spark, data_dir):
        raise ValueError(f"the snapshot would replace its own source in {data_dir}")
    return snapshot_sources(
        *Payroll(spark, data_dir).report_sources(), Payroll(spark, job_dir)
    )
