"""Read payroll tables from a data directory, each stored as a `<table>.parquet` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from planremit.folders import is_file, get_total_size
from planremit.functions.dates import UNDATED, in_check_date_range
from planremit.session import tune_partition_sizes
from planremit.sources import schemas
from planremit.sources.schemas import TableSchema
from planremit.window import DateRange

# Partition column of landed tables.
YEAR_PARTITION = "check_year"

# Master, history and deductions.
Sources = tuple[DataFrame, DataFrame, DataFrame]


@dataclass(frozen=True)
class Payroll:
    """Reads each table with its declared schema and fails on a missing column."""

    spark: SparkSession
    data_dir: str

    def path(self, table: TableSchema) -> str:
        """Return the table's storage path."""
        return f"{self.data_dir}/{table.name}.parquet"

    def _open(self, table: TableSchema) -> DataFrame:
        tune_partition_sizes(self.spark, get_total_size(self.spark, self.path(table)))
        return self.spark.read.parquet(self.path(table))

    def read(
        self, table: TableSchema, date_range: DateRange | None = None
    ) -> DataFrame:
        """Read a table, optionally filtering by check date and pruning other years' partitions."""
        df = self._open(table)
        if date_range is None:
            return table.conform(df)
        if YEAR_PARTITION in df.columns:
            start_year, end_year = (day // 10000 for day in date_range)
            year = col(YEAR_PARTITION)
            df = df.filter(year.between(start_year, end_year) | (year == UNDATED))
        return table.conform(df).filter(in_check_date_range(date_range))

    def stream(
        self, table: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        path = self.path(table)
        table.check(self._open(table))
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if is_file(self.spark, path):
            # The file source treats a plain path as a directory, so use a glob to match one file.
            path = f"{self.data_dir}/{{{table.name}}}.parquet"
        return table.conform(reader.parquet(path))

    def master(self) -> DataFrame:
        """Read the employee master, one row per employee record."""
        return self.read(schemas.MASTER)

    def history(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the pay history, one row per paycheck."""
        return self.read(schemas.HISTORY, date_range)

    def deductions(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the deductions, one row per amount withheld from a check."""
        return self.read(schemas.DEDUCTIONS, date_range)

    def report_sources(self, date_range: DateRange | None = None) -> Sources:
        """Return master, history and deductions, in the order the jobs expect."""
        return self.master(), self.history(date_range), self.deductions(date_range)

    def changes(self) -> DataFrame:
        """Read the change log of employee record inserts, updates and deletes."""
        return self.read(schemas.CHANGES)

    def export_lines(self) -> DataFrame:
        """Read the raw lines of deduction files that have not been loaded yet."""
        return self.read(schemas.EXPORT_LINES)

    def runs(self) -> DataFrame:
        """Read the run log, one row per weekly report run started."""
        return self.read(schemas.RUNS)

    def companies(self) -> DataFrame:
        """Read each company's report settings."""
        return self.read(schemas.COMPANIES)

    def replies(self) -> DataFrame:
        """Read the provider's responses to weekly report lines."""
        return self.read(schemas.REPLIES)
