"""CSV in the provider's format: UTF-8, a header, minimal quoting and doubled embedded quotes.

An output is a directory of part files. Each part is a complete CSV file with its own header, so no
single task has to write the entire output.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    struct,
    to_csv,
)

from planremit.folders import exists, get_max_file_size, published, write_text

# These limits keep each part file small enough to read or encrypt in memory.
ROWS_PER_PART = 100_000
BYTES_PER_PART = 64 << 20

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches one record and its line terminator, allowing newlines inside quoted fields.
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def _build_string_schema(header: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in header)


def _write(df: DataFrame, path: str, rows_per_part: int, *partition_by: str) -> None:
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_part)
    writer.partitionBy(*partition_by).csv(path, header=True, emptyValue="")


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    expected: Iterable[int] = (),
) -> None:
    """Overwrite `path` with `df` as CSV. A failed write leaves the previous output intact.

    Empty input produces a header-only file; with `partition_by`, each empty `expected` partition does.
    """
    spark = df.sparkSession
    with published(spark, path) as staging_path:
        _write(df, staging_path, ROWS_PER_PART, *filter(None, [partition_by]))
        header = ",".join(name for name in df.columns if name != partition_by) + "\n"
        for value in expected:
            if not exists(
                spark, partition_dir := f"{staging_path}/{partition_by}={value}"
            ):
                write_text(spark, f"{partition_dir}/part-00000.csv", header)


def split_oversized_parts(
    spark: SparkSession, path: str, header: Collection[str]
) -> str:
    """Return `path`, or a new sibling copy with smaller parts if any part exceeds BYTES_PER_PART."""
    if get_max_file_size(spark, path) <= BYTES_PER_PART:
        return path
    df = read_csv(spark, path, header)
    split_path = f"{path}.parts"
    max_row_bytes = df.agg(
        F.max(octet_length(to_csv(struct("*"), _CSV_OPTIONS)))
    ).first()[0]
    _write(
        df,
        split_path,
        max(1, (BYTES_PER_PART - len(",".join(header))) // (max_row_bytes + 1) - 1),
    )
    return split_path


def read_csv(spark: SparkSession, path: str, header: Iterable[str]) -> DataFrame:
    """Read all fields as strings, with empty fields as ''. Fail on a header mismatch."""
    reader = spark.read.schema(_build_string_schema(header)).options(**_CSV_OPTIONS)
    df = reader.csv(
        path, header=True, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.fillna("")


def parse_csv_files(files: DataFrame, header: Iterable[str], *keep: str) -> DataFrame:
    """Parse files in the binary `content` column like `read_csv`, appending the `keep` columns."""
    records = regexp_extract_all(col("content").cast("string"), lit(_RECORD_PATTERN))
    return (
        files.select(posexplode(records).alias("position", "record"), *keep)
        .filter(col("position") > 0)
        .select(
            from_csv("record", _build_string_schema(header), _CSV_OPTIONS).alias(
                "fields"
            ),
            *keep,
        )
        .select("fields.*", *keep)
        .fillna("")
    )
