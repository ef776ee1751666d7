"""Parse deduction export files and load them as typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, regexp_replace, size, split, trim, when

from planremit.folders import get_job_output_dir
from planremit.functions.dates import is_valid_date
from planremit.operators.lineage import materialize
from planremit.sinks.incremental import BatchLog
from planremit.sources.export_files import read_export_files
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import DEDUCTIONS, EXPORT_LINES, TableSchema

# Fields in file order, each with the regex that its trimmed value must match.
FIELD_PATTERNS = {
    "company_no": r"[0-9]{1,18}",
    "employee_no": r"[0-9]{1,18}",
    "check_date": r"[0-9]{8}",
    "ded_no": r"[0-9]{1,9}",
    "amount": r"(-?[0-9]{1,9}(\.[0-9]{1,2})?)?",
}
STATUS_OK = "ok"

LINE_KEY = ["file_name", "line_no"]
_FIELD_TYPES = DEDUCTIONS.types(*FIELD_PATTERNS)
TYPED_LINES = TableSchema(
    "typed", {"file_name": "string", "line_no": "bigint", **_FIELD_TYPES}
)
QUARANTINE = TableSchema("quarantine", {**EXPORT_LINES.columns, "status": "string"})


def _get_parse_status(raw_fields: dict[str, Column]) -> Column:
    status = when(size("fields") != len(FIELD_PATTERNS), "field_count")
    for name, pattern in FIELD_PATTERNS.items():
        is_valid = raw_fields[name].rlike(rf"\A{pattern}\z")
        if name == "check_date":
            is_valid &= is_valid_date(name)
        status = status.when(~is_valid, name)
    return status.otherwise(STATUS_OK)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate export lines, skipping headers and blank lines.

    `status` is `ok`, `field_count`, or the name of the first malformed field. Valid lines get the
    five typed fields; invalid lines keep their raw `line_text`. Quotes are treated as literal text.
    """
    content = regexp_replace("line_text", r"\r\z", "")
    raw_fields = {
        name: trim(get("fields", index)) for index, name in enumerate(FIELD_PATTERNS)
    }
    is_valid = col("status") == STATUS_OK
    typed_fields = {
        name: when(is_valid, raw_fields[name].try_cast(dtype))
        for name, dtype in _FIELD_TYPES.items()
    }
    return (
        lines.filter((col("line_no") != 1) & (trim(content) != ""))
        .distinct()
        .withColumn("fields", split(content, ","))
        .withColumn("check_date", raw_fields["check_date"].try_cast("int"))
        .withColumn("status", _get_parse_status(raw_fields))
        .withColumns(typed_fields)
        .select(
            *LINE_KEY,
            "status",
            *typed_fields,
            when(~is_valid, col("line_text")).alias("line_text"),
        )
    )


def load_lines(lines: DataFrame, job_dir: str) -> DataFrame:
    """Append new lines to the typed or quarantine table and return all rows from both.

    Lines are keyed by file name and line number, so reloading a file is idempotent.
    """
    parsed_lines = materialize(parse_lines(lines), "parsed-lines")
    is_valid = col("status") == STATUS_OK

    def append_new_rows(table: TableSchema, df: DataFrame) -> DataFrame:
        batch_log = BatchLog(lines.sparkSession, f"{job_dir}/{table.name}", table)
        batch_ids = batch_log.batches()
        batch_log.append(
            max(batch_ids, default=0) + 1,
            df.join(batch_log.read(batch_ids), LINE_KEY, "left_anti"),
        )
        return batch_log.read(batch_log.batches())

    typed_lines = append_new_rows(
        TYPED_LINES, parsed_lines.filter(is_valid)
    ).withColumn("status", lit(STATUS_OK))
    quarantined_lines = append_new_rows(QUARANTINE, parsed_lines.filter(~is_valid))
    stored_lines = typed_lines.unionByName(quarantined_lines, allowMissingColumns=True)
    return stored_lines.select(*LINE_KEY, "status", *FIELD_PATTERNS)


def deduction_export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Idempotently load the export lines table as typed rows, quarantining malformed lines."""
    job_dir = get_job_output_dir(spark, output_dir, "deduction_export_ingest")
    return load_lines(Payroll(spark, data_dir).export_lines(), job_dir)


def ingest_export_files(
    spark: SparkSession, files_path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load raw export text files into the same tables as `deduction_export_ingest`."""
    job_dir = get_job_output_dir(spark, output_dir, "deduction_export_ingest")
    return load_lines(read_export_files(spark, files_path), job_dir)
