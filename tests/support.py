"""Helpers for building small payroll tables and comparing job results with DuckDB queries."""

from __future__ import annotations

import math
import os
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from planremit.operators import run_calendar, skew
from planremit.sources import schemas

TABLES = {
    "master": schemas.MASTER,
    "history": schemas.HISTORY,
    "deductions": schemas.DEDUCTIONS,
    "changes": schemas.CHANGES,
    "export_lines": schemas.EXPORT_LINES,
    "runs": schemas.RUNS,
    "companies": schemas.COMPANIES,
    "replies": schemas.REPLIES,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,2)": pa.decimal128(9, 2),
    "decimal(11,2)": pa.decimal128(11, 2),
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def treated_as_huge(spark: SparkSession):
    """Force large-table code paths by lowering the skew threshold and disabling broadcasts."""
    with (
        patch.object(skew, "MIN_SLICE_ROWS", 2),
        patch.object(skew, "MAX_BROADCAST_ROWS", -1),
        patch.object(run_calendar, "MAX_BROADCAST_RUNS", 0),
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def number(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def record(mst_id, company_no=1, employee_no=None, **fields) -> dict:
    employee_no = mst_id if employee_no is None else employee_no
    return dict(mst_id=mst_id, company_no=company_no, employee_no=employee_no, **fields)


def check(
    company_no, employee_no, check_date, reg=40, ovt=0, oth=0, posted_at=None
) -> dict:
    hours = dict(reg_hours=number(reg), ovt_hours=number(ovt), oth_hours=number(oth))
    key = dict(company_no=company_no, employee_no=employee_no, check_date=check_date)
    return dict(**key, **hours, posted_at=posted_at)


def make_deduction(
    company_no, employee_no, check_date, ded_no, amount, posted_at=None
) -> dict:
    key = dict(company_no=company_no, employee_no=employee_no, check_date=check_date)
    return dict(**key, ded_no=ded_no, amount=number(amount), posted_at=posted_at)


def make_change(change_id, change_type, changed_at, mst_id, **fields) -> dict:
    metadata = dict(change_id=change_id, change_type=change_type, changed_at=changed_at)
    return dict(**metadata, mst_id=mst_id, **fields)


def make_reply(
    reply_id, line_key, status, contribution, replied_at, loan=None, reason=None
) -> dict:
    """Build a reply row. `line_key` is (report window end, location, employee number, pay date)."""
    values = (
        reply_id,
        *line_key,
        status,
        reason,
        number(contribution),
        number(loan),
        replied_at,
    )
    return dict(zip(schemas.REPLIES.columns, values))


def add_files(data_dir: Path | str, **rows_by_table: list[dict]) -> None:
    """Append one Parquet file to each named table; columns omitted from a row are null."""
    for key, rows in rows_by_table.items():
        table = TABLES[key]
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
        )
        path = Path(data_dir, f"{table.name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        name = f"part-{len(list(path.iterdir())):04}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path / name)


def write_tables(data_dir: Path | str, **rows_by_table: list[dict]) -> str:
    """Write every table to `data_dir` and return its path; omitted tables are empty."""
    add_files(data_dir, **dict.fromkeys(TABLES, []) | rows_by_table)
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_data_files(directory: Path | str) -> dict[str, bytes]:
    """Map each data file's path to its contents, e.g. to check that a directory is unchanged."""
    return {str(path): path.read_bytes() for path in Path(directory).rglob("part-*")}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = list(
            zip(result.columns, [_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes])
        )
        return columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the query, with a tolerance for double columns only."""
    columns, expected = run_sql(sql, data_dir)
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    actual = list(zip(*result.toArrow().to_pydict().values()))

    exact_indices = [
        index for index, (_, dtype) in enumerate(columns) if dtype != "double"
    ]
    float_indices = [
        index for index, (_, dtype) in enumerate(columns) if dtype == "double"
    ]

    def get_key(row: tuple) -> tuple:
        return tuple(row[index] for index in exact_indices)

    actual_counts = Counter(map(get_key, actual))
    expected_counts = Counter(map(get_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"

    expected_by_key = {get_key(row): row for row in expected}
    for row in actual if float_indices else ():
        expected_row = expected_by_key[get_key(row)]
        is_close = [
            math.isclose(row[i], expected_row[i], abs_tol=1e-9) for i in float_indices
        ]
        assert all(is_close), f"{row} != {expected_row}"
