"""Incrementally maintain yearly hours, contributions and loan payments per employee."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from planremit.folders import get_job_output_dir
from planremit.functions.dates import posted_before, timestamp_ntz_literal, year_of
from planremit.functions.measures import (
    TOTAL_TYPE,
    cast_to_total_type,
    is_plan_deduction,
    plan_totals,
    total,
)
from planremit.operators.lineage import materialize
from planremit.operators.postings import filter_valid_dates, union_postings
from planremit.settings import PLAN, Plan
from planremit.sinks.incremental import KeyedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, TableSchema

EMPLOYEE_YEAR_KEY = [*EMPLOYEE_KEY, "check_year"]
MEASURES = ("hours", "contribution", "loan_payment")
YEAR_TOTALS = TableSchema(
    "year_totals",
    {
        "company_no": "bigint",
        "employee_no": "bigint",
        "check_year": "int",
        **dict.fromkeys(MEASURES, TOTAL_TYPE),
        "last_load": "int",
    },
)


class Load(NamedTuple):
    """A batch of rows posted in the interval [`since`, `until`), numbered in posting order.

    A batch without `since` also includes rows with a null posting time.
    """

    number: int
    since: datetime | None
    until: datetime | None

    def rows(self, postings: DataFrame) -> DataFrame:
        """Filter `postings` to this batch's time range."""
        if self.since is not None:
            postings = postings.filter(
                col("posted_at") >= timestamp_ntz_literal(self.since)
            )
        if self.until is not None:
            postings = postings.filter(posted_before(timestamp_ntz_literal(self.until)))
        return postings


# Three batches, with the second delivered twice to simulate a scheduler retry.
DEFAULT_LOADS = (
    Load(1, None, datetime(2021, 1, 1)),
    Load(2, datetime(2021, 1, 1), datetime(2021, 8, 16)),
    Load(2, datetime(2021, 1, 1), datetime(2021, 8, 16)),
    Load(3, datetime(2021, 8, 16), None),
)


def compute_year_totals(
    history: DataFrame, deductions: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Sum the MEASURES per employee and check year, regardless of when each row was posted."""
    return (
        filter_valid_dates(
            union_postings(history, deductions.filter(is_plan_deduction(plan)))
        )
        .groupBy(*EMPLOYEE_KEY, year_of("check_date").alias("check_year"))
        .agg(total("hours").alias("hours"), *plan_totals(plan))
    )


def merge_load(table: KeyedTable, batch_no: int, batch_totals: DataFrame) -> None:
    """Add a batch's yearly totals to the stored totals, reading only the keys in the batch.

    Idempotent: a committed batch is not reapplied. An earlier batch that was never applied
    raises `BatchOrderError`.
    """
    if table.holds(batch_no):
        return
    batch_totals = materialize(batch_totals, "load-totals")
    stored_totals = table.read(scope=batch_totals.select(*EMPLOYEE_YEAR_KEY))
    stored_totals = stored_totals.select(
        *EMPLOYEE_YEAR_KEY, struct(*MEASURES).alias("stored")
    )
    sums = {
        name: col(name) + coalesce(f"stored.{name}", cast_to_total_type(0))
        for name in MEASURES
    }
    merged = batch_totals.join(stored_totals, EMPLOYEE_YEAR_KEY, "left")
    table.upsert(batch_no, merged.withColumns(sums | {"last_load": lit(batch_no)}))


def incremental_year_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: Sequence[Load] = DEFAULT_LOADS,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Merge each batch of postings into the stored yearly totals once, and return the totals."""
    payroll = Payroll(spark, data_dir)
    history = payroll.history()
    deductions = payroll.deductions()
    job_dir = get_job_output_dir(spark, output_dir, "incremental_year_totals")
    table = KeyedTable(
        spark, job_dir, YEAR_TOTALS, EMPLOYEE_YEAR_KEY, bucket_by=EMPLOYEE_KEY
    )
    for batch in loads:
        merge_load(
            table,
            batch.number,
            compute_year_totals(batch.rows(history), batch.rows(deductions), plan),
        )
    return table.read()
