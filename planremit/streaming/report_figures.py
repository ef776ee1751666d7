"""Report figures per pay date, updated incrementally to avoid a full recompute for the weekly file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from planremit.folders import get_job_output_dir
from planremit.functions.dates import month_partition
from planremit.functions.employee import in_reported_company
from planremit.functions.measures import TOTAL_TYPE
from planremit.operators.matching import (
    MATCH_KEY,
    PERIOD_FIGURES,
    report_postings,
    reported_pay_dates,
)
from planremit.operators.skew import join_employee_records
from planremit.settings import PLAN, Plan
from planremit.sinks.incremental import KeyedTable, SummedTable
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import DEDUCTIONS, HISTORY, PAY_DATE_KEY, TableSchema
from planremit.streaming.runner import maintain_derived_table

_KEY_TYPES = DEDUCTIONS.types(*PAY_DATE_KEY, "ded_no") | {
    "is_check": "boolean",
    "pay_month": "int",
}
POSTINGS = TableSchema(
    "postings",
    _KEY_TYPES | {"row_count": "bigint", "hours": TOTAL_TYPE, "amount": TOTAL_TYPE},
)
FIGURES = TableSchema(
    "figures", HISTORY.types(*PAY_DATE_KEY) | dict.fromkeys(PERIOD_FIGURES, TOTAL_TYPE)
)


def stream_report_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Update the report figures per master record and pay date as checks and deductions arrive.

    The two can arrive in either order. Figures are stored per employee and joined to the master
    at read time, so a record added later also picks up its earlier pay dates.
    """
    payroll = Payroll(spark, data_dir)
    streams = [
        payroll.stream(source, files_per_batch) for source in (HISTORY, DEDUCTIONS)
    ]
    postings = report_postings(*streams, plan).withColumn(
        "pay_month", month_partition()
    )
    job_dir = get_job_output_dir(spark, output_dir, "stream_report_figures")
    bucket_keys = ["employee_no"]
    totals = SummedTable(
        spark, job_dir, POSTINGS, list(_KEY_TYPES), bucket_keys, period="pay_month"
    )
    figures = KeyedTable(spark, job_dir, FIGURES, PAY_DATE_KEY)
    transform = partial(reported_pay_dates, plan=plan, weight="row_count")
    group_keys = [*MATCH_KEY, "pay_month"]
    maintain_derived_table(
        postings, job_dir, totals, figures, group_keys, transform, withdraws=False
    )
    return join_employee_records(
        payroll.master().filter(in_reported_company(plan)), figures.read()
    ).select("mst_id", col("check_date").alias("period"), *PERIOD_FIGURES)
