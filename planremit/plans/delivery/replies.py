"""Reconciliation of transmitted reports against the provider's replies.

Each reply refers to one *line*: an account and pay date within a report, covering all of that
date's rows with the same location and employee number. A later reply supersedes an earlier one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    lit,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from planremit.folders import get_job_output_dir
from planremit.functions.dates import posted_before
from planremit.functions.employee import location_code
from planremit.functions.measures import cast_to_total_type, total
from planremit.operators.lineage import materialize
from planremit.operators.matching import report_postings, reported_pay_dates
from planremit.operators.run_calendar import join_covered_dates
from planremit.operators.skew import salted_join
from planremit.plans.delivery.transmission import DEFAULT_RUN_DATES, Transmitter
from planremit.plans.reports.layout import HEADINGS, parse_report
from planremit.settings import PLAN, Plan
from planremit.sinks.csv import write_csv
from planremit.sinks.parquet import empty_table, write_table
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, REPLIES, TableSchema

ACCEPTED, REJECTED = "A", "R"
LINE_KEY_TYPES = REPLIES.types("period_end", "location_code", "employee_no", "period")

_FILES = TableSchema("files", {"period_end": "int", "content": "binary"})


def parse_delivered_rows(
    spark: SparkSession, files: Mapping[int, DataFrame]
) -> DataFrame:
    """Parse each week's decrypted files into rows of strings and add the `line` key struct."""
    weekly_files = (
        parts.select(lit(period_end), "content") for period_end, parts in files.items()
    )
    report_rows = parse_report(
        reduce(DataFrame.union, weekly_files, empty_table(spark, _FILES)), "period_end"
    )
    line_key = struct(
        *(col(name).cast(dtype).alias(name) for name, dtype in LINE_KEY_TYPES.items())
    )
    return report_rows.withColumn("line", line_key)


def aggregate_delivered_lines(delivered_rows: DataFrame) -> DataFrame:
    """Aggregate the output of `parse_delivered_rows` into row counts and totals per line."""
    return delivered_rows.groupBy(*(f"line.{name}" for name in LINE_KEY_TYPES)).agg(
        count("*").alias("sent_rows"),
        total(cast_to_total_type(col("cont_amount1"))).alias("sent_contribution"),
        total(cast_to_total_type(col("loan_pmt1"))).alias("sent_loan"),
    )


def rebuild_logged_lines(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    runs: DataFrame,
    plan: Plan = PLAN,
) -> DataFrame:
    """Rebuild the lines for each logged run date from the postings as of its last run's cutoff."""
    covered_postings = join_covered_dates(
        report_postings(history, deductions, plan), runs
    )
    record_counts = master.groupBy(*EMPLOYEE_KEY).agg(count("*").alias("sent_rows"))
    return (
        reported_pay_dates(
            covered_postings.filter(posted_before(col("cutoff"))),
            plan,
            by=["period_end"],
        )
        .join(record_counts, EMPLOYEE_KEY)
        .select(
            "period_end",
            location_code(plan).alias("location_code"),
            "employee_no",
            col("check_date").alias("period"),
            "sent_rows",
            cast_to_total_type(col("contribution") * col("sent_rows")).alias(
                "sent_contribution"
            ),
            cast_to_total_type(col("loan_payment") * col("sent_rows")).alias(
                "sent_loan"
            ),
        )
    )


def reconcile_replies(sent_lines: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per line where the sent data and the provider's latest reply do not match.

    `outcome` is the first match among: `unexpected`, a reply to a line that was never sent;
    `unanswered`; `undated`, when a reply with no timestamp conflicts with the latest one and may
    have superseded it; `rejected`; `unreadable`, an unrecognized status; and `altered`, when the
    booked amounts differ from those sent. Null amounts are treated as zero. Timestamp ties are
    broken by the highest `reply_id`.
    """
    normalized_reply = struct(
        coalesce(upper(trim("status")), lit("")).alias("status"),
        cast_to_total_type(zeroifnull("booked_contribution")).alias(
            "booked_contribution"
        ),
        cast_to_total_type(zeroifnull("booked_loan")).alias("booked_loan"),
    )
    undated_reply = when(col("replied_at").isNull(), normalized_reply)
    replies_per_line = replies.groupBy(*LINE_KEY_TYPES).agg(
        F.max(
            struct("replied_at", "reply_id", normalized_reply.alias("answer"), "reason")
        ).alias("last"),
        array(F.min(undated_reply), F.max(undated_reply)).alias("undated"),
    )
    latest_reply = col("last.answer")
    amounts_match = (
        latest_reply["booked_contribution"] == col("sent_contribution")
    ) & (latest_reply["booked_loan"] == col("sent_loan"))
    outcome = (
        when(col("sent_rows").isNull(), "unexpected")
        .when(latest_reply.isNull(), "unanswered")
        .when(exists("undated", lambda reply: reply != latest_reply), "undated")
        .when(latest_reply["status"] == REJECTED, "rejected")
        .when(latest_reply["status"] != ACCEPTED, "unreadable")
        .when(~amounts_match, "altered")
    )
    return (
        sent_lines.join(replies_per_line, list(LINE_KEY_TYPES), "full")
        .select(
            *LINE_KEY_TYPES,
            outcome.alias("outcome"),
            "last.reason",
            zeroifnull("sent_rows").alias("sent_rows"),
            "sent_contribution",
            "last.answer.booked_contribution",
            "sent_loan",
            "last.answer.booked_loan",
        )
        .filter(col("outcome").isNotNull())
    )


def get_rows_to_resend(delivered_rows: DataFrame, differences: DataFrame) -> DataFrame:
    """Return rejected and altered rows. Others may already be booked, so they are not resent."""
    failed_lines = differences.filter(col("outcome").isin("rejected", "altered"))
    failed_lines = failed_lines.select(struct(*LINE_KEY_TYPES).alias("line"))
    return salted_join(delivered_rows, failed_lines, ["line"], "left_semi").select(
        *HEADINGS, "period_end"
    )


def provider_reply_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    plan: Plan = PLAN,
) -> DataFrame:
    """Reconcile all transmitted reports with the provider's replies and write the rows to resend.

    Weeks that `weekly_transmission` delivered under `output_dir` are read from their encrypted
    files. Other logged weeks are rebuilt from the sources using current master records and have no
    rows to resend; `basis` indicates which source was used. A trial run (no `output_dir`) first
    delivers the default weeks to its own inbox.
    """
    transmitter = Transmitter(spark, data_dir, output_dir, plan)
    for run_date in () if output_dir else DEFAULT_RUN_DATES:
        transmitter.send(run_date)
    files = transmitter.delivered_files()
    delivered_rows = materialize(parse_delivered_rows(spark, files), "delivered-rows")

    payroll = Payroll(spark, data_dir)
    was_delivered = col("period_end").isin(list(files))
    logged_lines = rebuild_logged_lines(
        *payroll.report_sources(), payroll.runs(), plan
    ).filter(~was_delivered)
    sent_lines = aggregate_delivered_lines(delivered_rows).unionByName(logged_lines)
    differences = reconcile_replies(sent_lines, payroll.replies())
    basis = when(was_delivered, "delivery").otherwise("run_log")

    job_dir = get_job_output_dir(spark, output_dir, "provider_reply_reconciliation")
    differences = write_table(
        differences.withColumn("basis", basis), f"{job_dir}/differences"
    )
    resend_rows = get_rows_to_resend(delivered_rows, differences).toDF(
        *HEADINGS.values(), "period_end"
    )
    write_csv(resend_rows, f"{job_dir}/resend", partition_by="period_end")
    return differences
