"""Weekly transmission pipeline: build, encrypt and deliver the report, clean up and write status."""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from planremit.folders import (
    WorkingDirectories,
    get_job_output_dir,
    glob_paths,
    write_text,
)
from planremit.functions.crypto import Cipher
from planremit.functions.measures import cast_to_total_type, total
from planremit.plans.reports.layout import HEADINGS, parse_report
from planremit.plans.reports.weekly import write_weekly_report
from planremit.settings import DEFAULT_RUN_DATE, PLAN, Plan
from planremit.sinks.csv import split_oversized_parts
from planremit.sinks.encrypted import decrypt_files, encrypt_files
from planremit.sinks.parquet import write_table
from planremit.window import ReportWindow

log = logging.getLogger(__name__)

STAGES = ("build", "encrypt", "deliver", "clean_up")

# The provider's inbox directories for production and test files.
INBOX = "incoming"
TEST_INBOX = "testin"

DEFAULT_RUN_DATES = (DEFAULT_RUN_DATE - timedelta(weeks=1), DEFAULT_RUN_DATE)


class TransmissionError(RuntimeError):
    """Raised when a stage fails. The status file identifies it; later stages are skipped."""


@dataclass(frozen=True)
class Delivery:
    """A delivered weekly report and its encrypted part files as stored in the inbox."""

    run_date: date
    report_name: str
    delivered_name: str
    parts: DataFrame


@contextmanager
def _track_stage(name: str, outcomes: dict[str, str]) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        # Spark error messages can contain row values, so record only the exception type.
        outcomes[name] = f"failed: {type(error).__name__}"
        raise TransmissionError(f"stage {name} failed") from error
    outcomes[name] = "done"


class Transmitter:
    """Delivers weekly reports to an inbox in the job's output directory.

    Each run writes a status file under `status`. Plaintext is stored only in `working`, which
    retains the last delivered week's files. After each delivery, this instance removes the other
    working directories it created. Directories from earlier runs are never deleted; the status file
    lists them under `left_behind` and marks the cleanup as incomplete.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        output_dir: str | None,
        plan: Plan = PLAN,
        *,
        test_mode: bool = False,
    ) -> None:
        self._spark = spark
        self._location = location
        self._trial = not output_dir
        self._folder = get_job_output_dir(spark, output_dir, "weekly_transmission")
        self._plan = plan
        self._inbox = TEST_INBOX if test_mode else INBOX
        self._working = WorkingDirectories(spark, f"{self._folder}/working")

    @cached_property
    def _cipher(self) -> Cipher:
        return Cipher.from_settings(self._spark, trial=self._trial)

    def _delivered_name(self, report_name: str) -> str:
        return f"{self._inbox}/{self._plan.employer_id}_{report_name}.aes"

    def send(self, run_date: date) -> Delivery:
        """Run all stages for one week. Resending a week overwrites its previous delivery."""
        spark = self._spark
        window = ReportWindow.for_run(run_date)
        name = window.file_name
        delivered_name = self._delivered_name(name)
        working_dir = self._working.folder(name)
        outcomes = dict.fromkeys(STAGES, "not run")
        stale_dirs = []
        start_time = time.monotonic()
        try:
            with _track_stage("build", outcomes):
                report_path = write_weekly_report(
                    spark, self._location, window, working_dir, self._plan
                )
            with _track_stage("encrypt", outcomes):
                plaintext_parts = split_oversized_parts(
                    spark, report_path, HEADINGS.values()
                )
                parts = encrypt_files(spark, plaintext_parts, name, self._cipher)
                parts = write_table(parts, f"{report_path}.aes")
            with _track_stage("deliver", outcomes):
                parts = write_table(
                    parts, f"{self._folder}/{delivered_name}", aside=self._folder
                )
            with _track_stage("clean_up", outcomes):
                stale_dirs = self._working.remove_others(keep=name)
            if stale_dirs:
                outcomes["clean_up"] = "incomplete"
                log.warning(
                    "plain reports of earlier runs remain in %s", ", ".join(stale_dirs)
                )
        finally:
            status = {
                "report_name": name,
                "delivered_name": delivered_name,
                "working_folder": working_dir,
                "left_behind": stale_dirs,
                "stages": outcomes,
                "elapsed_seconds": round(time.monotonic() - start_time, 3),
            }
            status_path = f"{self._folder}/status/{self._inbox}/{window.end}.json"
            log.info("%s: %s", name, outcomes)
            write_text(spark, status_path, json.dumps(status) + "\n")
        return Delivery(run_date, name, delivered_name, parts)

    def delivered_files(self) -> dict[int, DataFrame]:
        """Return the decrypted parts of every report in the inbox, keyed by window end date."""
        files = {}
        for path in glob_paths(
            self._spark, f"{self._folder}/{self._delivered_name('*')}"
        ):
            if match := re.search(r"_(([0-9]{8})\.csv)\.aes$", path):
                parts = self._spark.read.schema(
                    "part string, ciphertext binary"
                ).parquet(path)
                files[int(match[2])] = decrypt_files(parts, match[1], self._cipher)
        return files

    def receipt(self, delivery: Delivery) -> DataFrame:
        """Return one row of delivery totals, computed by decrypting the copy in the inbox."""
        report = parse_report(
            decrypt_files(delivery.parts, delivery.report_name, self._cipher)
        )
        return report.agg(
            lit(delivery.run_date.isoformat()).cast("date").alias("run_date"),
            lit(delivery.report_name).alias("report_name"),
            lit(delivery.delivered_name).alias("delivered_name"),
            count("*").alias("row_count"),
            total(cast_to_total_type(col("cont_amount1"))).alias("contribution"),
            total(cast_to_total_type(col("loan_pmt1"))).alias("loan_payment"),
            lit(self._working.holds(delivery.report_name)).alias("kept_locally"),
        )


def weekly_transmission(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
    output_dir: str | None = None,
    test_mode: bool = False,
    plan: Plan = PLAN,
) -> DataFrame:
    """Build, encrypt and deliver the weekly file for each run date; return a receipt for each."""
    transmitter = Transmitter(spark, data_dir, output_dir, plan, test_mode=test_mode)
    deliveries = [transmitter.send(run_date) for run_date in dict.fromkeys(run_dates)]
    receipts = [transmitter.receipt(delivery) for delivery in deliveries]
    return reduce(DataFrame.unionByName, receipts)
