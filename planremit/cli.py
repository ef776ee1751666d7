"""CLI: `python -m planremit JOB ...` runs one job and prints or writes its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from planremit.catalog import JOBS, Job
from planremit.plans.estimates.stop_risk import TRAINING_MONTHS
from planremit.plans.loading.exports import ingest_export_files
from planremit.plans.loading.year_totals import Load
from planremit.plans.reports.reruns import Run
from planremit.plans.reports.summary import run_payroll_sql
from planremit.session import build_session
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll


def sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    *,
    run_date: date,
    plan: Plan = PLAN,
) -> DataFrame:
    """Run a Spark SQL statement over the tables, with the run's dates as named parameters."""
    return run_payroll_sql(Payroll(spark, data_dir), statement, run_date, plan)


COMMANDS: dict[str, Job] = JOBS | {
    job.__name__: job for job in (ingest_export_files, sql)
}


def _parse_timestamp(text: str) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def _run(text: str) -> Run:
    run_date, _, cutoff = text.partition(",")
    return Run(date.fromisoformat(run_date), _parse_timestamp(cutoff))


def _load(text: str) -> Load:
    batch_number, since, until = text.split(",")
    return Load(int(batch_number), _parse_timestamp(since), _parse_timestamp(until))


def _plan(path: str) -> Plan:
    return Plan.from_json(Path(path).read_text(encoding="utf-8"))


def _option_specs() -> dict[str, dict]:
    """Return the argparse option spec for each keyword-only job parameter."""
    date_spec = dict(type=date.fromisoformat, metavar="DATE")
    today = date.today()
    return {
        "run_date": dict(**date_spec, default=today, help="default: today"),
        "run_dates": dict(
            **date_spec, nargs="+", default=[today], help="default: today"
        ),
        "learn_through": dict(
            **date_spec, required=True, help="the last day that the model may see"
        ),
        "training_months": dict(
            type=int, default=TRAINING_MONTHS, help="months of labelled cases"
        ),
        "sent": dict(
            type=_run, required=True, metavar="DATE,CUTOFF", help="the run as sent"
        ),
        "runs": dict(type=_run, nargs="+", required=True, metavar="DATE[,CUTOFF]"),
        "loads": dict(
            type=_load, nargs="+", required=True, metavar="NUMBER,[SINCE],[UNTIL]"
        ),
        "output_dir": dict(
            help="where outputs are kept; without it the run is a trial"
        ),
        "files_per_batch": dict(
            type=int, help="most new files of a table in one micro-batch"
        ),
        "test_mode": dict(
            action="store_true", help="deliver to the provider's test inbox"
        ),
        "plan": dict(
            type=_plan, default=PLAN, metavar="FILE", help="plan settings as JSON"
        ),
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="planremit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    options = _option_specs()
    for name, job in COMMANDS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, **options[parameter.name])
            else:
                subparser.add_argument(parameter.name)
        subparser.add_argument(
            "--result", metavar="PATH", help="a new folder for the result's rows"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Rows contain PII, so they are printed only when `--show` is given."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("planremit").setLevel(logging.INFO)
    job_name, result_path, show_rows = (
        args.pop(key) for key in ("command", "result", "show")
    )
    result_df = COMMANDS[job_name](spark or build_session(), **args)
    if result_path:
        result_df.write.parquet(result_path)
    if show_rows:
        result_df.show(show_rows, truncate=False)
    if not result_path and not show_rows:
        print(f"{job_name}: {result_df.count()} rows")
