"""Test the command-line interface and plan configuration."""

import json
from datetime import date, datetime

import pytest

from planremit import Plan
from planremit.cli import COMMANDS, build_parser, main
from planremit.plans.loading.year_totals import Load
from planremit.plans.reports.reruns import Run
from tests.support import (
    check,
    make_deduction,
    read_data_files,
    record,
    collect_sorted,
    write_tables,
)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in COMMANDS)


def test_run_date_defaults_to_today():
    parse = build_parser().parse_args
    assert parse(["weekly_report", "data"]).run_date == date.today()
    assert parse(["weekly_transmission", "data"]).run_dates == [date.today()]


def test_parses_runs_and_loads():
    parse = build_parser().parse_args
    run_args = parse(
        "weekly_report_rerun data --runs 2021-08-09,2021-08-09T06 2021-08-16".split()
    )
    assert run_args.runs == [
        Run(date(2021, 8, 9), datetime(2021, 8, 9, 6)),
        Run(date(2021, 8, 16)),
    ]
    load_args = parse(["incremental_year_totals", "data", "--loads", "4,2022-01-03,"])
    assert load_args.loads == [Load(4, datetime(2022, 1, 3), None)]


def test_job_runs_with_plan_file(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "payroll",
        master=[record(1, company_no=2)],
        history=[check(2, 1, 20210806)],
        deductions=[make_deduction(2, 1, 20210806, code, code) for code in (410, 411)],
    )
    plan_path = tmp_path / "plan.json"
    result_path = str(tmp_path / "result")
    plan_path.write_text(
        json.dumps({"location_by_company": {"2": 9}, "loan_codes": [411]})
    )
    options = [
        "--run-date",
        "2021-08-09",
        "--plan",
        str(plan_path),
        "--output-dir",
        output_dir,
    ]
    main(["weekly_report", data_dir, *options, "--result", result_path], spark)
    assert read_data_files(f"{output_dir}/weekly_report/20210807.csv")
    assert collect_sorted(
        spark.read.parquet(result_path), "location_code", "loan_pmt1"
    ) == [("9", "411.00")]


def test_sql_command_binds_report_window_parameters(spark, hostile_dir, capsys):
    statement = (
        "SELECT max(check_date) FROM {pay_history} WHERE check_date < :window_start"
    )
    main(
        ["sql", hostile_dir, statement, "--run-date", "2021-08-16", "--show", "1"],
        spark,
    )
    assert "20210809" in capsys.readouterr().out


@pytest.mark.parametrize(
    "settings", [{"loan_codes": [401]}, {"location_by_company": {}}]
)
def test_rejects_inconsistent_plan_settings(settings):
    with pytest.raises(ValueError):
        Plan.from_json(json.dumps(settings))
