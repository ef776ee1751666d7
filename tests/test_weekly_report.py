"""Tests for the weekly report and its variants, using payroll data with one employee per rule.

All employees and SSNs are synthetic.
"""

import csv
from datetime import date
from pathlib import Path

import pytest

from planremit import Plan
from planremit.plans.reports.census import participant_census, year_end_census
from planremit.plans.reports.corrected import (
    weekly_report_all_employers,
    weekly_report_corrected,
)
from planremit.plans.reports.layout import HEADINGS
from planremit.plans.reports.weekly import weekly_report
from tests.support import (
    check,
    make_deduction,
    read_data_files,
    record,
    collect_sorted,
    write_tables,
)

MASTER = [
    record(
        1,
        1,
        100,
        ssn="012345678",
        last_name=" Ames ",
        middle_name=" Kay",
        addr1='1 "A", B',
    ),
    record(2, 30, 200, status_code="I", term_date=20210811, dept_no=47, pay_type="S"),
    record(3, 1, 300, middle_name=""),
    record(4, 1, 400, ssn="323-45-6789"),
    record(5, 1, 500, status_code="A"),
    record(6, 30, 500),
    record(7, 1, 700, empl_type=" TP"),
    record(8, 1, 800, empl_type="FULLP"),
    record(9, 2, 900),
    record(10, 1, 1000),
    record(11, 1, 1100),
    record(12, 1, 1200),
    record(13, 1, 1300, status_code="L", empl_type="TEMPORARY"),
    record(14, 1, 0),
]
HISTORY = [
    *(check(1, 100, 20210812, 40, 5), check(1, 100, 20210715, 38)),
    check(30, 200, 20210811),
    *(check(1, 300, 20210813, 20), check(1, 300, 20210813, 10)),
    check(1, 400, 20210813, 8),
    *(check(1, 500, 20210813, 8), check(30, 500, 20210813, 6)),
    check(1, 700, 20210814, 0),
    check(1, 800, 20210810, oth=None),
    check(2, 900, 20210812),
    check(1, 1000, 20210812),
    check(1, 1100, 20210809),
    *(check(1, 1200, 20201231), check(1, 1200, 20210810, 30, 0, 2.5)),
    check(1, 1300, 20210814, 12),
    check(1, 0, 20210812, 4),
]
DEDUCTIONS = [
    *(
        make_deduction(1, 100, 20210812, 401, 100),
        make_deduction(1, 100, 20210812, 410, 25.5),
    ),
    make_deduction(1, 100, 20210715, 401, 95),
    make_deduction(30, 200, 20210811, 402, 50),
    make_deduction(1, 300, 20210813, 401, 10),
    *(
        make_deduction(1, 400, 20210813, code, amount)
        for code, amount in [(401, 5), (401, 7), (410, 3)]
    ),
    *(
        make_deduction(1, 500, 20210813, 401, 11),
        make_deduction(30, 500, 20210813, 402, 22),
    ),
    make_deduction(1, 700, 20210814, 410, 9),
    make_deduction(1, 800, 20210810, 401, 1),
    make_deduction(2, 900, 20210812, 401, 9),
    make_deduction(1, 1000, 20210812, 501, 9),
    make_deduction(1, 1100, 20210809, 401, 9),
    *(
        make_deduction(1, 1200, 20201231, 401, 8),
        make_deduction(1, 1200, 20210810, 401, 8),
    ),
    *(
        make_deduction(1, 1300, 20210814, 411, 6),
        make_deduction(1, 1300, 20210814, 402, 2.25),
    ),
    make_deduction(1, 0, 20210812, 401, 1.75),
]
COMPANIES = [
    dict(company_no=1, employer_id=500, location_code=3, payroll_cycle=8),
    dict(company_no=30, employer_id=500, location_code=4, salaried_week_hours=35),
    dict(company_no=2, employer_id=600),
]
FIGURES = ("ytd_hours", "period_hours", "cont_amount1", "loan_pmt1")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = dict(
        master=MASTER, history=HISTORY, deductions=DEDUCTIONS, companies=COMPANIES
    )
    return write_tables(tmp_path_factory.mktemp("payroll"), **tables)


def read_csv_records(directory) -> list[dict]:
    csv_texts = [content.decode() for content in read_data_files(directory).values()]
    return [
        row
        for text in csv_texts
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_hours_and_amounts_follow_join_rules(spark, data_dir):
    report_df = weekly_report(spark, data_dir)
    assert set(collect_sorted(report_df, "employee_no", "location_code", *FIGURES)) == {
        # A contribution and a loan payment on the same date double-count its 45 hours in YTD.
        ("100", "1", "128.00", "45.00", "100.00", "25.50"),
        # Salaried: 32 whole weeks of 40 hours.
        ("200", "2", "1280.00", "40.00", "50.00", "0.00"),
        # Join fan-out: two checks double the amount; a repeated deduction code doubles the hours.
        ("300", "1", "30.00", "30.00", "20.00", "0.00"),
        ("400", "1", "24.00", "16.00", "12.00", "3.00"),
        # Same employee number in two companies: each row includes both companies' deductions.
        ("500", "1", "16.00", "8.00", "33.00", "0.00"),
        ("500", "2", "12.00", "6.00", "33.00", "0.00"),
        # Zero hours and null hours.
        ("700", "1", "0.00", "", "0.00", "9.00"),
        ("800", "1", "0.00", "", "1.00", "0.00"),
        ("1200", "1", "32.50", "32.50", "8.00", "0.00"),
        ("1300", "1", "24.00", "12.00", "2.25", "6.00"),
        ("0", "1", "4.00", "4.00", "1.75", "0.00"),
    }


def test_employee_fields_are_normalized_and_mapped_to_codes(spark, data_dir):
    rows = {row.employee_no: row for row in weekly_report(spark, data_dir).collect()}
    assert (rows["100"].ssn, rows["100"].last_name, rows["100"].mi) == (
        "12345678",
        "Ames",
        "K",
    )
    assert rows["400"].ssn == ""
    assert (rows["200"].employee_status_code, rows["200"].term_date) == (
        "T",
        "20210811",
    )
    assert rows["1300"].employee_status_code == ""
    assert {emp_no for emp_no, row in rows.items() if row.emp_eligibility == "N"} == {
        "200",
        "700",
        "1300",
    }
    assert rows["100"][:3] == ("INGWIN8", "771202", "7")
    assert rows["0"][:3] == ("", "", "")


def test_csv_has_header_and_minimal_quoting(spark, data_dir, output_dir):
    weekly_report(spark, data_dir, output_dir=output_dir)
    (content,) = read_data_files(f"{output_dir}/weekly_report/20210814.csv").values()
    header, *lines = content.decode().split("\n")
    assert header == ",".join(HEADINGS.values()) and len(HEADINGS) == 50
    assert header.startswith(
        "RecordType,EmployerID,PayrollCycle,Period,SSN,LocationCode,LastName,"
    )
    assert "AnnHours,SourceCode1,ContAmount1,SourceCode2," in header
    assert header.endswith("LoanNumber6,LoanPmt6,Reserved,EmpEligibility,EmployeeNo")
    assert (
        'INGWIN8,771202,7,20210812,12345678,1,Ames,,K,"1 ""A"", B",,,,,,,,,,,128.00,45.00,,A,100.00'
        ",,,,,,,,,,,,25.50,,,,,,,,,,,,Y,100"
    ) in lines


@pytest.mark.parametrize(
    "job, week_folder",
    [
        (weekly_report, "{}.csv"),
        (weekly_report_corrected, "{}.csv"),
        (weekly_report_all_employers, "period_end={}"),
    ],
)
def test_rerun_overwrites_only_target_week(
    spark, data_dir, empty_dir, output_dir, job, week_folder
):
    july_dir, august_dir = (
        Path(output_dir, job.__name__, week_folder.format(end))
        for end in (20210717, 20210814)
    )
    job(spark, data_dir, run_date=date(2021, 7, 19), output_dir=output_dir)
    job(spark, data_dir, output_dir=output_dir)
    july_files = read_data_files(july_dir)
    assert read_csv_records(july_dir) and read_csv_records(august_dir)

    job(spark, empty_dir, output_dir=output_dir)
    assert read_csv_records(august_dir) == []
    assert read_data_files(july_dir) == july_files


@pytest.mark.parametrize(
    "run_date, periods",
    [
        (date(2020, 12, 31), ["20201229"]),
        (date(2021, 1, 1), []),
        (date(2021, 1, 2), []),
        (date(2021, 1, 4), ["20210101"]),
    ],
)
def test_excludes_checks_before_run_year(spark, tmp_path, run_date, periods):
    dates = [20201229, 20201231, 20210101]
    data_dir = write_tables(
        tmp_path,
        master=[record(1)],
        history=[check(1, 1, day) for day in dates],
        deductions=[make_deduction(1, 1, day, 401, 5) for day in dates],
    )
    assert [
        row.period
        for row in weekly_report(spark, data_dir, run_date=run_date).collect()
    ] == (periods)


def test_voided_check_takes_period_hours_from_least_frequent_code(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        master=[record(1)],
        history=[check(1, 1, 20210813, -40)],
        deductions=[
            make_deduction(1, 1, 20210813, code, -5)
            for code in (401, 401, 401, 410, 410)
        ],
    )
    assert collect_sorted(weekly_report(spark, data_dir), *FIGURES) == [
        ("-200.00", "-80.00", "-15.00", "-10.00")
    ]


def test_custom_plan_overrides_companies_codes_and_constants(spark, data_dir):
    plan = Plan(
        employer_id=42,
        location_by_company={1: 8, 2: 9},
        contribution_codes=(501,),
        loan_codes=(),
    )
    report_df = weekly_report(spark, data_dir, plan=plan)
    assert collect_sorted(
        report_df, "employer_id", "location_code", "employee_no", *FIGURES
    ) == [("42", "8", "1000", "40.00", "40.00", "9.00", "0.00")]


def test_corrected_report_does_not_double_count(spark, data_dir, output_dir):
    weekly_report_corrected(spark, data_dir, output_dir=output_dir)
    columns = ("YTDHours", "PeriodHours", "AnnHours", "ContAmount1", "LoanPmt1")
    actual = {
        (row["EmployeeNo"], row["LocationCode"]): tuple(
            row[column] for column in columns
        )
        for row in read_csv_records(
            f"{output_dir}/weekly_report_corrected/20210814.csv"
        )
    }
    assert len(actual) == 11
    assert actual["100", "1"] == ("83.00", "45.00", "83.00", "100.00", "25.50")
    assert actual["300", "1"] == ("30.00", "30.00", "30.00", "10.00", "0.00")
    assert actual["500", "2"] == ("6.00", "6.00", "6.00", "22.00", "0.00")
    assert actual["800", "1"] == ("", "", "", "1.00", "0.00")
    assert actual["1200", "1"] == ("32.50", "32.50", "72.50", "8.00", "0.00")


def test_all_employers_report_is_partitioned_by_employer(spark, data_dir, output_dir):
    weekly_report_all_employers(spark, data_dir, output_dir=output_dir)
    week_dir = f"{output_dir}/weekly_report_all_employers/period_end=20210814"
    employer_500_rows, employer_600_rows = (
        read_csv_records(f"{week_dir}/employer_id={employer}")
        for employer in (500, 600)
    )
    assert [(row["EmployerID"], row["EmployeeNo"]) for row in employer_600_rows] == [
        ("600", "900")
    ]
    assert len(employer_500_rows) == 11
    (salaried_row,) = [row for row in employer_500_rows if row["EmployeeNo"] == "200"]
    assert (salaried_row["EmployerID"], salaried_row["LocationCode"]) == ("500", "4")
    assert salaried_row["YTDHours"] == "1120.00"


def test_census_file_preserves_leading_zeros(spark, data_dir, output_dir):
    participant_census(spark, data_dir, output_dir=output_dir)
    ssns = {row["mst_id"]: row["ssn"] for row in read_csv_records(output_dir)}
    assert len(ssns) == 13
    assert (ssns["1"], ssns["4"]) == ("012345678", "323456789")


def test_year_end_census_is_partitioned_by_year(spark, data_dir, output_dir):
    year_end_census(spark, data_dir, output_dir=output_dir)
    partitions = {Path(path).parent.name for path in read_data_files(output_dir)}
    assert partitions == {"plan_year=2020", "plan_year=2021"}
