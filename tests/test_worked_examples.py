"""Expected results for a small payroll dataset, hand-calculated independently of each job's SQL.

All data is synthetic. Employee 1 of company 1 has two checks on 13 August, and the same employee
number also exists in company 2. Employee 2 of company 30 is salaried.
"""

from datetime import date, datetime
from hashlib import sha256

import pytest

from planremit.catalog import JOBS
from tests.support import (
    make_change,
    check,
    make_deduction,
    record,
    collect_sorted,
    write_tables,
)

LATE_POSTED_AT = datetime(2021, 8, 20)
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    datetime(2021, month, 1) for month in range(1, 6)
)
PERSON = dict(last_name="Ash", addr1="1 Elm", city="Mesa", state="AZ", zip="85001")
PERSON |= dict(birth_date=19800101, hire_date=20100101, status_code="A")
TABLES = dict(
    master=[
        record(1, 1, 1, **PERSON, ssn="900000001", first_name="Ana"),
        record(2, 30, 2, **PERSON, ssn="900-00-0001", first_name="Bo", pay_type="S"),
        record(
            3, 2, 1, **PERSON | dict(zip="8500"), ssn="900000091", first_name=" ANA"
        ),
        record(
            4,
            1,
            4,
            **PERSON | dict(status_code="L"),
            first_name=" ",
            term_date=20091231
        ),
    ],
    history=[
        check(1, 1, 20200813, 1),
        check(1, 1, 20201231, 8),
        check(1, 1, 20210730, 20),
        check(1, 1, 20210806, 40),
        check(1, 1, 20210813, 30, ovt=2),
        check(1, 1, 20210813, 8),
        check(30, 2, 20210813, 80),
        check(1, 4, 20210813, None),
    ],
    deductions=[
        make_deduction(1, 1, 20201231, 401, 7),
        make_deduction(1, 1, 20210806, 401, 50),
        make_deduction(1, 1, 20210813, 401, 60),
        make_deduction(1, 1, 20210813, 402, 5, LATE_POSTED_AT),
        make_deduction(1, 1, 20210813, 410, 20),
        make_deduction(1, 1, 20210813, 300, 999),
        make_deduction(2, 1, 20210813, 401, 3),
        make_deduction(30, 2, 20210813, 401, 100),
        make_deduction(30, 2, 20210813, 401, 100),
        make_deduction(1, 1, 20210820, 401, -50),
        make_deduction(1, 1, 20210820, 410, -10),
    ],
    changes=[
        make_change(1, "I", JANUARY, 1, status_code="A", city="Mesa"),
        make_change(2, "U", FEBRUARY, 1, status_code="A", city="Mesa "),
        make_change(4, "U", MARCH, 1, status_code="I", city="Yuma"),
        make_change(3, "U", MARCH, 1, status_code="L", city="Mesa"),
        make_change(5, "D", APRIL, 1),
        make_change(6, "I", MAY, 1, status_code="I"),
    ],
    runs=[
        dict(
            run_id=n,
            run_date=date(2021, 8, day),
            started_at=datetime(2021, 8, day, 6 + n),
        )
        for n, day in enumerate((9, 9, 16, 17))
    ],
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("payroll"), **TABLES)


def test_profiles_string_and_numeric_columns(spark, data_dir):
    profile_df = JOBS["source_profile"](spark, data_dir)
    assert collect_sorted(
        profile_df.filter("column_name IN ('first_name', 'reg_hours')")
    ) == [
        ("employee_master", "first_name", 4, 0, 4, 1, 1, 4),
        ("pay_history", "reg_hours", 8, 1, 6, None, None, None),
    ]


def test_audit_samples_sixty_lowest_hashes_or_entire_small_stratum(spark, tmp_path):
    rows = [make_deduction(1, n, 20210813, 401, n) for n in range(90)]
    rows += [make_deduction(1, 5, 20201231, 410, 2)] * 2
    expected_employees = sorted(
        range(90), key=lambda n: sha256(b"audit|1|%d|20210813" % n).digest()
    )[:60]
    sample_df = JOBS["audit_sample"](spark, write_tables(tmp_path, deductions=rows))
    columns = (
        "plan_year employee_no contribution loan_payment stratum_units sample_weight"
    )
    assert collect_sorted(sample_df, *columns.split()) == [
        (2020, 5, 0, 4, 1, 1.0),
        *((2021, n, n, 0, 90, 1.5) for n in sorted(expected_employees)),
    ]
