"""Tests that jobs use the supplied Plan configuration instead of the default."""

import pytest

from planremit import Plan
from planremit.catalog import JOBS, result_sql
from tests.hostile import generate_adversarial_tables
from tests.support import assert_matches_sql, write_tables

RECODED = {
    "ded_no": {401: 71, 402: 72, 410: 81, 411: 82, 400: 401},
    "dept_no": {47: 10, 10: 47},
    "pay_type": {"S": "H", "H": "S"},
}
RECODED_PLAN = Plan(
    contribution_codes=(71, 72),
    loan_codes=(81, 82),
    excluded_department=10,
    salaried_pay_type="H",
)


@pytest.fixture(scope="module")
def recoded_dir(tmp_path_factory):
    def recode(row: dict) -> dict:
        return {
            column: RECODED.get(column, {}).get(value, value)
            for column, value in row.items()
        }

    tables = {
        name: list(map(recode, rows))
        for name, rows in generate_adversarial_tables(seed=7).items()
    }
    return write_tables(tmp_path_factory.mktemp("recoded"), **tables)


@pytest.mark.parametrize(
    "name", ["weekly_report", "year_end_census", "weekly_company_summary"]
)
def test_remapping_codes_in_data_and_plan_preserves_result(
    spark, hostile_dir, recoded_dir, name
):
    job = JOBS[name]
    assert_matches_sql(
        job(spark, recoded_dir, plan=RECODED_PLAN), result_sql(job), hostile_dir
    )


@pytest.mark.parametrize("name", ["weekly_company_summary", "missed_loan_payments"])
def test_plan_without_loans_ignores_loan_codes(spark, hostile_dir, tmp_path, name):
    tables = generate_adversarial_tables(seed=7)
    tables["deductions"] = [
        row for row in tables["deductions"] if row["ded_no"] not in (410, 411)
    ]
    result_df = JOBS[name](spark, hostile_dir, plan=Plan(loan_codes=()))
    assert_matches_sql(
        result_df, result_sql(JOBS[name]), write_tables(tmp_path, **tables)
    )
