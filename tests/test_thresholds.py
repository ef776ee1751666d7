"""Hand-calculated boundary cases for each rule's threshold. All employee data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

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


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, columns: str, **tables):
        return collect_sorted(
            JOBS[name](spark, write_tables(tmp_path, **tables)), *columns.split()
        )

    return run_job


def test_trailing_year_includes_checks_from_365_days_earlier(run):
    history = [
        check(1, 1, 20200813, 1),
        check(1, 1, 20200814, 10),
        check(1, 1, 20210814, 100),
    ]
    history.append(check(1, 1, 20220815, None))
    assert run("trailing_year_hours", "check_date trailing_hours", history=history) == [
        (20200813, 1),
        (20200814, 11),
        (20210814, 110),
        (20220815, None),
    ]


def test_eligibility_uses_daily_totals_and_is_not_revoked_by_later_void(run):
    hours = [
        (20201231, 999),
        (20210108, 1000),
        (20210108, -1),
        (20210115, 1),
        (20210122, -500),
    ]
    amounts = [(20210114, 5), (20210115, -5), (20210201, 5)]
    assert run(
        "eligibility_hours_reached",
        "reached_date hours_then contribution_date days_waited",
        history=[check(1, 1, *row) for row in hours],
        deductions=[make_deduction(1, 1, day, 401, amount) for day, amount in amounts],
    ) == [(20210115, 1000, 20210201, 17)]


def test_leap_day_hire_has_anniversary_on_march_first(run):
    assert run(
        "anniversary_year_hours",
        "service_year hours credited credited_years",
        master=[record(1, hire_date=20200229, adj_hire_date=20210231)],
        history=[
            check(1, 1, day, 500) for day in (20200228, 20200229, 20210228, 20210301)
        ],
    ) == [(1, 1000, True, 1), (2, 500, False, 1)]


def test_refund_carries_forward_across_years_until_fully_offset(run):
    net_amounts = {
        20201218: 100,
        20201225: -70,
        20210101: 30,
        20210108: 50,
        20210115: 50,
    }
    assert run(
        "negative_carry_forward",
        "check_date carry_in remitted carry_out",
        deductions=[
            make_deduction(1, 1, day, 401, net) for day, net in net_amounts.items()
        ],
    ) == [(20201225, 0, 0, 70), (20210101, 70, 0, 40), (20210108, 40, 10, 0)]


def test_outlier_exceeds_five_times_lower_median_of_at_least_eight_rows(run):
    amounts = {1: [9, 9.5, 9.5, 10, 11, 12, 50, 50.01], 2: [10] * 6 + [1000]}
    rows = [
        make_deduction(1, emp_no, 20210813, 401, amount)
        for emp_no in amounts
        for amount in amounts[emp_no]
    ]
    assert run(
        "deduction_outliers", "employee_no amount median_amount", deductions=rows
    ) == [(1, Decimal("50.01"), 10)]


def test_contribution_change_must_exceed_fifty_percent(run):
    amounts = [100, 150, 75, 112.51, 56.25, 0, -5, 5]
    dates = range(20210101, 20210109)
    assert run(
        "contribution_changes",
        "check_date change_kind",
        history=[check(1, 1, day) for day in dates],
        deductions=[
            make_deduction(1, 1, day, 401, amount)
            for day, amount in zip(dates, amounts)
        ],
    ) == [
        (20210104, "raised"),
        (20210105, "lowered"),
        (20210106, "stopped"),
        (20210108, "started"),
    ]


def test_final_pay_has_thirty_day_grace_period_and_rehire_date_is_inclusive(run):
    dates = [20210103, 20210104, 20210331, 20210401, 20210531, 20210601]
    assert run(
        "ineligible_contributions",
        "reason first_date last_date",
        master=[
            record(1, hire_date=20210104, term_date=20210301, adj_hire_date=20210601)
        ],
        deductions=[make_deduction(1, 1, day, 401, 5) for day in dates],
    ) == [
        ("after_termination", 20210401, 20210531),
        ("before_hire", 20210103, 20210103),
    ]


def test_contribution_limit_spans_companies_and_increases_in_year_employee_turns_fifty(
    run,
):
    master = [record(1, 1, 7, ssn="012-34-5678"), record(2, 2, 8, ssn="12345678")]
    master.append(record(3, 2, 8, ssn="012345678", birth_date=19711231))
    rows = [
        make_deduction(*employee_key, day, 401, 13000)
        for employee_key in [(1, 7), (2, 8)]
        for day in (20200605, 20210604)
    ]
    assert run(
        "contribution_limit_excess",
        "ssn plan_year employee_count excess",
        master=master,
        deductions=rows,
    ) == [("012345678", 2020, 2, 6500)]


def test_loan_gap_requires_two_missed_pay_dates_after_a_repayment(run):
    payments = [0, 0, 10, 0, 20, 0, -5, 30, 0, 0]
    dates = range(20210101, 20210111)
    assert run(
        "missed_loan_payments",
        "first_missed last_missed last_payment resumed_on",
        history=[check(1, 1, day) for day in dates],
        deductions=[
            make_deduction(1, 1, day, 410, amount)
            for day, amount in zip(dates, payments)
        ],
    ) == [(20210106, 20210107, 20, 20210108), (20210109, 20210110, 30, None)]


def test_change_saved_late_on_check_date_is_effective_same_day(run):
    assert run(
        "eligibility_as_of_check",
        "check_date change_id eligibility_then",
        master=[record(1)],
        history=[check(1, 1, day) for day in (20210805, 20210806, 20210812, 20210813)],
        changes=[
            make_change(5, "U", datetime(2021, 8, 6, 23, 59), 1, dept_no=47),
            make_change(4, "U", datetime(2021, 8, 6, 23, 59), 1),
            make_change(3, "U", datetime(2021, 8, 13, 23, 59), 1),
        ],
    ) == [(20210806, 5, "N"), (20210812, 5, "N")]


def test_row_posted_exactly_at_run_start_is_unreported(run):
    started_at = datetime(2021, 8, 16, 6)
    assert run(
        "unreported_deductions",
        "check_date reason amount",
        master=[record(1)],
        runs=[dict(run_id=1, run_date=date(2021, 8, 16), started_at=started_at)],
        history=[
            *(check(1, 1, 20210809), check(1, 1, 20210810)),
            check(1, 1, 20210811, posted_at=started_at),
        ],
        deductions=[
            make_deduction(1, 1, day, 401, 1) for day in range(20210809, 20210813)
        ]
        + [make_deduction(1, 1, 20210810, 401, 2, posted_at=started_at)],
    ) == [
        (20210809, "no_run", 1),
        (20210810, "posted_late", 2),
        (20210811, "posted_late", 1),
        (20210812, "no_check", 1),
    ]
