"""Tests for reconciling delivered reports against synthetic provider replies."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from planremit.plans.delivery.replies import provider_reply_reconciliation
from planremit.plans.delivery.transmission import weekly_transmission
from planremit.plans.reports.layout import read_report
from tests.support import (
    add_files,
    check,
    make_deduction,
    record,
    make_reply,
    collect_sorted,
    write_tables,
)

MONDAY = datetime(2021, 8, 23, 9)
TUESDAY = datetime(2021, 8, 24, 9)


def make_line_key(employee_no: int, period: int = 20210813) -> tuple:
    return period + 1, 1, employee_no, period


REPLIES = [
    *(
        make_reply(n, make_line_key(n, 20210806), "A", 10, MONDAY)
        for n in (1, 3, 4, 5, 6, 8)
    ),
    make_reply(2, make_line_key(2, 20210806), "r", None, MONDAY, reason="closed"),
    make_reply(7, make_line_key(7, 20210806), "A", 20, None),
    *[make_reply(11, make_line_key(1), "a ", 10, MONDAY)] * 2,
    make_reply(12, make_line_key(2), "R", None, MONDAY, reason="no account, no number"),
    make_reply(13, make_line_key(3), "A", 9.99, MONDAY, loan=0),
    make_reply(14, make_line_key(5), "A", 10, TUESDAY),
    make_reply(15, make_line_key(5), "R", None, MONDAY, reason="closed"),
    make_reply(16, make_line_key(6), "A", 10, MONDAY),
    make_reply(17, make_line_key(6), "R", None, None, reason="closed"),
    make_reply(18, make_line_key(7), "A", 10, MONDAY),
    make_reply(19, make_line_key(8), "??", 10, MONDAY),
    make_reply(20, make_line_key(99), "A", 10, MONDAY),
    make_reply(21, make_line_key(1, 20210730), "A", 4, MONDAY),
]


@pytest.mark.usefixtures("encryption_key")
def test_reconciles_all_weeks_against_sent_amounts(spark, tmp_path, output_dir):
    employees = range(1, 9)
    check_dates = (20210806, 20210813)
    data_dir = write_tables(
        tmp_path / "payroll",
        master=[*map(record, employees), record(9, employee_no=7)],
        history=[check(1, n, day) for n in employees for day in check_dates]
        + [check(1, 1, 20210730)],
        deductions=[
            make_deduction(1, n, day, 401, 10) for n in employees for day in check_dates
        ]
        + [
            make_deduction(1, 1, 20210730, 401, 3),
            make_deduction(1, 1, 20210730, 401, 1, MONDAY),
        ],
        runs=[
            dict(
                run_id=1, run_date=date(2021, 8, 2), started_at=datetime(2021, 8, 2, 6)
            )
        ],
        replies=REPLIES,
    )
    weekly_transmission(spark, data_dir, output_dir=output_dir)
    # Posted after the delivery, so the provider cannot have booked it.
    add_files(data_dir, deductions=[make_deduction(1, 1, 20210813, 402, 500)])

    discrepancies_df = provider_reply_reconciliation(
        spark, data_dir, output_dir=output_dir
    )
    columns = "period_end employee_no outcome reason sent_contribution booked_contribution basis"
    assert collect_sorted(discrepancies_df, *columns.split()) == [
        (20210731, 1, "altered", None, 3, 4, "run_log"),
        (20210807, 2, "rejected", "closed", 10, 0, "delivery"),
        (20210814, 2, "rejected", "no account, no number", 10, 0, "delivery"),
        (20210814, 3, "altered", None, 10, Decimal("9.99"), "delivery"),
        (20210814, 4, "unanswered", None, 10, None, "delivery"),
        (20210814, 6, "undated", None, 10, 10, "delivery"),
        (20210814, 7, "altered", None, 20, 10, "delivery"),
        (20210814, 8, "unreadable", None, 10, 10, "delivery"),
        (20210814, 99, "unexpected", None, None, 10, "delivery"),
    ]

    def read_resend_rows(period_end: int) -> list[tuple]:
        path = (
            f"{output_dir}/provider_reply_reconciliation/resend/period_end={period_end}"
        )
        return collect_sorted(read_report(spark, path), "employee_no", "cont_amount1")

    assert read_resend_rows(20210807) == [("2", "10.00")]
    assert read_resend_rows(20210814) == [
        ("2", "10.00"),
        ("3", "10.00"),
        ("7", "10.00"),
        ("7", "10.00"),
    ]


def test_reconciliation_is_empty_without_deliveries_or_replies(
    spark, empty_dir, output_dir
):
    assert (
        collect_sorted(
            provider_reply_reconciliation(spark, empty_dir, output_dir=output_dir)
        )
        == []
    )
