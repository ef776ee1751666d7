"""Small randomized payroll tables with frequent edge-case values and key collisions.

All names, numbers and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from planremit.window import date_to_int
from tests.support import make_change, check, make_deduction, record, make_reply

COMPANIES = [1, 1, 1, 30, 30, 2, 0]
EMPLOYEES = [-4, 0, 1, 2, 3, 4, 5, 6, 7, 999, 2**40]
CODES = [401, 401, 402, 410, 410, 411, 400, 4010]
AMOUNTS = [None, 0, 25, 25, 25, -25, 40, 40, -40, 40.01, 61.5, 400, -300, 9000, 0.01]
HOURS = [None, 0, 0, 8, 40, 40, 40, -40, 37.25, 300]
IMPOSSIBLE_DATES = [
    0,
    -20210813,
    99999999,
    20210231,
    20210000,
    20210100,
    20201301,
    2021081,
]
EDGE_DATES = [
    *(
        20200229,
        20200813,
        20200814,
        20201229,
        20201231,
        20210101,
        20210102,
        20210228,
        20210301,
    ),
    *(
        20210615,
        20210630,
        20210701,
        20210803,
        20210807,
        20210809,
        20210810,
        20210812,
        20210813,
    ),
    *(20210814, 20210815, 20211030, 20211031, 20211225, 20220101),
]
TEXTS = [
    *(
        None,
        "",
        "   ",
        "Plain",
        "  padded  ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "two\nlines",
    ),
    *("cr\r\nlf", "\ttab\t", " hard ", "𠮷øra", "#7"),
]
NAMES = [None, "", " ", "Ana", "ANA ", "Ána", "ÁNA", "\tAna", "Bo", "O'Neil, Jr."]
SSNS = [
    *(
        None,
        "",
        "APPLIED",
        "000000000",
        "999-99-9999",
        "0",
        "١٢٣٤٥٦٧٨٩",
        "1234567890",
        "+12345678",
    ),
    *(
        "900000001\n",
        "900000001",
        "900-00-0001",
        " 900000002 ",
        "900000012",
        "900000092",
    ),
    *(
        "012345678",
        "12345678",
        "112345678",
        "900 00 0003",
        "955555551",
        "955555552",
        "966666661",
    ),
]
MASTER_DATES = [
    None,
    0,
    99999999,
    20210231,
    20160229,
    20200229,
    20200815,
    20210301,
    20210714,
]
BIRTH_DATES = [None, 0, 19000229, 19700101, 19711231, 19711231, 19720101, 19720101]
EXPORT_FIELDS = [
    ["1", "30", " 007 ", "", "-1", "9" * 18, "9" * 19, '"1"'],
    ["12", "0", "12", "1 2", "١٢", "12\t"],
    [
        "20220106",
        "20220106",
        "20200229",
        "20220229",
        "02022016",
        "2022-01-06",
        "020220106",
    ],
    ["401", "410", "000000401", "0000000401", "4.0"],
    [
        "61.95",
        "-3.5",
        "",
        " ",
        "7",
        "7.",
        ".5",
        "1.234",
        "+1",
        "1e3",
        "1\n",
        "9" * 9,
        "9" * 10,
    ],
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by the table names that `write_tables` accepts."""
    rng = random.Random(seed)
    choice = rng.choice
    fridays = [
        date_to_int(date(2020, 1, 3) + timedelta(weeks=week))
        for week in range(0, 104, 3)
    ]
    dates = fridays + EDGE_DATES + IMPOSSIBLE_DATES + [20210812, 20210813, 20210806]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def generate_posted_at(check_date: int) -> datetime | None:
        valid_date = 20210813 if check_date in IMPOSSIBLE_DATES else check_date
        base_time = datetime.strptime(str(valid_date), "%Y%m%d") + timedelta(hours=6)
        delay = timedelta(
            days=choice([-1, -1, 0, 2, 3, 4, 9, 40]), microseconds=choice([0, 0, 0, 1])
        )
        return None if rng.random() < 0.08 else base_time + delay

    def generate_employee() -> dict:
        return dict(
            company_no=choice(COMPANIES),
            employee_no=choice(EMPLOYEES),
            ssn=choice(SSNS),
            **{name: choice(NAMES) for name in ("last_name", "first_name")},
            **{
                name: choice(TEXTS)
                for name in ("middle_name", "addr1", "addr2", "city", "state")
            },
            zip=choice(
                [
                    None,
                    "",
                    "85001",
                    " 85001 ",
                    "85001-1234",
                    "8500",
                    "85001\n",
                    "85001-12",
                ]
            ),
            status_code=choice([None, "A", "A", "I", "L", "a", "A "]),
            birth_date=choice(BIRTH_DATES),
            **{
                name: choice(MASTER_DATES)
                for name in ("hire_date", "term_date", "adj_hire_date")
            },
            dept_no=choice([None, 10, 10, 10, 47]),
            empl_type=choice(
                [None, "", " ", "FT", "FT", "FT", " TP ", "TEMPORARY", "FULLP", "tp"]
            ),
            pay_type=choice([None, "H", "H", "S", "s", "S "]),
        )

    history, deductions = [], []
    for _ in range(1500):
        key = choice(COMPANIES), choice(EMPLOYEES), choice(dates)
        for _ in range(choice([0, 1, 1, 1, 2])):
            history.append(
                check(
                    *key,
                    choice(HOURS),
                    choice([0, 0, 0, 2.5, None]),
                    0,
                    generate_posted_at(key[2]),
                )
            )
        for _ in range(choice([0, 1, 2, 4])):
            deductions.append(
                make_deduction(
                    *key, choice(CODES), choice(AMOUNTS), generate_posted_at(key[2])
                )
            )
    deductions += [make_deduction(1, 999, 20210813, 401, "999999999.99")] * 2

    changes, state = [], {}
    for change_id in rng.sample(range(1000), 400):
        mst_id, change_type = rng.randrange(-2, 70), choice("IUUUUUDd")
        changed_at = datetime(
            2021,
            choice([1, 3, 8]),
            choice([1, 13]),
            choice([0, 23]),
            59,
            choice([0, 59]),
        )
        updates = dict(rng.sample(list(generate_employee().items()), choice([0, 2, 6])))
        state[mst_id] = (
            state.get(
                mst_id, generate_employee() | {"company_no": choice([1, 30, None])}
            )
            | updates
        )
        fields = {} if change_type == "D" else state[mst_id]
        changes.append(
            make_change(change_id, change_type, changed_at, mst_id, **fields)
        )

    def generate_export_line() -> str:
        fields = [
            choice(values if rng.random() < 0.4 else values[:2])
            for values in EXPORT_FIELDS
        ]
        line = choice(
            [",".join(fields)] * 8
            + ["", "  ", ";".join(fields), ",".join(fields) + ","]
        )
        return line + choice(["", "", "", "\r", "\r\r", "\r\n"])

    def generate_reply(reply_id: int) -> dict:
        reported_periods = [
            (20210807, 20210806),
            (20210814, 20210813),
            (20210703, 20210630),
        ]
        period_end, period = choice(reported_periods)
        line_key = (
            period_end,
            choice([1, 1, 2, 9]),
            choice(EMPLOYEES),
            choice([period] * 9 + [20210231]),
        )
        status = choice([None, "", "??", "R", "r", "a", "A "] + ["A"] * 7)
        replied_at = choice(
            [None, *(datetime(2021, 8, 17, 9, 0, 0, micros) for micros in (0, 0, 1, 2))]
        )
        booked_loan = choice([None, 0, 25])
        return make_reply(
            reply_id,
            line_key,
            status,
            choice(AMOUNTS),
            replied_at,
            booked_loan,
            choice(TEXTS),
        )

    run_dates = [
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2021, 1, 2),
        date(2021, 3, 3),
    ]
    run_dates += [date(2021, 8, 16), date(2021, 8, 17), date(2021, 1, 3)]
    run_dates += [
        date(2021, 1, 4) + timedelta(weeks=week) for week in range(45) if week % 5 != 4
    ]
    valid_fields = dict(
        ssn="900000077", zip="85001", status_code="A", birth_date=19800101
    )
    valid_fields |= dict.fromkeys(
        ["last_name", "first_name", "addr1", "city", "state"], "Plain"
    )
    return dict(
        master=[record(mst_id, **generate_employee()) for mst_id in range(-2, 60)]
        + [record(100, 1, 5000, hire_date=20200101, **valid_fields)],
        history=add_duplicates(history),
        deductions=add_duplicates(deductions),
        changes=add_duplicates(changes),
        export_lines=add_duplicates(
            [
                dict(
                    file_name=f"export-{file_no}.csv",
                    line_no=line_no,
                    line_text=generate_export_line(),
                )
                for file_no in range(3)
                for line_no in range(1, 200)
            ]
        ),
        runs=[
            dict(
                run_id=n,
                run_date=day,
                started_at=datetime(*day.timetuple()[:3], choice([6, 6, 9])),
            )
            for n, day in enumerate(run_dates)
        ],
        companies=[
            dict(
                company_no=1, employer_id=500, location_code=3, salaried_week_hours=38
            ),
            dict(company_no=2, employer_id=600, payroll_cycle=5),
            dict(
                company_no=30, employer_id=500, location_code=4, salaried_week_hours=0
            ),
            dict(company_no=77, employer_id=700),
        ],
        replies=add_duplicates(list(map(generate_reply, rng.sample(range(1000), 200)))),
    )
