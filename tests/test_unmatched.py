"""Tests that only postings that can still affect an alert are materialized and joined."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit, make_dt_interval

from planremit.functions.dates import timestamp_ntz_literal
from planremit.streaming import unmatched
from planremit.streaming.unmatched import (
    POSTINGS,
    stream_unmatched_deductions,
    find_unmatched_deductions,
    unsettled_postings,
)
from tests.support import check, make_deduction, collect_sorted, write_tables

POSTED_AT = datetime(2021, 8, 12, 9)


def test_initial_load_materializes_only_unsettled_postings(
    spark, tmp_path, monkeypatch
):
    late_posted_at = POSTED_AT + timedelta(days=9)
    on_time_deductions = [
        make_deduction(1, n, 20210813, 401, 10, POSTED_AT) for n in range(50)
    ]
    data_dir = write_tables(
        tmp_path / "payroll",
        history=[check(1, n, 20210813, posted_at=POSTED_AT) for n in range(50)],
        deductions=[
            *on_time_deductions,
            make_deduction(1, 7, 20210813, 410, 5, late_posted_at),
        ],
    )
    materialized_dfs = []
    original_materialize = unmatched.materialize

    def spy_materialize(df, label):
        materialized_dfs.append(original_materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(unmatched, "materialize", spy_materialize)
    assert collect_sorted(stream_unmatched_deductions(spark, data_dir)) == [
        (1, 7, 20210813, 1, 5, late_posted_at)
    ]
    assert [df.count() for df in materialized_dfs] == [1]


@pytest.mark.parametrize("crowded", [False, True])
def test_alerts_match_brute_force_with_null_keys_duplicates_and_random_times(
    spark, request, crowded
):
    if crowded:
        request.getfixturevalue("tiny_slices")
    rng = random.Random(3)
    keys = [(1, n, 20210813) for n in range(60)] + [
        (None, 1, 20210813),
        (1, None, 0),
        (1, 1, None),
    ]
    rows = [
        (*key, rng.random() < 0.4, 36 * rng.randrange(14))
        for key in keys
        for _ in range(8)
    ]
    checks = {
        (*key, hour) for *key, is_check, hour in rows if is_check and None not in key
    }
    expected = Counter(
        tuple(key)
        for *key, is_check, hour in rows
        if not is_check
        and not any((*key, hour + offset) in checks for offset in range(-72, 73))
    )
    schema = (
        "company_no long, employee_no long, check_date int, is_check boolean, hour int"
    )
    posted_at = timestamp_ntz_literal(POSTED_AT) + make_dt_interval(hours="hour")
    postings_df = spark.createDataFrame(rows, schema).withColumns(
        {"posted_at": posted_at}
        | dict.fromkeys(["pay_month", "row_count", "amount"], lit(1))
    )
    alerts_df = find_unmatched_deductions(
        unsettled_postings(POSTINGS.conform(postings_df))
    )
    assert {row[:3]: row.row_count for row in alerts_df.collect()} == expected
