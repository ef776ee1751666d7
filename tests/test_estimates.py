"""Test sketches against exact results, and models for held-out accuracy and data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, when

from planremit.plans.estimates import expected_contribution, forecast, stop_risk
from planremit.plans.estimates.employment_type import (
    excluded_type_likelihood,
    score_excluded_types,
)
from planremit.plans.estimates.sketches import (
    QUANTILES,
    approx_contribution_quantiles,
    approx_participant_counts,
    build_monthly_sketches,
    estimate_participant_counts,
)
from planremit.sources.payroll import Payroll
from tests.support import (
    assert_matches_sql,
    check,
    make_deduction,
    collect_sorted,
    run_sql,
    sample_dir,
    write_tables,
)

VALID_DATE_SQL = (
    "check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL"
)


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request):
    name = request.param
    return (
        sample_dir("sf0.01")
        if name == "sample"
        else request.getfixturevalue(f"{name}_dir")
    )


@pytest.fixture
def sample(spark):
    return Payroll(spark, sample_dir("sf0.01"))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def error_ratio(pdf: pd.DataFrame, actual_col: str, prediction_col: str) -> float:
    actual = pdf[actual_col].astype(float)
    return (actual - pdf[prediction_col]).abs().sum() / (
        actual - pdf.baseline
    ).abs().sum()


def assert_columns_close(left_df, right_df, *columns):
    np.testing.assert_allclose(
        collect_sorted(left_df, *columns), collect_sorted(right_df, *columns), rtol=1e-9
    )


def assert_quantiles_accurate(spark, data_dir):
    _, groups = run_sql(
        f"""SELECT company_no, ded_no, check_date // 100, list(amount ORDER BY amount)
            FROM deductions WHERE ded_no IN (401, 402, 410, 411) AND amount IS NOT NULL AND {VALID_DATE_SQL}
            GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    rows = collect_sorted(approx_contribution_quantiles(spark, data_dir))
    for (*key, amounts), row in zip(groups, rows, strict=True):
        size, estimates = len(amounts), list(row[4:])
        assert row[:4] == (*key, size) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            rank = amounts.index(estimate) + 1
            tolerance = 0.005 * size + 1
            assert (
                rank - tolerance
                <= quantile * size
                <= rank + amounts.count(estimate) - 1 + tolerance
            )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    assert_quantiles_accurate(spark, data_dir)


def test_quantiles_are_accurate_when_group_exceeds_sketch_capacity(spark, tmp_path):
    cents = random.Random(1).sample(range(-10_000, 10**9), 60_000)
    rows = [make_deduction(1, 1, 20210813, 401, amount / 100) for amount in cents]
    assert_quantiles_accurate(spark, write_tables(tmp_path, deductions=rows))


def test_participant_counts_are_exact_within_sketch_capacity(spark, data_dir):
    sql = f"""
        WITH saved AS (
            SELECT company_no, employee_no, check_date // 100 AS saved_in FROM deductions
            WHERE ded_no IN (401, 402) AND amount > 0 AND {VALID_DATE_SQL})
        SELECT company_no, pay_month, count(*) FILTER (saved_in = pay_month) AS row_count,
               count(DISTINCT employee_no) FILTER (saved_in = pay_month) AS month_participants,
               count(DISTINCT employee_no) FILTER (saved_in // 100 = pay_month // 100)
                   AS ytd_participants,
               count(DISTINCT employee_no) AS trailing_participants
        FROM (SELECT DISTINCT company_no, saved_in AS pay_month FROM saved)
        JOIN saved USING (company_no)
        WHERE saved_in > pay_month - 100 AND saved_in <= pay_month
        GROUP BY ALL"""
    assert_matches_sql(approx_participant_counts(spark, data_dir), sql, data_dir)


def test_high_cardinality_sketches_are_accurate_bounded_and_ignore_duplicates(spark):
    january = spark.range(200_000).selectExpr(
        "1 company_no",
        "id employee_no",
        "20210115 check_date",
        "401 ded_no",
        "1 amount",
    )
    february_cols = {
        "employee_no": col("employee_no") + 100_000,
        "check_date": lit(20210215),
    }
    deductions = january.union(january.withColumns(february_cols))
    sketches = build_monthly_sketches(deductions)
    columns = ("pay_month", "month_participants", "ytd_participants")
    estimates = collect_sorted(estimate_participant_counts(sketches), *columns)

    np.testing.assert_allclose(
        estimates, [(202101, 2e5, 2e5), (202102, 2e5, 3e5)], rtol=0.05
    )
    assert sketches.agg(F.max(length("employees"))).first()[0] <= 2**17 + 32
    sketches_with_duplicates = build_monthly_sketches(
        deductions.union(january).repartition(5)
    )
    assert (
        collect_sorted(estimate_participant_counts(sketches_with_duplicates), *columns)
        == estimates
    )


def test_expected_contribution_covers_all_eligible_paychecks(spark, data_dir):
    sql = f"""
        WITH worked AS (
            SELECT company_no, employee_no, check_date FROM pay_history WHERE {VALID_DATE_SQL}
            GROUP BY ALL HAVING sum(reg_hours + ovt_hours + oth_hours) > 0
        ), cases AS (
            SELECT company_no, employee_no, check_date, sum(amount)::DECIMAL(18, 2) AS contribution
            FROM deductions JOIN worked USING (company_no, employee_no, check_date)
            WHERE ded_no IN (401, 402) GROUP BY ALL HAVING contribution > 0)
        SELECT *, avg(contribution) FILTER (check_date < 20210701) OVER employee AS baseline
        FROM cases WINDOW employee AS (PARTITION BY company_no, employee_no)
        QUALIFY check_date >= 20210701 AND count_if(check_date < 20210701) OVER employee >= 4"""
    result = expected_contribution.expected_contribution_model(spark, data_dir)
    assert_matches_sql(result.drop("predicted"), sql, data_dir)
    assert all(0 <= row.predicted < np.inf for row in result.collect())


def test_expected_contribution_beats_mean_baseline_without_data_leakage(sample):
    def predict(deductions):
        cutoff = expected_contribution.DEFAULT_LEARN_THROUGH
        return expected_contribution.predict_contributions(
            sample.history(), deductions, cutoff
        )

    result = predict(sample.deductions())
    assert error_ratio(result.toPandas(), "contribution", "predicted") <= 0.85
    perturbed_amount = expr("amount * if(check_date > 20210630, 3, 1)")
    perturbed_result = predict(
        sample.deductions().withColumn("amount", perturbed_amount)
    )
    assert_columns_close(result, perturbed_result, *result.columns[:3], "predicted")


def test_expected_contribution_distinguishes_flat_amount_from_percentage_of_pay(
    spark, tmp_path
):
    hours = {20210604: 40, 20210611: 30, 20210618: 35, 20210625: 20, 20210702: 10}
    data_dir = write_tables(
        tmp_path,
        history=[
            check(1, employee, day, hours[day]) for day in hours for employee in (1, 2)
        ],
        deductions=[make_deduction(1, 1, day, 401, 50) for day in hours]
        + [make_deduction(1, 2, day, 401, 2 * hours[day]) for day in hours],
    )
    result = expected_contribution.expected_contribution_model(spark, data_dir)
    assert collect_sorted(result, "employee_no", "predicted") == [(1, 50), (2, 20)]


def test_stop_risk_covers_june_contributors(spark, data_dir):
    sql = """
        SELECT company_no, employee_no,
               NOT bool_or(check_date BETWEEN 20211001 AND 20211231) AS stopped
        FROM deductions WHERE ded_no IN (401, 402) AND amount > 0
        GROUP BY ALL HAVING bool_or(check_date BETWEEN 20210601 AND 20210630)"""
    result = stop_risk.contribution_stop_risk(spark, data_dir)
    assert_matches_sql(result.drop("risk"), sql, data_dir)
    assert all(0 <= row.risk <= 1 for row in result.collect())


def test_stop_risk_meets_auc_threshold_without_data_leakage(sample):
    master, history, deductions = sample.report_sources()
    cutoff = stop_risk.DEFAULT_LEARN_THROUGH
    result = stop_risk.predict_stop_risk(master, history, deductions, cutoff)
    pdf = result.toPandas()
    assert area_under_curve(pdf.stopped, pdf.risk) >= 0.65

    train_tables = [
        table.where("check_date <= 20210630") for table in (history, deductions)
    ]
    train_only_result = stop_risk.predict_stop_risk(
        master.drop("status_code", "term_date", "adj_hire_date"), *train_tables, cutoff
    )
    assert_columns_close(result, train_only_result, "company_no", "employee_no", "risk")


def test_forecast_covers_eight_weeks_per_known_company(spark, data_dir):
    sql = f"""
        SELECT company_no, strftime(saturday, '%Y%m%d')::INT AS week_end,
               coalesce(sum(amount) FILTER (saturday - day BETWEEN 0 AND 6), 0)::DECIMAL(18, 2)
                   AS actual,
               coalesce(sum(amount) FILTER (check_date BETWEEN 20210905 AND 20211030), 0)::DOUBLE
                   / 8 AS baseline
        FROM (SELECT *, try_strptime(check_date::VARCHAR, '%Y%m%d')::DATE AS day,
                     DATE '2021-10-30' + 7 * unnest(range(1, 9))::INT AS saturday
              FROM deductions WHERE ded_no IN (401, 402, 410, 411) AND {VALID_DATE_SQL})
        GROUP BY company_no, saturday HAVING min(check_date) <= 20211030"""
    result = forecast.remittance_forecast(spark, data_dir)
    assert_matches_sql(result.drop("forecast"), sql, data_dir)
    assert all(np.isfinite(row.forecast) for row in result.collect())


def test_forecast_beats_trailing_mean_without_data_leakage(sample):
    cutoff = forecast.DEFAULT_LEARN_THROUGH
    result = forecast.forecast_weekly_totals(sample.deductions(), cutoff)
    assert error_ratio(result.toPandas(), "actual", "forecast") < 1
    train_only_result = forecast.forecast_weekly_totals(
        sample.deductions().where("check_date <= 20211030"), cutoff
    )
    assert_columns_close(
        result, train_only_result, "company_no", "week_end", "forecast"
    )


def test_forecast_rejects_midweek_training_cutoff(sample):
    with pytest.raises(ValueError, match="Saturday"):
        forecast.forecast_weekly_totals(sample.deductions(), date(2021, 10, 27))


def test_type_likelihood_covers_all_records_with_pay_history(spark, data_dir):
    sql = """
        SELECT mst_id, if(trim(empl_type, ' ') <> '', trim(empl_type[1:4], ' ') LIKE '%P', NULL)
                   AS labelled_excluded
        FROM employee_master SEMI JOIN pay_history USING (company_no, employee_no)"""
    result = excluded_type_likelihood(spark, data_dir)
    assert_matches_sql(result.drop("score"), sql, data_dir)
    assert all(0 <= row.score <= 1 for row in result.collect())


def test_type_likelihood_detects_excluded_types_without_label_leakage(sample):
    master = sample.master()
    history = sample.history()
    result = score_excluded_types(master, history)
    labelled = result.dropna().toPandas()
    assert area_under_curve(labelled.labelled_excluded, labelled.score) >= 0.8

    is_target = col("mst_id") == int(labelled[~labelled.labelled_excluded].mst_id.min())
    relabelled = master.withColumn(
        "empl_type", when(is_target, "TP").otherwise(col("empl_type"))
    )
    rescored = score_excluded_types(relabelled, history)
    assert_columns_close(result.where(is_target), rescored.where(is_target), "score")
