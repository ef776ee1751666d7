"""Score how closely each employee's work pattern matches an employment type the plan excludes.

The report treats employees with a missing type as eligible; these scores rank them for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    log,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from planremit.functions.dates import as_date
from planremit.functions.employee import has_excluded_type, is_blank
from planremit.operators.lineage import materialize
from planremit.operators.logistic import fit_probability
from planremit.operators.skew import join_employee_records
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY

NUM_FOLDS = 3
FULL_WEEK, SHORT_WEEK, LONGEST_CHECK = 40, 32, 100


def build_work_pattern_features(history: DataFrame) -> DataFrame:
    """Build non-null features describing each employee's hours worked and their regularity."""
    regular_hours = col("reg_hours").cast("double")
    check_date = as_date("check_date")
    hours = when((regular_hours > 0) & (regular_hours <= LONGEST_CHECK), regular_hours)
    weeks = datediff(F.max(check_date), F.min(check_date)) / 7 + 1

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("int"))

    feature_exprs = {
        "log_checks": log(count("*")),
        "log_weeks": log(weeks),
        "hours_per_check": avg(hours),
        "hours_per_week": least(coalesce(F.sum(hours) / weeks, lit(0)), lit(FULL_WEEK)),
        "hours_variation": stddev_pop(hours) / avg(hours),
        "full_checks": fraction_where(hours.isin(FULL_WEEK, 2 * FULL_WEEK)),
        "short_weeks": fraction_where(hours < SHORT_WEEK),
        "short_fortnights": fraction_where(
            (hours > FULL_WEEK) & (hours < 2 * SHORT_WEEK)
        ),
        "overtime_checks": fraction_where(col("ovt_hours") > 0),
    }
    aggregates = [expr.alias(name) for name, expr in feature_exprs.items()]
    return (
        history.groupBy(*EMPLOYEE_KEY).agg(*aggregates).fillna(0.0, list(feature_exprs))
    )


def score_excluded_types(
    master: DataFrame, history: DataFrame, plan: Plan = PLAN
) -> DataFrame:
    """Return the label and an exclusion `score` for each master record with pay history.

    The label is null when the employment type is missing. Employees are hashed into NUM_FOLDS
    folds, each scored by a model trained on the others. These out-of-fold scores never use the
    employee's own label, so they can also flag a recorded type as suspect.
    """
    features = build_work_pattern_features(history)
    feature_cols = [name for name in features.columns if name not in EMPLOYEE_KEY]
    records = master.select(
        "mst_id",
        *EMPLOYEE_KEY,
        when(~is_blank("empl_type"), has_excluded_type(plan)).alias(
            "labelled_excluded"
        ),
        pmod(xxhash64(*EMPLOYEE_KEY), lit(NUM_FOLDS)).alias("fold"),
    )
    samples = materialize(
        join_employee_records(records, features), "employment-type-cases"
    )

    def score_fold(fold: int) -> Column:
        is_held_out = col("fold") == fold
        training_samples = samples.filter(~is_held_out)
        return when(
            is_held_out,
            fit_probability(training_samples, "labelled_excluded", feature_cols),
        )

    score = coalesce(*map(score_fold, range(NUM_FOLDS)))
    return samples.select("mst_id", "labelled_excluded", score.alias("score"))


def excluded_type_likelihood(
    spark: SparkSession, data_dir: str, *, plan: Plan = PLAN
) -> DataFrame:
    """Estimate from work patterns the probability that each record has an excluded type."""
    payroll = Payroll(spark, data_dir)
    return score_excluded_types(payroll.master(), payroll.history(), plan)
