"""Predict which current contributors will stop within six months, by leaving or opting out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    last_day,
    least,
    lit,
    log,
    max_by,
    months_between,
    trunc,
    when,
)

from planremit.functions.dates import as_date, as_date_number
from planremit.functions.employee import has_excluded_type, is_salaried
from planremit.functions.measures import is_contribution
from planremit.operators.lineage import materialize
from planremit.operators.logistic import fit_probability
from planremit.operators.postings import filter_valid_dates
from planremit.settings import PLAN, Plan
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, PAY_DATE_KEY
from planremit.window import date_to_int

DEFAULT_LEARN_THROUGH = date(2021, 6, 30)

# A contributor has stopped if they make no contributions in this inclusive range of months ahead.
OUTCOME_MONTHS = (4, 6)
# Train on a full year of samples to cover seasonality.
TRAINING_MONTHS = 12
# Regular hours outside this range indicate voided checks or misplaced decimal points.
PLAUSIBLE_HOURS = (1, 100)
TYPICAL_AGE, TYPICAL_TENURE = 42, 3

FEATURES = (
    "month_hours_trend",
    "two_month_hours_trend",
    "days_since_contribution",
    "missed_pay_cycle",
    "age",
    "log_tenure",
    "first_year",
    "salaried",
    "excluded_type",
)


def _years_since(date_col: str, default: int) -> Column:
    years = datediff("month_end", date_col) / 365.25
    return coalesce(when(years.between(0, 100), years), lit(default))


def _build_monthly_samples(
    master: DataFrame,
    history: DataFrame,
    contributions: DataFrame,
    cutoff_date: Column,
    plan: Plan,
) -> DataFrame:
    """Build one sample per employee and `month` with a contribution, with features as of month end.

    Month 0 contains `cutoff_date`. The `lapsed` label reflects only the supplied rows.
    """
    hours = when(
        col("reg_hours").between(*PLAUSIBLE_HOURS), col("reg_hours").cast("double")
    )
    postings = history.select(*PAY_DATE_KEY, hours.alias("hours")).unionByName(
        contributions.select(
            *PAY_DATE_KEY, as_date("check_date").alias("contributed_on")
        ),
        allowMissingColumns=True,
    )
    month_window = Window.partitionBy(*EMPLOYEE_KEY).orderBy("month")

    # Employees tend to work fewer hours in the months before they leave.
    def compute_hours_trend(num_months: int) -> Column:
        recent_avg = avg("hours").over(month_window.rangeBetween(1 - num_months, 0))
        baseline_avg = avg("hours").over(month_window.rangeBetween(-8, -1 - num_months))
        return least(coalesce(recent_avg / baseline_avg, lit(1.0)), lit(1.3))

    outcome_window = month_window.rangeBetween(*OUTCOME_MONTHS)
    monthly_activity = (
        filter_valid_dates(postings)
        .groupBy(*EMPLOYEE_KEY, last_day(as_date("check_date")).alias("month_end"))
        .agg(
            F.max("hours").alias("hours"),
            F.max("contributed_on").alias("contributed_on"),
        )
        .withColumn(
            "month", months_between("month_end", last_day(cutoff_date)).cast("int")
        )
        .withColumns(
            {
                "month_hours_trend": compute_hours_trend(1),
                "two_month_hours_trend": compute_hours_trend(2),
                "lapsed": count("contributed_on").over(outcome_window) == 0,
            }
        )
        .filter(col("contributed_on").isNotNull())
    )
    attributes = {
        "born": as_date("birth_date"),
        "hired": as_date("hire_date"),
        "salaried": is_salaried(plan),
        "excluded_type": has_excluded_type(plan),
    }
    latest_attributes = [
        max_by(expr, "mst_id").alias(name) for name, expr in attributes.items()
    ]
    days_since_contribution = datediff(
        least("month_end", cutoff_date), "contributed_on"
    )
    tenure = _years_since("hired", TYPICAL_TENURE)
    return monthly_activity.join(
        master.groupBy(*EMPLOYEE_KEY).agg(*latest_attributes), EMPLOYEE_KEY, "left"
    ).withColumns(
        {
            "days_since_contribution": days_since_contribution,
            "missed_pay_cycle": (days_since_contribution >= 14).cast("int"),
            "age": _years_since("born", TYPICAL_AGE),
            "log_tenure": log(tenure + 0.1),
            "first_year": (tenure < 1).cast("int"),
            "salaried": col("salaried").eqNullSafe(True).cast("int"),
            "excluded_type": col("excluded_type").eqNullSafe(True).cast("int"),
        }
    )


def predict_stop_risk(
    master: DataFrame,
    history: DataFrame,
    deductions: DataFrame,
    learn_through: date,
    plan: Plan = PLAN,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Predict the stop `risk` for each employee who contributed in the month of `learn_through`.

    A logistic regression is trained on the last `training_months` months whose outcomes were known
    by that date, which bounds the training set size. Later rows are used only to derive `stopped`,
    the ground truth for evaluating the predictions.
    """
    cutoff_date = lit(learn_through.isoformat()).cast("date")
    within_cutoff = col("check_date") <= date_to_int(learn_through)
    contributions = deductions.filter(is_contribution(plan) & (col("amount") > 0))
    samples = _build_monthly_samples(
        master,
        history.filter(within_cutoff),
        contributions.filter(within_cutoff),
        cutoff_date,
        plan,
    )
    is_current = col("month") == 0
    is_training = (-OUTCOME_MONTHS[1] - col("month")).between(0, training_months - 1)
    samples = samples.filter(is_current | is_training).select(
        *EMPLOYEE_KEY, "month", "lapsed", *FEATURES
    )
    samples = materialize(samples, "stop-risk-cases")
    risk = fit_probability(samples.filter(is_training), "lapsed", FEATURES)

    first_month, last_month = (
        add_months(cutoff_date, offset) for offset in OUTCOME_MONTHS
    )
    outcome_dates = as_date_number(trunc(first_month, "month")), as_date_number(
        last_day(last_month)
    )
    retained_contributors = (
        contributions.filter(col("check_date").between(*outcome_dates))
        .select(*EMPLOYEE_KEY, lit(True).alias("continued"))
        .distinct()
    )
    return (
        samples.filter(is_current)
        .join(retained_contributors, EMPLOYEE_KEY, "left")
        .select(
            *EMPLOYEE_KEY,
            col("continued").isNull().alias("stopped"),
            risk.alias("risk"),
        )
    )


def contribution_stop_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_through: date = DEFAULT_LEARN_THROUGH,
    training_months: int = TRAINING_MONTHS,
    plan: Plan = PLAN,
) -> DataFrame:
    """Estimate each current contributor's risk of stopping within the coming months."""
    sources = Payroll(spark, data_dir).report_sources()
    return predict_stop_risk(*sources, learn_through, plan, training_months)
