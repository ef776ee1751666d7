"""Logistic regression whose fitted model is a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit

RIDGE_PENALTY = 0.01


def fit_probability(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a boolean label on non-null numeric features and return its probability as a column.

    Training is distributed and collects one coefficient per feature. If the data is empty or has
    only one class, training is skipped and the result is the Laplace-smoothed positive rate.
    """
    df = df.filter(col(label_col).isNotNull())
    count, positives = df.agg(F.count("*"), count_if(label_col)).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))

    vector = array_to_vector(
        array(*[col(name).cast("double") for name in feature_cols])
    )
    training = df.select(
        col(label_col).cast("double").alias("label"), vector.alias("features")
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=50, tol=1e-4).fit(
        training
    )
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
