"""Fit linear models with MLlib for use in column expressions.

Distributed floating-point sums vary slightly with task completion order. Coefficients and
scores are rounded so that the same input always produces the same scores.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COEFFICIENT_DECIMALS = 6


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble columns into the `features` vector that MLlib expects."""
    return array_to_vector(
        F.array(*[feature.cast("double") for feature in features])
    ).alias("features")


def fit_probability(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return a probability expression.

    If `df` is empty or contains only one class, return the Laplace-smoothed positive rate.
    """
    row_count, positive_count = df.agg(F.count("*"), F.count_if(label_col)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    label = F.col(label_col).cast("double").alias("label")
    training_df = df.select(feature_vector(features), label)
    model = LogisticRegression(regParam=1 / row_count, maxIter=50).fit(training_df)
    log_odds = _weighted_sum(features, model.coefficients, model.intercept)
    return F.round(1 / (1 + F.exp(-log_odds)), COEFFICIENT_DECIMALS)


def fit_blend_weights(
    df: DataFrame, estimates: Sequence[Column], target: Column, weight: Column
) -> list[float]:
    """Fit non-negative weights, summing to 1, that blend `estimates` to approximate `target`.

    Uses weighted ridge regression. Falls back to equal weights if the target does not vary or no
    coefficient is positive.
    """
    training_df = df.select(
        feature_vector(estimates),
        target.cast("double").alias("label"),
        weight.alias("weight"),
    )
    weights = [0.0] * len(estimates)
    if training_df.agg(F.min("label") < F.max("label")).first()[0]:
        ridge = LinearRegression(
            solver="normal", fitIntercept=False, regParam=0.01, weightCol="weight"
        )
        weights = [
            max(_round_coefficient(value), 0.0)
            for value in ridge.fit(training_df).coefficients
        ]
    total_weight = sum(weights)
    return [
        value / total_weight if total_weight else 1 / len(weights) for value in weights
    ]


def _round_coefficient(value: float) -> float:
    return round(float(value), COEFFICIENT_DECIMALS)


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * _round_coefficient(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, F.lit(_round_coefficient(intercept)))
