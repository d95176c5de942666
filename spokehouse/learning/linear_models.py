"""Generalised linear models, which converge in a few iterations to the same result regardless of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, exp, lit, struct

from spokehouse.sources.scratch import snapshot_with_metric

RIDGE = 1e-3
TOLERANCE = 1e-4
# Further decimal places only reflect floating-point summation order.
DIGITS = 6


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on a boolean label and return the predicted probability as a column expression.

    Falls back to the smoothed base rate if the training data is empty or has only one class.
    """
    examples, (row_count, positive_count) = _prepare_training_data(
        train_df, features, label
    )
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    return F.round(
        1 / (1 + exp(-_fit_linear_predictor(examples, features, "binomial"))), DIGITS
    )


def fit_poisson_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a Poisson regression and return the expected count as a column expression, or 0 if no events were observed.

    The ridge penalty has the weight of one example, so predictions from a small training set stay close to its mean.
    """
    examples, (row_count, event_count) = _prepare_training_data(
        train_df, features, label
    )
    return (
        exp(_fit_linear_predictor(examples, features, "poisson", 1 / row_count))
        if event_count
        else lit(0.0)
    )


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, tuple[int, float]]:
    vector = array(*(feature.cast("double") for feature in features))
    examples = train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    return snapshot_with_metric(
        examples, struct(count("*"), coalesce(F.sum("label"), lit(0.0)))
    )


def _fit_linear_predictor(
    examples: DataFrame,
    features: Sequence[Column],
    family: str,
    reg_param: float = RIDGE,
) -> Column:
    estimator = GeneralizedLinearRegression(
        family=family, regParam=reg_param, tol=TOLERANCE
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    terms = zip(features, model.coefficients.tolist(), strict=True)
    return sum(
        (feature.cast("double") * weight for feature, weight in terms),
        lit(model.intercept),
    )
