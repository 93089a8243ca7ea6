"""Linear models fitted with MLlib and returned as native column expressions.

Scoring with an expression stays within whole-stage codegen and avoids building feature vectors.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
)

from gaugeworks.functions.numbers import is_finite

# Minimal L2 regularisation, so constant or duplicate features do not make the fit singular.
_RIDGE_PENALTY = 1e-6
# Upper bound on log-scale values, so exponentiation cannot overflow a double.
_MAX_LOG = 700.0


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str, *, intercept: bool = True
) -> Column:
    """Fit least squares in one pass and return an expression that predicts ``label``.

    The prediction is 0 if there are no training rows.
    """
    examples = _prepare_training_data(train_df, features, label)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = GeneralizedLinearRegression(
        regParam=_RIDGE_PENALTY, fitIntercept=intercept
    ).fit(examples)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return an expression for the probability of boolean ``label``.

    Falls back to the Laplace-smoothed positive rate if the training set is empty or has one class.
    """
    examples = _prepare_training_data(train_df, features, label)
    n_rows, n_positives = examples.agg(count("*"), expr("count_if(label = 1)")).first()
    if n_positives in (0, n_rows):
        return lit((n_positives + 1) / (n_rows + 2))
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples)
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def safe_expm1(value: Column) -> Column:
    """Invert ``log1p``, clamping the input so the result is finite and non-negative."""
    return expm1(least(greatest(value, lit(0.0)), lit(_MAX_LOG)))


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    row_sum = expr(" + ".join(f"double(`{name}`)" for name in (label, *features)))
    return df.filter(is_finite(row_sum)).select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("double").alias("label"),
    )


def _linear_predictor(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (f"{float(weight)}D * `{name}`" for name, weight in zip(features, weights))
    return expr(" + ".join([f"{float(intercept)}D", *terms]))
