"""Shared model fitting: a linear blend for regression and a logistic binary classifier."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, exp, expr, greatest, lit

# Minimizing absolute error fits the median, which would underpredict intermittent sales.
MIN_COVERAGE = 0.8
_IRLS_ITERATIONS = 8
# Residuals are floored at this fraction of the target mean when computing sample weights.
_ERROR_FLOOR = 0.05
_COORDINATE_DESCENT_ITERATIONS = 300


def _weighted_sum(feature_cols: Sequence[str], weights: Sequence[float]) -> str:
    return " + ".join(
        f"{weight:.17e} * {name}" for name, weight in zip(feature_cols, weights)
    )


def fit_blend(
    examples: DataFrame, feature_cols: Sequence[str], target_col: str
) -> Column:
    """Fit a non-negative linear blend of `feature_cols` minimizing absolute error on `target_col`.

    Squared error would let a few mistyped prices dominate the fit. Each iteration of reweighted
    least squares (IRLS) runs one aggregation, yielding a linear system with one row per feature.
    The first feature should be an unbiased estimate: its weight is raised if predictions total less
    than `MIN_COVERAGE` of the target, and it is the fallback when there is no usable training data.
    """
    target_mean, *feature_means = examples.agg(
        *(avg(col(name).cast("double")) for name in (target_col, *feature_cols))
    ).first()
    if not target_mean or not feature_means[0]:
        return col(feature_cols[0]).cast("double")

    weights = np.full(len(feature_cols), 1 / len(feature_cols))
    moments = [
        f"sum(trust * {a} * {b})"
        for a in feature_cols
        for b in (*feature_cols, target_col)
    ]
    error_floor = lit(_ERROR_FLOOR * target_mean)
    for _ in range(_IRLS_ITERATIONS):
        error = expr(f"abs({target_col} - ({_weighted_sum(feature_cols, weights)}))")
        weighted_df = examples.withColumn("trust", 1 / greatest(error, error_floor))
        system = np.array(weighted_df.selectExpr(*moments).first()).reshape(
            len(feature_cols), -1
        )
        weights = _solve_non_negative(system[:, :-1], system[:, -1])
    weights[0] += (
        max(0.0, MIN_COVERAGE * target_mean - weights @ feature_means)
        / feature_means[0]
    )
    return expr(_weighted_sum(feature_cols, weights))


def _solve_non_negative(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent, which tolerates collinearity."""
    weights = np.zeros(len(moment))
    for _ in range(_COORDINATE_DESCENT_ITERATIONS):
        for i in np.flatnonzero(gram.diagonal()):
            weights[i] = max(
                0.0, weights[i] + (moment[i] - gram[i] @ weights) / gram[i, i]
            )
    return weights


def fit_probability(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    untrained: Column,
    penalty: float,
) -> Column:
    """Fit a logistic regression and return the probability of `label` as a column expression.

    Falls back to `untrained` unless the examples contain both classes.
    """
    train_df = examples.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
    )
    if not 0 < (train_df.agg(avg("label")).first()[0] or 0) < 1:
        return untrained
    model = LogisticRegression(regParam=penalty, maxIter=50).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(feature * weight for feature, weight in zip(features, weights))
        + model.intercept
    )
    return 1 / (1 + exp(-log_odds))
