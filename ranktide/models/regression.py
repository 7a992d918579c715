"""Linear and logistic regression on a small set of named feature columns."""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.errors import UnconvergedFitWarning

# Training values are quantized to multiples of 1 / GRID. Their products then sum without rounding
# error, so a fit does not depend on task completion order.
GRID = 1024

# L2 penalty with the weight of about one observation. Ensures a unique solution on degenerate data.
RIDGE = 1.0

# Decimal places kept for iteratively fitted weights; much coarser than their run-to-run noise.
WEIGHT_DECIMALS = 6

# Newton's method needs about ten iterations. It hits this limit only if no finite optimum exists.
MAX_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. All are zero if there is no training data."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


def fit_linear(rows: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a ridge regression in a single pass over ``rows``."""
    moments = _compute_moments(rows, [*features, label], F.lit(0))
    return _solve_least_squares(list(moments.values()), features)


def fit_linear_out_of_fold(
    rows: DataFrame, features: Sequence[str], label: str, fold: Column, num_folds: int
) -> list[LinearModel]:
    """Fit one ridge regression per zero-based ``fold`` on all other folds, in a single pass."""
    moments = _compute_moments(rows, [*features, label], fold)
    return [
        _solve_least_squares(
            [moments[other] for other in sorted(moments) if other != held_out], features
        )
        for held_out in range(num_folds)
    ]


def fit_logistic(
    counts: DataFrame, features: Sequence[str], penalty: float = 0.0
) -> LinearModel:
    """Fit a logistic regression to binomial counts of ``hits`` out of ``trials``.

    Aggregate by feature values first, because the input is scanned once per iteration. Uses
    Newton's method, which unlike gradient descent stays accurate when successes are very rare. If
    the fit does not converge within ``MAX_STEPS``, it is returned with an ``UnconvergedFitWarning``.
    """
    has_variance = [(F.min(name) < F.max(name)).alias(name) for name in features]
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in ("hits", "trials")]
    summary = counts.agg(*totals, *has_variance).first()
    varying_cols = [name for name in features if summary[name]]
    if summary.hits in (0, summary.trials):
        # No finite fit exists, so fall back to the overall rate, smoothed away from 0 and 1.
        return LinearModel(
            math.log((summary.hits + 0.5) / (summary.trials - summary.hits + 0.5))
        )
    if not varying_cols:
        return LinearModel(math.log(summary.hits / (summary.trials - summary.hits)))

    rates = counts.withColumn("label", F.col("hits") / F.col("trials"))
    training_df = VectorAssembler(
        inputCols=varying_cols, outputCol="features"
    ).transform(rates)
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="trials", regParam=penalty, maxIter=MAX_STEPS
    )
    model = estimator.fit(training_df)
    if model.summary.numIterations >= MAX_STEPS:
        message = (
            f"the fit on {', '.join(varying_cols)} did not settle in {MAX_STEPS} steps"
        )
        warnings.warn(message, UnconvergedFitWarning, stacklevel=2)
    weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
    return LinearModel(
        round(model.intercept, WEIGHT_DECIMALS), dict(zip(varying_cols, weights))
    )


def _compute_moments(
    rows: DataFrame, columns: Sequence[str], fold: Column
) -> dict[int, np.ndarray]:
    """Compute each fold's Gram matrix over an intercept column and ``columns``."""
    quantized = rows.select(
        fold.alias("fold"),
        F.lit(1.0).alias("one"),
        *[(F.rint(F.col(name) * GRID) / GRID).alias(name) for name in columns],
    )
    names = ["one", *columns]
    upper_indices = np.triu_indices(len(names))
    products = [F.expr(f"sum({names[i]} * {names[j]})") for i, j in zip(*upper_indices)]

    moments = {}
    for fold_no, *sums in quantized.groupBy("fold").agg(*products).collect():
        matrix = np.zeros((len(names), len(names)))
        matrix[upper_indices] = sums
        moments[fold_no] = matrix + np.triu(matrix, 1).T
    return moments


def _solve_least_squares(
    moments: Sequence[np.ndarray], features: Sequence[str]
) -> LinearModel:
    if not moments:
        return LinearModel()
    gram = np.sum(moments, axis=0)
    penalty = np.diag([0.0] + [RIDGE] * len(features))
    intercept, *weights = np.linalg.solve(
        gram[:-1, :-1] + penalty, gram[:-1, -1]
    ).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))
