"""Least squares from one aggregate.

The means, variances and covariances of all columns are enough to fit a linear
model. Spark merges them from every partition's part without ever forming large
sums of squares, so the fit reads the rows once and only a few dozen numbers
reach the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
# Smallest share of the average spread that a direction of the scaled predictors needs to count as independent.
INDEPENDENT = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted model; all but ``n`` are None where the rows can't tell the predictors apart."""

    n: int
    coefficients: dict[str, float] | None = None
    std_errors: dict[str, float] | None = None
    r_squared: float | None = None


def fit_linear(df: DataFrame, target: str, predictors: Sequence[str]) -> LinearFit:
    """Ordinary least squares of ``target`` on ``predictors`` with an intercept.

    Rows with a NULL in any column are left out; the others count once each.
    Standard errors are the classical ones. There is no fit with fewer than two rows
    more than predictors, or if a predictor is constant or follows from others.
    """
    names = [*predictors, target]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    k = len(predictors)
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    sums = rows.agg(
        F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]
    ).first()
    n = sums[0]
    if n < k + 2:
        return LinearFit(n)
    means, covariance = np.array(sums[1 : k + 2]), np.zeros((k + 1, k + 1))
    for (i, j), value in zip(pairs, sums[k + 2 :], strict=True):
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(covariance.diagonal()[:k])
    if (spread <= INDEPENDENT * np.abs(means[:k])).any():
        return LinearFit(n)
    scaled = covariance[:k, :k] / np.outer(spread, spread)  # correlations, so that units don't matter
    if np.linalg.eigvalsh(scaled)[0] < INDEPENDENT:
        return LinearFit(n)
    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
    slopes = inverse @ covariance[:k, k]
    total = covariance[k, k]
    residual = max(total - slopes @ covariance[:k, k], 0.0)
    variance = residual * n / (n - k - 1)
    errors = np.sqrt(variance * inverse.diagonal() / n)
    first = np.sqrt(variance * (1 + means[:k] @ inverse @ means[:k]) / n)
    terms = [INTERCEPT, *predictors]
    return LinearFit(
        n,
        dict(zip(terms, [float(means[k] - slopes @ means[:k]), *map(float, slopes)], strict=True)),
        dict(zip(terms, [float(first), *map(float, errors)], strict=True)),
        float(1 - residual / total) if total > 0 else None,
    )
