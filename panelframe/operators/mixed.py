"""Linear regression with a random intercept per group, fitted by restricted maximum likelihood (REML).

Within a group all observations share one unknown shift.  The likelihood then depends on
the data only through the products of each group's sums, and groups of equal size
weigh them equally.  So the table is reduced to one row per group size, and the
search for the best ratio of the two variances runs on these few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.operators.reshape import q

#: The products of 1, x and y that make up a symmetric 3 x 3 matrix.
_PAIRS = [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]
FIT_SCHEMA = "term string, estimate double, std_error double, statistic double, group_sd double, residual_sd double, n long, n_groups long"


def _matrices(sizes: pd.DataFrame, prefix: str) -> np.ndarray:
    out = np.zeros((len(sizes), 3, 3))
    for i, j in _PAIRS:
        out[:, i, j] = out[:, j, i] = sizes[f"{prefix}{i}{j}"]
    return out


class _Likelihood:
    """Restricted likelihood of a ratio ``group variance / residual variance`` for the sums by group size."""

    def __init__(self, sizes: pd.DataFrame):
        self.size, self.groups = sizes["size"].to_numpy(float), sizes["groups"].to_numpy(float)
        self.within, self.between = _matrices(sizes, "w").sum(axis=0), _matrices(sizes, "b")
        self.n = (self.size * self.groups).sum()

    def fit(self, ratio: float) -> tuple[np.ndarray, np.ndarray, float]:
        """Coefficients, inverse of the weighted products of (1, x), and weighted residual sum of squares."""
        m = self.within - np.tensordot(ratio / (1 + self.size * ratio), self.between, axes=1)
        inverse = np.linalg.inv(m[:2, :2])
        b = inverse @ m[:2, 2]
        return b, inverse, m[2, 2] - b @ m[:2, 2]

    def value(self, ratio: float) -> float:
        _, inverse, rest = self.fit(ratio)
        return -((self.groups * np.log1p(self.size * ratio)).sum() - np.linalg.slogdet(inverse)[1] + (self.n - 2) * np.log(rest)) / 2

    def slope(self, ratio: float) -> float:
        """Derivative of :meth:`value`."""
        b, inverse, rest = self.fit(ratio)
        change = -np.tensordot(1 / (1 + self.size * ratio) ** 2, self.between, axes=1)
        residual = np.array([-b[0], -b[1], 1.0])
        return -((self.groups * self.size / (1 + self.size * ratio)).sum() + np.trace(inverse @ change[:2, :2]) + (self.n - 2) * (residual @ change @ residual) / rest) / 2

    def best(self) -> float:
        """The ratio with the greatest likelihood: the best of a grid, then the zero of the slope beside it."""
        grid = np.append(0.0, np.geomspace(1e-6, 1e6, 121))
        at = int(np.argmax([self.value(r) for r in grid]))
        low, high = grid[max(at - 1, 0)], grid[min(at + 1, len(grid) - 1)]
        if at == 0 and self.slope(0.0) <= 0:
            return 0.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if self.slope(middle) > 0 else (low, middle)
        return (low + high) / 2


def fit_random_intercept(df: DataFrame, y: str, x: str, group: str) -> DataFrame:
    """``y = a + b * x`` with a random intercept per ``group``: one row for '(Intercept)' and one for ``x``.

    Rows need all three values.  The estimates are generalised least squares at the
    fitted standard deviations.  If these cannot be told apart (``x`` constant, no
    group with two rows, no residuals) everything but term, n and n_groups is null.
    """
    rows = df.select(q(group).alias("g"), F.lit(1.0).alias("v0"), q(x).cast("double").alias("v1"), q(y).cast("double").alias("v2")).dropna()
    sums = rows.groupBy("g").agg(
        F.count("*").alias("size"),
        *[F.sum(f"v{i}").alias(f"s{i}") for i in range(3)],
        *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"p{i}{j}") for i, j in _PAIRS],
    )
    # At most the square root of twice the number of rows different sizes can occur.
    sizes = sums.groupBy("size").agg(
        F.count("*").alias("groups"),
        *[F.sum(f"p{i}{j}").alias(f"w{i}{j}") for i, j in _PAIRS],
        *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"b{i}{j}") for i, j in _PAIRS],
    ).orderBy("size").toPandas()
    n, groups = int((sizes["size"] * sizes["groups"]).sum()), int(sizes["groups"].sum())
    fitted: Sequence[tuple] = [(term, None, None, None, None, None, n, groups) for term in ("(Intercept)", x)]
    if groups and n > max(groups, 2):
        likelihood = _Likelihood(sizes)
        t = likelihood.within
        if t[0, 0] * t[1, 1] - t[0, 1] ** 2 > 1e-12 * t[0, 0] * t[1, 1] and likelihood.fit(0.0)[2] > 1e-12 * t[2, 2]:
            ratio = likelihood.best()
            b, inverse, rest = likelihood.fit(ratio)
            variance = rest / (n - 2)
            error = np.sqrt(variance * np.diag(inverse))
            spread = (float(np.sqrt(ratio * variance)), float(np.sqrt(variance)), n, groups)
            fitted = [(term, float(e), float(s), float(e / s), *spread) for term, e, s in zip(("(Intercept)", x), b, error, strict=True)]
    return df.sparkSession.createDataFrame(fitted, FIT_SCHEMA)
