"""Logistic regression: one predictor in many groups, and risks from models that never saw the entity they score.

Both fits work on counts of equal rows, so the base rows are read once.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from panelframe.functions.distributions import normal_two_sided_p
from panelframe.operators.reshape import q
from panelframe.session import cut_lineage


@pandas_udf(DoubleType())
def normal_p(z: pd.Series) -> pd.Series:
    """Two-sided normal tail probability, element-wise."""
    return z.map(normal_two_sided_p, na_action="ignore")


def fit_logistic(df: DataFrame, y: str, x: str, group: str, weight: str | None = None, max_iter: int = 50, tol: float = 1e-10) -> DataFrame:
    """Maximum-likelihood fit of ``P(y = 1) = 1 / (1 + exp(-(a + b x)))`` per group.

    Newton's method for all groups at once: the coefficients are a table that
    is joined to the counts, so the number of groups is not limited.  ``weight``
    counts a row that many times.  A group has a finite maximum only if the
    ``x`` of both outcomes overlap; otherwise its coefficients are null.
    """
    w = q(weight) if weight else F.lit(1)
    rows = df.where(q(y).isNotNull() & q(x).isNotNull())
    counts = cut_lineage(rows.groupBy(q(group).alias("g"), q(y).cast("double").alias("y"), q(x).cast("double").alias("x")).agg(F.sum(w).alias("n")))
    zero, one = F.when(F.col("y") == 0, F.col("x")), F.when(F.col("y") == 1, F.col("x"))
    overlap = (F.min(zero) < F.max(one)) & (F.min(one) < F.max(zero))
    fits = counts.groupBy("g").agg(F.coalesce(overlap, F.lit(False)).alias("finite"))
    fits = cut_lineage(fits.select("g", *[F.when(F.col("finite"), 0.0).alias(c) for c in ("a", "b")], *[F.lit(None).cast("double").alias(c) for c in ("ea", "eb")], (~F.col("finite")).alias("done")))
    p = 1 / (1 + F.exp(-F.col("a") - F.col("b") * F.col("x")))
    rest, spread = F.col("n") * (F.col("y") - p), F.col("n") * p * (1 - p)
    sums = {"ga": rest, "gb": rest * F.col("x"), "iaa": spread, "iab": spread * F.col("x"), "ibb": spread * F.col("x") ** 2}
    det = F.col("iaa") * F.col("ibb") - F.col("iab") ** 2
    step_a = F.try_divide(F.col("ibb") * F.col("ga") - F.col("iab") * F.col("gb"), det)
    step_b = F.try_divide(F.col("iaa") * F.col("gb") - F.col("iab") * F.col("ga"), det)
    small = F.abs("da") + F.abs("db") < tol * (1 + F.abs("a") + F.abs("b"))
    for _ in range(max_iter):
        if fits.where(~F.col("done")).isEmpty():
            break
        joined = counts.join(fits.withColumnRenamed("g", "_g"), F.col("g").eqNullSafe(F.col("_g")))
        moved = joined.groupBy("g", "a", "b").agg(*[F.sum(s).alias(c) for c, s in sums.items()]).withColumns({"da": step_a, "db": step_b})
        errors = [F.sqrt(F.try_divide(F.col(i), det)).alias(e) for i, e in (("ibb", "ea"), ("iaa", "eb"))]
        fits = cut_lineage(moved.select("g", (F.col("a") + F.col("da")).alias("a"), (F.col("b") + F.col("db")).alias("b"), *errors, F.coalesce(small, F.lit(True)).alias("done")))
    terms = [F.struct(F.lit(t).alias("term"), F.when(F.col("done"), F.col(c)).alias("estimate"), F.when(F.col("done"), F.col(e)).alias("std_error")) for t, c, e in (("(Intercept)", "a", "ea"), (x, "b", "eb"))]
    statistic = F.try_divide("estimate", "std_error")
    return fits.select(F.col("g").alias(group), F.inline(F.array(*terms))).withColumn("statistic", statistic).withColumn("p_value", normal_p("statistic"))


def level_effects(levels: np.ndarray, widths: list[int], n: np.ndarray, events: np.ndarray, ridge: float, max_iter: int = 100) -> np.ndarray:
    """Intercept and one effect per level of each predictor, from counts of equal rows.

    The squared effects are charged ``ridge``, the intercept is not: fitted and observed events are equally many.
    """
    starts = 1 + np.concatenate([[0], np.cumsum(widths)[:-1]]).astype(int)
    design = np.zeros((len(levels), 1 + sum(widths)))
    design[:, 0] = 1
    np.put_along_axis(design, levels + starts, 1.0, axis=1)
    # A thousandth of a row of each outcome keeps the intercept finite.
    share = (events.sum() + 0.001) / (n.sum() + 0.002)
    effects = np.zeros(design.shape[1])
    effects[0] = np.log(share / (1 - share))
    charge = np.full(design.shape[1], ridge)
    charge[0] = 1e-9
    for _ in range(max_iter):
        p = 1 / (1 + np.exp(-design @ effects))
        slope = design.T @ (events - n * p) - charge * np.concatenate([[0], effects[1:]])
        step = np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + np.diag(charge), slope)
        effects += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return effects


def cross_fitted_risk(df: DataFrame, y: str, predictors: Mapping[str, int], entity: str, name: str = "risk", folds: int = 5, ridge: float = 1.0, seed: int = 11) -> DataFrame:
    """``df`` with the probability that ``y`` is 1, from a model trained without the row's entity.

    ``predictors`` gives whole-number columns and their greatest level; lower and higher values are
    moved to 0 and that level, and null is a level of its own.  Each level has its own effect on the log-odds.
    Entities are dealt into ``folds`` by hash, and a fold's model is trained on the others.  Only the counts of
    equal predictors reach the driver: at most ``folds`` times the product of the numbers of levels.
    Without any row to learn from, the risk is 0.5.
    """
    widths = [most + 2 for most in predictors.values()]
    # greatest() and least() skip nulls, so a null must not reach them.
    level = {c: F.when(q(c).isNull(), most + 1).otherwise(F.greatest(F.lit(0), F.least(q(c).cast("int"), F.lit(most)))) for c, most in predictors.items()}
    fold = F.pmod(F.xxhash64(F.lit(seed), q(entity)), F.lit(folds)).cast("int")
    known = df.where(q(y).isNotNull()).groupBy(fold.alias("fold"), *[v.alias(f"l{i}") for i, v in enumerate(level.values())])
    # Sorted, so that sums and therefore risks are the same in every run.
    counts = known.agg(F.count(F.lit(1)).alias("n"), F.sum(q(y).cast("long")).alias("events")).toPandas()
    counts = counts.sort_values(list(counts.columns)).to_numpy(dtype=np.int64)
    models = []
    for held_out in range(folds):
        part = counts[counts[:, 0] != held_out]
        models.append(level_effects(part[:, 1:-2], widths, part[:, -2], part[:, -1], ridge))
    score = F.get(F.array(*[F.lit(float(m[0])) for m in models]), fold)
    start = 1
    for value, width in zip(level.values(), widths, strict=True):
        table = F.array(*[F.lit(float(e)) for m in models for e in m[start : start + width]])
        score, start = score + F.get(table, fold * width + value), start + width
    return df.withColumn(name, 1 / (1 + F.exp(-score)))
