"""Relevance of every feature for every other one from a single pass over the rows.

A feature is cut into bins.  How much the mean of a target differs between the bins,
as a share of the target's variance, tells how well the feature predicts it, whatever
the shape of the dependence.  The same sums over shuffled rows show what chance alone
gives.  The sums of all pairs are one matrix product per batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.operators.forests import relevance_scores
from panelframe.operators.reshape import q
from panelframe.session import cut_lineage

#: Bins of a feature, besides one for missing values.
BINS = 10
#: Copies of the predictors with shuffled rows.
SHUFFLES = 5


def _values(batch: pa.RecordBatch) -> np.ndarray:
    """The batch as a matrix with NaN for missing values."""
    return np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns], axis=1)


def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: number of values, mean and summed squares around it, for each column of each batch."""
    for batch in batches:
        x = _values(batch)
        n = (~np.isnan(x)).sum(axis=0)
        mean = np.nansum(x, axis=0) / n.clip(1)
        yield pa.record_batch([pa.array(np.arange(x.shape[1])), pa.array(n), pa.array(mean), pa.array(np.nansum((x - mean) ** 2, axis=0))], ["at", "n", "mean", "squares"])


def binned_sums(edges: list[np.ndarray], mean: np.ndarray, spread: np.ndarray, shuffles: int, seed: int):
    """Task function: rows and summed standardised targets of each bin of each predictor, for true (0) and shuffled rows."""
    n = len(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = BINS + 1
        counts, sums = np.zeros((shuffles + 1, n * width)), np.zeros((shuffles + 1, n * width, n))
        for number, batch in enumerate(batches):
            x = _values(batch)
            bins = np.stack([np.where(np.isnan(x[:, i]), BINS, np.searchsorted(e, x[:, i], side="right")) for i, e in enumerate(edges)], axis=1)
            # A missing target counts as average.
            targets = np.nan_to_num((x - mean) / spread)
            member = np.zeros((len(x), n * width))
            np.put_along_axis(member, bins + np.arange(n) * width, 1.0, axis=1)
            dice = np.random.default_rng([seed, number])
            for shuffle in range(shuffles + 1):
                counts[shuffle] += member.sum(axis=0)
                sums[shuffle] += member.T @ (targets if shuffle == 0 else targets[dice.permutation(len(x))])
        shuffle, at = np.nonzero(counts)
        rows = pa.FixedSizeListArray.from_arrays(pa.array(sums[shuffle, at].ravel()), n).cast(pa.list_(pa.float64()))
        columns = [pa.array(shuffle), pa.array(at // width), pa.array(at % width), pa.array(counts[shuffle, at]), rows]
        yield pa.record_batch(columns, ["shuffle", "predictor", "bin", "n", "sums"])

    return run


def explained(parts: pa.Table) -> pa.Table:
    """Share of each target's variance that lies between the bins of one predictor; null for constant targets."""
    bins = parts["bin"].to_numpy()
    sums = parts["sums"].combine_chunks().flatten().to_numpy().reshape(len(bins), -1)
    total = np.zeros((BINS + 1, sums.shape[1]))
    np.add.at(total, bins, sums)
    n = np.bincount(bins, parts["n"].to_numpy(), BINS + 1)
    share = (total**2 / n.clip(1)[:, None]).sum(axis=0) / n.sum()
    first = [pa.array(np.full(sums.shape[1], parts[c][0].as_py())) for c in ("shuffle", "predictor")]
    return pa.table([*first, pa.array(np.arange(sums.shape[1])), pa.array(share)], ["shuffle", "predictor", "target", "share"])


def pair_statistics(df: DataFrame, features: Sequence[str], shuffles: int = SHUFFLES, seed: int = 111) -> DataFrame:
    """(target, predictor, median_imp, norm_hits, decision) for all ordered pairs of different ``features``.

    The importance is the explained share of variance beyond what the same
    predictor explains with shuffled rows.  A hit is a shuffle in which the
    predictor beats the best of all shuffled ones; it is confirmed with hits in all, rejected without any.
    Features are numeric; constant targets have no rows.
    """
    names = list(features)
    rows = df.select(*[q(c).cast("double").alias(f"c{i}") for i, c in enumerate(names)])
    limits = rows.approxQuantile(rows.columns, [i / BINS for i in range(1, BINS)], 0.01)
    parts = rows.mapInArrow(moments, "at long, n long, mean double, squares double").groupBy("at")
    total = parts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("mean")).alias("sum"), F.sum(F.col("squares") + F.col("n") * F.col("mean") ** 2).alias("squares"))
    total = total.orderBy("at").toPandas()
    count = total["n"].to_numpy().clip(1)
    mean = total["sum"].to_numpy() / count
    variance = total["squares"].to_numpy() / count - mean**2
    spread = np.sqrt(np.where(variance > 1e-12 * mean**2, variance, np.inf))
    run = binned_sums([np.unique(e) for e in limits], mean, spread, shuffles, seed)
    parts = rows.mapInArrow(run, "shuffle long, predictor long, bin long, n double, sums array<double>")
    # Written once, as several small jobs read it.
    shares = cut_lineage(parts.groupBy("shuffle", "predictor").applyInArrow(explained, "shuffle long, predictor long, target long, share double"))
    shares = shares.filter(F.col("target").isin(np.flatnonzero(np.isfinite(spread)).tolist()) & (F.col("target") != F.col("predictor")))
    own = shares.groupBy("target", "predictor").agg(
        F.max(F.when(F.col("shuffle") == 0, F.col("share"))).alias("share"), F.avg(F.when(F.col("shuffle") > 0, F.col("share"))).alias("chance")
    )
    best = shares.filter("shuffle > 0").groupBy("target", "shuffle").agg(F.max("share").alias("best"))
    best = best.groupBy("target").agg(F.collect_list("best").alias("best"))
    hits = F.size(F.filter("best", lambda b: F.col("share") > b)) / F.size("best")
    decision = F.when(F.col("norm_hits") == 1, "Confirmed").when(F.col("norm_hits") == 0, "Rejected").otherwise("Tentative")
    name = F.array(*map(F.lit, names))
    return (
        own.join(best, "target")
        .select(*[F.get(name, c).alias(c) for c in ("target", "predictor")], F.greatest(F.col("share") - F.col("chance"), F.lit(0.0)).alias("median_imp"), hits.alias("norm_hits"))
        .withColumn("decision", decision)
    )


def relevance_matrix(df: DataFrame, features: Sequence[str], shuffles: int = SHUFFLES, seed: int = 111) -> DataFrame:
    """Long (target, predictor, score) matrix of all ``features``; the diagonal is null.

    The best predictor of a target scores 1, one that never beats shuffled predictors 0.
    A constant target has null scores only.
    """
    scores = relevance_scores(pair_statistics(df, features, shuffles, seed))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "target string")
    pairs = names.withColumn("predictor", F.explode(F.array(*map(F.lit, features))))
    return pairs.join(scores, ["target", "predictor"], "left")
