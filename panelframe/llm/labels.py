"""What the text classifiers share: which labelled rows they learn from, and turning margins into probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the quarter of all doc_ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label 0/1) of the rows to learn from; rows without a label or doc_id are left out."""
    rows = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    return rows.filter(~held_out() & F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).dropDuplicates(["doc_id"])


def sample_ids(labels: DataFrame, most: int) -> DataFrame:
    """The rows of ``labels`` (doc_id, label) of at most about ``most`` documents of either class, chosen by hash."""
    counts = dict(labels.groupBy("label").count().collect())
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, most / max(counts.get(1, 0), 1)).otherwise(most / max(counts.get(0, 0), 1))
    return labels.filter(draw < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of the documents chosen by :func:`sample_ids`.

    Only the sample's ids are broadcast and only its texts reach the caller, so
    both are bounded by ``most`` whatever the size of the tables.
    """
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample_ids(labels, most)), "doc_id").toArrow().combine_chunks()
    chosen = chosen.sort_by("doc_id")
    return chosen.column("text").combine_chunks(), chosen.column("label").to_numpy()


def fit_sigmoid(margin: np.ndarray, label: np.ndarray, base_rate: float) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities at ``base_rate`` positives, by Newton steps.

    The sample may hold more positives than the population, so its rows are
    weighted back.  The targets keep a little distance from 0 and 1.
    """
    if len(np.unique(label)) < 2:
        return 0.0, float(np.log((base_rate + 1e-3) / (1 - base_rate + 1e-3)))
    positives = label.sum()
    target = np.where(label == 1, (positives + 1) / (positives + 2), 1 / (len(label) - positives + 2))
    weight = np.where(label == 1, base_rate / positives, (1 - base_rate) / (len(label) - positives)) * len(label)
    centre, spread = margin.mean(), margin.std() + 1e-9
    x = np.stack([(margin - centre) / spread, np.ones(len(margin))])
    a = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ x, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (weight * (target - p)) - 1e-3 * a)
        a = a + np.clip(step, -2, 2)
    return float(a[0] / spread), float(a[1] - a[0] * centre / spread)
