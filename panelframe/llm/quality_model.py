"""Quality classifier: a linear model on n-gram indicators scaled by how much each n-gram tells the classes apart.

The scales are log ratios of class frequencies, counted in tasks over a large sample
of the labelled rows.  A linear hinge-loss model is then fitted on a smaller one by
coordinate descent in the dual.  Both samples are bounded, so only ids ever travel to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import map_batches
from panelframe.llm.labels import fit_sigmoid, held_out, labelled_sample, sample_ids, training_labels
from panelframe.llm.textbytes import Words, chunks, mix, span_hashes
from panelframe.session import read_table

#: n-grams are hashed to this many indicators; one more is always on.
FEATURES = 1 << 17
#: Documents of each class whose n-grams are counted.
COUNTED = 100_000
#: Documents of each class that the linear model is fitted on.
SAMPLE = 5000
PENALTY, SWEEPS = 1.0, 12
THRESHOLD = 0.7

#: The form of a word keeps its punctuation and tells capitals, digits and other letters apart.
_FORM = np.arange(256, dtype=np.uint8)
_FORM[ord("a") : ord("z") + 1] = _FORM[128:] = ord("a")
_FORM[ord("A") : ord("Z") + 1] = ord("A")
_FORM[ord("0") : ord("9") + 1] = ord("0")


def indicators(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, indicator) of the distinct n-grams of every text: words, and forms of one word and of two in a row.

    Runs of the same character class count once in a form.  A word that repeats
    the one before has a form of its own.
    """
    h = words.hashes()
    form = _FORM[words.data]
    keep = np.ones(len(form), dtype=bool)
    keep[1:] = form[1:] != form[:-1]
    keep[words.start] = True
    at = np.concatenate(([0], np.cumsum(keep)))
    forms = span_hashes(form[keep], at[words.start], at[words.end])
    follows = np.zeros(len(h), dtype=bool)
    follows[1:] = words.text[1:] == words.text[:-1]
    forms[1:][follows[1:] & (h[1:] == h[:-1])] = 1
    pairs = mix(mix(forms[:-1]) + forms[1:])[follows[1:]]
    values = np.concatenate([h, mix(forms + np.uint64(1)), mix(pairs + np.uint64(2))]) % np.uint64(FEATURES)
    owner = np.concatenate([words.text, words.text, words.text[1:][follows[1:]]])
    both = np.unique(owner * FEATURES + values.astype(np.int64))
    return both // FEATURES, both % FEATURES


def class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: in how many texts (text, label) of each class every indicator occurs."""
    counts = np.zeros((2, FEATURES), dtype=np.int64)
    for piece, words in chunks(batches):
        owner, feature = indicators(words)
        label = piece.column(piece.schema.get_field_index("label")).to_numpy()[owner]
        counts += np.bincount(label * FEATURES + feature, minlength=2 * FEATURES).reshape(2, FEATURES)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.record_batch([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["feature", "low", "high"])


def log_ratios(labelled: DataFrame) -> np.ndarray:
    """Per indicator the log ratio of its shares among the rows (text, label) of class 1 and class 0."""
    counts = labelled.select("text", "label").mapInArrow(class_counts, "feature long, low long, high long")
    found = counts.groupBy("feature").agg(F.sum("low").alias("low"), F.sum("high").alias("high")).toPandas()
    low, high = np.ones(FEATURES), np.ones(FEATURES)
    low[found.feature] += found.low
    high[found.feature] += found.high
    return np.log(high / high.sum()) - np.log(low / low.sum())


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, n: int, penalty: float = PENALTY, sweeps: int = SWEEPS) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, for sparse ``rows`` (indices, values) and labels 0/1.

    Each step solves the dual problem exactly for one row's multiplier, which
    must not be negative, and moves the weights along that row.
    """
    sign = np.where(label == 1, 1.0, -1.0)
    weights, alpha = np.zeros(n), np.zeros(len(rows))
    ridge = 0.5 / penalty
    norms = [float(v @ v) + ridge for _, v in rows]
    dice = np.random.default_rng(0)
    for _ in range(sweeps):
        for i in dice.permutation(len(rows)):
            at, value = rows[i]
            slope = sign[i] * (weights[at] @ value) - 1 + ridge * alpha[i]
            new = max(alpha[i] - slope / norms[i], 0.0)
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * sign[i] * value
                alpha[i] = new
    return weights


def sparse_rows(texts: pa.Array, ratios: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scaled indicators of every text at unit length, with the constant one last."""
    out = []
    for _, words in chunks([pa.record_batch([texts], ["text"])]):
        owner, feature = indicators(words)
        for own in np.split(feature, np.searchsorted(owner, np.arange(1, words.n_texts))):
            value = ratios[own]
            value = value / max(np.sqrt(value @ value), 1e-9)
            out.append((np.append(own, FEATURES).astype(np.int32), np.append(value, 0.3).astype(np.float32)))
    return out


def scorer(ratios: np.ndarray, weights: np.ndarray, slope: float, intercept: float):
    """A function that cuts record batches with a column ``text`` into pieces, each with the scores of its rows."""
    product, square = ratios * weights[:-1], ratios**2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for piece, words in chunks(batches):
            owner, feature = indicators(words)
            norm = np.sqrt(np.bincount(owner, square[feature], words.n_texts)).clip(1e-9)
            margin = np.bincount(owner, product[feature], words.n_texts) / norm + 0.3 * weights[-1]
            yield piece, 1 / (1 + np.exp(-np.clip(slope * margin + intercept, -30, 30)))

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """Learn from ``labels`` (doc_id, quality 0/1) of ``docs`` (doc_id, text); returns the arguments of :func:`scorer`.

    N-gram statistics cover at most about ``COUNTED`` documents of each class outside the held-out
    quarter; the weights are fitted on at most ``sample`` of them.  Without
    labels of both classes every text gets the share of good ones, or 0.5.
    """
    known = training_labels(labels, "quality")
    ratios = log_ratios(docs.select("doc_id", "text").join(F.broadcast(sample_ids(known, COUNTED)), "doc_id"))
    counts = dict(known.groupBy("label").count().collect())
    good, total = counts.get(1, 0), sum(counts.values())
    texts, label = labelled_sample(docs, known, sample)
    if len(np.unique(label)) < 2:
        return ratios, np.zeros(FEATURES + 1), *fit_sigmoid(np.zeros(0), label, good / total if total else 0.5)
    rows = sparse_rows(texts, ratios)
    part = np.arange(len(rows)) % 5 == 0
    weights = dual_coordinate_descent([r for r, p in zip(rows, part, strict=True) if not p], label[~part], FEATURES + 1)
    margin = np.array([weights[at] @ value for (at, value), p in zip(rows, part, strict=True) if p])
    return ratios, weights, *fit_sigmoid(margin, label[part], good / total)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; null and empty texts get the score of a text without n-grams."""
    scored = scorer(*fit_quality(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, value in scored(batches):
            yield pa.record_batch([piece.column(0), pa.array(value)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns.

    Each row is decided where it is read, so rows that share a doc_id or have none
    do not affect each other.
    """
    scored = scorer(*fit_quality(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, value in scored(batches):
            yield piece.filter(pa.array(value >= threshold))

    return map_batches(docs, run, "text")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score and predicted (1 from a score of 0.7)."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
