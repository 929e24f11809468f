"""Toxicity classifier: words as bags of character n-grams whose embeddings are averaged into a linear softmax.

Misspelt and inflected words share n-grams, and so embeddings, with the words
that were seen in training.  A document is as toxic as its most toxic word: one
insult in a long text counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.labels import fit_sigmoid, held_out, labelled_sample, training_labels
from panelframe.llm.textbytes import Words, chunks, lowered, span_hashes
from panelframe.session import read_table

#: Lengths in bytes of the n-grams, and the number of embeddings they are hashed to.
SIZES, BUCKETS = (3, 4, 5, 6), 1 << 17
DIMENSIONS = 8
#: Documents of each class in the training sample.
SAMPLE = 1500
ROUNDS, EPOCHS, BATCH, RATE = 3, 4, 4096, 0.3
THRESHOLD = 0.3


def subwords(words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of all n-grams of the ``picked`` words, counted from 0, with a blank before and after each word."""
    length = words.end[picked] - words.start[picked]
    # Copy the words into one text with single blanks between them.
    begin = np.concatenate(([0], np.cumsum(length + 1)))
    text = np.full(begin[-1] + 1, 0x20, dtype=np.uint8)
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text[np.repeat(begin[:-1] + 1, length) + inside] = lowered(words.data)[np.repeat(words.start[picked], length) + inside]
    # The whole word counts as one n-gram too, which very short words need.
    owners, buckets = [np.arange(len(picked), dtype=np.int32)], [_buckets(text, begin[:-1], begin[1:] + 1)]
    for n in SIZES:
        count = np.maximum(length + 3 - n, 0)
        start = np.repeat(begin[:-1], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owners.append(np.repeat(owners[0], count))
        buckets.append(_buckets(text, start, start + n))
    return np.concatenate(owners), np.concatenate(buckets)


def _buckets(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (span_hashes(text, start, end) % np.uint64(BUCKETS)).astype(np.int32)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word) of every word and (word, bucket) of the n-grams of every distinct word, both numbering distinct words from 0; the second pair is sorted by word.

    Works through the texts in small chunks, so only the result takes memory.
    """
    known = np.zeros(0, dtype=np.uint64)
    hashes, owners, grams, texts_before, own_text = [], [], [], 0, []
    for _, words in chunks([pa.record_batch([texts], ["text"])]):
        h = words.hashes()
        distinct, first = np.unique(h, return_index=True)
        new = ~np.isin(distinct, known)
        owner, bucket = subwords(words, first[new])
        order = np.argsort(owner, kind="stable")
        owners.append(owner[order] + np.int32(len(known)))
        grams.append(bucket[order])
        known = np.concatenate([known, distinct[new]])
        hashes.append(h)
        own_text.append((words.text + texts_before).astype(np.int32))
        texts_before += words.n_texts
    order = np.argsort(known)
    word = order[np.searchsorted(known, np.concatenate(hashes), sorter=order)].astype(np.int32)
    return np.concatenate(own_text), word, np.concatenate(owners), np.concatenate(grams)


def train_words(owner: np.ndarray, bucket: np.ndarray, toxic: np.ndarray, clean: np.ndarray, vectors: np.ndarray, output: np.ndarray, epochs: int) -> None:
    """Fit embeddings and softmax weights together, in place, on words with a weight in either class (Adagrad).

    ``owner`` is sorted.
    """
    begin = np.searchsorted(owner, np.arange(len(toxic) + 1))
    moved, moved_output = np.full(len(vectors), 1e-3), 1e-3
    dice = np.random.default_rng(1)
    useful = np.flatnonzero(toxic + clean > 0)
    for _ in range(epochs):
        dice.shuffle(useful)
        for i in range(0, len(useful), BATCH):
            batch = useful[i : i + BATCH]
            count = begin[batch + 1] - begin[batch]
            word = np.repeat(np.arange(len(batch)), count)
            gram = bucket[np.repeat(begin[batch], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
            mean = np.add.reduceat(vectors[gram], np.cumsum(count) - count) / count[:, None]
            logits = mean @ output
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            share = odds / odds.sum(axis=1, keepdims=True)
            target = np.stack([clean[batch], toxic[batch]], axis=1)
            error = share * target.sum(axis=1, keepdims=True) - target
            pull = (error @ output.T / count[:, None])[word]
            slope_output = mean.T @ error / len(batch)
            rows, at = np.unique(gram, return_inverse=True)
            slope = np.stack([np.bincount(at, pull[:, d], len(rows)) for d in range(vectors.shape[1])], axis=1)
            moved[rows] += (slope**2).mean(axis=1)
            vectors[rows] -= RATE * slope / np.sqrt(moved[rows])[:, None]
            moved_output += (slope_output**2).mean()
            output -= 0.1 * RATE * slope_output / np.sqrt(moved_output)


def top_words(margin: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The largest margin among each text's words; a low constant for texts without words."""
    out = np.full(n_texts, -20.0)
    np.maximum.at(out, text, margin)
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float, float]:
    """Learn from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text), on at most ``sample`` documents of each class.

    A toxic document does not say which of its words are toxic.  The first round
    takes all of them as examples; later rounds take the words that the model so
    far finds most toxic, and no other word of those documents.  Returns the
    margin of every n-gram bucket and the sigmoid from margins to scores.
    Without labels of both classes every text gets the share of toxic ones.
    """
    known = training_labels(labels, "toxic")
    counts = dict(known.groupBy("label").count().collect())
    rate = counts.get(1, 0) / max(sum(counts.values()), 1)
    texts, label = labelled_sample(docs, known, sample)
    if len(np.unique(label)) < 2:
        return np.zeros(BUCKETS), *fit_sigmoid(np.zeros(0), label, rate)
    text, word, owner, bucket = distinct_words(texts)
    n_grams = np.bincount(owner)
    learn = np.arange(len(label)) % 5 > 0
    bad = (label == 1)[text] & learn[text]
    fine = (label == 0)[text] & learn[text]
    weight = lambda chosen: np.log1p(np.bincount(word[chosen], minlength=len(n_grams)))
    clean, toxic = weight(fine), weight(bad)
    vectors = np.random.default_rng(0).normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output = np.random.default_rng(2).normal(0, 0.5, (DIMENSIONS, 2))
    for turn in range(ROUNDS):
        train_words(owner, bucket, toxic, clean, vectors, output, EPOCHS)
        margins = vectors @ (output[:, 1] - output[:, 0])
        per_word = (np.bincount(owner, margins[bucket]) / n_grams)[word]
        top = top_words(per_word, text, len(label))
        toxic = weight(bad & (per_word >= np.maximum(0.6 * top[text], 1e-9)))
    slope, intercept = fit_sigmoid(top[~learn], label[~learn], rate)
    return margins, slope, intercept


def score(margins: np.ndarray, slope: float, intercept: float):
    """Task function: (doc_id, score) of record batches (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in chunks(batches):
            _, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
            owner, bucket = subwords(words, first)
            per_word = np.bincount(owner, margins[bucket], len(first)) / np.bincount(owner, minlength=len(first))
            top = top_words(per_word[word], words.text, words.n_texts)
            value = 1 / (1 + np.exp(-np.clip(slope * top + intercept, -30, 30)))
            yield pa.record_batch([piece.column(0), pa.array(value)], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; null and empty texts count as clean."""
    return docs.select("doc_id", "text").mapInArrow(score(*fit_toxicity(docs, labels)), "doc_id long, score double")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
