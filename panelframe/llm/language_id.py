"""Language identification by prediction by partial matching (PPM) over bytes.

Every language has a tree of byte contexts of up to four bytes with the counts of
what followed them in a sample of its texts.  A text's code length under a tree
is what an arithmetic coder with these frozen counts would need; the language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.labels import held_out
from panelframe.session import read_table

#: Longest context in bytes; a context and the byte after it form a gram.
ORDER = 4
#: Bytes of text that the trees learn from: of one language, and of all together.
SAMPLE_BYTES, SAMPLE_BYTES_ALL = 1_500_000, 48_000_000
#: Longer texts are not learned from, so that the sample's size is bounded; they are scored like all others.
LONGEST_SAMPLE = 200_000
#: Code lengths are whole numbers of this fraction of a bit, so sums do not depend on their order.
UNITS_PER_BIT = 1024
#: Bytes that are looked up at once.
BLOCK = 1 << 20
UNDETERMINED = "und"


def has_letter(text: str = "text") -> Column:
    """False for null and for texts without any letter."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def gram_blocks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, first, end, grams) of consecutive blocks: the grams of text ``texts[i]`` are ``grams[first[i]:end[i]]``.

    There is a gram for every byte: the byte and the ``ORDER`` before it, as one
    number.  Blanks stand before the first byte of a text; A-Z count as a-z.
    """
    gap = b" " * ORDER
    data = np.frombuffer(gap + gap.join(t or b"" for t in texts).lower(), dtype=np.uint8)
    length = np.array([len(t or b"") for t in texts], dtype=np.int64)
    end = np.cumsum(length + ORDER)
    start = end - length
    for a in range(ORDER, len(data), BLOCK):
        b = min(a + BLOCK, len(data))
        grams = np.zeros(b - a, dtype=np.int64)
        for back in range(ORDER, -1, -1):
            grams = (grams << 8) | data[a - back : b - back]
        inside = np.arange(np.searchsorted(end, a, side="right"), np.searchsorted(start, b))
        yield inside, (start[inside] - a).clip(0), (end[inside] - a).clip(0, b - a), grams


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: how often every gram occurs in the texts (lang, text) of each language of a batch."""
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.column("text").cast(pa.binary()).filter(pc.equal(batch.column("lang"), lang)).to_pylist()
            for _, first, end, grams in gram_blocks(texts):
                inside = np.zeros(len(grams) + 1, dtype=np.int64)
                np.add.at(inside, first, 1)
                np.add.at(inside, end, -1)
                gram, n = np.unique(grams[np.cumsum(inside[:-1]) > 0], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of every key in the sorted ``table``, and whether it is there."""
    at = np.searchsorted(table, keys).clip(max=len(table) - 1)
    return at, table[at] == keys


@dataclass
class Level:
    """The contexts of one length: grams with their counts, and per context its total and number of different followers.

    ``left`` and ``left_kinds`` count what may still follow in the next shorter
    context after an escape from this one, which rules out its own followers.
    """

    gram: np.ndarray
    count: np.ndarray
    context: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    left: np.ndarray
    left_kinds: np.ndarray


def context_tree(gram: np.ndarray, n: np.ndarray) -> list[Level]:
    """The levels of one language's tree, shortest contexts first, from its counted grams."""
    levels: list[Level] = []
    for length in range(ORDER + 1):
        key, at = np.unique(gram & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        count = np.bincount(at, n, len(key)).astype(np.int64)
        context, own = np.unique(key >> 8, return_inverse=True)
        total, kinds = np.bincount(own, count).astype(np.int64), np.bincount(own)
        left, left_kinds = np.zeros_like(total), np.zeros_like(kinds)
        if levels:
            shorter = levels[-1]
            parent, _ = find(shorter.context, context & ((1 << 8 * (length - 1)) - 1))
            again, _ = find(shorter.gram, key & ((1 << 8 * length) - 1))
            left = shorter.total[parent] - np.bincount(own, shorter.count[again]).astype(np.int64)
            left_kinds = shorter.kinds[parent] - kinds
        levels.append(Level(key, count, context, total, kinds, left, left_kinds))
    return levels


def code_lengths(levels: list[Level], gram: np.ndarray) -> np.ndarray:
    """Bits that the last byte of every gram costs after the bytes before it.

    The longest known context speaks first.  Its escape weighs as much as its
    number of different followers; after an escape the next shorter context
    speaks, without the followers already ruled out.  A byte never seen costs
    the same as any other such byte.
    """
    bits = np.zeros(len(gram))
    open_ = np.arange(len(gram))
    escaped = np.full(len(gram), -1)
    for length in range(ORDER, -1, -1):
        level, key = levels[length], gram[open_]
        at, known = find(level.context, (key >> 8) & ((1 << 8 * length) - 1))
        before = escaped[open_]
        first = before < 0
        weight, kinds = level.total[at], level.kinds[at]
        if length < ORDER:
            weight = np.where(first, weight, levels[length + 1].left[before])
            kinds = np.where(first, kinds, levels[length + 1].left_kinds[before])
        found, hit = find(level.gram, key & ((1 << 8 * (length + 1)) - 1))
        hit &= known
        whole = weight + kinds
        share = np.where(hit, level.count[found], kinds)
        speaks = known & (whole > 0)
        bits[open_[speaks]] += np.log2(whole[speaks] / share[speaks])
        escaped[open_[known]] = at[known]
        open_ = open_[~hit]
    bits[open_] += np.log2(max(256 - len(levels[0].gram), 1))
    return bits


@dataclass
class Languages:
    """Context trees by language, with the code lengths of all grams that any of them has seen."""

    names: list[str]
    trees: list[list[Level]]
    gram: np.ndarray
    units: np.ndarray

    def lengths(self, gram: np.ndarray) -> np.ndarray:
        """Code lengths of ``gram`` in units, a row per language."""
        return np.stack([np.rint(code_lengths(t, gram) * UNITS_PER_BIT).astype(np.int32) for t in self.trees])

    def totals(self, texts: list[bytes | None]) -> np.ndarray:
        """Code length of every whole text in units, a row per language."""
        out = np.zeros((len(self.names), len(texts)), dtype=np.int64)
        for inside, first, end, grams in gram_blocks(texts):
            at, known = find(self.gram, grams)
            new, back = np.unique(grams[~known], return_inverse=True)
            extra = self.lengths(new) if len(new) else None
            for i in range(len(self.names)):
                units = self.units[i][at]
                if extra is not None:
                    units[~known] = extra[i][back]
                sums = np.concatenate(([0], np.cumsum(units, dtype=np.int64)))
                out[i, inside] += sums[end] - sums[first]
        return out


def learn_languages(docs: DataFrame) -> Languages:
    """Context trees from a sample of the documents (doc_id, text, lang) that are not held out.

    The sample is drawn by a hash of the doc_id, about ``SAMPLE_BYTES`` from each language, less if
    there are many.  Its grams are counted in tasks; only the counts reach the caller.
    """
    known = docs.filter(~held_out() & F.col("lang").isNotNull() & has_letter()).select("doc_id", "lang", "text", F.octet_length("text").alias("size"))
    known = known.filter(F.col("size") <= LONGEST_SAMPLE)
    sizes = {r.lang: r.size for r in known.groupBy("lang").agg(F.sum("size").alias("size")).collect()}
    if not sizes:
        return Languages([], [], np.zeros(0, dtype=np.int64), np.zeros((0, 0), dtype=np.int32))
    most = min(SAMPLE_BYTES, SAMPLE_BYTES_ALL // len(sizes))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(most / size, 1.0))])
    # One document at least of every language, however small its share.
    first = known.groupBy("lang").agg(F.min("doc_id").alias("first"))
    sample = known.join(F.broadcast(first), "lang").filter((draw < share[F.col("lang")]) | F.col("doc_id").eqNullSafe(F.col("first")))
    counts = sample.select("lang", "text").mapInArrow(count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(sizes)
    trees = []
    for name in names:
        own = counts.filter(pc.equal(counts["lang"], name))
        trees.append(context_tree(own["gram"].to_numpy(), own["n"].to_numpy()))
    gram = np.unique(counts["gram"].to_numpy())
    languages = Languages(names, trees, gram, np.zeros((0, 0), dtype=np.int32))
    languages.units = languages.lengths(gram)
    return languages


def identify(languages: Languages):
    """Task function: (doc_id, lang_pred, score) of record batches (doc_id, text, letters)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages.names, UNDETERMINED], dtype=object)
        for batch in batches:
            if not batch.num_rows:
                continue
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if languages.names:
                totals = languages.totals(batch.column("text").cast(pa.binary()).to_pylist())
                letters = batch.column("letters").to_numpy(zero_copy_only=False)
                best = np.where(letters, totals.argmin(axis=0), best)
                longer = (totals - totals.min(axis=0)) / UNITS_PER_BIT
                score = np.where(letters, 1 / np.exp2(-longer.clip(max=1000)).sum(axis=0), 0.0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text, lang), repeated rows included.

    The score is the language's share of probability if all were equally likely
    before.  Ties go to the first language by name.  Null texts, texts without a
    letter, and all texts if no language is known are ``und`` with score 0.
    """
    rows = docs.select("doc_id", "text", has_letter().alias("letters"))
    return rows.mapInArrow(identify(learn_languages(docs)), "doc_id long, lang_pred string, score double")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out (not learned from), lang_pred and score."""
    found = predict_languages(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
