"""Phrase collocations: word sequences that occur far more often than their parts suggest.

Counted phrases are kept as two sorted streams.  In prefix order the shorter phrases
last seen are the beginnings of a phrase, in suffix order they are its ends, so one
pass over each stream gives all left and right counts without a lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe.llm.common import settle
from panelframe.llm.sorted_parts import in_parts, running
from panelframe.llm.textbytes import mix, span_hashes
from panelframe.session import read_table

LONGEST = 4
LEAST = 30
TOP = 2000
#: Words are cut from about this many bytes of text at once.
BLOCK = 1_500_000
#: Bits of the filter for word pairs; it takes 16 MB whatever the size of the corpus.
FILTER_BITS = 27
#: Bits of one value of Spark's bitmap functions.
_BITMAP = 32_768
#: Counts in products that may pass 64 bits.
_COUNT = "decimal(20,0)"

#: Every character that ends a piece becomes a line feed, tabs become blanks, A-Z become a-z.
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")


def word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(lang, bytes, first and past-the-end byte of each word, its piece) for blocks of the texts (lang, text) of a batch.

    Blocks end between pieces, so a long text does not make a long block.
    """
    some = max(batch.num_rows * 4 * BLOCK // max(batch.nbytes, 1), 1)
    for rows in (batch.slice(i, some) for i in range(0, batch.num_rows, some)):
        yield from _blocks_by_language(rows)


def _blocks_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for lang in batch.column("lang").unique().to_pylist():
        own = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.binary())
        data = b"\n".join(own.to_pylist()).translate(_PLAIN)
        at = 0
        while at < len(data):
            end = data.find(b"\n", at + BLOCK)
            end = len(data) if end < 0 else end
            block = np.frombuffer(data, dtype=np.uint8, count=end - at, offset=at)
            at = end + 1
            inside = np.zeros(len(block) + 2, dtype=bool)
            inside[1:-1] = (block != ord(" ")) & (block != ord("\n"))
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            start, stop = edges[::2], edges[1::2]
            if len(start):
                yield lang, block, start, stop, np.searchsorted(np.flatnonzero(block == ord("\n")), start)


def pair_hashes(lang: str, block: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each word with the one after it, from 0 to 2**63 - 1."""
    words = span_hashes(block, start, stop)
    own = span_hashes(np.frombuffer(lang.encode(), dtype=np.uint8), np.array([0]), np.array([len(lang.encode())]))
    return (mix(mix(words[:-1] + own) + words[1:]) >> np.uint64(1)).astype(np.int64)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: how often every hashed word pair occurs in each block."""
    for batch in batches:
        for lang, block, start, stop, piece in word_blocks(batch):
            pair, n = np.unique(pair_hashes(lang, block, start, stop)[piece[1:] == piece[:-1]], return_counts=True)
            yield pa.record_batch([pa.array(pair), pa.array(n)], ["pair", "n"])


def pair_filter(texts: DataFrame, least: int) -> np.ndarray:
    """Bits set for all word pairs that occur ``least`` times or more; a few others may share them.

    A longer phrase is only as frequent as its rarest pair, so most sequences
    need not be counted at all.
    """
    pairs = texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    bit = F.col("pair") % (1 << FILTER_BITS)
    maps = pairs.groupBy((bit / _BITMAP).cast("int").alias("at")).agg(F.bitmap_construct_agg(bit % _BITMAP).alias("bits")).toArrow()
    out = np.zeros((1 << FILTER_BITS) // _BITMAP * (_BITMAP // 8), dtype=np.uint8)
    for at, bits in zip(maps["at"].to_pylist(), maps["bits"].to_pylist(), strict=True):
        out[at * (_BITMAP // 8) : (at + 1) * (_BITMAP // 8)] = np.frombuffer(bits, dtype=np.uint8)
    return out


def count_phrases(filtered: np.ndarray, longest: int):
    """Task function: (lang, phrase, n) of the phrases of every block whose pairs are all in the filter.

    The empty phrase stands for all words of the block.  Equal phrases of a block are
    found by sorting numbers for them, so counts are exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block, start, stop, piece in word_blocks(batch):
                inside = np.zeros(len(block) + 1, dtype=np.int8)
                inside[start], inside[stop] = 1, -1
                letters = block[np.cumsum(inside[:-1], dtype=np.int8) > 0]
                offsets = np.concatenate(([0], np.cumsum(stop - start))).astype(np.int64)
                words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
                word, names = words.indices.to_numpy().astype(np.int64), words.dictionary
                phrases, counts = [pa.array([""], pa.large_string()), names], [np.array([len(word)]), np.bincount(word, minlength=len(names))]
                bit = pair_hashes(lang, block, start, stop) % (1 << FILTER_BITS)
                frequent = (piece[1:] == piece[:-1]) & ((filtered[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)
                at, number, known = np.arange(len(word)), word, names
                for length in range(2, longest + 1):
                    # ``at`` are the first words of the phrases one shorter, ``number`` tells those apart.
                    follows = at + length - 2 < len(frequent)
                    follows[follows] = frequent[at[follows] + length - 2]
                    at, shorter = at[follows], number[follows]
                    if not len(at):
                        break
                    key, first, number, n = np.unique(shorter * len(names) + word[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
                    known = pc.binary_join_element_wise(known.take(pa.array(shorter[first])), names.take(pa.array(key % len(names))), pa.scalar(" ", pa.large_string()))
                    phrases.append(known)
                    counts.append(n)
                phrase = pa.chunked_array(phrases).combine_chunks()
                yield pa.record_batch([pa.array([lang] * len(phrase), pa.string()), phrase.cast(pa.string()), pa.array(np.concatenate(counts))], ["lang", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, words, n) of all phrases of up to ``longest`` words that occur ``least`` times or more, and of the empty one.

    The empty phrase counts all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(count_phrases(pair_filter(texts, least), longest), "lang string, phrase string, n long")
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    frequent = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == ""))
    return settle(frequent.select("lang", words.alias("words"), "n"), "phrase-counts")


def part_counts(counts: DataFrame, key: Column, longest: int, label: str) -> DataFrame:
    """``counts`` with ``parts``: the counts of the empty phrase and of the first 1, 2, ... words of ``key``.

    In the order of ``key`` the latest phrase of each length is such a beginning,
    because it is at least as frequent and so never missing.
    """
    stream = in_parts(counts.withColumn("key", key), [F.col("lang"), F.col("key")], label)
    latest = {f"p{k}": F.when(F.size("key") == k, F.struct("lang", "key", "n")) for k in range(longest)}
    found = running(stream, [], [F.col("lang"), F.col("key")], latest, F.max, lambda inside, before: F.coalesce(inside, before))
    return found.select("lang", "words", "n", F.array(*[F.col(f"p{k}.n") for k in range(longest)]).alias("parts"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language among ``docs`` (lang, text), best first, with their counts.

    A phrase of 2 to ``longest`` words is a candidate if it occurs ``least`` times.
    Its score is the lowest that cutting it in two gives: two million times
    its count over the sum of both parts' counts.  A candidate goes if one with more words around
    it is at least 80% as frequent.  Phrases do not cross punctuation or line ends.

    Null texts count as empty, a null language as ``und``; repeated rows count
    each time, and equal scores are ordered by count, then by phrase.
    """
    counts = phrase_counts(docs, longest, least)
    left = part_counts(counts, F.col("words"), longest, "phrases-by-start").withColumnRenamed("parts", "lefts")
    right = part_counts(counts, F.reverse("words"), longest, "phrases-by-end").select("lang", "words", F.col("parts").alias("rights"))
    size = F.size("words")

    def cut(k: Column) -> Column:
        l, r = F.get("lefts", k), F.get("rights", size - k)
        score = F.call_function("div", F.col("n").cast(_COUNT) * F.lit(2_000_000), l.cast(_COUNT) + r.cast(_COUNT))
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    def common_in(part: Column) -> Column:
        return F.col("n").cast(_COUNT) * 100 >= part.cast(_COUNT) * 80

    phrases = settle(left.filter(size >= 2).join(right.filter(size >= 2).hint("merge"), ["lang", "words"]), "phrases")
    # Any longer phrase around a candidate contains one with a single word more, which is as frequent at least.
    inner = F.array(
        F.when(common_in(F.get("lefts", size - 1)), F.slice("words", 1, size - 1)),
        F.when(common_in(F.get("rights", size - 1)), F.slice("words", 2, size - 1)),
    )
    covered = phrases.filter(size >= 3).select("lang", F.explode(inner).alias("words")).dropna().distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        phrases.join(covered.hint("merge"), ["lang", "words"], "left_anti")
        .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut)))
        .select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.get("lefts", F.lit(0)).alias("n"), "cut.score")
        .withColumn("rank", rank.cast("long"))
        .filter(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language: lang, rank, phrase, its count a, its parts' counts l and r, all words n, and score."""
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
