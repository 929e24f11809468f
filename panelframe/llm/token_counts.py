"""Token counts of whole texts, with a stored cache so that no text is encoded twice."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import settle
from panelframe.session import output_dir, read_table

CACHE = "text_digest binary, tokenizer string, n_tokens long"
#: Words whose counts a worker remembers; bounds its memory.
REMEMBERED = 500_000

#: The tokenizer always splits before white space that follows something else, so a text can be counted word by word.
_UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Other white space joins the blanks after it; texts that have this are encoded whole.
_JOINING = re.compile(r"[\t\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \n]")


@lru_cache(maxsize=2)
def _counter(version: str, definition: bytes):
    """Count function of a worker for one tokenizer; its memory of words lasts from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_word = type(tokenizer.pre_tokenizer).__name__ == "ByteLevel" and tokenizer.normalizer is None
    known: dict[str, int] = {}
    encode = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(texts: list[str]) -> list[int]:
        whole = [i for i, t in enumerate(texts) if not by_word or _JOINING.search(t)]
        out = dict(zip(whole, encode([texts[i] for i in whole]), strict=True))
        for i, text in enumerate(texts):
            if i not in out:
                units = _UNIT.findall(text)
                if len(known) > REMEMBERED:
                    known.clear()
                if new := list(set(units).difference(known)):
                    known.update(zip(new, encode(new), strict=True))
                out[i] = sum(map(known.__getitem__, units))
        return [out[i] for i in range(len(texts))]

    return count


def encode_misses(version: str, definition):
    """Task function: token counts of (text_digest, text); ``definition`` is the broadcast tokenizer file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(version, definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                counts = pa.array(count(part.column(1).to_pylist()), pa.int64())
                yield pa.record_batch([part.column(0), pa.array([version] * part.num_rows), counts], ["text_digest", "tokenizer", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """Add ``n_tokens`` to the rows of ``docs`` (doc_id, text): tokens without added special tokens.

    ``cache_path`` is a table of earlier counts by text digest and tokenizer
    version; it is created if missing.  Each distinct text that it lacks is
    encoded once and appended.  Null counts as an empty text.  Returns doc_id,
    n_bytes and n_tokens.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_bytes()
    version = hashlib.sha256(definition).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    keyed = docs.select(digest.alias("text_digest"), text.alias("text"))
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache_path)
    cache = spark.read.schema(CACHE).parquet(cache_path).filter(F.col("tokenizer") == version)
    # One copy of each text leaves a map task, however many it has.
    misses = keyed.join(cache, "text_digest", "left_anti").groupBy("text_digest").agg(F.first("text").alias("text"))
    misses.mapInArrow(encode_misses(version, spark.sparkContext.broadcast(definition)), CACHE).write.mode("append").parquet(cache_path)
    counts = spark.read.schema(CACHE).parquet(cache_path).filter(F.col("tokenizer") == version)
    counts = counts.groupBy("text_digest").agg(F.min("n_tokens").alias("n_tokens"))
    sizes = settle(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("text_digest")), "text-digests")
    return sizes.join(counts, "text_digest").select("doc_id", "n_bytes", "n_tokens")


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.  The cache lies in the shared
    folder, one per input.  Returns doc_id, n_bytes, n_tokens, over_limit.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file, output_dir(spark, "token_counts", data_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
