"""From raw documents to an encoded training mix.

Each stage takes the documents that the one before kept.  Between stages they
are written as Parquet, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelframe.llm import line_dedup, mixing, near_dedup, pieces, quality_model
from panelframe.llm.common import settle
from panelframe.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of three or more lines or sentences that an earlier document has."""
    return line_dedup.remove_repeats(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with a similarity of 80% or more on 5-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source by weight; a document may come twice, and a source's last one may be cut."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return pieces.encode(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns its columns with pieces, n_pieces and exact."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
