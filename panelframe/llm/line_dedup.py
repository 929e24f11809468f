"""Remove passages that repeat across documents, found as overlapping windows of three units: lines, cut at sentence ends.

A passage is found whether it stands in lines of its own or inside a paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import settle
from panelframe.session import read_table

#: Units per window.
WINDOW = 3
#: A sentence ends here if some 20 characters without another end come before.  Abbreviations and
#: very short sentences stay with what follows, and only the text right before a place decides on it.
SENTENCE_END = (
    r"""(?<=\s)(?=\S)(?<=[.!?]["'”»)]?\s)(?<=[^.!?\s][^.!?]{19,24}[.!?]["'”»)]?\s)"""
    r"""|(?<=[。！？])(?=\S)(?<=[^。！？\s]{10}[。！？])"""
)


def text_units(text: Column) -> Column:
    """The units of ``text`` in order, as (line, unit): every line sentence by sentence."""
    return F.flatten(
        F.transform(
            F.split(text, "\n"),
            lambda line, i: F.transform(
                F.split(line, SENTENCE_END),
                lambda unit: F.struct(i.alias("line"), unit.alias("unit")),
            ),
        )
    )


def repeated_units(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Positions of the units to remove: (doc_id, text_key, removed), for documents that have any.

    Only units with a word count; blank lines may stand between them.  A window
    is ``window`` such units in a row, compared without blanks at their ends.
    Its first occurrence, by doc_id (null last) and position, stays.  The units
    of all later ones are removed, merged where they overlap, so at least one
    copy of every unit survives.  Rows equal in doc_id and text are one document.
    """
    units = F.filter(
        F.transform(text_units(F.col("text")), lambda x, i: F.struct(F.trim(x["unit"]).alias("unit"), i.alias("at"))),
        lambda x: x["unit"].rlike(r"[^\x20\x09-\x0D]"),
    )
    # Short texts are told apart here and not by a filter, which Spark would move down and so cut every text twice.
    starts = F.when(F.size("units") >= window, F.sequence(F.lit(1), F.size("units") - (window - 1)))
    windows = F.transform(
        starts,
        lambda i: F.struct(
            F.xxhash64(*[F.element_at("units", i + j)["unit"] for j in range(window)]).alias("hash"),
            F.transform(F.slice("units", i, window), lambda x: x["at"]).alias("covers"),
        ),
    )
    rows = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), units.alias("units"))
        .select("doc_id", "text_key", F.explode(windows).alias("w"))
        .select("w.hash", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", F.col("w.covers").alias("covers")).alias("place"))
    )
    rows = settle(rows, "line-windows")
    first = rows.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first <> last").drop("last")
    return (
        rows.join(first, "hash")
        .filter("place <> first")
        .groupBy("place.doc_id", "place.text_key")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("place.covers")))).alias("removed"))
    )


def _cleaned(docs: DataFrame, window: int) -> DataFrame:
    """(row, text, removed): every row of ``docs`` as it is, its text freed of repeated passages, and the positions of what went."""
    removed = repeated_units(docs.select("doc_id", "text"), window)
    # The columns travel as one value, so that none of them can clash with a name used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    old = F.col("row.text")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(old) == F.col("text_key"))
    kept = F.filter(F.transform(text_units(old), lambda x, i: F.when(~F.array_contains("removed", i), x)), lambda x: x.isNotNull())
    line_before = F.concat(F.array(F.lit(None).cast("int")), F.transform(kept, lambda x: x["line"]))
    joined = F.zip_with(
        kept, line_before, lambda x, before: F.when(before.isNull() | (before == x["line"]), x["unit"]).otherwise(F.concat(F.lit("\n"), x["unit"]))
    )
    text = F.when(F.col("removed").isNull(), old).otherwise(F.array_join(joined, ""))
    return rows.join(removed, same, "left").select("row", text.alias("text"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the text freed of repeated passages, and ``removed``, the positions of the removed units.

    Positions count the units of :func:`text_units` from 0.  A line goes when all
    of its units do.  Null and short texts stay as they are.  All other columns are carried along,
    whatever their names; an input column called ``removed`` is replaced.
    """
    return _cleaned(docs, window).select(*_columns(docs.drop("removed")), "removed")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Like :func:`without_repeats`, with exactly the columns of ``docs``."""
    return _cleaned(docs, window).select(*_columns(docs))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or passage already has.

    Returns doc_id, text, removed (positions of the removed units, from 0) and n_removed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).withColumn("n_removed", F.size("removed"))
