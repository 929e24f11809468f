"""Mix sources to target weights.

Documents get hash-random keys.  Within each source the documents in key order,
repeated epoch after epoch, form an endless stream of words; the mix takes from
the start of that stream exactly as many words as the source's budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe.llm.common import WORD, hashed_key, prefix_sums, settle
from panelframe.session import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and the most epochs of one source.
SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weight(weights: tuple[float, ...]) -> Column:
    """Weight of a source by its rank in code point order (null last), for a table with one row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))


def source_targets(totals: DataFrame, weight: Column, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` words to ``totals`` (source, source_size; one row per source).

    The sources share ``share`` times all words by weight.  No target exceeds
    ``max_epochs`` times its source; what is cut off goes to the other sources
    by weight.  Such a division has one common level of words per unit of
    weight: sort the sources by the level at which they are full, and the level
    is the largest of (words left) / (weights left) along that order.
    """
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        totals.withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * F.lit(max_epochs))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("_level", (F.col("_budget") - full_before) / weight_left)
        .withColumn("target", F.least("_most", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Where the mix cuts each source of ``sized`` (source, size, key).

    One row per source: its size and target, the whole epochs taken, and the key
    at which the last epoch ends, with the words taken of the ``cut_of`` words
    that have this key (usually one document; repeated rows share a key and are
    cut alike).
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), repeating_weight(weights), share, max_epochs)
    budget = F.round("target").cast("long")
    targets = settle(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(F.lit(0).cast("long")))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("group", F.xxhash64(F.col("source").isNull(), "source")),
        "mix-targets",
    )
    keys = (
        sized.filter(F.col("size") > 0)
        .groupBy(F.xxhash64(F.col("source").isNull(), "source").alias("group"), "key")
        .agg(F.sum("size").alias("cut_of"))
    )
    cuts = (
        prefix_sums(keys, ["group"], "key", "cut_of", "words_before")
        .join(targets.select("group", "rest"), "group")
        .filter((F.col("words_before") < F.col("rest")) & (F.col("words_before") + F.col("cut_of") >= F.col("rest")))
        .select("group", F.col("key").alias("cut_key"), "cut_of", (F.col("rest") - F.col("words_before")).alias("cut_words"))
    )
    return settle(targets.join(cuts, "group", "left").drop("group", "rest"), "mix-plan")


def apply_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and taken (words the mix takes, repeats counted) to every row of ``sized``.

    ``plan`` has one row per source; the documents are not shuffled for it.
    """
    plan = plan.withColumnRenamed("source", "_source")
    last = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.expr("size * cut_words div cut_of"))
        .otherwise(F.lit(0).cast("long"))
    )
    return (
        sized.join(plan, sized["source"].eqNullSafe(plan["_source"]))
        .withColumn("last_words", last)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("last_words"))
        .drop("_source", "cut_key", "cut_of", "cut_words")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus itself: the columns of ``docs``, one row for each time that a document is taken.

    ``docs`` needs doc_id, text and source; other columns are carried along,
    whatever their names.  The document at which a source's budget ends gives
    its first words only.  Documents without words carry nothing that could be
    mixed and stay once.  An empty table gives an empty mix.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(
        row.alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), hashed_key(F.col("doc_id"), F.col("text")).alias("key")
    )
    plan = mix_plan(settle(keyed.select("source", "size", "key"), "mix-sizes"), weights, share, max_epochs)
    leading = F.array_join(F.slice(F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("words").cast("int")), "")
    whole = F.array_repeat(F.col("size"), F.when(F.col("size") == 0, 1).otherwise(F.col("epochs")).cast("int"))
    taken = F.concat(whole, F.when(F.col("last_words") > 0, F.array(F.col("last_words"))).otherwise(F.array().cast("array<bigint>")))
    text = F.when(F.col("words") < F.col("size"), leading).otherwise(F.col("row.text"))
    return (
        apply_plan(keyed, plan)
        .select("row", "size", F.explode(taken).alias("words"))
        .select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes.

    Null texts count as empty, null sources form one source that sorts last.
    Returns doc_id, size, source_size, target, taken.
    """
    docs = read_table(spark, data_dir, "documents")
    sized = settle(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hashed_key(F.col("doc_id"), F.col("text")).alias("key")), "mix-sizes"
    )
    return apply_plan(sized, mix_plan(sized)).select("doc_id", "size", "source_size", "target", "taken")
