"""Data-quality profiles of the export and its tidy tables, and the
content-based column pruning the study applied before modelling.

Each profile is one scan with a single global aggregate, whatever the width.
The export's cells become flags before its repeated runs are removed, so its
hundreds of columns and long notes are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.expressions import is_null_or_zero, percent_label
from panelframe.operators.profile import nonzero_counts, null_or_zero_counts
from panelframe.operators.reshape import q
from panelframe.plans.export import baseline_table, daily_medication, export_ingest, load_ingest, score_panels
from panelframe.session import read_table, tune_session

# The study's absolute pruning cutoff: fewer missing-or-zero values than this.
PRUNE_COUNT_CUTOFF = 125
# Pruning by share: at most this percentage missing-or-zero.
PRUNE_PERCENT_CUTOFF = 50.0
# Score-panel columns need more than this many values per scale.
POPULATED_MORE_THAN = 10
PERCENT = "try_divide(null_or_zero * 100D, n)"


def export_null_or_zero(export: DataFrame) -> DataFrame:
    """(name, null_or_zero, n) for every column of the deduplicated export: its missing-or-zero rows, and all rows."""
    # Positions of missing cells; counting them is much faster than an aggregate per column.
    cells = [is_null_or_zero(q(c), export.schema[c].dataType.simpleString()) for c in export.columns]
    flags = F.array(*[F.when(missing, F.lit(i)) for i, missing in enumerate(cells)])
    rows = export_ingest(export.select("pseudonym", "datum", "exported_at", "nr", flags.alias("flags")))
    names = [*export.columns, "ID"]
    # -1 stands for the row itself.
    own = F.array(F.when(F.col("ID").isNull(), F.lit(len(cells))), F.lit(-1))
    counts = rows.select(F.explode(F.concat("flags", own)).alias("at")).where("at is not null").groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    found = counts.agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("found"))
    columns = found.select("found", F.posexplode(F.array(*map(F.lit, names))).alias("at", "name"))
    return columns.select("name", *[F.coalesce(F.col("found")[at], F.lit(0)).alias(n) for n, at in (("null_or_zero", F.col("at")), ("n", F.lit(-1)))])


def columns_pruned_by_count(counts: DataFrame, cutoff: int = PRUNE_COUNT_CUTOFF) -> DataFrame:
    """Surviving columns and their missing-or-zero counts (count < cutoff)."""
    return counts.where(F.col("null_or_zero") < cutoff).select("name", "null_or_zero")


def columns_pruned_by_percent(counts: DataFrame, cutoff: float = PRUNE_PERCENT_CUTOFF) -> DataFrame:
    """Surviving columns and their missing-or-zero percentage (pct <= cutoff)."""
    return counts.select("name", F.expr(PERCENT).alias("pct")).where(F.col("pct") <= cutoff)


def populated_columns_by_group(df: DataFrame, group: str, more_than: int = POPULATED_MORE_THAN) -> DataFrame:
    """Per group, the columns with more than ``more_than`` non-null values."""
    cols = [c for c in df.columns if c != group]
    counts = df.groupBy(q(group)).agg(*[F.count(q(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    records = [F.struct(F.lit(c).alias("name"), F.col(f"_c{i}").alias("non_null")) for i, c in enumerate(cols)]
    long = counts.select(q(group), F.inline(F.array(*records)))
    return long.where(F.col("non_null") > more_than)


def load_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return export_null_or_zero(read_table(spark, data_dir, "study_export"))


def run_baseline_null_or_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_or_zero_counts(baseline_table(load_ingest(spark, data_dir)))


def run_export_columns_pruned_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns_pruned_by_count(load_export_counts(spark, data_dir))


def run_export_columns_pruned_by_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns_pruned_by_percent(load_export_counts(spark, data_dir))


def run_export_null_or_zero_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_export_counts(spark, data_dir).select("name", percent_label(F.expr(PERCENT)).alias("procent_NA_and_0"))


def run_medication_nonzero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonzero_counts(daily_medication(load_ingest(spark, data_dir)))


def run_score_columns_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    return populated_columns_by_group(score_panels(load_ingest(spark, data_dir)), "scale")


