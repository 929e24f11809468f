"""Column profiles and content-based column pruning.

A profile of any width costs one scan: all per-column counts are computed in
a single global aggregate (partial aggregation on every partition, one tiny
row shuffled) and then turned into (name, value) rows.  Only that one-row
summary reaches the driver, and only when the next plan depends on it
(pruning, histogram bin edges).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelframe.functions.expressions import is_null_or_zero, percent_label
from panelframe.operators.reshape import q


def _dtype(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def one_row_to_long(df: DataFrame, exprs: Mapping[str, Column], name_col: str = "name", value_col: str = "value") -> DataFrame:
    """Evaluate one aggregate per entry and return them as (name, value) rows."""
    names = list(exprs)
    agg = df.agg(*[e.alias(f"_p{i}") for i, e in enumerate(exprs.values())])
    records = [F.struct(F.lit(n).alias(name_col), F.col(f"_p{i}").alias(value_col)) for i, n in enumerate(names)]
    return agg.select(F.inline(F.array(*records)))


def null_or_zero_counts(df: DataFrame, name_col: str = "name", value_col: str = "value") -> DataFrame:
    """Per column, rows that are null or zero (text ``0`` included)."""
    exprs = {c: F.count_if(is_null_or_zero(q(c), _dtype(df, c))) for c in df.columns}
    return one_row_to_long(df, exprs, name_col, value_col)


def nonzero_counts(df: DataFrame, name_col: str = "name", value_col: str = "value") -> DataFrame:
    """Per column, rows that are neither null nor zero."""
    exprs = {c: F.count_if(~is_null_or_zero(q(c), _dtype(df, c))) for c in df.columns}
    return one_row_to_long(df, exprs, name_col, value_col)


def null_counts(df: DataFrame, name_col: str = "name", value_col: str = "value") -> DataFrame:
    exprs = {c: F.count_if(q(c).isNull()) for c in df.columns}
    return one_row_to_long(df, exprs, name_col, value_col)


def non_null_counts(df: DataFrame, name_col: str = "name", value_col: str = "value") -> DataFrame:
    exprs = {c: F.count(q(c)) for c in df.columns}
    return one_row_to_long(df, exprs, name_col, value_col)


def _percent(df: DataFrame, cond, name_col: str, label_col: str | None, value_col: str = "pct") -> DataFrame:
    exprs = {c: F.try_divide(F.count_if(cond(c)) * F.lit(100.0), F.count(F.lit(1))) for c in df.columns}
    long = one_row_to_long(df, exprs, name_col, value_col)
    if label_col is None:
        return long
    return long.select(name_col, percent_label(F.col(value_col)).alias(label_col))


def null_percent(df: DataFrame, name_col: str = "name", label_col: str | None = "procent_NA") -> DataFrame:
    """Percentage of nulls per column, printed like ``12.5 %``."""
    return _percent(df, lambda c: q(c).isNull(), name_col, label_col)


def null_or_zero_percent(df: DataFrame, name_col: str = "name", label_col: str | None = "procent_NA_and_0") -> DataFrame:
    """Percentage of null-or-zero values per column, printed like ``12.5 %``."""
    return _percent(df, lambda c: is_null_or_zero(q(c), _dtype(df, c)), name_col, label_col)


def prune_by_count(df: DataFrame, cutoff: int) -> DataFrame:
    """Keep the columns whose null-or-zero count is below ``cutoff``."""
    counts = null_or_zero_counts(df).collect()
    keep = {r["name"] for r in counts if r["value"] < cutoff}
    return df.select(*[q(c) for c in df.columns if c in keep])


def prune_by_percent(df: DataFrame, cutoff: float) -> DataFrame:
    """Keep the columns whose null-or-zero percentage (0-100) is at most ``cutoff``."""
    pcts = null_or_zero_percent(df, label_col=None).collect()
    keep = {r["name"] for r in pcts if r["pct"] is not None and r["pct"] <= cutoff}
    return df.select(*[q(c) for c in df.columns if c in keep])


def prune_unpopulated(df: DataFrame, more_than: int = 10) -> DataFrame:
    """Keep the columns with more than ``more_than`` non-null values."""
    counts = non_null_counts(df).collect()
    keep = {r["name"] for r in counts if r["value"] > more_than}
    return df.select(*[q(c) for c in df.columns if c in keep])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def numeric_profile(df: DataFrame, cols: Sequence[str] | None = None, bins: int = 8) -> DataFrame:
    """Missing rate, mean, sample sd and an equal-width histogram per column.

    Two scans whatever the width: one for counts, moments and extremes, one
    for the bin counts, whose edges come from the first.  The maximum falls in
    the last bin; a constant column puts every value in the first.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    first = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(q(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[F.avg(q(c)).alias(f"_mean{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(q(c)).alias(f"_sd{i}") for i, c in enumerate(cols)],
        *[F.min(q(c)).cast("double").alias(f"_min{i}") for i, c in enumerate(cols)],
        *[F.max(q(c)).cast("double").alias(f"_max{i}") for i, c in enumerate(cols)],
    ).first()
    bin_exprs = []
    for i, c in enumerate(cols):
        lo, hi = first[f"_min{i}"], first[f"_max{i}"]
        x = q(c).cast("double")
        if lo is None:
            idx = F.lit(None).cast("int")
        elif hi == lo:
            idx = F.when(x.isNotNull(), F.lit(0))
        else:
            # least() skips nulls, so a null value must not reach it.
            idx = F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)).cast("int"), F.lit(bins - 1)))
        for b in range(bins):
            bin_exprs.append(F.count_if(idx == F.lit(b)).alias(f"_h{i}_{b}"))
    hist = df.agg(*bin_exprs)
    rows = first["_rows"]
    records = []
    for i, c in enumerate(cols):
        n = first[f"_n{i}"]
        missing = 100.0 * (rows - n) / rows if rows else None
        h = F.array(*[F.col(f"_h{i}_{b}") for b in range(bins)]) if n else F.lit(None).cast("array<bigint>")
        records.append(
            F.struct(
                F.lit(c).alias("variable"),
                F.lit(missing).cast("double").alias("missing_rate"),
                F.lit(first[f"_mean{i}"]).cast("double").alias("mean"),
                F.lit(first[f"_sd{i}"]).cast("double").alias("sd"),
                h.alias("hist"),
            )
        )
    return hist.select(F.inline(F.array(*records)))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Frequency table; null is a group of its own."""
    return df.groupBy(*[q(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def count_of_counts(df: DataFrame, key: str, count_name: str, entities_name: str) -> DataFrame:
    """How many entities have 1, 2, ... rows."""
    per_entity = df.groupBy(q(key)).agg(F.count(F.lit(1)).alias(count_name))
    return per_entity.groupBy(count_name).agg(F.count(F.lit(1)).alias(entities_name))


def weighted_count(df: DataFrame, keys: Sequence[str], weight: str, name: str = "n") -> DataFrame:
    """Sum of weights per group (nulls skipped, 0 if none), largest first."""
    out = df.groupBy(*[q(k) for k in keys]).agg(F.coalesce(F.sum(q(weight)), F.lit(0)).cast("double").alias(name))
    return out.orderBy(F.col(name).desc_nulls_last(), *[q(k).asc_nulls_last() for k in keys])


def cohort_reach(df: DataFrame, key: str, predicate: Column, hit_name: str, total_name: str) -> DataFrame:
    """Distinct entities with at least one matching row, and all entities;
    a null key counts as one entity."""
    k = q(key)
    hit = F.when(F.coalesce(predicate, F.lit(False)), k)
    null_hit = F.max(F.when(F.coalesce(predicate, F.lit(False)) & k.isNull(), 1).otherwise(0))
    return df.agg(
        (F.count_distinct(hit) + null_hit).alias(hit_name),
        (F.count_distinct(k) + F.max(F.when(k.isNull(), 1).otherwise(0))).alias(total_name),
    )


def value_coverage(df: DataFrame, cols: Sequence[str], value_col: str = "value", count_col: str = "n") -> DataFrame:
    """For each value, in how many of the columns it occurs at least once."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("_name"), q(c).alias(value_col)) for c in cols])))
    return long.distinct().groupBy(value_col).agg(F.count(F.lit(1)).alias(count_col))


def value_shares(df: DataFrame, cols: Sequence[str], name_col: str = "name", missing_label: str = "missing") -> DataFrame:
    """Fraction of rows at each value (as text) of each column; null is labelled ``missing``.

    One aggregate counts the values of all columns, which need a common type.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias(name_col), q(c).alias("_v")) for c in cols])))
    counts = values.groupBy(name_col, "_v").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy(name_col))
    return counts.select(name_col, F.coalesce(F.col("_v").cast("string"), F.lit(missing_label)).alias("value"), share.alias("share"))
