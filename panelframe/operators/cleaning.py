"""Cleaning and scoring operators for repeated-measures rows.

Each is a row-level expression or a single grouped aggregate; the study's
jobs in ``panelframe.plans`` apply them with the study's column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.functions.expressions import parse_number, row_max, row_null_count, row_sum, trunc_int
from panelframe.operators.aggregates import distinct_count
from panelframe.operators.reshape import q


def decode_sentinels(df: DataFrame, cols: Sequence[str], blank=0, missing: str = "N") -> DataFrame:
    """Text cells: blank -> ``blank``, ``missing`` -> null, other text read as
    a number and truncated toward zero (unreadable -> null)."""
    return df.withColumns(
        {c: F.when(q(c).isNull(), F.lit(blank)).when(q(c) == F.lit(missing), F.lit(None).cast("int")).otherwise(trunc_int(parse_number(q(c)))) for c in cols}
    )


def collapse_repeat_doses(df: DataFrame, keys: Sequence[str], attempt: str, dose: str, flag: str, first_attempt=1) -> DataFrame:
    """Per key: the first attempt's dose and a repeat flag.

    ``given`` is 1 if the dose is above 0, the recorded flag if the dose is 0
    or less, null without a dose; ``repeat`` is null if every ``given`` is
    null, else 1 when their total exceeds 1.
    """
    given = F.when(q(dose) > 0, F.lit(1)).when(q(dose) <= 0, trunc_int(q(flag)))
    return df.groupBy(*[q(k) for k in keys]).agg(
        F.max(F.when(q(attempt) == F.lit(first_attempt), q(dose))).alias(dose),
        F.when(F.count(given) > 0, F.when(F.sum(given) > 1, F.lit(1)).otherwise(F.lit(0))).alias("repeat"),
    )


def assign_instrument(df: DataFrame, key: str, a: str, b: str, label_a: str, label_b: str, name: str = "scale") -> DataFrame:
    """Label each entity ``label_a`` if its ``a`` values hold more distinct
    values than its ``b`` values (null counting as one), else ``label_b``;
    the label is joined back to every row of the entity."""
    labels = df.groupBy(q(key)).agg(
        F.when(distinct_count(q(a)) > distinct_count(q(b)), F.lit(label_a)).otherwise(F.lit(label_b)).alias(name)
    )
    return df.join(labels, key, "left")


def retest_delta(first: Column, second: Column) -> Column:
    """Second minus first measurement; null if either is missing."""
    return second - first


def reconcile_total(df: DataFrame, total: str, items: Sequence[str]) -> DataFrame:
    """The total becomes the greater of itself and the strict item sum; where
    it is still null, the items are nulled too."""
    reconciled = df.withColumn(total, row_max(q(total), row_sum([q(c) for c in items], "propagate")))
    return reconciled.withColumns({c: F.when(q(total).isNotNull(), q(c)) for c in items})


def fill_partial_items(df: DataFrame, items: Sequence[str], value=0) -> DataFrame:
    """Fill gaps only in rows where some, but not all, items were answered."""
    n = row_null_count([q(c) for c in items])
    partly = (n >= 1) & (n <= len(items) - 1)
    return df.withColumns({c: F.when(partly, F.coalesce(q(c), F.lit(value))).otherwise(q(c)) for c in items})


def mask_where(df: DataFrame, cols: Sequence[str], predicate: Column) -> DataFrame:
    """Null the values that cannot exist where ``predicate`` holds."""
    return df.withColumns({c: F.when(~F.coalesce(predicate, F.lit(False)), q(c)) for c in cols})


def composite_score(df: DataFrame, parts: Sequence[Column], name: str = "weighted_score") -> DataFrame:
    """Null-skipping total of the parts (null when every part is null)."""
    return df.withColumn(name, row_sum(list(parts), "skip"))


def drop_implausible(df: DataFrame, *rules: Column) -> DataFrame:
    """Drop rows for which any rule is true; a rule evaluating to null keeps
    the row."""
    out = df
    for rule in rules:
        out = out.where(~F.coalesce(rule, F.lit(False)))
    return out


def paired_summary(df: DataFrame, key: str, col: str, condition: str, levels=(0, 1)) -> DataFrame:
    """For entities observed under every condition level (on rows with key,
    value and condition present): min, truncated exact median and max of the
    value per condition.  One grouped aggregate per entity holds all levels,
    so the "every level" test needs no join."""
    rows = df.where(q(key).isNotNull() & q(col).isNotNull() & q(condition).isin(*levels))
    stats = []
    for i, lvl in enumerate(levels):
        v = F.when(q(condition) == F.lit(lvl), q(col))
        stats += [F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_min{i}"), trunc_int(F.median(v)).alias(f"_med{i}"), F.max(v).alias(f"_max{i}")]
    wide = rows.groupBy(q(key)).agg(*stats)
    for i in range(len(levels)):
        wide = wide.where(F.col(f"_n{i}") > 0)
    records = [
        F.struct(F.lit(lvl).alias(condition), F.col(f"_min{i}").alias("min"), F.col(f"_med{i}").alias("med"), F.col(f"_max{i}").alias("max"))
        for i, lvl in enumerate(levels)
    ]
    return wide.select(q(key), F.inline(F.array(*records)))


def quartiles_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact interpolated p25, p50, p75 per group and variable."""
    long = df.select(*[q(k) for k in keys], F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), q(c).cast("double").alias("_v")) for c in cols])))
    agg = long.groupBy(*[q(k) for k in keys], "variable").agg(F.percentile("_v", [0.25, 0.5, 0.75]).alias("_q"))
    return agg.select(*[q(k) for k in keys], "variable", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
