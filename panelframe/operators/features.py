"""Flattening panels into one feature row per entity, and scaling.

A flatten gives each value and the five summary statistics per level (day) and
overall.  ``flatten_levels`` reads a long panel with one ``groupBy(entity)``,
which needs no shuffle if the panel is already partitioned by the entity;
``flatten_arrays`` reads entities that hold their values in one row.
Levels are passed explicitly, so the output schema never depends on data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.operators.aggregates import SKIP_NULL_STATS, STATISTICS, STRICT_STATS
from panelframe.operators.reshape import q


def _stat(stat: str, value: Column, present: Column | None) -> Column:
    return STATISTICS[stat](value, present)


def flatten_levels(
    df: DataFrame,
    entity: str,
    level: str,
    values: Sequence[str],
    levels: Sequence,
    level_prefix: str,
    strict: bool = False,
    stats: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per entity: ``{v}_{prefix}{level}`` for every level, then the
    statistics over the entity's rows as ``{v}_{stat}``.

    ``strict`` makes min, max and range null when any present row holds a
    null; an absent level is not a null.
    """
    stats = dict(stats or (STRICT_STATS if strict else SKIP_NULL_STATS))
    exprs = []
    for v in values:
        for lvl in levels:
            exprs.append(F.max(F.when(q(level) == F.lit(lvl), q(v))).alias(f"{v}_{level_prefix}{lvl}"))
        for suffix, stat in stats.items():
            exprs.append(_stat(stat, q(v), None).alias(f"{v}_{suffix}"))
    return df.groupBy(q(entity)).agg(*exprs)


def row_statistics(values: str, size: int, strict: bool = False) -> dict[str, str]:
    """SQL for min, median, max, sum and range of the array column ``values``,
    which holds the non-null ones of ``size`` numbers in ascending order.

    The range is null if a number was missing, and with ``strict`` min and max
    are too.  The sum is 0 and the median null if all were missing.
    """
    n = f"size({values})"
    least, most = f"get({values}, 0)", f"get({values}, {n} - 1)"
    if_complete = f"CASE WHEN {n} = {size} THEN {{}} END"
    return {
        "min": if_complete.format(least) if strict else least,
        "median": f"(get({values}, shiftright({n} - 1, 1)) + get({values}, shiftright({n}, 1))) / 2",
        "max": if_complete.format(most) if strict else most,
        "sum": f"aggregate({values}, 0D, (total, x) -> total + x)",
        "range": if_complete.format(f"{most} - {least}"),
    }


def filled_down_up(values: Column, size: int) -> Column:
    """An array of ``size`` values with every gap filled by the last value
    before it, or else by the first one after it."""
    item = [F.get(values, F.lit(i)) for i in range(size)]
    return F.array(*[F.coalesce(*item[i::-1], *item[i + 1 :]) for i in range(size)])


def flatten_arrays(
    df: DataFrame,
    keep: Sequence[str],
    values: Sequence[str],
    levels: Sequence,
    sublevels: Sequence = (),
    strict: bool = False,
    level_prefix: str = "day",
) -> DataFrame:
    """Features of entities that hold their values as arrays, one row each.

    Each column of ``values`` is an array of doubles in the order of
    ``levels``, and of ``sublevels`` within a level.  The result has ``keep``,
    the statistics over the whole array as ``{v}_{stat}``, and each value:
    ``{v}_{prefix}{level}``, or with sublevels ``{v}_{level}_{sublevel}`` and
    the statistics of every level as ``{v}_{stat}_{prefix}{level}``.  Everything
    comes from the row itself, so there is nothing to shuffle or aggregate.
    """
    width = max(len(sublevels), 1)
    spans = {"": (0, len(levels) * width)}
    if sublevels:
        spans |= {f"_{level_prefix}{level}": (i * width, width) for i, level in enumerate(levels)}
    # Sort every span once, in a projection of its own: all its statistics read it.
    present = [
        f"sort_array(array_compact(slice(`{v}`, {start + 1}, {size}))) AS `_{v}{suffix}`" for v in values for suffix, (start, size) in spans.items()
    ]
    names = [f"{level}_{sub}" for level in levels for sub in sublevels] or [f"{level_prefix}{level}" for level in levels]
    out = [f"get(`{v}`, {i}) AS `{v}_{name}`" for v in values for i, name in enumerate(names)]
    for v in values:
        for suffix, (_, size) in spans.items():
            out += [f"{sql} AS `{v}_{stat}{suffix}`" for stat, sql in row_statistics(f"`_{v}{suffix}`", size, strict).items()]
    # Whole expressions as SQL text: hundreds of columns built call by call would take longer than the job.
    return df.selectExpr("*", *present).selectExpr(*[f"`{c}`" for c in keep], *out)


def order_feature_columns(df: DataFrame, first: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Sort names case-insensitively, then put ``first`` and each pattern
    group (substring match) in front, in that order."""
    rest = sorted([c for c in df.columns if c not in first], key=lambda c: (c.casefold(), c))
    ordered = list(first)
    for pattern in groups:
        ordered += [c for c in rest if pattern in c and c not in ordered]
    ordered += [c for c in rest if c not in ordered]
    return df.selectExpr(*[f"`{c}`" for c in ordered])


def scale01(df: DataFrame, cols: Sequence[str], skip_nulls: bool = True) -> DataFrame:
    """Min-max scaling over the whole table: ``(x - min) / (max - min)``.

    One global aggregate gives the extremes (a one-row summary); a constant
    or empty column becomes null everywhere.  With ``skip_nulls=False`` any
    null voids the whole column.
    """
    ext = df.agg(
        *[F.min(q(c)).cast("double").alias(f"_lo{i}") for i, c in enumerate(cols)],
        *[F.max(q(c)).cast("double").alias(f"_hi{i}") for i, c in enumerate(cols)],
        *[F.count_if(q(c).isNull()).alias(f"_na{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi, na = ext[f"_lo{i}"], ext[f"_hi{i}"], ext[f"_na{i}"]
        if lo is None or hi is None or hi == lo or (not skip_nulls and na):
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (q(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def scale01_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Min-max scaling within each group of ``keys``; a constant column of a group becomes null there.

    The extremes are aggregated and joined back, so no group has to fit into one task.
    """
    ends = df.groupBy(*[q(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        *[F.min(q(c)).cast("double").alias(f"_lo{i}") for i, c in enumerate(cols)], *[F.max(q(c)).cast("double").alias(f"_hi{i}") for i, c in enumerate(cols)]
    )
    joined = df.join(ends, [q(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    scaled = {c: F.try_divide(q(c).cast("double") - F.col(f"_lo{i}"), F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i, c in enumerate(cols)}
    return joined.select(*[scaled[c].alias(c) if c in scaled else q(c) for c in df.columns])


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null -> the column's mean over all rows (a one-row summary)."""
    means = df.agg(*[F.avg(q(c)).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    return df.withColumns({c: F.coalesce(q(c).cast("double"), F.lit(means[f"_m{i}"]).cast("double")) for i, c in enumerate(cols)})
