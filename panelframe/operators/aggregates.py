"""Aggregate expressions with explicit null policies, and grouped summaries.

Two families of extremes exist in longitudinal data work: ones that skip
missing values and "strict" ones for which any missing value in the group
voids the result.  A group's absent rows are not missing values: the strict
guard compares the non-null count with the count of rows actually present.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def min_skip_nulls(c: ColumnOrName) -> Column:
    return F.min(_col(c))


def max_skip_nulls(c: ColumnOrName) -> Column:
    return F.max(_col(c))


def _complete(c: Column, present: Column | None) -> Column:
    rows = F.count(F.lit(1)) if present is None else F.count(present)
    return F.count(c) == rows


def min_strict(c: ColumnOrName, present: Column | None = None) -> Column:
    """Minimum; null if any present row holds a null.  ``present`` restricts
    the rows counted as present (for conditional, per-level statistics)."""
    x = _col(c)
    return F.when(_complete(x, present), F.min(x))


def max_strict(c: ColumnOrName, present: Column | None = None) -> Column:
    x = _col(c)
    return F.when(_complete(x, present), F.max(x))


def range_strict(c: ColumnOrName, present: Column | None = None) -> Column:
    """max - min; null if any present row holds a null."""
    x = _col(c)
    return F.when(_complete(x, present), F.max(x) - F.min(x))


def median_exact(c: ColumnOrName) -> Column:
    """Exact median ignoring nulls, interpolated between the middle values."""
    return F.median(_col(c))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum ignoring nulls; 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def distinct_count(c: ColumnOrName) -> Column:
    """Exact number of distinct values, null counted as one value."""
    x = _col(c)
    return F.count_distinct(x) + F.coalesce(F.max(x.isNull().cast("int")), F.lit(0))


# Statistic name -> builder(value column, presence column or None).
STATISTICS: dict[str, Callable[[Column, Column | None], Column]] = {
    "min": lambda c, p: min_skip_nulls(c),
    "max": lambda c, p: max_skip_nulls(c),
    "min_strict": min_strict,
    "max_strict": max_strict,
    "median": lambda c, p: median_exact(c),
    "sum": lambda c, p: sum_or_zero(c),
    "range": range_strict,
}

# The five summary statistics of the feature tables, by extremes policy.
SKIP_NULL_STATS = {"min": "min", "median": "median", "max": "max", "sum": "sum", "range": "range"}
STRICT_STATS = {"min": "min_strict", "median": "median", "max": "max_strict", "sum": "sum", "range": "range"}


def summarise_across(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    stats: Mapping[str, str | Callable[[Column], Column]],
) -> DataFrame:
    """Every statistic for every column in one grouped aggregate, named
    ``{col}_{stat}``.  ``stats`` maps the suffix to a name in ``STATISTICS``
    or to a column function."""
    exprs = []
    for c in cols:
        for suffix, stat in stats.items():
            fn = STATISTICS[stat] if isinstance(stat, str) else (lambda x, p, f=stat: f(x))
            exprs.append(fn(F.col(f"`{c}`"), None).alias(f"{c}_{suffix}"))
    return df.groupBy(*keys).agg(*exprs)
