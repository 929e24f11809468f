"""Filters, unions and joins with the null rules of longitudinal tables.

Joins match null keys to null keys (``<=>``), which is still an equi-join for
Catalyst, so the planner keeps its choice of hash or sort-merge join (and
AQE's skew handling).  Full joins merge the keys of both sides.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.functions.expressions import row_null_count, row_sum
from panelframe.operators.aggregates import distinct_count
from panelframe.operators.reshape import q

# --------------------------------------------------------------------------
# Filters
# --------------------------------------------------------------------------


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true (a null predicate drops the row)."""
    out = df
    for p in predicates:
        out = out.where(p)
    return out


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Complete cases over all or some columns."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which every one of ``cols`` is null."""
    return df.where(row_null_count([q(c) for c in cols]) < len(cols))


def filter_row_total(df: DataFrame, cols: Sequence[str], predicate) -> DataFrame:
    """Keep rows by their null-skipping total (all-null counts as 0)."""
    return df.where(predicate(row_sum([q(c) for c in cols], "zero")))


def partly_missing_rows(df: DataFrame, items: Sequence[str], count_col: str = "nrNA") -> DataFrame:
    """Rows in which some, but not all, items are null, with the null count."""
    n = row_null_count([q(c) for c in items])
    return df.withColumn(count_col, n).where((F.col(count_col) >= 1) & (F.col(count_col) <= len(items) - 1))


def split_by(df: DataFrame, col: str) -> dict:
    """One table per distinct value of ``col`` (values collected on the
    driver, so use it for low-cardinality columns such as a scale)."""
    values = [r[0] for r in df.select(q(col)).distinct().collect()]
    return {v: df.where(q(col).eqNullSafe(F.lit(v))) for v in values}


# --------------------------------------------------------------------------
# Unions
# --------------------------------------------------------------------------


def bind_rows(tables: Sequence[DataFrame]) -> DataFrame:
    """Bag union by name; columns missing from a table are null."""
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def bind_rows_tagged(tables: Mapping[str, DataFrame], id_col: str) -> DataFrame:
    """Union with each table's name in ``id_col``."""
    return bind_rows([df.select(F.lit(name).alias(id_col), *[q(c) for c in df.columns]) for name, df in tables.items()])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*[q(c) for c in cols]) if cols else df).distinct()


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def _keys(a: DataFrame, b: DataFrame, on: Sequence[str] | None) -> list[str]:
    return list(on) if on else [c for c in a.columns if c in b.columns]


def _of(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df``, dots and other special characters included."""
    return df[f"`{name}`"]


def _null_safe(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    return functools.reduce(lambda x, y: x & y, [_of(a, k).eqNullSafe(_of(b, k)) for k in keys])


def left_join(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Left join on the given or shared columns; null keys match."""
    keys = _keys(a, b, on)
    joined = a.join(b, _null_safe(a, b, keys), "left")
    return joined.select(*[_of(a, k) for k in keys], *[_of(a, c) for c in a.columns if c not in keys], *[_of(b, c) for c in b.columns if c not in keys])


def full_join(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Full outer join with merged keys; null keys match."""
    keys = _keys(a, b, on)
    joined = a.join(b, _null_safe(a, b, keys), "full")
    merged = [F.coalesce(_of(a, k), _of(b, k)).alias(k) for k in keys]
    return joined.select(*merged, *[_of(a, c) for c in a.columns if c not in keys], *[_of(b, c) for c in b.columns if c not in keys])


def join_all(tables: Sequence[DataFrame], on: Sequence[str] | None = None) -> DataFrame:
    """Fold a full join over a list of tables."""
    return functools.reduce(lambda x, y: full_join(x, y, on), tables)


def anti_join(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` with no match in ``b`` (all shared columns by default,
    null matching null); surviving duplicates stay."""
    keys = _keys(a, b, on)
    return a.join(b, _null_safe(a, b, keys), "left_anti")


def keep_groups_with_levels(df: DataFrame, keys: Sequence[str], col: str, n: int) -> DataFrame:
    """All rows of the groups that show exactly ``n`` distinct values of
    ``col`` (null counted as a value): a semi-join to a grouped count."""
    levels = df.groupBy(*[q(k) for k in keys]).agg(distinct_count(q(col)).alias("_levels")).where(F.col("_levels") == n)
    return df.join(levels.drop("_levels"), _null_safe(df, levels, keys), "left_semi")
