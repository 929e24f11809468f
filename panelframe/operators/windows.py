"""Order-dependent operators.

Every window here is partitioned by an entity or file key; none runs over an
unpartitioned frame of base rows.  Where only the first rows of a group are
wanted, a ``row_number() <= n`` filter lets Catalyst insert a per-partition
group limit before the shuffle, so a huge group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.operators.reshape import q


def _orders(order: Sequence[str | Column]) -> list[Column]:
    return [q(o).asc_nulls_last() if isinstance(o, str) else o for o in order]


def fill_down_up(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    """Carry the last non-null value forward, then fill leading gaps with the
    first non-null value after them; an all-null group stays null."""
    down = Window.partitionBy(*keys).orderBy(*_orders(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only rows before the first value are still null, so the whole group's first value is the next one.
    up = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {c: F.coalesce(F.last(q(c), ignorenulls=True).over(down), F.first(q(c), ignorenulls=True).over(up)) for c in cols}
    )


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "row") -> DataFrame:
    """1-based position of each row within its group."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn(name, F.row_number().over(w))


def head_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, with their rank."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sample_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str], seed: int, row_identity: Sequence[str] | None = None) -> DataFrame:
    """One row per group drawn uniformly at random (a size-1 draw with
    replacement), repeatable for a seed.

    Each row gets a 64-bit hash of the seed and its identity; the row with the
    smallest hash wins.  ``min_by`` aggregates combine map-side, so a group
    holding a large share of all rows costs no more than any other.
    """
    identity = list(row_identity) if row_identity else list(df.columns)
    draw = F.xxhash64(F.lit(seed), *[q(c) for c in identity])
    ranked = df.withColumn("_draw", draw)
    return ranked.groupBy(*[q(k) for k in keys]).agg(*[F.min_by(q(c), F.col("_draw")).alias(c) for c in cols])


def last_minus_first(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], suffix: str = "_diff") -> DataFrame:
    """Change from the first to the last row of each group, per column."""
    return df.groupBy(*keys).agg(*[(F.max_by(q(c), q(order)) - F.min_by(q(c), q(order))).alias(f"{c}{suffix}") for c in cols])


def top_fraction(df: DataFrame, frac: float, by: str) -> DataFrame:
    """Rows whose descending rank by ``by`` is at most ``frac`` times the
    number of rows; ties share the lowest rank and null values are dropped.

    Meant for small tables (one row per feature); the window is unpartitioned.
    """
    n = df.count()
    ranked = df.where(q(by).isNotNull())
    w = Window.orderBy(q(by).desc())
    return ranked.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= F.lit(frac * n)).drop("_rank")
