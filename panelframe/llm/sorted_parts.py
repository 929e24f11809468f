"""Running totals over a table too large to sort in one task.

The table is sorted by ranges.  Each part is summed by itself, and what the
earlier parts contribute is added from one row per part, so no task depends on how
large a group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.llm.common import settle


def in_parts(rows: DataFrame, order: list[Column], label: str) -> DataFrame:
    """``rows`` with ``part``, the number of the range that the row falls into when all are sorted by ``order``."""
    return settle(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), label)


def running(
    parts: DataFrame,
    groups: list[str],
    order: list[Column],
    totals: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each of ``totals``: its ``aggregate`` over the rows of the same group up to and with this one.

    ``parts`` comes from :func:`in_parts` with ``groups`` before ``order``.  ``combine`` joins the
    aggregates of two sets of rows; with null for no rows it must give the other.
    """
    names = list(totals)
    inside = Window.partitionBy("part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        parts.groupBy("part", *groups)
        .agg(*[aggregate(c).alias(f"_{n}") for n, c in totals.items()])
        .select("part", *groups, *[aggregate(F.col(f"_{n}")).over(earlier).alias(f"_{n}") for n in names])
    )
    return (
        parts.withColumns({n: aggregate(c).over(inside) for n, c in totals.items()})
        .join(before, ["part", *groups])
        .withColumns({n: combine(F.col(n), F.col(f"_{n}")) for n in names})
        .drop(*[f"_{n}" for n in names])
    )
