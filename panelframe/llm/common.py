"""Helpers shared by the text jobs: word pattern, durable intermediate tables, distributed prefix sums."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.session import shared_dir

#: A word is a run of anything but blanks and the ASCII control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Prefix sums split every group into 2**RANGE_BITS ranges of its hashed key.
RANGE_BITS = 12

#: Up to this many ids (some 60 MB in memory) are sent to every executor.
BROADCAST_IDS = 2_000_000


#: A key is joined by broadcast if it holds more than this fraction of all rows, so there are at most so many such keys.
HOT_KEYS = 10_000


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later jobs then start from files that every executor can read, so a lost
    executor costs no recomputation, and Spark knows the size of the table when
    it chooses a join.
    """
    path = f"{shared_dir(df.sparkSession)}/panelframe/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids`` (doc_id); with ``left_anti`` the others.

    The ids are written and counted first.  If they are few, they go to the texts;
    otherwise both sides are shuffled.
    """
    ids = settle(ids.distinct(), "ids")
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", how)


def join_hot(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and in ``count`` how many ``rows`` have that key.

    A few keys may hold most of the rows.  They are sent to the rows instead of
    being gathered in one task.  Null keys match nothing.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = table.filter(F.col(count) > total / HOT_KEYS)
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot), keys).unionByName(others.join(table, keys))


def map_batches(rows: DataFrame, run, reads: str, added: str = "") -> DataFrame:
    """``rows`` after the task function ``run``, which reads the column ``reads`` and appends the columns ``added``.

    All other columns have neutral names meanwhile: those with a dot cannot pass
    through a task function, and none can clash.
    """
    plain = rows.toDF(*[c if c == reads else f"_{i}" for i, c in enumerate(rows.columns)])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema]
    out = plain.mapInArrow(run, ", ".join([*fields, *([added] if added else [])]))
    return out.toDF(*rows.columns, *out.columns[len(rows.columns) :])


def hashed_key(*columns: Column) -> Column:
    """A uniformly distributed key from 0 to 2**63 - 1 made from ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def prefix_sums(rows: DataFrame, groups: list[str], key: str, value: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same group with a smaller ``key``.

    ``key`` comes from :func:`hashed_key`, so equal ranges of it hold about
    equally many rows.  Only the sums of the ranges meet in a window per group;
    the rows are sorted range by range, so no task ever holds a whole group.
    ``groups`` must not be null; rows with equal keys are put in some order.
    """
    ranged = rows.withColumn("_range", F.shiftright(F.col(key), 63 - RANGE_BITS).cast("int"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy(*groups, "_range")
        .agg(F.sum(value).alias("_sum"))
        .select(*groups, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(*groups, "_range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(before, [*groups, "_range"])
        .withColumn(into, F.col("_before") + F.col("_inside"))
        .drop("_range", "_before", "_inside")
    )
