"""Connected components of a large graph by rewiring its edges to ever smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.common import settle


def _rewire(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them (or to the node itself, if it is smaller).

    ``upwards`` looks at all neighbours and moves those larger than the node;
    otherwise only the smaller neighbours count, and the node moves with them.
    """
    both = edges if not upwards else edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    moved = both.join(least, "high")
    if upwards:
        moved = moved.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low"))
        )
    return moved.filter("high <> low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates between the two rewirings until every component is a star around
    its smallest node.  That takes a number of rounds that grows with the
    logarithm of the number of nodes, and the edges never outgrow the input.
    """
    state = settle(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high <> low").distinct(), "links")
    previous = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == previous or not mark[0]:
            break
        previous = mark
        state = settle(_rewire(_rewire(state, upwards=True), upwards=False), "links")
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
