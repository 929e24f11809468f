"""Put linked documents into the same shard while all shards stay equally full.

Balanced label propagation: a document's label is its shard.  Round by round,
linked documents move to the shard where most of their neighbours are, as far as
the shards' quotas allow.  Documents without links then fill the gaps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import hashed_key, prefix_sums, settle
from panelframe.session import read_table

SHARDS = 16
ROUNDS = 3


def accepted_shares(flows: np.ndarray, load: np.ndarray, quota: np.ndarray) -> np.ndarray:
    """Share of the wishes to move into each shard that can be granted.

    ``flows[i, j]`` documents want to go from shard i to shard j.  Lowering one
    share keeps documents in other shards and so lowers their room; the repeated
    minimum settles at shares for which every shard stays within its quota.
    """
    wanted = flows.sum(axis=0)
    share = np.ones(len(load))
    for _ in range(50):
        room = quota - load + flows @ share
        share = np.minimum(share, np.clip(room / np.maximum(wanted, 1), 0, 1))
    return share


def by_shard(column: str, values: np.ndarray, kind: str) -> F.Column:
    """The entry of ``values`` (one per shard) that belongs to the shard in ``column``."""
    return F.element_at(F.array(*[F.lit(v.item()).cast(kind) for v in values]), F.col(column) + 1)


def propagate(linked: DataFrame, quota: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """Move the rows of ``linked`` (hub, key, ...) between shards; adds ``shard``.

    Rows with the same ``hub`` are neighbours.  Each round finds every hub's
    shard with the most of its rows and lets whole hubs move there, as many as
    the quotas allow.  Only counts per pair of shards reach the driver.
    """
    n = len(quota)
    state = settle(linked.withColumn("shard", F.pmod("key", F.lit(n)).cast("int")), "shard-labels")
    for turn in range(rounds):
        votes = state.groupBy("hub", "shard").count()
        goals = votes.groupBy("hub").agg(F.max_by("shard", F.struct("count", F.xxhash64("hub", "shard"))).alias("goal"))
        wishes = votes.join(goals, "hub").groupBy("shard", "goal").agg(F.sum("count").alias("n")).collect()
        flows = np.zeros((n, n))
        for shard, goal, count in wishes:
            flows[shard, goal] = count
        load = flows.sum(axis=1)
        np.fill_diagonal(flows, 0)
        if not flows.any():
            break
        share = accepted_shares(flows, load, quota)
        draw = F.pmod(F.xxhash64("hub", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        moves = goals.filter(draw < by_shard("goal", share, "double"))
        state = settle(
            state.join(moves, "hub", "left").withColumn("shard", F.coalesce("goal", "shard")).drop("goal"), "shard-labels"
        )
    return state


def assign_shards(rows: DataFrame, n_shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows`` (hub, key, ...); shard sizes differ by one row at most.

    ``hub`` names what links a row with others, ``key`` is a hashed key.  Slots
    number the rows of a shard from 0 without gaps.  Rows that find their shard
    full, and rows without neighbours, take the slots that are still free.  Only
    a group that is larger than a shard is moved in pieces, as few as can be.
    """
    sizes = rows.groupBy("hub").agg(F.count("*").alias("_copies"))
    total = rows.count()
    quota = np.full(n_shards, total // n_shards) + (np.arange(n_shards) < total % n_shards)
    shared = sizes.filter("_copies > 1").withColumn("_pieces", F.ceil(F.col("_copies") / max(1, int(quota.max()))))
    marked = settle(
        rows.join(shared, "hub", "left")
        .withColumn("hub", F.when(F.col("_pieces") > 1, F.xxhash64("hub", F.pmod(F.xxhash64("key"), "_pieces"))).otherwise(F.col("hub")))
        .withColumn("_one", F.lit(1))
        .drop("_pieces"),
        "shard-rows",
    )
    linked = propagate(marked.filter("_copies is not null"), quota, rounds)
    ranked = settle(prefix_sums(linked, ["shard"], "key", "_one", "slot"), "shard-ranks")
    fits = F.col("slot") < by_shard("shard", quota, "long")
    held = np.zeros(n_shards, dtype=np.int64)
    for shard, count in ranked.filter(fits).groupBy("shard").count().collect():
        held[shard] = count
    rest = marked.filter("_copies is null").unionByName(ranked.filter(~fits).drop("shard", "slot"))
    free_until = np.cumsum(quota - held)
    place = F.size(F.filter(F.array(*[F.lit(int(x)) for x in free_until]), lambda end: end <= F.col("_place"))).cast("int")
    filled = (
        prefix_sums(rest.withColumn("_all", F.lit(0)), ["_all"], "key", "_one", "_place")
        .withColumn("shard", place)
        .withColumn("slot", F.col("_place") - by_shard("shard", free_until - quota, "long"))
        .drop("_all", "_place")
    )
    return ranked.filter(fits).unionByName(filled).drop("_copies", "_one")


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together where they fit.

    Null texts count as empty.  Returns doc_id, size (UTF-8 bytes plus 1),
    text_crc32, law ("rows"), shard, slot and grown_shard (null: the placing
    depends on all rows, so another shard count needs a new run).
    """
    text = F.coalesce("text", F.lit(""))
    rows = settle(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hub"),
            hashed_key(F.col("doc_id"), text).alias("key"),
        ),
        "shard-input",
    )
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
