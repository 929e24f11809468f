"""A prefix trie of conversations: which openings they share, how often, and what storing each only once would save.

A node is a distinct sequence of first turns.  It is known by its smallest conversation
and its depth.  Totals over subtrees come from a centroid decomposition: a component
of the forest is cut at a node that leaves parts of at most half its weight, the part below
is added to the nodes from there up to the component's top, and the parts are treated alike.
So a long conversation needs a few passes instead of one for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.llm.common import join_hot, settle
from panelframe.llm.sorted_parts import in_parts, running

#: Components with up to this many nodes are summed in one task.
SMALL = 10_000
#: Ids that are joined to one string before they are hashed.
BLOCK = 10_000
#: What is summed over subtrees.
TOTALS = ["n_leaves", "saved_tokens"]


def _sum_both(inside: Column, before: Column) -> Column:
    return F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))


def _xor_both(inside: Column, before: Column) -> Column:
    return F.coalesce(inside, F.lit(0)).bitwiseXOR(F.coalesce(before, F.lit(0)))


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``depth``, the place in its conversation from 1.

    Turns are ordered by number, null first, then by role and a hash of the text.  Null roles and
    texts become empty, rows without a conv_id are left out.
    """
    text = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    rows = turns.filter("conv_id is not null").withColumns(text).withColumn("tie", F.xxhash64("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("tie")]
    parts = in_parts(rows, [F.col("conv_id"), *order], "turns")
    return running(parts, ["conv_id"], order, {"depth": F.lit(1)}, F.sum, _sum_both).drop("part", "tie")


def openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, last_a, last_b, chars, length) for every opening of every conversation, from no turns to all.

    ``a`` and ``b`` are hashes of the opening: each turn is hashed with its place, and
    these hashes, ``last_a`` and ``last_b`` for the last turn, are joined by exclusive or.
    ``chars`` are the last turn's, ``length`` is the conversation's number of turns.
    """
    numbered = number_turns(turns)
    hashes = [F.xxhash64(F.lit(i), "depth", "role", "text").alias(f"last_{i}") for i in "ab"]
    parts = in_parts(numbered.select("conv_id", "depth", *hashes, F.length("text").cast("long").alias("chars")), [F.col("conv_id"), F.col("depth")], "openings")
    chained = running(parts, ["conv_id"], [F.col("depth")], {"a": F.col("last_a"), "b": F.col("last_b")}, F.bit_xor, _xor_both).drop("part")
    lengths = parts.groupBy("conv_id").agg(F.max("depth").alias("length"))
    zero = F.lit(0).cast("long")
    empty = conversations.unionByName(lengths.select("conv_id")).filter("conv_id is not null").distinct().join(lengths, "conv_id", "left")
    empty = empty.select("conv_id", F.coalesce("length", zero).alias("length"), *[zero.alias(c) for c in ("depth", "a", "b", "last_a", "last_b", "chars")])
    known = lengths.withColumnRenamed("length", "count").withColumn("length", F.col("count"))
    return settle(empty.unionByName(join_hot(chained, known, ["conv_id"], "count").drop("count")), "openings")


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: SHA-256 of the joined ids of every node from its blocks (top, depth, ids), which come in order."""
    node, digest = None, None
    for batch in batches:
        for top, depth, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (top, depth) != node:
                if node:
                    yield pa.RecordBatch.from_pylist([{"top": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}])
                node, digest = (top, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if node:
        yield pa.RecordBatch.from_pylist([{"top": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}])


def ends(paths: DataFrame) -> DataFrame:
    """(top, depth, ends_sha256) of the nodes at which a conversation ends: the hash of these conversations' ids in order.

    The ids are joined in blocks first, so a node where very many end gives one task
    little more to do than to hash them.
    """
    order = [F.col("top"), F.col("depth"), F.col("conv_id")]
    parts = in_parts(paths.filter("depth = length").select("top", "depth", "conv_id"), order, "ends")
    block = F.floor((F.row_number().over(Window.partitionBy("part", "top", "depth").orderBy("conv_id")) - 1) / BLOCK)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = parts.withColumn("block", block).groupBy("top", "depth", "part", "block").agg(joined.alias("ids"))
    in_order = blocks.repartition("top", "depth").sortWithinPartitions("top", "depth", "part", "block")
    return in_order.select("top", "depth", "ids").mapInArrow(hash_ends, "top long, depth long, ends_sha256 string")


def sum_component(nodes: pa.Table) -> pa.Table:
    """Subtree sums of one small component, added up from its deepest nodes."""
    nodes = nodes.sort_by([("depth", "ascending"), ("top", "ascending")])
    top, depth, parent = (nodes[c].to_numpy() for c in ("top", "depth", "parent_top"))
    sums = np.stack([nodes[c].to_numpy() for c in TOTALS]).copy()
    levels = np.append(np.flatnonzero(np.diff(depth, prepend=-2)), len(depth))
    for above, here, end in reversed(list(zip(levels[:-2], levels[1:-1], levels[2:], strict=True))):
        into = above + np.searchsorted(top[above:here], parent[here:end])
        np.add.at(sums, (slice(None), into), sums[:, here:end])
    return pa.table([nodes["top"], nodes["depth"], *[pa.array(s) for s in sums]], ["top", "depth", *TOTALS])


def subtree_sums(nodes: DataFrame, paths: DataFrame, small: int = SMALL) -> DataFrame:
    """(top, depth) with the sums of ``TOTALS`` over the subtree of each of ``nodes``.

    ``nodes`` has top, depth, parent_top, the totals of each node by itself, and ``size``, the weight of
    its subtree.  ``paths`` names the node at every depth of every conversation.
    """
    component = ["in_top", "in_depth"]
    whole = F.lit(0).cast("long")
    first = nodes.agg(F.min("top")).first()[0]
    forest = nodes.select("top", "depth", "parent_top", "size", *TOTALS, F.lit(first).cast("long").alias("in_top"), whole.alias("in_depth"))
    forest = settle(forest, "forest")
    added = []
    while True:
        large = settle(forest.groupBy(*component).agg(F.count("*").alias("n"), F.max("size").alias("weight")).filter(F.col("n") > small), "large")
        if large.isEmpty():
            break
        inside = join_hot(forest, large, component, "n")
        heavy = inside.filter(F.col("size") * 2 >= F.col("weight"))
        centroid = F.max(F.struct("depth", "top", "size")).alias("c")
        cuts = heavy.groupBy(*component).agg(centroid).join(large.select(*component, "n"), component)
        cuts = settle(cuts.select(*component, "n", F.col("c.top").alias("cut_top"), F.col("c.depth").alias("cut_depth"), F.col("c.size").alias("cut_size")), "cuts")
        # A node is below the cut if its conversation passes through it; the next node on that way heads its new component.
        way = paths.select(F.col("conv_id").alias("top"), (F.col("depth") - 1).alias("cut_depth"), F.col("top").alias("next_top"), F.col("parent_top").alias("cut_top"))
        parted = join_hot(forest, cuts, component, "n").drop("n").join(way, ["top", "cut_depth", "cut_top"], "left")
        below = (F.col("depth") > F.col("cut_depth")) & F.col("next_top").isNotNull()
        at_cut = (F.col("depth") == F.col("cut_depth")) & (F.col("top") == F.col("cut_top"))
        parted = settle(parted.withColumn("below", below).withColumn("at_cut", at_cut), "parted")
        sums = parted.filter("below or at_cut").groupBy(*component).agg(*[F.sum(t).alias(t) for t in TOTALS])
        upward = cuts.join(sums, component).withColumnRenamed("cut_top", "conv_id")
        upward = paths.select("conv_id", "depth", "top").join(upward, "conv_id").filter("depth between in_depth and cut_depth")
        upward = settle(upward.select("top", "depth", "cut_size", *TOTALS), "upward")
        added.append(upward.select("top", "depth", *TOTALS))
        rest = parted.filter("not at_cut").join(upward.select("top", "depth", "cut_size").withColumnRenamed("cut_size", "less"), ["top", "depth"], "left")
        rest = rest.select(
            "top",
            "depth",
            "parent_top",
            (F.col("size") - F.coalesce("less", whole)).alias("size"),
            *TOTALS,
            F.when(F.col("below"), F.col("next_top")).otherwise(F.col("in_top")).alias("in_top"),
            F.when(F.col("below"), F.col("cut_depth") + 1).otherwise(F.col("in_depth")).alias("in_depth"),
        )
        forest = settle(rest.unionByName(forest.join(large.select(*component), component, "left_anti")), "forest")
    sums = forest.groupBy(*component).applyInArrow(sum_component, "top long, depth long, n_leaves long, saved_tokens long")
    for rows in added:
        sums = sums.unionByName(rows)
    return sums.groupBy("top", "depth").agg(*[F.sum(t).alias(t) for t in TOTALS])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL) -> DataFrame:
    """One row for every distinct opening of the conversations ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest with this opening), depth (its number of turns),
    parent_conv_id (null for the empty opening), n_convs, n_children, n_leaves, saved_tokens (characters
    that storing the turns below only once saves) and ends_sha256, a hash of the ids, in order, of the
    conversations that end here.  ``conversations`` (conv_id) may name some without turns; without any
    conversation there are no rows.  For the order of turns and for nulls see :func:`number_turns`;
    repeated rows are turns of their own.
    """
    conversations = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    rows = openings(turns, conversations)
    node = ["depth", "a", "b"]
    nodes = rows.groupBy(*node).agg(
        F.min("conv_id").alias("top"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("size"),
        *[F.max(c).alias(c) for c in ("last_a", "last_b", "chars")],
    )
    nodes = settle(nodes, "nodes")
    above = [(F.col("depth") - 1).alias("depth"), *[F.col(c).bitwiseXOR(F.col(f"last_{c}")).alias(c) for c in "ab"]]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*node, F.col("top").alias("parent_top")).join(children, node)
    child = nodes.filter("depth > 0").select(*above, F.struct(*node).alias("child"))
    named = join_hot(child, parents, node, "n_children").select("child.*", "parent_top")
    nodes = nodes.join(named, node, "left").join(children, node, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")).withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    nodes = settle(nodes.drop("chars", "last_a", "last_b"), "nodes")
    paths = join_hot(rows.select("conv_id", "length", *node), nodes.select(*node, "top", "parent_top", "n_convs"), node, "n_convs")
    paths = settle(paths.drop("a", "b", "n_convs"), "paths")
    sums = subtree_sums(nodes, paths, small)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    found = nodes.drop(*TOTALS).join(sums, ["top", "depth"]).join(ends(paths), ["top", "depth"], "left")
    return found.select(
        F.col("top").alias("conv_id"),
        "depth",
        F.col("parent_top").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        *TOTALS,
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
