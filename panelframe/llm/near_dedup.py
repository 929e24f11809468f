"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

Every document's set of word shingles becomes a sketch of SKETCH coordinates.
Bands of coordinates propose candidates, whole sketches discard the hopeless
ones, and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import by_ids, settle
from panelframe.llm.components import components
from panelframe.llm.textbytes import chunks, mix, shingles
from panelframe.session import read_table

#: Bands of ROWS coordinates each.  Two sets with similarity 0.8 share no band in 3 of a million cases.
BANDS, ROWS = 42, 6
SKETCH = BANDS * ROWS
#: Sketches that agree in a share of coordinates this far below the similarity wanted (five standard deviations) are discarded.
MARGIN = 0.13

#: Groups up to this size are compared pair by pair, larger ones in blocks of BLOCK by BLOCK nodes.
SMALL_GROUP, BLOCK = 8, 1000

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def sketches(owner: np.ndarray, value: np.ndarray, n_sets: int, size: int = SKETCH) -> np.ndarray:
    """Fast similarity sketches, one row of ``size`` coordinates per set.

    In round i every element of a set falls into a coordinate with value i plus
    a hash, and a coordinate keeps its smallest value.  The first ``size``
    rounds choose the coordinate at random; round ``size`` + j puts everything
    into coordinate j, so that each one fills.  A set is done as soon as all of
    its coordinates are filled: later rounds could only add larger values.
    """
    empty = np.iinfo(np.uint64).max
    out = np.full((n_sets, size), empty, dtype=np.uint64)
    flat = out.reshape(-1)
    for i in range(2 * size):
        if not len(value):
            break
        h = mix(value + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        bin_ = ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if i < size else i - size
        np.minimum.at(flat, owner * size + bin_, np.uint64(i << 32) | (h & np.uint64(0xFFFFFFFF)))
        open_ = (out == empty).any(axis=1)[owner]
        owner, value = owner[open_], value[open_]
    return out


def signatures(k: int):
    """Task function: shingle set size and fingerprint, band hashes and short sketch of every document."""
    seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in chunks(batches):
            owner, value = shingles(words, k)
            n = np.bincount(owner, minlength=words.n_texts)
            prints = []
            for salt in (1, 2):
                total = np.concatenate(([0], np.cumsum(mix(value ^ np.uint64(salt)), dtype=np.uint64))).astype(np.uint64)
                ends = np.concatenate(([0], np.cumsum(n)))
                prints.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
            coordinates = sketches(owner, value, words.n_texts)
            bands = np.tile(seeds, (words.n_texts, 1))
            for r in range(ROWS):
                bands = mix(bands + coordinates[:, r::ROWS])
            short = (mix(coordinates) & np.uint64(0xFF)).astype(np.uint8)
            yield pa.record_batch(
                [
                    piece.column(0),
                    pa.array(n.astype(np.int64)),
                    *map(pa.array, prints),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).reshape(-1)),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
            )

    return run


def alike(threshold: float):
    """Task function: keep the pairs (a, b, sketch_a, sketch_b) whose sketches leave ``threshold`` possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8).reshape(-1, SKETCH) for i in (2, 3))
                yield batch.filter(pa.array((a == b).mean(axis=1) >= threshold - MARGIN)).select(["a", "b"])

    return run


def shingle_sets(k: int):
    """Task function: the set of shingles of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in chunks(batches):
            owner, value = shingles(words, k)
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=words.n_texts)))).astype(np.int32)
            yield pa.record_batch([piece.column(0), pa.ListArray.from_arrays(ends, value.view(np.int64))], ["node", "content"])

    return run


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a similarity of ``percent`` or more."""
    side = nodes.select("node", "sketch")
    likely = settle(
        pairs.join(side.toDF("a", "sketch_a"), "a")
        .join(side.toDF("b", "sketch_b"), "b")
        .select("a", "b", "sketch_a", "sketch_b")
        .mapInArrow(alike(percent / 100), "a long, b long"),
        "likely-pairs",
    )
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = settle(by_ids(docs.select("doc_id", "text"), needed).mapInArrow(shingle_sets(k), "node long, content array<long>"), "shingle-sets")
    common = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return (
        likely.join(sets.toDF("b", "set_of_b"), "b")
        .join(sets.toDF("a", "set_of_a"), "a")
        .filter(common * 100 >= (F.size("set_of_a") + F.size("set_of_b") - common) * percent)
        .select("a", "b")
    )


def in_blocks(led: DataFrame, contents: DataFrame) -> DataFrame:
    """Deal the groups of ``led`` into blocks in which every outsider meets every member of its group.

    ``contents`` has node and content.  A block holds BLOCK outsiders and BLOCK
    members on average, however large the group is.
    """
    rows, columns = F.ceil(F.col("n_outside") / BLOCK), F.ceil(F.col("n") / BLOCK)
    dealt = led.withColumn("row", F.pmod(F.xxhash64("node"), rows)).withColumn("column", F.pmod(F.xxhash64("node"), columns))
    asking = dealt.filter("outside").withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), columns - 1))).withColumn("asks", F.lit(True))
    asked = dealt.withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), rows - 1))).withColumn("asks", F.lit(False))
    return asking.unionByName(asked).join(contents, "node").select("leader", "row", "column", "asks", "node", "component", "content")


def _sides(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    asks = block.column("asks")
    return block.filter(asks), block.filter(pc.invert(asks))


def hopeful(threshold: float):
    """Group function: the nodes of a block whose sketches are close to one of another component."""

    def run(block: pa.Table) -> pa.Table:
        asking, asked = _sides(block)
        a, b = (np.frombuffer(b"".join(t.column("content").to_pylist()), dtype=np.uint8).reshape(-1, SKETCH) for t in (asking, asked))
        component_a, component_b = asking.column("component").to_numpy(), asked.column("component").to_numpy()
        found_a, found_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        for i, one in enumerate(a):
            close = ((b == one).mean(axis=1) >= threshold - MARGIN) & (component_b != component_a[i])
            found_a[i] = close.any()
            found_b |= close
        nodes = np.concatenate([asking.column("node").to_numpy()[found_a], asked.column("node").to_numpy()[found_b]])
        return pa.table({"leader": np.full(len(nodes), block.column("leader")[0].as_py()), "node": nodes})

    return run


def linked(percent: int):
    """Group function: for the asking nodes of a block, one linked node of each other component."""

    def run(block: pa.Table) -> pa.Table:
        asking, asked = _sides(block)
        sets = asked.column("content").combine_chunks()
        value, size = sets.flatten().to_numpy(), sets.value_lengths().to_numpy()
        owner, component = np.repeat(np.arange(len(size)), size), asked.column("component").to_numpy()
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        pairs = []
        for node, own, one in zip(asking.column("node").to_pylist(), asking.column("component").to_pylist(), asking.column("content").combine_chunks(), strict=True):
            one = one.values.to_numpy()
            first, end = np.searchsorted(value, one), np.searchsorted(value, one, side="right")
            count = end - first
            hits = owner[np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
            common = np.bincount(hits, minlength=len(size))
            close = np.flatnonzero((common * 100 >= (size + len(one) - common) * percent) & (component != own))
            close = close[np.unique(component[close], return_index=True)[1]]
            pairs += [(node, other) for other in asked.column("node").to_numpy()[close].tolist()]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return run


def links_in_large_groups(led: DataFrame, nodes: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between outsiders and other components in groups that are too large to pair their members.

    Only confirmed links leave a task.  Sketches first tell which nodes can have any.
    """
    sketched = in_blocks(led, nodes.select("node", F.col("sketch").alias("content")))
    kept = settle(sketched.groupBy("leader", "row", "column").applyInArrow(hopeful(percent / 100), "leader long, node long").distinct(), "hopeful-nodes")
    wanted = kept.select(F.col("node").alias("doc_id"))
    sets = by_ids(docs, wanted).mapInArrow(shingle_sets(k), "node long, content array<long>").dropDuplicates(["node"])
    full = in_blocks(led.join(kept, ["leader", "node"], "left_semi"), sets)
    return full.groupBy("leader", "row", "column").applyInArrow(linked(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by a similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group.  Texts without words are linked with nothing.  Rows with the same
    doc_id should be copies of each other; rows without a doc_id stay alone.

    Documents with equal shingle sets are one node.  In each bucket of a band,
    all nodes are first compared with the bucket's most central node, its leader.
    Nodes that this leaves outside the component of their leader are then
    compared with all nodes of other components that have the same leader.  So no
    link is missed, while the many members of a large group of copies are never
    paired with each other.

    The bands find links from 80% on, so a lower ``percent`` is refused.
    """
    if percent < 80:
        raise ValueError("near duplicates need a similarity of 80% or more")
    docs = docs.select("doc_id", "text")
    signed = settle(docs.mapInArrow(signatures(k), SIGNATURE), "signatures")
    sets = (
        signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"))
    )
    sets = settle(sets, "distinct-sets")
    nodes = settle(
        signed.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch")
        .dropDuplicates(["node"]),
        "nodes",
    )
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = settle(banded.join(crowded, "bucket"), "bucket-members")
    # The original of many edited copies shares more buckets than any copy does.
    central = members.join(members.groupBy("node").agg(F.sum("n").alias("weight")), "node")
    leaders = central.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("leader"))
    members = settle(
        members.join(leaders.select("bucket", (-F.col("leader.node")).alias("leader")), "bucket").select("bucket", "node", "leader"), "led-members"
    )
    first = settle(
        confirmed(members.filter("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct(), nodes, docs, k, percent),
        "links-to-leaders",
    )
    part = settle(components(first), "components")
    led = (
        members.select("leader", "node").distinct()
        .join(part, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .join(part.toDF("leader", "leader_component"), "leader", "left")
        .select("leader", "node", "component", (F.col("component") != F.coalesce("leader_component", "leader")).alias("outside"))
        .filter("node <> leader")
    )
    led = settle(led, "groups-of-leaders")
    groups = led.groupBy("leader").agg(F.count("*").alias("n"), F.sum(F.col("outside").cast("int")).alias("n_outside")).filter("n_outside > 0 and n > 1")
    led = settle(led.join(groups, "leader"), "groups-with-outsiders")
    small = led.filter(F.col("n") <= SMALL_GROUP)
    across = (
        small.filter("outside").select("leader", F.col("node").alias("a"), F.col("component").alias("component_a"))
        .join(small, "leader")
        .filter((F.col("component_a") != F.col("component")) & (~F.col("outside") | (F.col("a") < F.col("node"))))
        .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        .distinct()
    )
    second = confirmed(across, nodes, docs, k, percent).unionByName(links_in_large_groups(led.filter(F.col("n") > SMALL_GROUP), nodes, docs, k, percent))
    merged = settle(components(first.unionByName(second)), "components")
    return (
        signed.join(sets, ["set_a", "set_b"], "left")
        .withColumn("node", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("node")))
        .join(merged, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each group of near duplicates."""
    dropped = near_duplicates(docs, k, percent).filter("doc_id <> component_id").select("doc_id")
    return by_ids(docs, dropped, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, on 4-word shingles with a similarity of 80% or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of its group)
    and kept (true for that document).
    """
    found = near_duplicates(read_table(spark, data_dir, "documents"), k=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
