"""Exact deduplication with an index of live text digests behind cuckoo filters.

A task holds the index of its share of the digests: a cuckoo filter that tells
most new digests apart at once, and the stored keys that decide about the rest.
The index is a plain table, so later deliveries can be added to it and
withdrawn texts deleted from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import settle
from panelframe.llm.textbytes import mix
from panelframe.session import read_table

INDEX = "digest binary, keep_id long, group_size long"
#: Entries that a task gathers before it passes them on; bounds its memory.
GATHERED = 200_000
#: Order in which a merge applies its rows.
STORED, REMOVED, ADDED = 0, 1, 2


class CuckooFilter:
    """Approximate set of 64-bit hashes: 16-bit fingerprints in buckets of four, each with two possible buckets."""

    SLOTS, KICKS = 4, 60

    def __init__(self, capacity: int) -> None:
        self.mask = np.int64((1 << max(4, (int(capacity / self.SLOTS / 0.85) + 1).bit_length())) - 1)
        self.table = np.zeros((int(self.mask) + 1, self.SLOTS), dtype=np.uint16)
        self.dice = np.random.default_rng(0)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        return prints, (hashes & np.uint64(self.mask)).astype(np.int64)

    def other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """The second possible bucket; applied twice it gives the first one again."""
        return bucket ^ (mix(prints.astype(np.uint64)).astype(np.int64) & self.mask)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, bucket = self.places(hashes)
        found = (self.table[bucket] == prints[:, None]).any(axis=1)
        return found | (self.table[self.other(prints, bucket)] == prints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add all hashes; False if the table overflows and has to be built anew with more room."""
        prints, bucket = self.places(hashes)
        for kick in range(self.KICKS):
            for _ in range(2):
                for slot in range(self.SLOTS):
                    free = np.flatnonzero(self.table[bucket, slot] == 0)
                    # Of the fingerprints that want the same slot, one gets it.
                    taken = free[np.unique(bucket[free], return_index=True)[1]]
                    self.table[bucket[taken], slot] = prints[taken]
                    left = np.ones(len(prints), dtype=bool)
                    left[taken] = False
                    prints, bucket = prints[left], bucket[left]
                if not len(prints):
                    return True
                bucket = self.other(prints, bucket)
            # Both buckets are full: push out one fingerprint per bucket and find it another place.
            first = np.unique(bucket, return_index=True)[1]
            slot = self.dice.integers(0, self.SLOTS, len(first))
            pushed = self.table[bucket[first], slot].copy()
            self.table[bucket[first], slot] = prints[first]
            prints[first] = pushed
            bucket[first] = self.other(pushed, bucket[first])
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one copy of each hash; only hashes that were inserted may be deleted."""
        for one, bucket in zip(*self.places(hashes), strict=True):
            one = np.array([one])
            for place in (bucket, self.other(one, np.array([bucket]))[0]):
                slot = np.flatnonzero(self.table[place] == one)
                if len(slot):
                    self.table[place, slot[0]] = 0
                    break


class DigestIndex:
    """Live digests with the largest doc_id and the number of their rows."""

    def __init__(self) -> None:
        self.live: dict[bytes, list] = {}
        self.capacity = 1024
        self.filter = CuckooFilter(self.capacity)

    @staticmethod
    def hashes(digests: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(d[:8] for d in digests), dtype=np.uint64)

    def _store(self, digests: list[bytes]) -> None:
        """Put new digests, already in ``live``, into the filter, resizing it from the stored keys if it overflows."""
        fits = len(self.live) <= self.capacity and self.filter.insert(self.hashes(digests))
        while not fits:
            self.capacity = 2 * max(self.capacity, len(self.live))
            self.filter = CuckooFilter(self.capacity)
            fits = self.filter.insert(self.hashes(list(self.live)))

    def add(self, entries: pa.Table) -> None:
        """Count the rows (digest, keep_id, group_size) in."""
        entries = entries.group_by("digest").aggregate([("keep_id", "max"), ("group_size", "sum")])
        digests, ids, sizes = (entries.column(c).to_pylist() for c in ("digest", "keep_id_max", "group_size_sum"))
        if not digests:
            return
        known = self.filter.contains(self.hashes(digests))
        new = []
        for digest, doc_id, size, maybe in zip(digests, ids, sizes, known.tolist(), strict=True):
            entry = self.live.get(digest) if maybe else None
            if entry is None:
                self.live[digest] = [doc_id, size]
                new.append(digest)
            else:
                entry[0] = doc_id if entry[0] is None else entry[0] if doc_id is None else max(entry[0], doc_id)
                entry[1] += size
        if new:
            self._store(new)

    def remove(self, digests: list[bytes]) -> None:
        """Delete digests with all their rows; unknown ones are ignored."""
        gone = [d for d in dict.fromkeys(digests) if self.live.pop(d, None) is not None]
        self.filter.delete(self.hashes(gone))

    def entries(self) -> Iterator[pa.RecordBatch]:
        digests = list(self.live)
        for i in range(0, len(digests), 10_000):
            part = digests[i : i + 10_000]
            ids, sizes = zip(*(self.live[d] for d in part), strict=True)
            yield pa.record_batch([pa.array(part, pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], ["digest", "keep_id", "group_size"])


def digest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: SHA-256 of every text with A-Z lower-cased; null counts as empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = pc.ascii_lower(part.column(1).fill_null("")).cast(pa.binary())
            yield pa.record_batch([part.column(0), pa.array([hashlib.sha256(t.as_buffer()).digest() for t in texts], pa.binary())], ["doc_id", "digest"])


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: merge the copies (doc_id, digest) that meet in one task, before anything is shuffled."""
    index = DigestIndex()
    for batch in batches:
        one = pa.array(np.ones(batch.num_rows, dtype=np.int64))
        index.add(pa.table({"digest": batch.column("digest"), "keep_id": batch.column("doc_id"), "group_size": one}))
        if len(index.live) >= GATHERED:
            yield from index.entries()
            index = DigestIndex()
    yield from index.entries()


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the index of one share of the digests, from rows sorted by ``step``."""
    index = DigestIndex()
    for batch in batches:
        for step in (STORED, REMOVED, ADDED):
            rows = pa.Table.from_batches([batch.filter(pc.equal(batch.column("step"), step))])
            if step == REMOVED:
                index.remove(rows.column("digest").to_pylist())
            else:
                index.add(rows.select(["digest", "keep_id", "group_size"]))
    yield from index.entries()


def update_index(added: DataFrame, stored: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index (digest, keep_id, group_size) after deleting and adding documents.

    ``added`` has doc_id and digest, ``stored`` is an earlier index, ``removed``
    has the digests to delete from it.  Copies are merged before the shuffle, so
    a text that fills a third of the table reaches its task as a few rows.  The
    number of tasks is that of the session's shuffle partitions; one holds its
    share of the distinct digests, about 150 bytes each.
    """
    steps = [added.select("doc_id", "digest").mapInArrow(gather, INDEX).withColumn("step", F.lit(ADDED))]
    if stored is not None:
        steps.append(stored.select("digest", "keep_id", "group_size", F.lit(STORED).alias("step")))
    if removed is not None:
        none = F.lit(None).cast("long")
        steps.append(removed.select("digest", none.alias("keep_id"), none.alias("group_size"), F.lit(REMOVED).alias("step")))
    rows = steps[0]
    for more in steps[1:]:
        rows = rows.unionByName(more)
    return rows.repartition("digest").sortWithinPartitions("step").mapInArrow(merge, INDEX)


def exact_groups(docs: DataFrame) -> DataFrame:
    """Find equal texts among the rows of ``docs`` (doc_id, text), ignoring the case of A-Z.

    Returns doc_id, digest, keep_id (the largest doc_id of the group),
    group_size and kept.  Null texts count as empty.  Rows without a doc_id are
    kept only if no row of their group has one; repeated rows are kept together.
    """
    digests = settle(docs.select("doc_id", "text").mapInArrow(digest_texts, "doc_id long, digest binary"), "text-digests")
    index = settle(update_index(digests), "digest-index")
    return digests.join(index, "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when of equal texts only the one with the largest doc_id is kept.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per document.
    """
    groups = exact_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
