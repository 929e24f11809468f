"""Mixing, sharding, token counts, piece encoding and the whole pipeline."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelframe.llm import mixing, pieces, sharding, token_counts
from panelframe.llm.common import hashed_key, prefix_sums


def sized(docs):
    return docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), hashed_key(F.col("doc_id"), F.col("text")).alias("key"))


def test_prefix_sums(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), hashed_key(F.col("id")).alias("key"), (F.col("id") % 7).alias("v"))
    found = sorted(map(tuple, prefix_sums(rows, ["g"], "key", "v", "before").select("g", "key", "v", "before").collect()))
    total = {0: 0, 1: 0}
    for g, _, v, before in found:
        assert before == total[g]
        total[g] += v


def test_mix_meets_every_target(documents):
    dice = random.Random(1)
    docs = documents(*[(i, "w " * dice.randrange(50), dice.choice(("a", "a", "a", "a", "b", "c", None))) for i in range(800)])
    rows = mixing.apply_plan(sized(docs), mixing.mix_plan(sized(docs))).collect()
    taken, target = {}, {r.source: (r.target, r.source_size) for r in rows}
    for r in rows:
        assert r.taken <= 2 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - t) <= 1 for s, (t, _) in target.items())
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * sum(s for _, s in target.values()))
    # Sources below their limit share by weight: a 5, b 2, c 1, null 5.
    levels = {s: t / w for (s, (t, size)), w in zip(sorted(target.items(), key=lambda x: (x[0] is None, x[0] or "")), (5, 2, 1, 5), strict=True) if t < 2 * size}
    assert max(levels.values()) == pytest.approx(min(levels.values()))


def test_mixed_documents_have_the_words_taken(documents, odd_rows):
    docs = documents(*odd_rows, *[(i, f"some words  and\n{i} more", "b") for i in range(10, 60)])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = mixing.apply_plan(sized(docs), mixing.mix_plan(sized(docs)))
    words = lambda df, value: dict(df.groupBy("source").agg(F.sum(value)).collect())
    assert words(mixed, mixing.word_count(F.col("text"))) == words(taken, F.col("taken"))
    assert mixing.mix_documents(documents()).count() == 0


@pytest.mark.parametrize("copies", [2, 400])
def test_shards_are_even_and_keep_groups_together(spark, copies):
    rows = spark.range(1003).select("id", F.when(F.col("id") < 600, F.floor(F.col("id") / copies)).otherwise(F.col("id")).alias("hub"), hashed_key(F.col("id")).alias("key"))
    found = sharding.assign_shards(rows, 8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 1003 and {len(s) for s in slots.values()} == {125, 126}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if copies == 2:
        homes = {}
        for r in found:
            if r.id < 600:
                homes.setdefault(r.hub, set()).add(r.shard)
        assert sum(len(h) > 1 for h in homes.values()) < 15


@pytest.mark.parametrize(("copies", "most"), [(62, 1), (100, 1), (240, 2)])
def test_large_groups_take_as_few_shards_as_they_need(spark, copies, most):
    rows = spark.range(1003).select("id", F.when(F.col("id") < copies, -1).otherwise(F.col("id")).alias("hub"), hashed_key(F.col("id")).alias("key"))
    shards = Counter(r.shard for r in sharding.assign_shards(rows, 8).collect() if r.id < copies)
    assert sum(n for _, n in shards.most_common(most)) >= 0.9 * copies
    assert most > 1 or len(shards) == 1


def test_shards_of_few_rows(spark):
    rows = spark.range(3).select(F.lit(1).cast("long").alias("hub"), hashed_key(F.col("id")).alias("key"))
    assert sorted(r.slot for r in sharding.assign_shards(rows, 8).collect()) == [0, 0, 0]
    assert sharding.assign_shards(rows.limit(0), 8).count() == 0


TRICKY = ["", " ", "a  b\n\n c\t d ", "x  y　  z", "don't  <|endoftext|> stop<|endoftext|>now", "é è  1234 !!  ...", "\r\n  tabs\t\t and \n\n\n lines", "日本語 😀 x", "<s> hi </s>", "=" * 50]


def test_token_counts_match_the_library_and_fill_the_cache(documents, scratch_dir, spark, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [*enumerate(TRICKY, 100), *[r[:2] for r in odd_rows]]
    cache = os.path.join(scratch_dir, "cache")
    for _ in range(2):
        found = token_counts.count_tokens(documents(*rows), path, cache).collect()
        expected = [(i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
        assert sorted((r[0] or -1, *r[1:]) for r in found) == sorted(expected)
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})


def test_pieces_match_the_library_and_round_trip(documents, odd_rows):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = [*enumerate(TRICKY, 100), *[r[:2] for r in odd_rows]]
    encoded = pieces.encode(documents(*rows))
    for r in pieces.decode(encoded).collect():
        assert r.pieces == library.encode(r.text or "")
        assert r.exact and r.decoded == (r.text or "")


def test_no_row_of_a_large_batch_is_lost(documents):
    encoded = pieces.encode(documents(*[(i, f"row {i}") for i in range(2500)]).coalesce(1))
    assert encoded.filter("exact and n_pieces > 0").count() == 2500


def test_unigram_vocabulary_maximises_the_score():
    from sentencepiece import sentencepiece_model_pb2

    with open(pieces.default_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = pieces.UNIGRAM
    own = pieces.Vocabulary(model.SerializeToString())

    def best(text):
        """The best score of all ways to cut ``text``."""
        return max([own.scores.get(text[:n], -1e9) + best(text[n:]) for n in range(1, len(text) + 1)], default=0.0)

    for word in ("quick", "nationals", "wordings", "aaa"):
        assert sum(model.pieces[i].score for i in own.encode([word])[0]) == pytest.approx(best("▁" + word))


def test_pipeline_stages_take_effect(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, corpus_pipeline.settle(stage(spark, docs, small_dir), "test")
        assert docs.columns == before.columns, name
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > kept[3] > kept[0] / 2
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*docs.columns, "pieces", "n_pieces", "exact"]
    assert result.filter("not exact").count() == 0


def test_pipeline_carries_columns_with_clashing_names(spark, small_dir):
    extra = ["removed", "_removed", "_doc_id", "a.b", "row", "score", "size"]
    source = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs = source.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in extra])
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.settle(stage(spark, docs, small_dir), "test")
        assert docs.columns[: len(source.columns) + len(extra)] == [*source.columns, *extra], name
        right = [F.col(f"`{c}`") == F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in extra]
        assert docs.count() == docs.filter(F.expr("true") & right[0] & right[1] & right[2] & right[3] & right[4] & right[5] & right[6]).count() > 0, name
