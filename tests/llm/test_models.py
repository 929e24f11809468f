"""Classifiers by accuracy on rows they did not see; learned rules and text statistics against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelframe.llm import quality_model, quality_rules, toxicity
from panelframe.llm.labels import held_out


def made_up_corpus(spark, documents, n=1200):
    """Invented prose; some texts are symbol junk (quality 0), some contain an invented insult with varying endings (toxic 1)."""
    dice = random.Random(5)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(dice.choice(("ta", "ri", "mo", "len", "os")) for _ in range(dice.randint(1, 4))) for _ in range(dice.randint(12, 200))]
        junk, toxic = dice.random() < 0.3, dice.random() < 0.3
        if junk:
            words = [w + dice.choice(("%%%", "&&&")) for w in words]
        if toxic:
            words[dice.randrange(len(words))] = "grobzak" + dice.choice(("", "ri", "mo", "len", "osta"))
        rows.append((i, " ".join(words)))
        labels.append((i, int(not junk), int(toxic)))
    return documents(*rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def corpus(spark, documents):
    return made_up_corpus(spark, documents)


@pytest.mark.parametrize(("scores", "column", "threshold"), [(quality_model.score_quality, "quality", 0.7), (toxicity.score_toxicity, "toxic", 0.3)])
def test_held_out_accuracy(corpus, documents, odd_rows, scores, column, threshold):
    docs, labels = corpus
    scored = scores(docs.unionByName(documents(*[(i and i + 10_000, t) for i, t, *_ in odd_rows])), labels)
    assert scored.count() == docs.count() + len(odd_rows)
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    unseen = scored.join(labels, "doc_id").filter(held_out())
    right = unseen.filter((F.col("score") >= threshold).cast("int") == F.col(column)).count()
    assert right / unseen.count() > 0.95


def test_a_rejected_text_takes_no_other_with_it(corpus, documents):
    """Made-up texts: good prose and symbol junk, without an id or with the same one."""
    docs, labels = corpus
    good, junk = "tarimo lenos rimo talen osta " * 12, "tarimo%%% lenos&&& rimo%%% talen&&& osta%%% " * 12
    odd = documents((None, good), (None, junk), (90_000, good), (90_000, junk))
    kept = quality_model.keep_good(docs.unionByName(odd), labels).filter("doc_id is null or doc_id = 90000")
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, good), (90_000, good)]


def test_classifiers_without_labels(corpus, documents, odd_rows):
    docs, none = documents(*odd_rows), corpus[1].limit(0)
    for scores in (quality_model.score_quality, toxicity.score_toxicity):
        assert len({r.score for r in scores(docs, none).collect()}) == 1


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_match_python(documents, odd_rows):
    dice = random.Random(3)
    rows = [(i, "".join(dice.choice(("a ", "b ", "é ", "\n", "a b a b a ", "#|", "\x0b")) for _ in range(dice.randrange(60)))) for i in range(100, 200)]
    rows += [r[:2] for r in odd_rows]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_rules.text_statistics(documents(*rows)).select("doc_id", *names).collect()
    assert sorted((r[0] or -1, *r[1:]) for r in found) == sorted((i or -1, *statistics(t)) for i, t in rows)


def test_rules_find_the_planted_condition(corpus):
    docs, labels = corpus
    stats = quality_rules.text_statistics(docs)
    rules = quality_rules.learn_rules(stats.join(labels.select("doc_id", (1 - F.col("quality")).alias("bad")), "doc_id"))
    assert [c.measure for c in rules[0]] == ["symbol_share"] and rules[0][0].above
    judged = stats.withColumn("bad", quality_rules.verdict(rules).isNotNull()).join(labels, "doc_id")
    assert judged.filter(F.col("bad") == (F.col("quality") == 1)).count() == 0


def test_no_rules_without_bad_examples(corpus):
    docs, labels = corpus
    good = quality_rules.text_statistics(docs).withColumn("bad", F.lit(0))
    assert quality_rules.learn_rules(good) == [] == quality_rules.learn_rules(good.limit(0))
