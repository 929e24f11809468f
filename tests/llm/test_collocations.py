"""Phrase collocations against counting every phrase by hand."""

import random
import re
from collections import Counter

import pytest

from panelframe.llm import collocations

SCHEMA = "lang string, text string, words string, n long"


def by_hand(rows, least, top):
    count, total = Counter(), Counter()
    for lang, text, *_ in rows:
        lang = lang or "und"
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                count.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    inner = set()
    for (lang, words), a in found.items():
        for k in range(2, len(words)):
            inner |= {(lang, words[i : i + k]) for i in range(len(words) - k + 1) if 100 * a >= 80 * found[lang, words[i : i + k]]}
    ranked = []
    for (lang, words), a in found.items():
        if (lang, words) not in inner:
            score, k = min((2_000_000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k) for k in range(1, len(words)))
            ranked.append((lang, -score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(ranked):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(3)
    words = ["a", "b", "New", "york", "é", "\x01", "x-y", "zz"]
    rows = [(dice.choice(["en", "fr", None]), "".join(w + dice.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in dice.choices(words, k=40)), "w", 1) for _ in range(120)]
    rows += [("en", "one two three four " * 400, "w", 1), ("en", None, None, None), ("de", "", None, None), (None, "...", None, None)]
    return rows + rows[:5]


@pytest.mark.parametrize("block", [collocations.BLOCK, 50])
def test_equals_counting_by_hand(spark, rows, block, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    monkeypatch.setattr(collocations, "BLOCK", block)
    for least, top in ((5, 10_000), (30, 7)):
        found = [tuple(r) for r in collocations.collocations(docs, least=least, top=top).collect()]
        assert sorted(found) == sorted(by_hand(rows, least, top))


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_query_equals_counting_by_hand(spark, medium_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("lang", "text").collect()]
    found = [tuple(r) for r in collocations.run_collocations(spark, medium_dir).collect()]
    assert found and sorted(found) == sorted(by_hand(docs, 30, 2000))
