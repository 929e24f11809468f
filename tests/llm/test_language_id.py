"""Language identification: exact code lengths, and held-out accuracy on texts made up for the test."""

import random

import numpy as np
import pytest

from panelframe.llm import language_id
from panelframe.llm.labels import held_out

#: Words of three made-up languages.
WORDS = {"aa": ["kata", "mala", "anta", "tala"], "bb": ["grzt", "strp", "zgrk", "prst"], "cc": ["ééli", "ölü", "iléé", "lüli"]}
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    dice = random.Random(1)
    rows = [(i, " ".join(dice.choices(WORDS[lang], k=12)), lang, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(900, None, "aa", None), (901, "", "bb", None), (902, "12 34 !?", "cc", None), (None, "kata mala tala", None, None)]
    rows += [(903, "kata mala " * 60_000, None, None), (904, "strp prst", None, None), (904, "strp prst", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_predicts_held_out_documents_and_marks_texts_without_letters(docs):
    found = language_id.predict_languages(docs)
    assert found.count() == docs.count()
    known = docs.filter(held_out() & docs.lang.isNotNull() & language_id.has_letter()).select("doc_id", "lang").join(found, "doc_id").collect()
    assert len(known) > 20 and all(r.lang == r.lang_pred and r.score > 0.9 for r in known)
    rest = {r.doc_id: (r.lang_pred, r.score) for r in found.filter("doc_id is null or doc_id >= 900").collect()}
    assert rest[900] == rest[901] == rest[902] == ("und", 0.0)
    assert rest[None][0] == rest[903][0] == "aa" and rest[904][0] == "bb"


def test_no_language_is_known_without_labels(spark):
    assert language_id.predict_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    unlabelled = spark.createDataFrame([(1, "kata", None, None)], SCHEMA)
    assert [tuple(r) for r in language_id.predict_languages(unlabelled).collect()] == [(1, "und", 0.0)]


def escape_by_hand(text: bytes, history: bytes, byte: int) -> float:
    """Probability of ``byte`` after ``history`` by the definition, counting in the text itself."""
    padded, p, ruled_out = b"    " + text, 1.0, set()
    for length in range(language_id.ORDER, -1, -1):
        context = history[len(history) - length :]
        follow = [padded[i] for i in range(4, len(padded)) if padded[i - length : i] == context]
        open_ = [b for b in follow if b not in ruled_out]
        if open_:
            whole = len(open_) + len(set(open_))
            if byte in open_:
                return p * open_.count(byte) / whole
            p *= len(set(open_)) / whole
            ruled_out |= set(open_)
    return p / (256 - len(ruled_out))


def test_code_lengths_follow_the_definition_and_sum_to_one():
    text = b"abracadabra abra cadabra"
    grams = np.concatenate([g[s[0] : e[0]] for _, s, e, g in language_id.gram_blocks([text])])
    tree = language_id.context_tree(*np.unique(grams, return_counts=True))
    for history in (b"abra", b" cad", b"xxab", b"zzzz", b"    "):
        gram = np.array([int.from_bytes(history + bytes([b]), "big") for b in range(256)])
        share = 2.0 ** -language_id.code_lengths(tree, gram)
        assert share.sum() == pytest.approx(1)
        assert share == pytest.approx([escape_by_hand(text, history, b) for b in range(256)])


def test_a_text_costs_the_same_in_any_blocks(docs, monkeypatch):
    languages = language_id.learn_languages(docs)
    texts = [b"kata strp", b"", None, "ééli qqq ".encode() * 50, b"x"]
    whole = languages.totals(texts)
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert (languages.totals(texts) == whole).all()


def test_the_query_keeps_every_document(spark, small_dir):
    rows = language_id.run_language_id(spark, small_dir)
    assert rows.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang", held_out().alias("expected"))
    both = rows.join(truth, "doc_id").collect()
    assert len(both) == truth.count() and all(r.held_out == r.expected for r in both)
    assert sum(r.lang == r.lang_pred for r in both if r.held_out) >= 0.95 * sum(r.held_out for r in both)
