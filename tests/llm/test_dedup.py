"""Exact, near and line deduplication against plain Python versions."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelframe.llm import exact_dedup, line_dedup, near_dedup
from panelframe.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups_keep_the_largest_id(documents, odd_rows):
    docs = documents(*odd_rows, (7, "ÄB"), (8, "Äb"), (9, "äb"))
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (None, None, 1, True), (4, 6, 3, False), (6, 6, 3, True)} <= found
    assert {(7, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True)} <= found
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_index_updates_match_a_fresh_index(spark):
    rows = [(i, bytes([i % 40]) * 32) for i in range(200)]
    table = lambda part: spark.createDataFrame(part, "doc_id long, digest binary")
    gone = [bytes([7]) * 32, bytes([8]) * 32, b"unknown digest, ignored........."]
    stored = exact_dedup.update_index(table(rows[:120]))
    removed = spark.createDataFrame([(g,) for g in gone], "digest binary")
    updated = exact_dedup.update_index(table(rows[120:]), stored, removed)
    live = [r for i, r in enumerate(rows) if i >= 120 or r[1] not in gone]
    expected = {bytes(d): (max(i for i, x in live if x == d), sum(x == d for _, x in live)) for _, d in live}
    assert {bytes(r.digest): (r.keep_id, r.group_size) for r in updated.collect()} == expected


@settings(max_examples=20, deadline=None)
@given(st.integers(1, 5000), st.integers(0, 1000))
def test_cuckoo_filter_has_no_false_negatives(n, seed):
    hashes = np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
    table = exact_dedup.CuckooFilter(n)
    if table.insert(hashes):
        assert table.contains(hashes).all()
        table.delete(hashes[: n // 2])
        assert table.contains(hashes[n // 2 :]).all()
        assert (table.table > 0).sum() == n - n // 2


def test_small_filter_overflows():
    assert not exact_dedup.CuckooFilter(16).insert(np.arange(1000, dtype=np.uint64) << np.uint64(40))


def brute_force_components(rows, k, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies(seed, n_groups=12, copies=9):
    """Texts with copies at all distances around the threshold, one group with many."""
    dice = random.Random(seed)
    rows = []
    for group in range(n_groups):
        base = [f"w{dice.randrange(3000)}" for _ in range(dice.choice((3, 12, 60, 200)))]
        for _ in range(40 if group == 0 else copies):
            rows.append((len(rows), " ".join(w if dice.random() > dice.choice((0, 0.01, 0.03, 0.06)) else f"x{dice.randrange(9999)}" for w in base)))
    return rows


def test_near_duplicates_match_brute_force(documents):
    for k, rows in ((4, edited_copies(1)), (5, edited_copies(2))):
        found = near_dedup.near_duplicates(documents(*rows), k=k)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force_components(rows, k, 80)


def test_blocks_find_the_same_links_as_pairs(documents, monkeypatch):
    rows = edited_copies(3)
    monkeypatch.setattr(near_dedup, "SMALL_GROUP", 1)
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    found = near_dedup.near_duplicates(documents(*rows), k=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force_components(rows, 4, 80)


def test_near_duplicates_of_odd_rows(documents, odd_rows):
    found = sorted((r.doc_id or -1, r.component_id) for r in near_dedup.near_duplicates(documents(*odd_rows)).collect())
    assert found == [(-1, None), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5), (6, 4)]
    kept = near_dedup.drop_near_duplicates(documents(*odd_rows))
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 2, 3, 4, 4, 5]
    assert near_dedup.near_duplicates(documents()).count() == 0


def test_sketches_estimate_similarity():
    values = np.arange(3000, dtype=np.uint64)
    owner = np.repeat([0, 1], 2000)
    a, b = near_dedup.sketches(owner, np.concatenate([values[:2000], values[1000:]]), 2)
    assert abs((a == b).mean() - 1 / 3) < 0.12
    assert (near_dedup.sketches(np.zeros(1, dtype=int), values[:1], 1) < np.iinfo(np.uint64).max).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_repeated_passages_go_and_every_line_survives(documents):
    docs = documents((1, "a a\nb b\nc c\nd"), (2, "x\na a\n\n b b\nc c\nd\ny"), (3, "a a\nb b"), (4, "q\nq\nq\nq\nq"), (5, None), (5, ""))
    found = {(r.doc_id, r.text): r.removed for r in line_dedup.without_repeats(docs).collect()}
    assert found == {(1, "a a\nb b\nc c\nd"): [], (2, "x\n\ny"): [1, 3, 4, 5], (3, "a a\nb b"): [], (4, "q"): [1, 2, 3, 4], (5, None): [], (5, ""): []}


def test_line_dedup_keeps_odd_rows_and_columns(documents, odd_rows):
    docs = documents(*odd_rows)
    cleaned = line_dedup.without_repeats(docs)
    assert cleaned.columns == [*docs.columns, "removed"]
    assert sorted(map(str, cleaned.drop("removed").collect())) == sorted(map(str, docs.collect()))


def test_passage_is_found_in_lines_and_in_a_paragraph(documents):
    """Made-up sentences: the same eight stand in lines of two each in one text, in a paragraph in the others."""
    names = "abcdefgh"
    sentence = lambda name: " ".join(f"{name}word{i}" for i in range(9)) + "."
    lines = "\n".join(sentence(a) + " " + sentence(b) for a, b in zip(names[::2], names[1::2], strict=True))
    paragraph = " ".join(map(sentence, ["x", *names, "y"]))
    found = {r.doc_id: r.text for r in line_dedup.without_repeats(documents((1, lines), (2, paragraph), (3, paragraph.replace("xword", "z")))).collect()}
    assert found[1] == lines
    assert found[2].split() == (sentence("x") + " " + sentence("y")).split()
    assert found[3].split() == sentence("x").replace("xword", "z").split()


def test_repeated_passage_inside_a_paragraph_goes(documents):
    """The texts are made up: invented sentences, of which six in a row (60 words) stand in two different paragraphs."""
    sentence = lambda name: " ".join(f"{name}word{i}" for i in range(10)) + ". "
    passage = "".join(map(sentence, "abcdef"))
    first, second = sentence("u") + passage + sentence("v"), sentence("x") + passage + sentence("y")
    cleaned = line_dedup.without_repeats(documents((1, first), (2, "Title\n" + second + "\nend"), (3, sentence("z") * 2)))
    found = {r.doc_id: (r.text, r.removed) for r in cleaned.collect()}
    assert found[1] == (first, []) and found[3] == (sentence("z") * 2, [])
    assert found[2] == ("Title\n" + sentence("x") + sentence("y") + "\nend", [2, 3, 4, 5, 6, 7])


def test_lower_similarity_is_refused(documents):
    with pytest.raises(ValueError, match="80%"):
        near_dedup.near_duplicates(documents(), percent=60)
