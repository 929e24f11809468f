"""The conversation trie against one built with dictionaries.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from panelframe.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, part int"


def by_hand(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    dice = random.Random(5)
    made = {i: [(dice.choice("ua"), dice.choice(["x", "yy", ""])) for _ in range(dice.randint(1, 6))] for i in range(-3, 60)}
    made |= dict.fromkeys(range(100, 140), [("u", "same"), ("a", "copy")])
    long = [("u", f"turn {i}") for i in range(70)]
    return made | {200: long, 201: [*long[:40], ("a", "other")], 202: long}


@pytest.mark.parametrize("small", [10_000, 6])
def test_equals_a_trie_of_dictionaries(spark, conversations, small):
    rows = [(i, t, r or None, x or None, "d", 1) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 1, "u", "x", None, None)]
    silent = spark.createDataFrame([(500,), (None,), (501,), (500,), (3,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, TURNS).repartition(5), silent, small).collect()
    key = lambda row: (row[1], row[0])
    assert sorted(map(tuple, found), key=key) == sorted(by_hand(conversations | {500: [], 501: []}), key=key)


def test_order_of_turns_and_repeated_rows(spark):
    rows = [(1, 2, "u", "c", "", 0), (1, None, "u", "a", "", 0), (1, 1, "u", "b", "", 0), (1, 1, "u", "b", "", 0), (2, 7, "u", "a", "", 0)]
    found = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    want = by_hand({1: [("u", x) for x in "abbc"], 2: [("u", "a")]})
    assert {tuple(r) for r in found} == set(want)


def test_no_turns_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
