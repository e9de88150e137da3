"""The conversation trie against a dictionary of all beginnings. The chat turns are made up for the test."""

import hashlib
import random

from shelfwise.llm.conversation_trie import conversation_trie


def by_hand(conversations):
    """Node values by beginning, from ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(conversations):
    return [(c, k, role, text, "extra") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string, key string"


def test_equals_a_dictionary_of_beginnings(spark):
    pick = random.Random(3)
    talks = {c: [(pick.choice(["user", "bot"]), pick.choice(["hi", "hé", "", "yes 😀"])) for _ in range(pick.randint(1, 6))]
             for c in range(-5, 150)}
    talks[500] = talks[501] = [("user", f"turn {k}") for k in range(70)]
    talks[502] = talks[500][:20] + [("bot", "other")]
    talks[503] = [("user", "alone")] * 40
    turns = spark.createDataFrame(rows_of(talks), SCHEMA)
    talks[900] = talks[901] = []
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert {tuple(r) for r in got.collect()} == by_hand(talks)


def test_odd_rows(spark):
    rows = [(1, None, None, "first", ""), (1, 5, "user", None, ""), (1, 5, "user", None, ""), (2, 0, "", "first", ""),
            (None, 0, "user", "of nobody", "")]
    talks = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]}
    assert {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == by_hand(talks)
    assert not conversation_trie(spark.createDataFrame([], SCHEMA)).count()


def test_ids_of_a_node_are_joined_over_blocks(spark):
    talks = {c: [("user", "same")] for c in range(65_530, 65_545)}
    assert {tuple(r) for r in conversation_trie(spark.createDataFrame(rows_of(talks), SCHEMA)).collect()} == by_hand(talks)
