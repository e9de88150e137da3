"""Similarity joins against brute force."""

import random
import re

import numpy as np

from shelfwise.llm import nearest, shingle_join
from shelfwise.llm.nearest import near_vectors
from shelfwise.llm.shingle_join import drop_near_duplicates, near_duplicate_components


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_shingle_join_matches_brute_force(spark, documents):
    chance = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = ["", None, " \t\n", "one two", "One TWO", "É a", "é a", "x " * 30000]
    for _ in range(30):
        base = chance.choices(words, k=chance.choice([4, 5, 30, 120, 300]))
        texts.append(" ".join(base))
        for _ in range(4):  # edits on both sides of the threshold, and repeated rows
            copy = list(base)
            for _ in range(chance.randrange(0, 1 + len(base) // 20)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
    docs = documents(texts)
    sets = [shingle_set(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(range(len(sets)), linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs).collect()}
    assert got == {k: (len(s), expected[k]) for k, s in enumerate(sets)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_shingle_join_of_an_empty_table(spark, documents):
    assert near_duplicate_components(documents(["a"]).limit(0)).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = sorted(near_duplicate_components(docs).collect(), key=str)
    assert [r.component_id for r in got] == [1, 1, 1, None]
    assert len(drop_near_duplicates(docs).collect()) == 2


def test_vectors_match_brute_force(spark):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(60, 16))
    rows = [c + chance.normal(scale=s, size=16) for c in centres for s in (0, 0, 0.1, 0.2, 0.3)]
    vectors = [[float(np.float32(x)) for x in r] for r in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = components(range(len(table.collect())), [(a, b) for a, b in zip(*np.nonzero(near), strict=True) if a != b])
    links = [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert got == {k: (links[k], expected[k], k == expected[k]) for k in expected}
    assert near_vectors(table.limit(0)).collect() == []


def test_all_links_of_a_large_group_of_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)  # trees as deep as those of a much larger table
    chance = np.random.default_rng(5)
    rows = chance.normal(size=16) + chance.normal(scale=0.1, size=(1000, 16))
    rows = rows.astype(np.float32)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
    assert sum(got.values()) >= 0.9999 * expected.sum() > 1e5


def test_large_groups_are_split_around_their_largest_component(spark, documents, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP_BLOCK", 8)
    chance = random.Random(8)
    words = [f"w{k}" for k in range(5000)]
    shared = chance.choices(words, k=80)
    texts = [" ".join([*shared, *chance.choices(words, k=size)]) for size in (25, 29, 120) for _ in range(30)]
    texts += [" ".join([*shared, *(f"v{k}" for k in range(n))]) for n in range(30)]
    sets = [shingle_set(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r.doc_id: r.component_id for r in near_duplicate_components(documents(texts)).collect()}
    assert got == components(range(len(sets)), linked)
