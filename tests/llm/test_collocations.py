"""Phrase mining against a direct count over all phrases of all pieces."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import collocations as mined


def by_hand(rows, least, most):
    words, count = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lower):
            own = re.findall("[^\\x20\\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 6):
                count.update((lang, *own[k:k + size]) for k in range(len(own) - size + 1))
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *q) for p, a in frequent.items() for size in range(2, len(p) - 1)
              for k in range(1, len(p) - size + 1) if count[p[0], *(q := p[k:k + size])] <= a}
    out = []
    for (lang, *own), a in frequent.items():
        if (lang, *own) not in inside:
            score, _, left, right = min(
                (1000 * a * words[lang] // (x * y), k, x, y) for k in range(1, len(own))
                for x, y in [(count[lang, *own[:k]], count[lang, *own[k:]])])
            out.append((lang, -score, -a, " ".join(own).encode(), left, right, words[lang]))
    out.sort()
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right, n in out:
        seen[lang] += 1
        if seen[lang] <= most:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_direct_count(spark, seed):
    pick = random.Random(seed)
    letters = ["a", "B", "b", "cé", "d", "e", "f", " g"]
    rows = [("".join(pick.choice(letters) + pick.choice([" ", " ", " ", "\t", ". ", ",", "\n", "  "])
                     for _ in range(pick.randint(0, 60))), pick.choice(["en", "fr", None, "und", ""])) for _ in range(150)]
    rows += [(None, "en"), ("", "en"), (" . \n", "de"), ("New York City hall " * 9, "en"), ("x y " * 4000, "xx")] + [rows[0]] * 3
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("1 as key", "text", "lang", "'z' as word")
    got = [tuple(r) for r in mined.collocations(docs.repartition(5), 8, 40).collect()]
    assert sorted(got) == by_hand(rows, 8, 40)


def test_empty_table(spark):
    assert not mined.collocations(spark.createDataFrame([], "text string, lang string")).count()


def test_score_is_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([(3 * 10**12, 9 * 10**14, [7 * 10**12], [5 * 10**12 + 1])],
                                   "a long, words long, heads array<long>, tails array<long>")
    cut = counts.select(mined._cut_score(counts.heads, counts.tails, 2).alias("c")).first().c
    assert cut.score == 1000 * 3 * 10**12 * 9 * 10**14 // (7 * 10**12 * (5 * 10**12 + 1))


def test_tallies_flush_in_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(mined.tallied, "__defaults__", (50,))
    parts = ([np.array([k % 90], dtype=np.uint64), np.array([k % 90 + 1])] for k in range(1000))
    total = Counter()
    for batch in mined.tallied(parts, ["language"]):
        for row in batch.to_pylist():
            assert row["language"] == row["key"] + 1
            total[row["key"]] += row["n"]
    assert total == Counter(k % 90 for k in range(1000))
