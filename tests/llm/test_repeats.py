"""Repeated passages against a comparison of all starts."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import repeats


def by_hand(texts, span):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + span] for t in raw for k in range(len(t) - span + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t) + 2, dtype=bool)
        for k in range(len(t) - span + 1):
            if seen[t[k:k + span]] > 1:
                gone[k + 1:k + span + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        out.append((len(t), [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)],
                    bytes(b for k, b in enumerate(t) if not gone[k + 1])))
    return out


def removed(spark, texts, span):
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, anchor long")
    rows = sorted(repeats.remove_repeats(docs.repartition(3), span).collect(), key=lambda r: r.doc_id)
    return [(r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in rows]


def odd_texts(seed):
    pick = random.Random(seed)
    letters = "abcdé \0"
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 200))) for _ in range(60)]
    shared = ["".join(pick.choices(letters, k=pick.randint(10, 60))) for _ in range(8)]
    texts += ["".join(pick.choice([*shared, *pick.choices(letters, k=30)]) for _ in range(12)) for _ in range(60)]
    return [*texts, None, "", "a" * 300, "ab" * 40, texts[5], texts[5], texts[70], "z" * 15, "y" * 16, "y" * 16]


@pytest.mark.parametrize("most", [repeats.MOST_PIECES, 3])
def test_equals_a_comparison_of_all_starts(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_PIECES", most)
    assert removed(spark, odd_texts(most), 16) == by_hand(odd_texts(most), 16)


def test_long_texts_are_scanned_in_parts(spark):
    pick = random.Random(5)
    shared = "".join(pick.choices("abcdefgh", k=1200))
    long = "".join(pick.choices("abcdefgh", k=(1 << 20) - 500)) + shared + "".join(pick.choices("abcdefgh", k=5000))
    texts = [long, "x" + shared[:900] + "y", shared[901:], ""]
    assert removed(spark, texts, 400) == by_hand(texts, 400)


def test_transform_alone():
    texts, lead = [b"xxhello world", b"hello world!", b"ahello w"], np.array([2, 0, 1])
    starts = np.array([len(t) - 4 for t in texts])
    found = repeats.transform(texts, lead, starts, 5)
    assert [np.flatnonzero(row).tolist() for row in found] == [list(range(2, 9)), list(range(2, 9)), [2, 3, 4]]


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert not repeats.remove_repeats(spark.createDataFrame([], schema)).count()
    docs = spark.createDataFrame([(None, "q" * 8 + "abcdefghijklmnop"), (None, "abcdefghijklmnop"), (4, None), (4, "r" * 5)], schema)
    assert sorted(bytes(r.kept) for r in repeats.remove_repeats(docs, 12).collect()) == [b"", b"", b"q" * 8, b"r" * 5]
