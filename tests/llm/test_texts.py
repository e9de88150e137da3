"""Tokens, fingerprints, personal data and mixing against plain Python."""

import base64
import hashlib
import re

import pytest

from shelfwise.llm import byte_bpe, fingerprints, mixing, privacy

ODD_TEXTS = ["", None, "a", "it's  12½ 日本語 😀\x1c\x1d \x85\xa0 x  ", "<unk> ⁇ <|endoftext|>", "a" * 3000, " " * 900 + "x",
             "\r\n\t word" * 5000, "same text here", "same text here"]


def test_tokens_equal_tiktoken_and_decode(spark, documents, rank_file):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.tokenise(documents(ODD_TEXTS), byte_bpe.Vocabulary.load(rank_file)).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_fingerprints_follow_the_next_document(spark, documents):
    texts = [t or "" for t in ODD_TEXTS]
    got = sorted(fingerprints.fingerprint_edits(documents(ODD_TEXTS)).collect(), key=lambda r: r.doc_id)
    assert [r.n_chars for r in got] == [len(t) for t in texts]
    assert [r.edited for r in got] == [
        t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert got[8].fingerprint == got[9].fingerprint and got[8].near_next == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprints.fingerprint_edits(documents(["a"])).first().near_next == 1


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


# Made-up addresses and numbers, written to try the patterns' edges.
PERSONAL = ["a@b.c_d@e.f x@y.z.@q.w", "1.2.3.4.5.6.7.8 256.1.1.1 00001.2.3.255 1.2.3.4567", "+1((((", "", None,
            "é😀 4111 1111-1111 1111 x +1 (413) 555-8810. ++12345678", "1.2.3.4 " * 700 + "😀 a@b.cc", "a" * 50000 + "@",
            "1-" * 30000 + "1", "x@a" + ".a" * 20000]
# One made-up nickname beside one address, in different surroundings.
NAMED = [f"{a} one two three four Qorvath zork@mail.example six seven eight nine {b}"
         for a, b in (("red", "cat"), ("green", "dog"), ("blue", "cow"), ("pink", "hen"))]


def test_personal_spans(spark, documents):
    texts = PERSONAL + NAMED + ["Qorvath wrote this"] + [f"filler text number {k}" for k in range(30)]
    docs = documents(texts)
    for r in privacy.personal_spans(docs).collect():
        text = texts[r.doc_id] or ""
        expected = [(k, m.start(), m.end()) for k in PLAIN for m in re.finditer(PLAIN[k], text) if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] == expected
        assert ("Qorvath" in text) == ("Qorvath" in [s.value for s in r.spans if s.kind == "term"])
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns
    after = {r.doc_id: r.text for r in clean.collect()}
    assert after[4] is None and after[2] == "+1((((" and after[3] == ""
    assert after[5] == "é😀 [CARD] x [PHONE]. +[PHONE]"
    assert after[len(PERSONAL) + len(NAMED)] == "[NAME] wrote this"
    assert after[len(texts) - 1] == texts[-1]


def removed(spark, documents, texts):
    """Names removed from texts that stand among others without personal data."""
    filler = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)} stands in unrelated filler" for k in range(400)]
    rows = privacy.personal_spans(documents(texts + filler)).where(f"doc_id < {len(texts)}").orderBy("doc_id").collect()
    return [[s.value for s in r.spans if s.kind == "term"] for r in rows]


# Texts, names and addresses below are made up for the test.
BODIES = ["rain fell on the old harbour all night", "seven ships carried copper to market", "a quiet garden grows behind that wall",
          "music filled every room of our house", "winter came early in those mountains"]


def test_names_count_by_documents_wherever_they_stand(spark, documents):
    # The address always ends the text, the name is short and stands far away.
    texts = [f"Bo {body} {body[::-1]} {body} zork@mail.example" for body in BODIES]
    assert all("Bo" in names for names in removed(spark, documents, texts))


def test_copies_of_a_text_do_not_hide_a_name(spark, documents):
    texts = [f"{body} Qorvath zork@mail.example" for body in BODIES]
    long = " ".join(BODIES) + " Qorvath zork@mail.example"
    near = [f"{long} {chr(97 + k % 26)}{chr(97 + k // 26)}x" for k in range(60)]
    assert all("Qorvath" in names for names in removed(spark, documents, texts + texts[:1] * 60 + near))
    # Near copies alone are one piece of evidence.
    assert removed(spark, documents, near) == [[]] * 60


def shares(sizes):
    """Targets by resharing the excess again and again."""
    weight = {s: 1 + k % 3 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in open_)
        open_ = {s for s in open_ if target[s] < 3 * sizes[s]}
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
    return target


def test_mixing_reaches_its_targets(spark):
    rows = [(k, "w " * (1 + k * 7 % 90), source) for k, source in enumerate(["a"] * 900 + ["b"] * 60 + ["c"] * 9 + [None] * 40)]
    rows += [(5000, None, "a"), (5001, "", "b"), (5001, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.copies(docs.select("doc_id", "source", mixing.text_size(docs.text).alias("size"))).collect()
    size, taken, target = {}, {}, {}
    for r in plan:
        size[r.source] = size.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and len(plan) == len(rows)
    expected = shares(size)
    for source in size:
        assert abs(target[source] - expected[source]) < 1e-6
        assert abs(taken[source] - target[source]) <= 2 * 90
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)
    again = hashlib.sha256(str(sorted(map(str, mixed.collect()))).encode()).digest()
    assert again == hashlib.sha256(str(sorted(map(str, mixing.mix(docs).collect()))).encode()).digest()
    assert mixing.mix(docs.limit(0)).count() == 0
