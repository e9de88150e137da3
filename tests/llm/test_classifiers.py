"""Classifiers by held-out accuracy on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm import language, quality, toxicity

ALPHABETS = {"xx": "abcde", "yy": "vwxyz", "zz": "éèàùç"}


def text(chance, letters, words=40):
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(words))


def scored(spark, texts, column):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score for r in table.select("doc_id", column.alias("score")).orderBy("doc_id").collect()]


def test_quality_tells_repeats_and_shouting_from_prose(spark):
    chance = random.Random(1)

    def sample(good):
        words = text(chance, "abcdefghij", 60)
        return words.capitalize() + "." if good else (words.upper() + "!!" if chance.random() < 0.5 else words[:9] * 40)
    labelled = [(sample(k % 2), k % 2) for k in range(300)]
    model = quality.fit_quality(spark.createDataFrame(labelled, "text string, label int"))
    tested = [sample(k % 2) for k in range(100)]
    scores = scored(spark, [*tested, None, "", "x" * 100000], quality.quality_score(spark, model))
    assert np.mean([(s >= 0.5) == k % 2 for k, s in enumerate(scores[:100])]) > 0.97
    assert all(0 <= s <= 1 for s in scores)
    nothing = quality.fit_quality(spark.createDataFrame([], "text string, label int"))
    assert scored(spark, ["a"], quality.quality_score(spark, nothing)) == [0.5]


def test_quality_tells_wording_of_the_same_form(spark):
    chance = random.Random(6)
    common, good, poor = (text(chance, "abcdefghij", n).split() for n in (300, 60, 60))

    def sample(label):
        return " ".join(chance.choices(common, k=45) + chance.choices(good if label else poor, k=15))
    labelled = [(sample(k % 2), k % 2) for k in range(600)]
    model = quality.fit_quality(spark.createDataFrame(labelled, "text string, label int"))
    scores = scored(spark, [sample(k % 2) for k in range(200)], quality.quality_score(spark, model))
    assert np.mean([(s >= 0.5) == k % 2 for k, s in enumerate(scores)]) > 0.95


def test_toxicity_knows_words_by_their_beginnings(spark):
    chance = random.Random(2)

    def sample(toxic):
        words = text(chance, "abcdefghij", 60).split()
        if toxic:  # an invented stem with any ending
            words[chance.randrange(60)] = "zzork" + "".join(chance.choices("abcdefghij", k=3))
        return " ".join(words)
    labelled = [(sample(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "text string, label int"))
    scores = scored(spark, [*[sample(k % 4 == 0) for k in range(100)], None, ""], toxicity.toxicity_score(spark, model))
    assert np.mean([(s >= 0.3) == (k % 4 == 0) for k, s in enumerate(scores[:100])]) > 0.97
    assert scores[100] == scores[101] < 0.5


def test_pairs_of_terms_count(spark):
    """Neither word is toxic by itself; together they are."""
    chance = np.random.default_rng(4)
    texts, labels = [], []
    for _ in range(1200):
        one, two = (int(x) for x in chance.integers(0, 2, 2))
        texts.append(" ".join(["insult"] * one + ["group"] * two + ["other"]))
        labels.append(int(one == two))
    terms, at = toxicity.text_terms(pa.array(texts))
    model = toxicity.FactorizationMachine.fit(terms, at, np.array(labels))
    assert np.mean((model.score(terms, at) >= 0.5) == np.array(labels)) > 0.95


def test_language_slopes_match_the_loss():
    chance = np.random.default_rng(0)
    network = language.LanguageNetwork.untrained(["a", "b", "c"], chance)
    batch, labels = chance.integers(97, 120, (5, 4)), np.array([0, 1, 2, 1])
    for values, slope in zip(network.parameters(), network.loss_slopes(batch, labels)[0], strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle, loss = values[at], []
        for step in (0.01, -0.01):
            values[at] = middle + step
            loss.append(network.loss_slopes(batch, labels)[1])
        values[at] = middle
        assert abs((loss[0] - loss[1]) / 0.02 - slope[at]) < 1e-3


def test_language_of_held_out_texts(spark):
    chance = random.Random(3)
    rows = [(text(chance, letters), lang) for lang, letters in ALPHABETS.items() for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, "xx"), ("123", "yy"), ("abc", None)], "text string, lang string")
    network = language.fit_language(docs)
    tested = [(text(chance, letters, n), lang) for lang, letters in ALPHABETS.items() for n in (3, 30, 3000)]
    column = language.language_of(spark, network, F.col("text"))
    found = spark.createDataFrame([*tested, (None, "und"), ("12 ?", "und"), ("", "und")], docs.schema).select(
        "lang", column.alias("p")).collect()
    assert [r.p.lang for r in found] == [r.lang for r in found]
    assert all(0 <= r.p.score <= 1 for r in found)


def test_languages_of_few_texts_with_many_copies_are_learned(spark):
    chance = random.Random(7)
    few = spark.createDataFrame([(text(chance, "abcde"), f"l{k}") for k in range(6)], "text string, lang string")
    network = language.fit_language(few.crossJoin(spark.range(4000)).select("text", "lang"))
    assert network.languages == [f"l{k}" for k in range(6)]
