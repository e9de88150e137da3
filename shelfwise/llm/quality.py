"""Quality classifier: nearest neighbours in a latent-semantic space.

Quality shows in how a text is put together more than in what it is about:
tables and symbol runs, shouting, words or whole passages said again and
again. The terms of a text are therefore the shapes of its words, pairs of
neighbouring shapes, repeats and coarse repetition rates, beside the words
themselves. A singular value decomposition of the labelled texts' term
weights gives the latent space. Every document's vector is compared with
every labelled vector, and the nearest ones vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labels import in_fold, labelled_texts
from shelfwise.llm.words import Words, buffers, mix, powers, scan, shingles, slices

SHAPES, WORDS = 1024, 1024
BUCKETS = SHAPES + WORDS
RATE_STEPS, RATE_WEIGHT = 12, 0.6
DIMENSIONS = 32
NEIGHBOURS, SHARPNESS = 15, 8
LABELLED_ROWS = 6000
BLOCK_ROWS = 512

_SHAPES = np.arange(256, dtype=np.uint64) + np.uint64(1)
_SHAPES[48:58] = 48
_SHAPES[97:123] = _SHAPES[128:] = 97


def word_shapes(words: Words, original: np.ndarray) -> np.ndarray:
    """A hash of each word's form: runs of capitals, small letters, digits and single symbols."""
    kind = _SHAPES.copy()
    kind[65:91] = 65
    kind = kind[original]
    turn = np.ones(len(kind) + 1, dtype=bool)
    turn[1:-1] = kind[1:] != kind[:-1]
    turn[words.start] = True
    run = np.cumsum(turn[:-1])
    up, down = powers(len(kind) + 2)
    sums = np.zeros(len(kind) + 1, dtype=np.uint64)
    np.cumsum(np.where(turn[:-1], mix(kind) * up[run], np.uint64(0)), out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * down[run[words.start]])


def _steps(rate: np.ndarray) -> np.ndarray:
    """A rate from 0 to 1 as weights on the two nearest of a few steps."""
    at = np.clip(rate, 0, 1) * (RATE_STEPS - 1)
    return np.maximum(0, 1 - np.abs(at[:, None] - np.arange(RATE_STEPS))) * RATE_WEIGHT


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row of term weights per text."""
    words = scan(texts)
    n, doc, count = words.rows, words.doc, np.diff(words.first)
    many = np.maximum(count, 1)
    shape = word_shapes(words, buffers(texts)[0])
    within = doc[1:] == doc[:-1]
    pair = mix(shape[1:] * np.uint64(3) + shape[:-1])[within]
    word = words.hashes()
    cell = np.concatenate([doc, doc[1:][within], doc]) * BUCKETS + np.concatenate(
        [np.concatenate([shape, pair]) % np.uint64(SHAPES), word % np.uint64(WORDS) + np.uint64(SHAPES)]).astype(np.int64)
    terms = np.bincount(cell, minlength=n * BUCKETS).reshape(n, BUCKETS) / many[:, None]
    again = np.bincount(doc[1:][within], weights=(word[1:] == word[:-1])[within], minlength=n) / many
    passages = np.diff(shingles(words, 5)[1]) / np.maximum(count - 4, 1)
    variety = np.diff(shingles(words, 1)[1]) / many
    length = np.log1p(count) / 12
    return np.concatenate([np.sqrt(terms), _steps(again), _steps(1 - passages), _steps(variety), _steps(length)],
                          axis=1).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Labelled vectors of the latent space and the way into it."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray) -> Neighbours:
        """Learn from one row of weights per text. The rows are scaled in place, as they are large."""
        seen = np.count_nonzero(weights, axis=0)
        rarity = np.log((1 + len(weights)) / (1 + seen)).astype(np.float32)
        rarity[BUCKETS:] = 1
        weights *= rarity
        weights /= np.maximum(np.sqrt(np.einsum("ij,ij->i", weights, weights)), 1e-9)[:, None]
        axes = np.linalg.eigh(weights.T @ weights)[1][:, -DIMENSIONS:].copy()
        return cls(rarity, axes, _unit(weights @ axes), labels.astype(np.float32))

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest labelled vectors, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        out = []
        for at in range(0, len(weights), BLOCK_ROWS):
            rows = _unit(_unit(weights[at:at + BLOCK_ROWS] * self.rarity) @ self.axes)
            cosine = rows @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6) ** SHARPNESS
            out.append((vote * self.labels[near]).sum(axis=1) / vote.sum(axis=1))
        return np.clip(np.concatenate(out), 0, 1).astype(np.float64)


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            cells, weights = [], []
            for row in term_weights(part.column("text")):
                cells.append(np.flatnonzero(row).astype(np.uint16).tobytes())
                weights.append(row[row != 0].tobytes())
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(cells, pa.binary()), pa.array(
                weights, pa.binary())], ["label", "cells", "weights"])


def fit_quality(labelled: DataFrame) -> Neighbours:
    """Learn from ``text`` and ``label`` (0 or 1); the term weights of at most LABELLED_ROWS rows reach the driver."""
    rows = labelled.select("text", "label").mapInArrow(_weigh, "label int, cells binary, weights binary").limit(
        LABELLED_ROWS).toArrow()
    weights = np.zeros((rows.num_rows, BUCKETS + 4 * RATE_STEPS), dtype=np.float32)
    for row, cells, values in zip(weights, rows.column("cells"), rows.column("weights"), strict=True):
        row[np.frombuffer(cells.as_buffer(), dtype=np.uint16)] = np.frombuffer(values.as_buffer(), dtype=np.float32)
    labels = rows.column("label").to_numpy()
    del rows
    return Neighbours.fit(weights, labels)


def quality_score(spark: SparkSession, model: Neighbours, text: Column | str = "text") -> Column:
    """Likelihood from 0 to 1 that a text is of good quality; null and empty texts are scored like any other."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(term_weights(p.column("text"))) for p in slices(pa.table({"text": texts}))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col(text) if isinstance(text, str) else text)


def train_quality(spark: SparkSession, docs: DataFrame, root: str) -> Neighbours:
    """Fit on the documents that ``labels`` marks, without the fold kept for measuring."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return fit_quality(labelled_texts(docs, labels, "quality", ~in_fold("doc_id", 3, 1), LABELLED_ROWS))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good)."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    score = quality_score(spark, train_quality(spark, docs, root))
    return docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
