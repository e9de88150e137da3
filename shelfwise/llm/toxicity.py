"""Toxicity classifier: a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed into buckets.
The machine scores each term by itself and every pair of terms by the
product of their factors, so it learns that an insult beside a group's name
weighs more than either alone. Word beginnings let it recognise forms of a
word that no labelled text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labels import in_fold, labelled_texts
from shelfwise.llm.words import NOT_TERM, mix, scan, slices

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
LABELLED_ROWS = 12000
LEAN, LEAST_TEXTS, COMMON = 4.0, 3, 0.2
FACTORS = 4
STEPS, BATCH_ROWS, RATE, SHRINK = 800, 128, 0.1, 1e-4


def telling_terms(terms: np.ndarray, at: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Buckets worth learning.

    A term is kept when its texts lean to one label by LEAN standard
    deviations, or when it is common enough for its pairs to be learned. The
    many rare terms without a lean would only add noise to long texts.
    """
    toxic = np.repeat(labels, np.diff(at))
    texts = np.bincount(terms, minlength=BUCKETS)
    share = labels.mean() if len(labels) else 0.0
    spread = np.sqrt(np.maximum(texts * share * (1 - share), 1e-9))
    lean = np.abs(np.bincount(terms, weights=toxic, minlength=BUCKETS) - texts * share) / spread
    return np.flatnonzero((texts >= LEAST_TEXTS) & ((lean >= LEAN) | (texts >= COMMON * len(labels))))


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct terms, and the offsets of the texts."""
    words = scan(texts, NOT_TERM)
    length = words.end - words.start
    doc, term = [words.doc], [words.hashes()]
    for size in BEGINNINGS:
        longer = length >= size
        doc.append(words.doc[longer])
        term.append(mix(words.hashes(size)[longer] + np.uint64(size)))
    cell = np.unique(np.concatenate(doc) * BUCKETS + (np.concatenate(term) % np.uint64(BUCKETS)).astype(np.int64))
    return cell % BUCKETS, np.searchsorted(cell, np.arange(words.rows + 1) * BUCKETS)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of runs of rows; empty runs give zero."""
    out = np.zeros((len(at) - 1, values.shape[1]), dtype=values.dtype)
    full = at[1:] > at[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, at[:-1][full], axis=0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class FactorizationMachine:
    """``table`` holds each known term's weight and factors; ``row`` maps a bucket to it, 0 for unknown terms."""

    bias: float
    row: np.ndarray
    table: np.ndarray

    def _raw(self, rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = self.table[rows]
        total = _sums(values, at)
        square = _sums(values[:, 1:] ** 2, at)
        return self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - square).sum(axis=1), total[:, 1:]

    def score(self, terms: np.ndarray, at: np.ndarray) -> np.ndarray:
        rows = self.row[terms]
        known = rows > 0
        return _sigmoid(self._raw(rows[known], np.append(0, np.cumsum(known))[at])[0]).astype(np.float64)

    @classmethod
    def fit(cls, terms: np.ndarray, at: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        """Adaptive gradient descent on the logistic loss over the telling terms."""
        kept = telling_terms(terms, at, labels)
        row = np.zeros(BUCKETS, dtype=np.int32)
        row[kept] = np.arange(1, len(kept) + 1)
        chance = np.random.default_rng(0)
        table = chance.normal(0, 0.01, (len(kept) + 1, 1 + FACTORS)).astype(np.float32)
        table[:, 0] = table[0] = 0
        share = np.clip(labels.mean() if len(labels) else 0, 0.01, 0.99)
        model = cls(float(np.log(share / (1 - share))), row, table)
        seen = np.full_like(table, 1e-6)
        rows = row[terms]
        for _ in range(-(-STEPS * BATCH_ROWS // max(len(labels), BATCH_ROWS)) if len(kept) else 0):
            order = chance.permutation(len(labels))
            for k in range(0, len(order), BATCH_ROWS):
                own = [r[r > 0] for r in (rows[at[d]:at[d + 1]] for d in order[k:k + BATCH_ROWS])]
                size = np.array([len(r) for r in own])
                used = np.concatenate(own)
                guess, total = model._raw(used, np.append(0, np.cumsum(size)))
                error = (_sigmoid(guess) - labels[order[k:k + BATCH_ROWS]]).astype(np.float32)
                slope = np.repeat(np.column_stack([error, error[:, None] * total]), size, axis=0)
                slope[:, 1:] -= np.repeat(error, size)[:, None] * table[used, 1:]
                model.bias -= RATE * float(error.mean())
                near = np.argsort(used, kind="stable")
                touched, first = np.unique(used[near], return_index=True)
                if not len(touched):
                    continue
                step = np.add.reduceat(slope[near], first, axis=0) / len(size) + SHRINK * table[touched]
                seen[touched] += step ** 2
                table[touched] -= RATE * step / np.sqrt(seen[touched])
        return model


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            terms, at = text_terms(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(terms, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("label"), lists], ["label", "terms"])


def fit_toxicity(labelled: DataFrame) -> FactorizationMachine:
    """Learn from ``text`` and ``label`` (1: toxic); the terms of at most LABELLED_ROWS rows reach the driver."""
    rows = labelled.select("text", "label").mapInArrow(_terms, "label int, terms array<int>").limit(
        LABELLED_ROWS).toArrow().combine_chunks()
    lists = rows.column("terms").combine_chunks()
    at = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    return FactorizationMachine.fit(lists.flatten().to_numpy(), at, rows.column("label").to_numpy())


def toxicity_score(spark: SparkSession, model: FactorizationMachine, text: Column | str = "text") -> Column:
    """Likelihood from 0 to 1 that a text is toxic; texts without terms get the share of toxic labelled texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(*text_terms(p.column("text"))) for p in slices(pa.table({"text": texts}))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col(text) if isinstance(text, str) else text)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: toxic).

    Learns from the documents that ``labels`` marks, without the fold kept
    for measuring.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = in_fold("doc_id", 4, 2)
    score = toxicity_score(spark, fit_toxicity(labelled_texts(docs, labels, "toxic", ~held_out, LABELLED_ROWS)))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
