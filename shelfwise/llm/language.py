"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text forwards and backwards and gives
every position a probability for each language. A document's probabilities
are the mean over all its positions. Long texts are read in windows, side by
side; no part is left out. The network is trained in numpy by
backpropagation through time on windows of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labels import in_fold
from shelfwise.llm.words import buffers, slices

UNITS = 8
WINDOW = 64
WINDOWS_AT_ONCE = 2048
LABELLED_ROWS = 4000
SAMPLE_CHARS = 512
STEPS, BATCH, RATE = 500, 256, 0.01
NO_LANGUAGE = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities along the second axis. States lie within 1, so their weighted sums are safe to exponentiate."""
    x = np.exp(x)
    x /= x.sum(axis=1, keepdims=True)
    return x


@dataclass
class Direction:
    """One reading direction: gate inputs per byte and the weights of the last state, for update, reset and new state.

    Arrays keep units first and windows last, so that every step works on
    long contiguous rows.
    """

    inputs: np.ndarray
    state: np.ndarray

    def read(self, windows: np.ndarray, out: np.ndarray, keep: list | None = None) -> None:
        """Write the states after every byte to ``out``; ``windows`` has one row per position.

        ``keep`` collects what training needs.
        """
        h = np.zeros((UNITS, windows.shape[1]), dtype=np.float32)
        for t, byte in enumerate(windows):
            x, s = np.take(self.inputs, byte, axis=1, mode="clip"), self.state @ h
            gates = _sigmoid(x[:2 * UNITS] + s[:2 * UNITS])
            update, reset = gates[:UNITS], gates[UNITS:]
            new = np.tanh(x[2 * UNITS:] + reset * s[2 * UNITS:])
            if keep is not None:
                keep.append((h, update, reset, new, s[2 * UNITS:]))
            h = new + update * (h - new)
            out[t] = h

    def slopes(self, windows: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: slopes of the loss by ``inputs`` and ``state``, from those by the states."""
        by_inputs = np.empty((3 * UNITS, *windows.shape), dtype=np.float32)
        state, later = np.zeros_like(self.state), np.zeros_like(slope[0])
        for t in range(len(kept) - 1, -1, -1):
            h, update, reset, new, s = kept[t]
            total = slope[t] + later
            by_new = total * (1 - update) * (1 - new ** 2)
            by_gates = [total * (h - new) * update * (1 - update), by_new * s * reset * (1 - reset)]
            by_inputs[:, t] = np.concatenate([*by_gates, by_new])
            by_state = np.concatenate([*by_gates, by_new * reset])
            state += by_state @ h.T
            later = total * update + self.state.T @ by_state
        inputs = [np.bincount(windows.ravel(), weights=x.ravel(), minlength=256) for x in by_inputs]
        return np.array(inputs, dtype=np.float32), state


@dataclass
class LanguageNetwork:
    languages: list[str]
    forwards: Direction
    backwards: Direction
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], chance: np.random.Generator) -> LanguageNetwork:
        def draw(*shape: int) -> np.ndarray:
            return chance.normal(0, 0.3, shape).astype(np.float32)
        ways = [Direction(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)) for _ in range(2)]
        return cls(languages, *ways, draw(len(languages), 2 * UNITS), np.zeros((len(languages), 1), dtype=np.float32))

    def _states(self, windows: np.ndarray, ahead: list | None = None, back: list | None = None) -> np.ndarray:
        states = np.empty((len(windows), 2 * UNITS, windows.shape[1]), dtype=np.float32)
        self.forwards.read(windows, states[:, :UNITS], ahead)
        self.backwards.read(windows[::-1], states[::-1, UNITS:], back)
        return states

    def positions(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities by position, language and window."""
        return _softmax(self.weights @ self._states(windows) + self.bias)

    def loss_slopes(self, batch: np.ndarray, labels: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Slopes of the mean cross entropy over all positions by every parameter, and the loss itself."""
        ahead, back = [], []
        states = self._states(batch, ahead, back)
        error = _softmax(self.weights @ states + self.bias)
        window = np.arange(len(labels))
        loss = -np.log(np.maximum(error[:, labels, window], 1e-30)).mean()
        error[:, labels, window] -= 1
        error /= batch.size
        slope = self.weights.T @ error
        return [*self.forwards.slopes(batch, ahead, slope[:, :UNITS]),
                *self.backwards.slopes(batch[::-1], back, slope[::-1, UNITS:]),
                np.tensordot(error, states, ([0, 2], [0, 2])), error.sum(axis=(0, 2))[:, None]], float(loss)

    def parameters(self) -> list[np.ndarray]:
        return [self.forwards.inputs, self.forwards.state, self.backwards.inputs, self.backwards.state, self.weights,
                self.bias]

    def train(self, windows: np.ndarray, labels: np.ndarray, chance: np.random.Generator) -> None:
        """Adam on the cross entropy at every position; ``windows`` has one row per window."""
        own = self.parameters()
        first, second = [np.zeros_like(p) for p in own], [np.zeros_like(p) for p in own]
        for step in range(1, STEPS + 1):
            rows = chance.integers(0, len(windows), BATCH)
            slopes, _ = self.loss_slopes(np.ascontiguousarray(windows[rows].T), labels[rows])
            rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
            for p, g, m, v in zip(own, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities over all positions of each text; equal ones for empty texts."""
        raw, at = buffers(texts)
        size = np.diff(at)
        count = -(-size // WINDOW)
        doc = np.repeat(np.arange(len(size)), count)
        begin = at[:-1][doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
        length = np.minimum(WINDOW, at[1:][doc] - begin)
        raw = np.append(raw, np.zeros(WINDOW, dtype=np.uint8))
        total = np.zeros((len(size), len(self.languages)))
        for k in range(0, len(doc), WINDOWS_AT_ONCE):
            part = slice(k, k + WINDOWS_AT_ONCE)
            step = np.arange(WINDOW)[:, None]
            inside = step < length[part]
            windows = np.where(inside, raw[begin[part] + step], 0)
            chances = np.einsum("tlw,tw->wl", self.positions(windows), inside.astype(np.float32))
            np.add.at(total, doc[part], chances)
        return np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], 1 / max(1, len(self.languages)))


def fit_language(labelled: DataFrame) -> LanguageNetwork:
    """Learn from ``text`` and ``lang``.

    About LABELLED_ROWS distinct texts, shared evenly among languages and
    chosen by a hash of the text, each give SAMPLE_CHARS characters from a
    hashed place. A language with fewer texts than its share gives them all.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    code = F.xxhash64("text")
    place = F.pmod(code, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    counts = usable.groupBy("lang").agg(F.count_distinct(code).alias("count"))
    chosen = usable.join(counts, "lang").crossJoin(counts.agg(F.count(F.lit(1)).alias("languages"))).where(
        F.pmod(code, F.lit(1 << 30)) * F.col("count") * F.col("languages") <= LABELLED_ROWS * float(1 << 30))
    rows = chosen.select("lang", F.substring("text", place + 1, F.lit(SAMPLE_CHARS)).alias("text")).distinct().limit(
        2 * LABELLED_ROWS).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(rows.column("lang").to_pylist()))
    chance = np.random.default_rng(0)
    network = LanguageNetwork.untrained(languages, chance)
    if len(languages) > 1:
        windows, labels = [], []
        for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist(), strict=True):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            for k in range(0, max(1, len(data) - WINDOW + 1), WINDOW):
                windows.append(np.resize(data[k:k + WINDOW], WINDOW))
                labels.append(languages.index(lang))
        network.train(np.array(windows), np.array(labels), chance)
    return network


def language_of(spark: SparkSession, network: LanguageNetwork, text: Column) -> Column:
    """A struct of ``lang`` and ``score``; texts that are null or have no letter are ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names = np.array(shared.value.languages, dtype=object)
        lang, score = [], []
        for part in slices(pa.table({"text": texts})):
            chance = shared.value.documents(part.column("text"))
            lang.append(names[chance.argmax(axis=1)])
            score.append(np.clip(chance.max(axis=1), 0, 1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate([[], *lang]), pa.string()),
                                           pa.array(np.concatenate([[], *score]), pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"))
    if not network.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without the fold kept for measuring."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 5, 0)
    network = fit_language(docs.where(~held_out).select("text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(spark, network, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
