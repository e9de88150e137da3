"""Phrases whose words stand together more often than chance, mined from occurrence relations.

The mining follows SETM: every length has a relation of its occurrences,
sorted by piece and position. The relation of length k + 1 is the merge join
of the relation of length k with itself at the next position. Its groups are
counted, the frequent ones go into the result, and only their occurrences are
kept for the next length.

A relation is stored as long runs of phrase codes. A code's place in its run
is its position; 0 stands for the end of a piece or for a phrase that is not
frequent, so a join of two neighbours never crosses either. The semi-join
with the frequent groups uses a bitmap of fixed size. It may let a rare
phrase through, whose count then drops it one length later, so results do not
depend on the bitmap's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.llm.words import ODD, byte_set, mix, scan, slices

LONGEST = 5
LEAST = 100
MOST_PER_LANGUAGE = 2000
BREAKS = b".,;:!?\n\x0b\x0c\r"
BITMAP_BITS = 1 << 28
RUN_CODES = 1 << 17
TALLY_CODES = 1 << 20
ROW_GROUP_BYTES = 1 << 23

_IS_BREAK, _SEPARATORS = byte_set(BREAKS), byte_set(BREAKS + b" \t")


def _spoken(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, object]:
    """Code, language row and piece number of every word of a slice, and the words themselves.

    A code stands for a word of one language: the language's hash is part of it.
    """
    words = scan(part.column("text"), _SEPARATORS)
    language = part.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
    code = mix(words.hashes() * np.uint64(ODD) ^ mix(language)[words.doc])
    piece = np.cumsum(_IS_BREAK[words.raw])[words.start] if len(words.start) else np.zeros(0, np.int64)
    return np.maximum(code, np.uint64(1)), words.doc, piece, words


def tallied(parts: Iterable[list[np.ndarray]], columns: list[str], most: int = TALLY_CODES) -> Iterator[pa.RecordBatch]:
    """Count equal codes over many arrays (``key`` and ``n``) while at most about ``most`` are held.

    A part holds codes and the values of ``columns``; of a code's values any
    one is kept. When too many are held, those seen once go out first, so
    that common codes go on being added up.
    """
    held, size = [], 0

    def summed() -> list[np.ndarray]:
        key, n, *values = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(key)
        key, n = key[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return [key[first], np.add.reduceat(n, first), *(x[order[first]] for x in values)]

    def out(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield from pa.table([x.view(np.int64) for x in rows], ["key", "n", *columns]).to_batches(1 << 16)

    for key, *values in parts:
        if len(key):
            held.append([key, np.ones(len(key), dtype=np.int64), *values])
            size += len(key)
        if size > most:
            rows = summed()
            once = rows[1] == 1
            yield from out([x[once] for x in rows])
            rows = [x[~once] for x in rows]
            if len(rows[0]) > most // 2:
                yield from out(rows)
                rows = [x[:0] for x in rows]
            held, size = [rows], len(rows[0])
    if size:
        yield from out(summed())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for part in slices(batch):
                code, doc, _, _ = _spoken(part)
                yield [code, part.column("language").to_numpy()[doc]]
    yield from tallied(parts(), ["language"])


class Bitmap:
    """Which hash buckets hold a frequent phrase; its size does not depend on their number."""

    def __init__(self, groups: DataFrame):
        bucket = F.pmod(F.col("key"), F.lit(BITMAP_BITS))
        cells = groups.groupBy((F.shiftright(bucket, 6)).alias("cell")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast(pmod(key, {BITMAP_BITS}) % 64 as int)))").alias("bits")).toArrow()
        bits = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
        bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
        self.bytes = bits.view(np.uint8)

    def __getstate__(self) -> bytes:
        return pa.compress(self.bytes, codec="zstd", asbytes=True)

    def __setstate__(self, packed: bytes) -> None:
        self.bytes = np.frombuffer(pa.decompress(packed, BITMAP_BITS // 8, codec="zstd"), dtype=np.uint8)

    def keep(self, codes: np.ndarray) -> np.ndarray:
        """The codes, with 0 in place of those whose bucket is empty."""
        bucket = codes & np.uint64(BITMAP_BITS - 1)
        held = self.bytes[bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8) & 1
        return np.where(held.astype(bool) & (codes != 0), codes, np.uint64(0))


class Met:
    """The codes that a task has met so far, to name each of them once."""

    def __init__(self):
        self.codes = np.zeros(0, dtype=np.uint64)

    def new(self, codes: np.ndarray) -> np.ndarray:
        """Where ``codes`` has each code that is new to the task; 0 is none."""
        own, at = np.unique(codes, return_index=True)
        fresh = (own != 0) & ~np.isin(own, self.codes, assume_unique=True)
        self.codes = np.concatenate([self.codes, own[fresh]])
        return at[fresh]


def _runs(codes: np.ndarray) -> pa.Array:
    """Codes without lone ones and repeated gaps, cut at gaps into runs of about RUN_CODES."""
    full = np.concatenate([[False], codes != 0, [False]])
    keep = full[1:-1] & (full[:-2] | full[2:])
    gap = ~keep & np.concatenate([[False], keep[:-1]])
    codes = np.where(keep, codes, np.uint64(0))[keep | gap]
    ends = np.flatnonzero(codes == 0) + 1
    last = np.searchsorted(ends, np.arange(RUN_CODES, len(codes), RUN_CODES))
    cuts = np.unique(np.concatenate([[0], ends[last[last < len(ends)]], [len(codes)]]))
    return pa.array([codes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())


def _rows(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """A batch of ``schema`` with null in all columns that aren't given."""
    given = {name: column if isinstance(column, pa.Array) else pa.array(column) for name, column in columns.items()}
    size = len(next(iter(given.values())))
    return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)


# A relation's rows hold a run of codes and the number of the task that wrote it, or count a language's words, or name
# the two parts of a phrase.
WORD_RELATION = pa.schema([("codes", pa.binary()), ("writer", pa.int64()), ("language", pa.int64()), ("lang", pa.string()), ("n", pa.int64())])
PHRASE_RELATION = pa.schema([("codes", pa.binary()), ("writer", pa.int64()), ("key", pa.int64()), ("head", pa.int64()), ("tail", pa.int64())])


def _written(schema: pa.Schema, codes: np.ndarray) -> pa.RecordBatch:
    runs = _runs(codes)
    return _rows(schema, codes=runs, writer=np.full(len(runs), TaskContext.get().partitionId()))


def _word_relation(frequent) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                code, doc, piece, words = _spoken(part)
                spoken = pa.table({"language": part.column("language"), "lang": part.column("lang"), "n": np.diff(
                    words.first)}).group_by(["language", "lang"]).aggregate([("n", "sum")]).combine_chunks()
                yield _rows(WORD_RELATION, n=spoken.column("n_sum").chunk(0), **{
                    name: spoken.column(name).chunk(0) for name in ("language", "lang")})
                ends = np.flatnonzero((doc[1:] != doc[:-1]) | (piece[1:] != piece[:-1])) + 1
                yield _written(WORD_RELATION, np.insert(frequent.value.keep(code), ends, np.uint64(0)))
    return run


def _spelled(wanted) -> object:
    """The text of each wanted word, once a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = Met()
        for batch in batches:
            for part in slices(batch):
                code, _, _, words = _spoken(part)
                code = wanted.value.keep(code)
                new = met.new(code)
                text = [words.raw[a:b].tobytes() for a, b in zip(words.start[new], words.end[new], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(code[new].view(np.int64)), pa.array(text, pa.binary())], [
                    "key", "word"])
    return run


def _joined(codes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge-join each run with itself at the next position: the longer phrase, its head and its tail."""
    for run in codes:
        own = np.frombuffer(run.as_buffer(), dtype=np.uint64)
        head, tail = own[:-1], own[1:]
        longer = np.maximum(mix(head * np.uint64(ODD) + mix(tail)), np.uint64(1))
        yield np.where((head != 0) & (tail != 0), longer, np.uint64(0)), head, tail


def _count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for (key, _, _), writer in zip(_joined(batch.column("codes")), batch.column("writer").to_numpy(), strict=True):
                key = key[key != 0]
                yield [key, np.full(len(key), writer)]
    yield from tallied(parts(), ["writer"])


def _longer_relation(frequent, naming) -> object:
    """``naming`` holds each frequent phrase with one writer, whose runs are enough to name the phrase's parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = Met()
        for batch in batches:
            for (key, head, tail), writer in zip(_joined(batch.column("codes")), batch.column("writer").to_numpy(), strict=True):
                key = frequent.value.keep(key)
                new = met.new(np.where(naming.value.keep(key ^ np.uint64(writer)) != 0, key, np.uint64(0)))
                yield _rows(PHRASE_RELATION, **{name: column[new].view(np.int64) for name, column in (
                    ("key", key), ("head", head), ("tail", tail))})
                yield _written(PHRASE_RELATION, key)
    return run


def _cut_score(head_counts: Column, tail_counts: Column, length: int) -> Column:
    """The cut with the lowest score, ties to the earliest: ``score``, ``after``, ``l`` and ``r``."""
    cuts = []
    for after in range(1, length):
        left, right = F.element_at(head_counts, after), F.element_at(tail_counts, length - after)
        exact = [x.cast("decimal(19,0)") for x in (F.lit(1000) * F.col("a"), F.col("words"), left, right)]
        score = F.call_function("div", exact[0] * exact[1], exact[2] * exact[3])
        cuts.append(F.struct(score.alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, least: int = LEAST, most: int | None = MOST_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of two to five words per language, or all of them with ``None``.

    ``docs`` has ``text`` and ``lang``; other columns aren't read. A-Z count
    as lower case. Phrases do not cross the marks in BREAKS. Every occurrence
    in every row counts, repeated rows and overlaps included. A null language
    is ``und``; null, empty and blank texts have no words.

    ``score`` is 1000 times how often the phrase occurs against what its two
    parts would give by chance, at the cut that explains it best, rounded
    down. A phrase that never occurs outside one longer frequent phrase is
    left out. Columns: lang, rank, phrase, a, l, r, n, score.
    """
    spark = docs.sparkSession
    spoken = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    spoken = spoken.withColumn("language", F.xxhash64("lang"))

    def frequent(counted: DataFrame, *values: Column) -> DataFrame:
        return stored(counted.groupBy("key").agg(F.sum("n").alias("a"), *values).where(F.col("a") >= least), "groups")

    def bitmap(keys: DataFrame) -> object:
        return spark.sparkContext.broadcast(Bitmap(keys))

    def relation_of(rows: DataFrame, join: object, keys: list[DataFrame], columns: str) -> DataFrame:
        bitmaps = [bitmap(k) for k in keys]
        # Small row groups let Spark deal a relation's long rows to many tasks.
        out = stored(rows.mapInArrow(join(*bitmaps), f"codes binary, writer long, {columns}"), "occurrences",
                     **{"parquet.block.size": ROW_GROUP_BYTES, "compression": "zstd"})
        for used in bitmaps:
            used.destroy()
        return out

    groups = frequent(spoken.mapInArrow(_count_words, "key long, n long, language long"), F.min("language").alias("language"))
    relation = relation_of(spoken, _word_relation, [groups], "language long, lang string, n long")
    totals = relation.where("n is not null").groupBy("language").agg(F.min("lang").alias("lang"), F.sum("n").alias("words"))
    level = stored(groups.join(totals, "language").select("key", "a", "lang", "words", F.array("key").alias("own"), F.array(
        "a").alias("heads"), F.array("a").alias("tails")), "phrases")
    found, inside = [], []
    for length in range(2, LONGEST + 1):
        runs = relation.where("codes is not null").select("codes", "writer")
        groups = frequent(runs.mapInArrow(_count_longer, "key long, n long, writer long"), F.min("writer").alias("writer"))
        naming = groups.select(F.col("key").bitwiseXOR(F.col("writer")).alias("key"))
        relation = relation_of(runs, _longer_relation, [groups, naming], "key long, head long, tail long")
        groups = groups.drop("writer")
        parts = relation.where("key is not null").groupBy("key").agg(F.min("head").alias("head"), F.min("tail").alias("tail"))
        head = level.select(F.col("key").alias("head"), "lang", "words", "own", "heads", F.col("a").alias("head_a"))
        tail = level.select(F.col("key").alias("tail"), F.element_at("own", -1).alias("last"), "tails", F.col("a").alias("tail_a"))
        level = stored(groups.join(parts, "key").join(head, "head").join(tail, "tail").select(
            "key", "a", "lang", "words", F.concat("own", F.array("last")).alias("own"), "head", "tail", "head_a", "tail_a",
            _cut_score(F.col("heads"), F.col("tails"), length).alias("cut"), F.concat("heads", F.array("a")).alias("heads"),
            F.concat("tails", F.array("a")).alias("tails")), "phrases")
        found.append(level.select("key", "lang", "own", "a", "words", "cut"))
        if length > 2:
            inside += [level.where(F.col("a") == F.col(f"{part}_a")).select(F.col(part).alias("key")) for part in (
                "head", "tail")]
    best = reduce(DataFrame.union, found).join(reduce(DataFrame.union, inside).distinct(), "key", "left_anti")
    order = [F.desc("cut.score"), F.desc("a")]
    if most is not None:
        # Ties at the last rank stay until their texts are known.
        best = best.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(
            F.col("rank") <= most).drop("rank")
    best = stored(best, "best")
    own = best.select(F.col("key").alias("phrase"), F.posexplode("own").alias("at", "key"))
    words = spoken.mapInArrow(_spelled(bitmap(own.select("key").distinct())), "key long, word binary").groupBy("key").agg(
        F.min(F.decode("word", "UTF-8")).alias("word"))
    texts = own.join(words, "key").groupBy(F.col("phrase").alias("key")).agg(F.array_join(F.transform(F.array_sort(
        F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text"))
    ranked = best.join(texts, "key").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text")))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l",
                         "cut.r", F.col("words").alias("n"), "cut.score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of every language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
