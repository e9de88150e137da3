"""Similarity join of documents on their word shingles, with signature trees.

A document is the set of its distinct runs of five words. Two documents link
when their sets' Jaccard similarity reaches the threshold. The join runs in
these steps, none of which compares all documents with all:

1. Each text is scanned once. Texts with equal sets become one member.
2. Members are dealt into groups by keys made of three minimum hashes each.
   Two sets at the threshold of 0.75 share none of the 48 keys with a
   probability below 4e-12; more similar sets even less often.
3. Every member is compared with the smallest member of the group it shares
   most keys with. This joins large families of near copies in one pass.
4. Inside each group that still holds several components, a signature tree
   is built: its leaves are members, each with a bitmap of its shingles; a
   node above holds the OR of the bitmaps below and their range of set
   sizes. Walking two trees at once drops every pair of nodes whose largest
   possible overlap is too small. Pairs that remain are compared exactly.
5. Links become components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import connected_components, stored
from shelfwise.llm.words import ODD, mix, scan, shingles, slices

SHINGLE_WORDS = 5
PERCENT = 75
KEYS, HASHES_PER_KEY = 48, 3
GROUP_BLOCK = 512
FANOUT = 8
PAIRS_AT_ONCE = 1 << 14


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, KEYS * HASHES_PER_KEY + 1, dtype=np.uint64) * np.uint64(ODD)) | np.uint64(1)


def group_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of non-empty sets, one row each: every key mixes three minimum hashes."""
    multipliers = _multipliers()
    keys = np.empty((len(first), KEYS), dtype=np.uint64)
    for k in range(KEYS):
        key = np.full(len(first), k + 1, dtype=np.uint64)
        for m in multipliers[k * HASHES_PER_KEY:(k + 1) * HASHES_PER_KEY]:
            key = mix(key * np.uint64(ODD) + np.minimum.reduceat(values * m, first))
        keys[:, k] = key
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, at = shingles(scan(part.column("text")), SHINGLE_WORDS)
            size = np.diff(at)
            full = size > 0
            one, two = np.zeros((2, len(size)), dtype=np.uint64)
            keys = np.zeros((0, KEYS), dtype=np.uint64)
            if full.any():
                first = at[:-1][full]
                one[full] = np.add.reduceat(mix(values), first)
                two[full] = np.add.reduceat(mix(values ^ np.uint64(ODD)), first)
                keys = group_keys(values, first)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full * KEYS)), pa.int32()),
                                             pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)), lists], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def describe(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit hash of the set and the group keys of every text."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _describe, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, at = shingles(scan(part.column("text")), SHINGLE_WORDS)
            data = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [
                None, pa.py_buffer((at * 8).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), data.cast(pa.binary())],
                ["doc_id", "size", "shingles"])


def reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets' shared members are at least ``percent`` % of all their members."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _unpack(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in column]


def _exact(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_unpack(batch.column("x")), _unpack(batch.column("y")), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([reaches(x, y, percent) for x, y in pairs], pa.bool_()))
    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets reach the threshold."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_exact(percent), "a long, b long")


def size_classes(size: Column, percent: int) -> Column:
    """The power of two above a set's size, and the next one where a linked set may lie beyond.

    So both members of a link share a class, whichever is larger.
    """
    low = F.ceil(F.log2(size + F.lit(1))).cast("int")
    return F.when(size * 100 >= F.lit(percent) * F.pow(F.lit(2.0), low), F.array(low, low + 1)).otherwise(F.array(low))


def bitmaps(sets: list[np.ndarray], size_class: int) -> np.ndarray:
    """One bitmap per set, with at least four bits for each of its shingles."""
    bits = max(64, 4 << size_class)
    out = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for row, values in zip(out, sets, strict=True):
        flags = np.zeros(bits, dtype=bool)
        flags[(values % np.uint64(bits)).astype(np.int64)] = True
        row[:] = np.packbits(flags).view(np.uint64)
    return out


class SignatureTree:
    """Levels of nodes over members sorted by component and size; level 0 holds the members."""

    def __init__(self, bits: np.ndarray, size: np.ndarray, component: np.ndarray):
        order = np.lexsort((size, component))
        self.members = order
        spare = size - np.bitwise_count(bits).sum(axis=1)
        # bits, smallest size, largest size, most shingles hidden behind a shared bit, component or -1 if mixed
        level = (bits[order], size[order], size[order], spare[order], component[order])
        self.levels = [level]
        while len(level[1]) > 1:
            at = np.arange(0, len(level[1]), FANOUT)
            low, high = np.minimum.reduceat(level[4], at), np.maximum.reduceat(level[4], at)
            level = (np.bitwise_or.reduceat(level[0], at, axis=0), np.minimum.reduceat(level[1], at),
                     np.maximum.reduceat(level[2], at), np.maximum.reduceat(level[3], at),
                     np.where(low == high, low, -1))
            self.levels.append(level)


def _possible(x: tuple, y: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether members below nodes ``i`` and ``j`` of different components may reach the threshold."""
    overlap = np.bitwise_count(x[0][i] & y[0][j]).sum(axis=1) + np.minimum(x[3][i], y[3][j])
    return (((x[4][i] != y[4][j]) | (x[4][i] < 0))
            & (100 * x[2][i] >= percent * y[1][j]) & (100 * y[2][j] >= percent * x[1][i])
            & ((100 + percent) * overlap >= percent * (x[1][i] + y[1][j])))


def walk(one: SignatureTree, two: SignatureTree, percent: int) -> np.ndarray:
    """Pairs of members (rows of each tree's input) that the bounds can't rule out."""
    found = []
    top = max(len(one.levels), len(two.levels)) - 1
    todo = [(top, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while todo:
        depth, i, j = todo.pop()
        if len(i) > PAIRS_AT_ONCE:
            todo += [(depth, i[k:k + PAIRS_AT_ONCE], j[k:k + PAIRS_AT_ONCE]) for k in range(0, len(i), PAIRS_AT_ONCE)]
            continue
        x, y = (t.levels[min(depth, len(t.levels) - 1)] for t in (one, two))
        keep = _possible(x, y, i, j, percent)
        i, j = i[keep], j[keep]
        if not depth:
            found.append(np.stack([one.members[i], two.members[j]], axis=1))
        elif len(i):
            below = []
            for tree, nodes in ((one, i), (two, j)):
                if depth < len(tree.levels):
                    child = nodes[:, None] * FANOUT + np.arange(FANOUT)
                    below.append(np.where(child < len(tree.levels[depth - 1][1]), child, -1))
                else:
                    below.append(nodes[:, None])
            a = np.repeat(below[0], below[1].shape[1], axis=1).ravel()
            b = np.tile(below[1], below[0].shape[1]).ravel()
            real = (a >= 0) & (b >= 0)
            todo.append((depth - 1, a[real], b[real]))
    return np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)


def tree_links(sets: list[np.ndarray], component: np.ndarray, sides: tuple[np.ndarray, np.ndarray],
               size_class: int, percent: int) -> list[tuple[int, int]]:
    """Links between different components, enough of them to join all that belong together."""
    bits, size = bitmaps(sets, size_class), np.array([len(s) for s in sets])
    one, two = (SignatureTree(bits[rows], size[rows], component[rows]) for rows in sides)
    parent = {int(c): int(c) for c in component}

    def root(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    links = []
    for i, j in walk(one, two, percent):
        a, b = int(sides[0][i]), int(sides[1][j])
        x, y = root(int(component[a])), root(int(component[b]))
        if x != y and reaches(sets[a], sets[b], percent):
            parent[x] = y
            links.append((a, b))
    return links


def _group_links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        """One group's members: side 0 against side 1, or with itself where there is no side 1."""
        doc, side, component = (group.column(c).to_numpy() for c in ("doc_id", "side", "component"))
        sides = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        links = []
        if len(sides[0]):
            links = tree_links(_unpack(group.column("shingles")), component,
                               sides if len(sides[1]) else (sides[0], sides[0]),
                               group.column("size_class")[0].as_py(), percent)
        at = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": doc[at[:, 0]], "b": doc[at[:, 1]]})
    return run


def _mixed_groups(shared: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members of the groups that hold several components, by size class and pair of blocks.

    Of groups with the same members, which similar sets form by the dozen,
    one is enough. A group beyond one block's size is cut into blocks by a
    hash of the id, and every pair of blocks is a task of its own. Members of
    one component need no comparison, so the blocks of a group's largest
    component only meet those of the other members.
    """
    member = shared.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    same = ["members", "one", "two"]
    mixed = (member.groupBy("key", "members").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("two"))
        .where("low < high").groupBy(*same).agg(F.min("key").alias("key")).select("key"))
    mixed = stored(member.join(mixed, "key", "left_semi"), "mixed")
    largest = mixed.where(F.col("members") > GROUP_BLOCK).groupBy("key", "component").count().groupBy("key").agg(
        F.max(F.struct("count", "component")).alias("m")).select("key", F.col("m.count").alias("held"), F.col("m.component").alias("main"))
    split = mixed.join(largest, "key", "left")
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))

    def blocks(rows: Column) -> Column:
        return F.ceil(rows / GROUP_BLOCK).cast("int")

    held = F.coalesce("held", F.lit(0))
    others, mains = blocks(F.col("members") - held), blocks(held)
    placed = (split.withColumn("own", F.when(in_main, others + F.pmod(F.xxhash64("doc_id"), mains)).otherwise(
        F.pmod(F.xxhash64("doc_id"), others)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(in_main, others - 1).otherwise(others + mains - 1))))
        .select("doc_id", "key", "component", F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side")))
    return placed.join(sets, "doc_id").withColumn("size_class", F.explode(size_classes(F.col("size"), percent)))


def near_duplicate_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Reads ``doc_id`` and ``text`` only. Texts that
    are null, empty or white space have no shingles and link with nothing;
    a text under five words is one shingle. Rows that share a ``doc_id``
    keep a row each, judged by their own text. A row without ``doc_id``
    links with nothing and has no component.
    """
    if percent < PERCENT:
        raise ValueError(f"the group keys are made for {PERCENT} % or more")
    described = stored(describe(docs), "described")
    members = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "keys")).alias("m")).select("set_a", "set_b", "m.doc_id", "m.keys"), "members")
    keys = members.select("doc_id", F.explode("keys").alias("key"))
    groups = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("center")).where(
        "members > 1"), "groups")
    shared = stored(keys.join(groups, "key"), "shared")
    sets = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        shared.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
            _sets, "doc_id long, size long, shingles binary"), "sets")
    nearest = shared.where("doc_id != center").groupBy("doc_id", "center").count().groupBy("doc_id").agg(
        F.max(F.struct("count", -F.col("center"))).alias("m")).select(
            F.col("doc_id").alias("a"), (-F.col("m.col2")).alias("b"))
    first = connected_components(_linked(nearest, sets, percent))
    rest = _mixed_groups(shared, first, sets, percent).groupBy("key", "size_class", "i", "j").applyInArrow(
        _group_links(percent), "a long, b long")
    components = connected_components(first.select(F.col("id").alias("a"), F.col("component").alias("b")).union(rest))
    named = members.drop("keys").withColumnRenamed("doc_id", "id").join(components, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return described.drop("keys").join(stored(named, "named"), ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias(
            "component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of each component: that of its smallest ``doc_id``; rows without shingles or id stay.

    Of rows that repeat both id and text, one stays.
    """
    kept = near_duplicate_components(docs, percent).where("doc_id = component_id").select("doc_id").distinct()
    twin = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.length("text"))
    unique = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").withColumn(
        "_twin", F.row_number().over(twin)).where("_twin = 1")
    return unique.select(*docs.columns).union(docs.where("doc_id is null"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
