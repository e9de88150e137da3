"""Near duplicates among embeddings with a forest of random projection trees.

Each tree splits the vectors by random directions at the median, again and
again. Vectors close to a split go to both sides. How close follows from the
distance at which vectors still link, so that near neighbours seldom part at
any depth, and several trees make it unlikely that they part in all. A node
that is hardly wider than that distance isn't split further. Vectors that
meet in a leaf are compared exactly; links become components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import connected_components, stored

COSINE = 0.95
TREES = 6
SPILL = 0.75
SAMPLE_ROWS = 16384
LEAF_ROWS = 400
LEAST_SAMPLE = 24
BLOCK = 1024


@dataclass
class Tree:
    """One random direction per level; a split and a margin per node, by level.

    Levels below the sample's reach use the split of the deepest node above
    that still had enough sample rows. A node that stays whole has an infinite split.
    """

    directions: np.ndarray
    splits: list[np.ndarray]
    margin: float
    known: int

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, cosine: float, chance: np.random.Generator) -> Tree:
        # Places of two unit vectors differ by their distance times a standard normal number.
        margin = SPILL * float(np.sqrt(max(0.0, 2 - 2 * cosine)))
        directions = chance.normal(size=(depth, sample.shape[1]))
        known = min(depth, max(1, int(np.log2(max(2, len(sample) / LEAST_SAMPLE)))))
        node = np.zeros(len(sample), dtype=np.int64)
        splits = []
        for level in range(depth):
            place = sample @ directions[level]
            nodes = 1 << min(level, known)
            middle, spread = np.full(nodes, np.median(place)), np.full(nodes, place.std())
            for k in range(nodes):
                own = place[node == k]
                if len(own):
                    middle[k], spread[k] = np.median(own), own.std()
            middle[spread <= 2 * margin] = np.inf
            splits.append(middle)
            if level < known:
                node = node * 2 + (place > middle[node])
        return cls(directions, splits, margin, known)

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers; a row appears once for each leaf it spills into."""
        at, node = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for level, split in enumerate(self.splits):
            place = (rows @ self.directions[level])[at]
            mine = node >> max(0, level - self.known)
            left, right = place <= split[mine] + self.margin, place > split[mine] - self.margin
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([node[left] * 2, node[right] * 2 + 1])
        return at, node


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one row each; all have the same length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _leaf_links(cosine: float):
    def run(group: pa.Table) -> pa.Table:
        """One leaf: block side 0 against side 1, or with itself where there is no side 1."""
        group = group.combine_chunks()
        vec, side = group.column("vec_id").to_numpy(), group.column("side").to_numpy()
        rows = _rows(group.column("embedding").combine_chunks())
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(right):
            right = left
        i, j = np.nonzero(rows[left] @ rows[right].T >= cosine)
        a, b = vec[left[i]], vec[right[j]]
        return pa.table({"a": np.minimum(a, b)[a != b], "b": np.maximum(a, b)[a != b]})
    return run


def links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ``vec_id`` whose ``embedding`` cosine reaches the threshold.

    ``vectors`` holds usable vectors of one length. The trees are fitted on
    at most SAMPLE_ROWS of them; every vector is placed. Leaves beyond BLOCK
    rows are compared block by block.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "a long, b long")
    depth = max(1, int(np.ceil(np.log2(max(2, vectors.count() / LEAF_ROWS)))))
    rows, chance = _rows(sample.column("embedding").combine_chunks()), np.random.default_rng(0)
    forest = spark.sparkContext.broadcast([Tree.grow(rows, depth, cosine, chance) for _ in range(TREES)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _rows(batch.column("embedding"))
            for number, tree in enumerate(forest.value):
                at, leaf = tree.leaves(own)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(at)), pa.array(np.full(len(at), number, dtype=np.int32)),
                     pa.array(leaf)], ["vec_id", "tree", "leaf"])

    placed = stored(vectors.select("vec_id", "embedding").mapInArrow(place, "vec_id long, tree int, leaf long"), "leaves")
    sizes = placed.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocks = (placed.join(sizes, ["tree", "leaf"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("vec_id", "tree", "leaf", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      (F.col("own") > F.col("other")).cast("int").alias("side")))
    return blocks.join(vectors, "vec_id").groupBy("tree", "leaf", "i", "j").applyInArrow(
        _leaf_links(cosine), "a long, b long").distinct()


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Equal vectors are compared as one and then counted as often as they
    occur, so large groups of copies cost no pairs. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, and
    neither do vectors of different lengths with each other. Rows that share
    a ``vec_id`` keep a row each and count as vectors of their own.
    """
    rows = vectors.select("vec_id", F.when(_usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    one = rows.where("embedding is not null and vec_id is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    one = stored(one, "vectors")
    lengths = [r[0] for r in one.select(F.size("embedding")).distinct().collect()]
    pairs = vectors.sparkSession.createDataFrame([], "a long, b long")
    for length in lengths:
        pairs = pairs.union(links(one.where(F.size("embedding") == length), cosine))
    pairs = stored(pairs, "pairs")
    weight = one.select(F.col("vec_id").alias("b"), "copies")
    linked = pairs.union(pairs.select("b", "a")).join(weight, "b").groupBy("a").agg(F.sum("copies").alias("others"))
    known = stored(one.join(linked.withColumnRenamed("a", "vec_id"), "vec_id", "left").join(
        connected_components(pairs).withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
            "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id")), "components")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")).withColumn(
            "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
