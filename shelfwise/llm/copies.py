"""Groups of near copies among texts, from small sketches of their word runs.

A sketch holds the smallest hashes of a text's runs of three words. Texts
that share the lowest hashes of one class are compared by their sketches,
and links become components. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import connected_components, stored

ALIKE = 0.75
SKETCH = 64
CLASSES, CLASS_HASHES = 8, 3


def sketch(codes: str) -> Column:
    """The smallest distinct hashes of three neighbouring word codes; ``codes`` names a column of arrays.

    A text with fewer words has one hash of them all, a text without words none.
    """
    own = F.col(codes)
    runs = F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda k: F.hash(F.get(own, k), F.get(own, k + 1), F.get(own, k + 2)))
    few = F.when(F.size(own) > 0, F.array(F.hash(own))).otherwise(F.array().cast("array<int>"))
    return F.slice(F.sort_array(F.array_distinct(F.when(F.size(own) >= 3, runs).otherwise(few))), 1, SKETCH)


def _keys(hashes: Column) -> Column:
    lowest = F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda k: F.slice(
        F.filter(hashes, lambda h: F.pmod(h, F.lit(CLASSES)) == k), 1, CLASS_HASHES))
    return F.transform(F.filter(lowest, lambda own: F.size(own) > 0), lambda own: F.xxhash64(own))


def _alike(one: Column, other: Column) -> Column:
    """Whether the estimated Jaccard coefficient of two texts' runs reaches ALIKE; exact for short texts."""
    lowest = F.slice(F.sort_array(F.array_union(one, other)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(one, other), lowest)) >= ALIKE * F.size(lowest)


def near_copies(texts: DataFrame) -> DataFrame:
    """``text_id``, ``group_id`` and ``share`` (1 / texts in the group) of each text that has near copies.

    ``texts`` has a distinct ``text_id`` and its ``sketch`` in every row.
    """
    keys = texts.select("text_id", F.explode(_keys(F.col("sketch"))).alias("key"))
    firsts = keys.groupBy("key").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first < last")
    pairs = keys.join(firsts, "key").where("text_id > first").select("text_id", "first").distinct()
    hashes = texts.select("text_id", "sketch")
    alike = pairs.join(hashes, "text_id").join(
        hashes.select(F.col("text_id").alias("first"), F.col("sketch").alias("other")), "first").where(
            _alike(F.col("sketch"), F.col("other")))
    linked = connected_components(alike.select("text_id", "first"), "text_id", "first")
    groups = linked.select(F.col("id").alias("text_id"), F.col("component").alias("group_id"))
    groups = stored(groups.union(groups.select("group_id", "group_id").distinct()), "copies")
    sizes = groups.groupBy("group_id").agg((1 / F.count(F.lit(1))).alias("share"))
    return stored(groups.join(sizes, "group_id").select("text_id", "group_id", "share"), "copies")
