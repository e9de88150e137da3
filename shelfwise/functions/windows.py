"""Skew-tolerant running aggregates.

A window partitioned by a key puts every row of that key into one task. A
hot key (one ISBN holding a large share of all sales) would then make one
task as big as a third of the data. These helpers split each key into
chunks of a coarse, order-preserving column (a day, an hour, a block of
sequence numbers): chunk totals are aggregated map-side, offsets are carried
over the much smaller chunk table, and the row-level window runs per
(key, chunk), so no task holds more than one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

_AGGS = {"sum": F.sum, "max": F.max}


def running_aggregate(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[Column | str],
                      value: str | Sequence[str], out: str | Sequence[str], how: str = "sum",
                      include_current: bool = True, total_out: str | None = None) -> DataFrame:
    """Add ``out``: the running ``how`` of ``value`` per key in ``order``.

    ``value`` and ``out`` may be lists to compute several running totals in
    one pass. ``chunk`` must be a column of ``df`` that never decreases
    along ``order`` within a key. With ``include_current=False`` the
    current row is left out (NULL for a key's first row under ``max``, 0
    under ``sum``). ``total_out`` also adds each key's grand total of the
    first value, taken from the chunk totals rather than another scan.
    """
    agg = _AGGS[how]
    keys = list(keys)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    chunk_tot = df.groupBy(*keys, chunk).agg(*[agg(v).alias(f"_chunk{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    if not keys:
        before = Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    whole = [agg("_chunk0").over(Window.partitionBy(*keys)).alias(total_out)] if total_out else []
    offsets = chunk_tot.select(*keys, chunk, *whole, *[agg(f"_chunk{i}").over(before).alias(f"_offset{i}")
                                                       for i in range(len(values))])
    upper = Window.currentRow if include_current else -1
    inner = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    within = df.select("*", *[agg(v).over(inner).alias(f"_within{i}") for i, v in enumerate(values)])
    joined = within.join(offsets, on=[*keys, chunk], how="left")
    for i, name in enumerate(outs):
        if how == "sum":
            combined = F.coalesce(F.col(f"_offset{i}"), F.lit(0)) + F.coalesce(F.col(f"_within{i}"), F.lit(0))
        else:
            combined = F.greatest(F.col(f"_offset{i}"), F.col(f"_within{i}"))
        joined = joined.withColumn(name, combined)
    return joined.drop(*[f"_within{i}" for i in range(len(values))], *[f"_offset{i}" for i in range(len(values))])


def key_totals(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def global_position(df: DataFrame, order: Sequence[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: each row's 1-based place in a total order, computed in parallel.

    Rows are range-partitioned on the order and checkpointed, so both passes
    see the same partitions; per-partition counts give each partition's
    offset, and a window per partition numbers its rows. No task holds more
    than one range partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    within = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return within.join(offsets, "_pid").withColumn(
        out, (F.col("_offset") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_offset")
