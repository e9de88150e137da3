"""Intermediate tables and connected components for operators on links."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def stored(df: DataFrame, name: str, **options: object) -> DataFrame:
    """Write ``df`` to a new folder on the shared checkpoint storage and read it back.

    ``options`` are those of the Parquet writer.

    Later steps start from the files, so a lost executor costs no earlier
    work, and Spark plans their joins with the table's real size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    # The extra repartition keeps the aggregate's layout out of the join that
    # follows, so that Spark can split the join's partitions where one node has many edges.
    n = tasks(edges.sparkSession)
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).repartition(n)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: Column | str = "a", b: Column | str = "b") -> DataFrame:
    """Smallest id reachable from every linked id: columns ``id`` and ``component``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. The number
    of edges never grows and the rounds grow with the logarithm of the
    longest chain. Ids that are their component's smallest have no row.
    """
    spark = edges.sparkSession
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    now = stored(now, "edges")
    seen = _fingerprint(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.where("v > u").join(_smallest_neighbour(both), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "edges")
        joined = large.join(_smallest_neighbour(large), "u")
        now = (joined.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                               F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
               .select("e.u", "e.v").where("u > v").distinct())
        now = stored(now, "edges")
        last, seen = seen, _fingerprint(now)
        if last == seen:
            break
    return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
