"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target over its source's size. Documents of a source
are lined up by size, expected copies are summed along the line from a
random offset, and a document is taken once for each whole number that its
stretch of the sum crosses. As neighbours in the line have like sizes, the
words taken come within about one document's length of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored, tasks

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 17


def text_size(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``, one row a source.

    Sources in code point order (null last) weigh 1, 2, 3, 1, ... and share
    the words of all sources. No target exceeds MOST_COPIES times its
    source; what a capped source leaves goes to the others by weight. With
    sources sorted by cap over weight, the capped ones come first, and one
    level of words per weight fits all others: the highest that its first
    source can take.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = sizes.withColumn("weight", F.get(weights, (F.row_number().over(in_order) - 1) % len(WEIGHTS))).withColumn(
        "cap", F.col("source_size") * MOST_COPIES)
    line = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    here_on, all_rows = line.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = ((F.sum("source_size").over(all_rows) - F.sum("cap").over(all_rows) + F.sum("cap").over(here_on))
             / F.sum("weight").over(here_on))
    fits = weighed.withColumn("level", level).withColumn(
        "common", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(all_rows))
    return fits.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.lit(0.0))).alias("target"))


def copies(sizes: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    Rows are range-partitioned along the line of each source and stored;
    counts per partition carry the sum over to the next one, so a source
    that holds most rows is spread over many tasks. The order, and so the
    result, depends only on the rows. Null sources are a source of their
    own; rows that repeat count as documents of their own; documents
    without words add nothing, however often they are taken.
    """
    n = tasks(sizes.sparkSession)
    line = ["size", "_tie", "doc_id"]
    ranged = stored(sizes.withColumn("_tie", F.xxhash64("doc_id", F.lit(SEED))).repartitionByRange(
        n, "source", *line).withColumn("_part", F.spark_partition_id()), "line")
    parts = ranged.groupBy("source", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_words"))
    along = Window.partitionBy("source").orderBy("_part")
    parts = parts.withColumn("_before", F.sum("_rows").over(along) - F.col("_rows"))
    totals = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")))
    known = stored(parts.alias("p").join(totals.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("_source"), F.col("_part").alias("_own"), "_before", "source_size", "target"), "targets")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("source", "_part").orderBy(*line))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(SEED)), F.lit(1 << 20)) / float(1 << 20)
    taken = F.floor(F.col("_place") * rate + offset) - F.floor((F.col("_place") - 1) * rate + offset)
    return (ranged.join(known, (F.col("_part") == F.col("_own")) & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_place", place).withColumn("copies", F.least(taken, F.lit(MOST_COPIES)).cast("int"))
            .drop("_tie", "_part", "_own", "_source", "_before", "_place"))


def mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken; null texts have no words."""
    key = ["doc_id", "source", "size", "twin"]
    same = Window.partitionBy("doc_id", "source", "_mix_size").orderBy(F.xxhash64("text"))
    numbered = docs.withColumn("_mix_size", text_size(F.col("text"))).withColumn("_mix_twin", F.row_number().over(same))
    plan = copies(numbered.select("doc_id", "source", F.col("_mix_size").alias("size"),
                                  F.col("_mix_twin").alias("twin"))).where("copies > 0")
    plan = plan.select(*[F.col(c).alias(f"_plan_{c}") for c in [*key, "copies"]])
    mine = [F.col("doc_id"), F.col("source"), F.col("_mix_size"), F.col("_mix_twin")]
    match = F.lit(True)
    for own, name in zip(mine, key, strict=True):
        match &= own.eqNullSafe(F.col(f"_plan_{name}"))
    return numbered.join(plan, match).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_plan_copies")))).select(*docs.columns)


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return copies(docs.select("doc_id", "source", text_size(F.col("text")).alias("size"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
