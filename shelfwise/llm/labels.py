"""Labelled training rows and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's text leaves the remainder ``fold`` (null id: no)."""
    code = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(code % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, name: str, allowed: Column, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, chosen by a hash of the id.

    ``allowed`` limits the label rows to learn from. An id with several
    labels counts with the lowest; rows without id or label are left out.
    The chosen ids are at most ``most`` rows, which makes them safe to
    broadcast: the texts aren't shuffled.
    """
    chosen = (labels.where(allowed & F.col("doc_id").isNotNull() & F.col(name).isNotNull())
              .groupBy("doc_id").agg(F.min(name).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
