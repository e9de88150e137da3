"""Writers: table sets published all at once, JSON exports.

A set of tables is written under a staging folder and becomes visible by a
single rename of that folder once every table is complete; a failed or
restarted run never leaves a partial or doubled set behind, because every
attempt writes its own staging folder from scratch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import fresh_folder
from shelfwise.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, found = _fs(spark, path)
    return fs.exists(found)


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                   partition_by: dict[str, list[str]] | None = None, fmt: str = "parquet") -> dict[str, int]:
    """Write every table under ``target``; the folder appears only when all are written.

    Tables are named as :func:`shelfwise.sources.tables.load_store` expects
    (``<name>.parquet``), so a published folder can be loaded again.

    Returns the rows written per table, counted from the written files.
    ``target`` must not exist yet.
    """
    partition_by = partition_by or {}
    fs, final = _fs(spark, target)
    if fs.exists(final):
        raise FileExistsError(f"{target} exists; publish into a new folder")
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").format(fmt)
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.save(table_path(staging, name, fmt))
    written = {}
    for name in tables:
        written[name] = spark.read.format(fmt).load(table_path(staging, name, fmt)).count()
    parent = final.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_path(spark, staging), final):
        raise OSError(f"could not publish {staging} as {target}")
    return written


def write_changed_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> str:
    """Publish a bulk job's changed tables into a new folder; returns its path."""
    target = fresh_folder(spark, job)
    partition = {}
    tables = dict(tables)
    for name in ("customer_orders", "new_orders"):
        if name in tables:
            tables[name] = with_order_month(tables[name])
            partition[name] = ["order_month"]
    publish_tables(spark, tables, target, partition)
    return target


def with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))


def publish_version(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the content of ``folder``, in place of an earlier run's; returns the folder.

    The new files are complete before they take the folder's name. An
    earlier result is kept beside it under a name that starts with ``_``,
    which Spark's readers skip, so a plain read sees exactly one run.
    """
    return _published(spark, folder, lambda staging: df.write.mode("errorifexists").format(fmt).save(staging))


def publish_set(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> str:
    """Write several tables under ``folder``, in place of an earlier run's, all at once; returns the folder.

    Until the last table is complete, readers see the whole earlier set.
    """
    def write(staging: str) -> None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(table_path(staging, name))
    return _published(spark, folder, write)


def _published(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    fs, final = _fs(spark, folder.rstrip("/"))
    parent, name, run = final.getParent().toString(), final.getName(), uuid.uuid4().hex
    staging = f"{parent}/_staging-{name.replace('=', '-')}-{run}"
    write(staging)
    if fs.exists(final) and not fs.rename(final, _path(spark, f"{parent}/_replaced-{name.replace('=', '-')}-{run}")):
        raise OSError(f"could not set aside {folder}")
    if not fs.rename(_path(spark, staging), final):
        raise OSError(f"could not publish {staging} as {folder}")
    return final.toString()
