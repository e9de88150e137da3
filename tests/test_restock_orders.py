"""Ordering missing restocks month by month, and publishing several tables at once."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.inventory import MISSING_RESTOCKS_SQL
from shelfwise.plans import suites
from shelfwise.sources.sinks import publish_set
from shelfwise.sources.tables import load_store
from tests.oracle import duck


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_missing_restocks_are_appended_once(spark, request, which, tmp_path):
    path, target = request.getfixturevalue(which), str(tmp_path / "orders")
    stored = load_store(spark, path).publisher_orders
    placed = [tuple(r) for r in suites.order_restocks(spark, path, target).collect()]
    want = duck(path).execute(MISSING_RESTOCKS_SQL).fetchall()
    assert sorted(r[1:5] for r in placed) == sorted(want) and placed
    assert len({r[0] for r in placed}) == len(placed) and min(r[0] for r in placed) > stored.agg(F.max("order_id")).first()[0]
    files = _files(target)
    assert sorted(map(tuple, suites.order_restocks(spark, path, target).collect())) == sorted(placed)
    assert files.items() <= _files(target).items()      # nothing stored is rewritten
    every = spark.read.parquet(f"{target}/publisher_orders.parquet").select(*stored.columns)
    assert every.count() == stored.count() + len(placed)
    assert not stored.exceptAll(every).count()


def test_an_interrupted_run_is_completed(spark, sf01, tmp_path):
    target = str(tmp_path / "orders")
    placed = sorted(map(tuple, suites.order_restocks(spark, sf01, target).collect()))
    table = f"{target}/publisher_orders.parquet"
    added = spark.read.parquet(table).where(F.col("order_id") > placed[0][0])
    other = str(tmp_path / "half")
    spark.read.parquet(table).exceptAll(added).write.partitionBy("order_month").parquet(f"{other}/publisher_orders.parquet")
    assert sorted(map(tuple, suites.order_restocks(spark, sf01, other).collect())) == placed


def test_a_stop_between_two_tables_leaves_the_earlier_set(spark, tmp_path):
    folder = str(tmp_path / "set")

    def table(name):
        return spark.read.parquet(f"{folder}/{name}.parquet").first()[0]

    publish_set(spark, {"a": spark.range(1, 2), "b": spark.range(1, 2)}, folder)
    broken = spark.range(2, 3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_set(spark, {"a": spark.range(2, 3), "b": broken}, folder)
    assert (table("a"), table("b")) == (1, 1)
    publish_set(spark, {"a": spark.range(3, 4), "b": spark.range(3, 4)}, folder)
    assert (table("a"), table("b")) == (3, 3)
