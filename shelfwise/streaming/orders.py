"""Daily order count and Completed revenue while orders arrive as a stream.

The stream keeps a running total per calendar day without expiry, so every
order counts, however late it arrives. There are only as many totals as the
calendar has days, whatever the number of orders; each micro-batch publishes
all of them as one small table.

A day is final once an order placed more than a day after its end has been
seen, or once the feed has ended. It is emitted then, and emitted again
whenever a later order corrects it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import status_is
from shelfwise.streaming.runner import complete_attempts, one_attempt_per_batch, run_available

FIGURES = ("day", "orders", "completed_revenue")


def daily_orders(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders of any status, Completed header revenue and the ``newest`` order's time.

    ``orders`` is a table or a stream of ``customer_orders`` rows.
    """
    completed = F.when(status_is("order_status", "Completed"), F.col("total_amount"))
    return orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(completed), F.lit(0)).cast("decimal(20,2)").alias("completed_revenue"),
        F.max("order_date").alias("newest"))


DAILY_ORDERS_SQL = """
SELECT CAST(order_date AS DATE) AS day, COUNT(*) AS orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE lower(rtrim(order_status)) = 'completed'), 0) AS DECIMAL(20,2))
         AS completed_revenue
FROM customer_orders GROUP BY 1
"""


def _last_days(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, DataFrame] | None:
    """The newest batch (before batch ``before``) and its days, all final if the feed ended after it."""
    found = complete_attempts(spark, f"{root}/days")
    batches = [b for b in found if before is None or b < before]
    if not batches:
        return None
    last = max(batches)
    days = spark.read.parquet(found[last])
    return last, days.withColumn("final", F.lit(True)) if last in complete_attempts(spark, f"{root}/ended") else days


def _publish_days(root: str) -> Callable[[DataFrame, int], None]:
    """Write a batch's days. What is emitted depends on the days before it only, so a replayed batch is the same."""
    def write(days: DataFrame, batch_id: int) -> None:
        spark = days.sparkSession
        days = days.persist()
        earlier = _last_days(spark, root, batch_id)
        known = (earlier[1] if earlier else days.where("false").withColumn("final", F.lit(False))).select(
            "day", F.struct("orders", "completed_revenue").alias("_was"), F.col("final").alias("_was_final"))
        newest = days.select(F.max("newest")).scalar()
        was_final = F.coalesce("_was_final", F.lit(False))
        final = was_final | (newest > F.date_add("day", 2).cast("timestamp_ntz"))
        changed = ~F.struct("orders", "completed_revenue").eqNullSafe(F.col("_was"))
        days.join(known, "day", "left").select(
            *FIGURES, final.alias("final"), (final & (changed | ~was_final)).alias("emitted")).write.parquet(
            f"{root}/days/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")
        days.unpersist()
    return write


def run_daily_orders(orders: DataFrame, root: str) -> None:
    """Count the orders that the stream ``orders`` holds now; a later run goes on from there.

    Progress and results are kept under ``root``.
    """
    run_available(daily_orders(orders), f"{root}/days", f"{root}/checkpoint", "complete", write=_publish_days(root))


def end_feed(spark: SparkSession, root: str) -> None:
    """Emit the days that aren't final yet, since no more orders are expected. Those that come still correct them."""
    last = _last_days(spark, root)
    if last and last[0] not in complete_attempts(spark, f"{root}/ended"):
        last[1].where("not final").select(*FIGURES).write.parquet(
            f"{root}/ended/batch={last[0]:012d}/attempt={uuid.uuid4().hex}")


def running_days(spark: SparkSession, root: str) -> DataFrame:
    """The figures of every day as of the newest batch."""
    last = _last_days(spark, root)
    if last is None:
        raise FileNotFoundError(f"no complete batch under {root}")
    return last[1].select(*FIGURES)


def emitted_days(spark: SparkSession, root: str) -> DataFrame:
    """Everything emitted so far: ``batch``, ``at_end`` (emitted when the feed ended) and the day's figures."""
    out = one_attempt_per_batch(spark, f"{root}/days").where("emitted").select("batch", F.lit(False).alias("at_end"), *FIGURES)
    if complete_attempts(spark, f"{root}/ended"):
        out = out.union(one_attempt_per_batch(spark, f"{root}/ended").select("batch", F.lit(True), *FIGURES))
    return out
