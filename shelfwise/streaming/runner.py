"""Running a streaming query to a restart-safe table of micro-batch outputs.

Each micro-batch is written by ``foreachBatch`` into a new attempt folder
under its batch id. A query restarted from its checkpoint may replay a batch
whose earlier attempt already landed; readers take exactly one complete
attempt per batch, so output is neither lost nor doubled, and nothing is
ever deleted. Readers then take, per key, the row from the latest batch.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(out: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 extra: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
    """A ``foreachBatch`` function writing each batch (and derived tables) by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch = batch.persist()
        rows = transform(batch) if transform else batch
        rows.write.mode("errorifexists").parquet(f"{out}/batch={batch_id:012d}/attempt={attempt}")
        for folder, derive in (extra or {}).items():
            derive(batch).write.mode("errorifexists").parquet(f"{folder}/batch={batch_id:012d}/attempt={attempt}")
        batch.unpersist()
    return write


def run_available(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
                  transform: Callable[[DataFrame], DataFrame] | None = None, name: str | None = None,
                  extra: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                  write: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process everything available now, then stop (the checkpoint keeps the progress).

    ``write`` handles the batches in place of :func:`batch_writer`.
    """
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write or batch_writer(out, transform, extra)).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def complete_attempts(spark: SparkSession, out: str) -> dict[int, str]:
    """The folder of one complete attempt of each batch under ``out``, by batch id.

    An attempt is complete once its ``_SUCCESS`` marker is there; what a
    crash left half written is skipped.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/batch=*/attempt=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    chosen: dict[int, str] = {}
    for attempt in sorted(status.getPath().getParent().toString() for status in found):
        chosen.setdefault(int(attempt.rpartition("/")[0].rpartition("=")[2]), attempt)
    return chosen


def one_attempt_per_batch(spark: SparkSession, out: str) -> DataFrame:
    """All written rows, keeping one complete attempt of each batch."""
    chosen = complete_attempts(spark, out)
    if not chosen:
        raise FileNotFoundError(f"no complete batch under {out}")
    return spark.read.option("basePath", out).parquet(*chosen.values()).drop("attempt")


def latest_per_key(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all written micro-batches."""
    rows = one_attempt_per_batch(spark, out)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def all_rows(spark: SparkSession, out: str) -> DataFrame:
    return one_attempt_per_batch(spark, out).drop("batch")
