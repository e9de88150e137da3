"""Session settings and shared folders for jobs.

Jobs read three settings from the Spark session:

* ``spark.checkpoint.dir``: the shared folder for checkpoints. It is only
  filled in here when unset on a local master (tests, a laptop); on a
  cluster it must name shared storage.
* ``spark.shelfwise.outputDir``: where jobs that publish results write
  them; defaults to an ``output`` folder beside the checkpoints.
* ``spark.shelfwise.asOf``: the business date of a run, default the shop
  snapshot's date.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_DATE = "2025-12-27"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "shelfwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def as_of(spark: SparkSession) -> str:
    return spark.conf.get("spark.shelfwise.asOf", SNAPSHOT_DATE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    out = spark.conf.get("spark.shelfwise.outputDir", None)
    if out:
        return out.rstrip("/")
    return checkpoint_root(spark) + "/shelfwise-output"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, never used folder under the output root for one run."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder beside the checkpoints, and read back.

    Like a checkpoint it cuts the lineage, but it computes ``df`` only once,
    and readers take just the columns they need.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
