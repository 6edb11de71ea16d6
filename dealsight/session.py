"""Session settings and the shared working folder for jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution (runtime
# broadcast decisions backed by measured sizes, skewed-partition splitting, partition
# coalescing) and Arrow transfer for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "dealsight", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="dealsight-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "dealsight", job, uuid.uuid4().hex)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows``, written once to the shared folder and read from there.

    What follows can read them many times, and a lost executor costs no more than its own tasks.
    """
    path = job_folder(rows.sparkSession, job)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def large(rows: DataFrame) -> DataFrame:
    """``rows`` as a side of a join that sorts both sides and never sends one whole to every executor.

    For rows of long texts that grow with the data: they compress so well, when texts repeat, that Spark
    takes them for small ones, and unpacked they fill the driver.
    """
    return rows.hint("merge")


def ensure_workers_import(spark: SparkSession | None = None) -> None:
    """Let Python workers import this package.

    Adds the folder holding ``dealsight`` to the ``PYTHONPATH`` that the context
    passes to its Python workers. On a cluster, ship the package with
    ``--py-files`` or install it on the executors as well. Where the session has no
    limit of its own, rows then reach the workers in batches of limited bytes, so
    long texts don't fill their memory.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, RECOMMENDED_CONF[limit])
    sc = spark.sparkContext
    pkg_parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if pkg_parent not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join([p for p in (current, pkg_parent) if p])
