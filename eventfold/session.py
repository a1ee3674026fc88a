"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job assumes: UTC day boundaries, adaptive execution so
# shuffle sizes, broadcast choices and skewed join partitions are decided
# from runtime statistics, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen records, per-owner items, per-entity maps) can be
    # large; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventfold", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``spark.checkpoint.dir`` is left alone when the cluster names one; only a
    local session without it gets a fresh folder of its own.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    return spark


def ship_library(spark: SparkSession) -> None:
    """Send this package to the Python workers, which need not have it installed.

    Call it once for a session that :func:`build_session` did not make, unless
    the package is installed on every machine.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventfold-code-"), "eventfold")
    spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only if unset."""
    context = spark.sparkContext
    current = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if current:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(current)
        return current
    master = context.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="eventfold-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    context.setCheckpointDir(folder)
    return folder
