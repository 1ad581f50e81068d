"""Session settings and the shared work folder.

Every job that materialises intermediate results (checkpoints, landed files,
tables) writes under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; the library only supplies
its own folder when the session runs in local mode and nothing is set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; all are standard Spark options.
# Persisted intermediate frames (silver for gold, sorted rows for positions) are
# planned adaptively only when cached plans may change their partitioning.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tierline") -> SparkSession:
    """A local session for tests and timing runs, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        # one machine: list files in the driver instead of launching a listing job
        # (a stream's micro-batch names each of its files)
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
        # local disks need no checksum file beside every file
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Give a session setting another value within the ``with`` block; a stream started there keeps that value."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). In local mode with nothing set, a fresh folder is
    created and installed; on a cluster a missing setting is an error, since
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierline-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "stored") -> DataFrame:
    """``df`` written to a fresh run folder and read back.

    Used where a result feeds several steps. Unlike a persisted frame it is
    never matched to a later query on the same paths, so a new call sees new input.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_database_name(label: str) -> str:
    """A fresh catalog database name, so concurrent runs never share tables."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
