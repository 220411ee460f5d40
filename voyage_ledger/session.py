"""Spark session settings used by the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Settings the jobs rely on: adaptive execution (runtime broadcast of
    small sides, partition coalescing, skew-join splitting), UTC session time
    and no web UI."""
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trials and tests."""
    builder = configure(
        SparkSession.builder.master(f"local[{cores}]")
        .appName("voyage-ledger")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    It lies in the folder that `spark.checkpoint.dir` names, which a cluster
    sets to one that every executor can reach.  Only a local session without
    that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="voyage-ledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def free_unused(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files and checkpoints of tables that are no
    longer in use.  It does so only when the JVM collects garbage, which a
    driver with free memory may not do before an iterative job ends; and what
    Python still refers to, be it in a cycle, counts as in use there."""
    gc.collect()
    spark._jvm.System.gc()


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, time of change) of every file at or below `path`, in any
    file system that Spark reads; nothing if it does not exist."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    if system.exists(where):
        files = system.listFiles(where, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's own outputs under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/voyage-ledger/{name}"
