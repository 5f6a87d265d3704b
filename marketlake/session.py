"""Session settings and shared storage locations.

All jobs compute in UTC: vendor times are UTC wall-clock values stored
without a zone, so the session time zone is pinned to UTC before any
timestamp is parsed or truncated to a date.

Jobs that cut lineage or write tables do so under one shared folder.  On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is only set
here when the session has none and runs in local mode (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LAKE_CONF = "spark.marketlake.lake.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marketlake") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh folder of its own; a cluster
    session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="marketlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def lake_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write (bronze, silver, marts ...).

    ``spark.marketlake.lake.dir`` when set, else a folder inside the shared
    checkpoint folder.
    """
    conf = spark.conf.get(LAKE_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/marketlake-lake"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one run of the named job."""
    return f"{lake_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file system path of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
