"""Session helpers: the shared folder for checkpoints and the default report store."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the SparkContext's checkpoint
    folder.  When neither is set, a local session falls back to a folder inside the catalog's
    warehouse (``spark.sql.warehouse.dir``) and registers it as the checkpoint folder; on a
    cluster that folder may lie on the driver's own disk, so there it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_carecadence"
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    else:
        shared_root(spark)


def default_store_root(spark: SparkSession) -> str:
    """Where reporting tables go when the caller names no target."""
    return f"{shared_root(spark)}/reports"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run's intermediate tables."""
    return f"{shared_root(spark)}/scratch/{purpose}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and read it back.

    This cuts the lineage the way ``checkpoint()`` does, but computes ``df`` only once (a
    reliable RDD checkpoint computes it a second time to write it) and stores it columnar
    and compressed, so later filters and projections are pushed into the scan and skip row
    groups by their statistics.  The folder is fresh and lives in the shared folder every
    executor can reach, so a lost executor costs only its unfinished write tasks.  Lazy
    results read it later, so it is removed when the application ends.
    """
    path = scratch_path(spark, purpose)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
