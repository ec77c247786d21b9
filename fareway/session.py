"""Session settings every job relies on, and the shared folder jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings whose values change results or file layout. Times carry no zone and are
# read as UTC wall-clock values; Parquet timestamps are written as INT64 micros so
# that time filters push down into the scan.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "true",
}

# Settings that only affect speed; applied when the session has no value of its own.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When a local-mode session (tests, a laptop) names none, a folder is made under
    the system temp directory and registered as the checkpoint directory, so that the
    same code path runs everywhere. A cluster session must name a shared folder: a
    machine-local folder would not survive the loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            root = None
    if not root:
        import tempfile

        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or object storage)")
        root = tempfile.mkdtemp(prefix="fareway-")
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/fareway/{purpose}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"
