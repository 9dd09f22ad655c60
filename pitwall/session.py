"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for: adaptive execution with partition coalescing and skew
#: handling, ANSI semantics (unreadable feed values go through try_cast, never a failing cast)
#: and UTC session time. AQE coalesces shuffle partitions towards its advisory size (64 MB by
#: default), so a cluster sets ``spark.sql.shuffle.partitions`` high (about the lap feed's
#: shuffle bytes / 64 MB) and lets AQE merge small ones; scans split files at
#: ``spark.sql.files.maxPartitionBytes`` (128 MB by default).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    Stored tables and streaming checkpoints live below it so that every executor sees them and
    they survive lost executors. It must be set by the deployment (or by a test session).
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return value


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/pitwall/{purpose}-{uuid.uuid4().hex}"
