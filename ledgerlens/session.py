"""Spark session settings that the reports are tuned for.

The reports are plain DataFrame plans; they are correct under any session.  These
settings make them fast and robust at scale:

- adaptive execution re-plans joins and coalesces small shuffle partitions at run
  time, and splits skewed join partitions (a guest-checkout customer can hold a large
  share of all order lines);
- dimension tables are broadcast only when their measured size is below the
  threshold, otherwise Spark falls back to a shuffled join;
- the session time zone is pinned so that dates and timestamps read the same on every
  executor.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`.  Callers on a cluster usually pass their
#: own ``spark.sql.shuffle.partitions`` sized to the data (about 128 MB per partition).
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must survive a restart or the loss of an executor keep their state here.  The
    setting belongs to the cluster; a missing one is an error there rather than a silent
    fall back to a machine-local folder.  A local session, which is one machine, gets a new
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor and the driver can reach"
        )
    return root.rstrip("/")
