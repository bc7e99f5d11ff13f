"""Session helpers: a sensible default session and the shared folder.

Library code never creates folders on a machine-local disk of its own
choosing: checkpoints and written tables go under the shared folder named by
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test run) does :func:`shared_dir` fall back to a caller-given folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Parquet files are read in splits of this size; 128 MB keeps a task's
    # input well inside executor memory at any table size.
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Remove reliable checkpoints once the DataFrame that owns them is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str, fallback: str | None = None) -> str:
    """A stable folder for written tables under the cluster's shared storage.

    Uses ``spark.checkpoint.dir``, or the folder given to ``setCheckpointDir``.
    Without either, ``fallback`` or the warehouse folder; the latter only on a
    local master or if it is a URI, as a plain path is a disk of one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or fallback
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir", None)
        on_disk = not base or base.startswith("file:") or "://" not in base
        if not base or on_disk and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir")
    return os.path.join(base, "quarry-tables", *parts)


def input_tag(*paths: str) -> str:
    """Short stable tag for a set of input paths, so reruns overwrite in place."""
    digest = hashlib.sha1("\n".join(p if "://" in p else os.path.abspath(p) for p in paths).encode()).hexdigest()
    return digest[:12]
