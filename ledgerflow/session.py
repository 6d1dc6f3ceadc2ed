"""Session settings and the shared work folder.

The jobs work on ``timestamp_ntz`` values that hold UTC, so no result depends
on the session time zone.  ``configure`` still pins UTC and turns on adaptive
execution (partition coalescing and skew-join splitting), which the plans
rely on at scale.

Stored tables, stream checkpoints and lineage cuts go below the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs expect and return the session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints.

    The value of ``spark.checkpoint.dir`` wins.  A local session without it
    gets a new temporary folder, set as the context's checkpoint folder so
    that later calls agree.  A cluster session without it is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running stored jobs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"
