"""Session settings and shared work folders.

Every job that writes (a lake, a sink, a checkpoint, a warehouse table)
writes below one shared root.  The root is the cluster's
``spark.checkpoint.dir``, so that files survive the loss of any executor and
are visible to all of them.  A local session without that setting gets a
fresh temporary root; a cluster session without it is an error, because a
machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Reading hours, dates and ``time_id`` keys are all defined in UTC, and
    Spark evaluates ``date_trunc``, ``to_date`` and friends in the session
    zone, so every job calls this before building its plan.

    It also sets how JSON is read: each value is parsed once for all its
    fields, where the optimiser would parse it once per field, and a repeated
    key keeps its last value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write their outputs."""
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_ROOT_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="wxlake-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the work root (not yet created)."""
    return f"{work_root(spark)}/wxlake/{label}-{uuid.uuid4().hex[:12]}"
