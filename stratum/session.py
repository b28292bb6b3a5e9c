"""Where jobs keep the tables and checkpoints they write for themselves.

Jobs that materialise intermediate results, stream checkpoints or versioned
table data need a folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; jobs read it from the session.  Only a local-mode
session without that setting (a laptop or a test) gets a fresh folder of its
own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a path without a trailing slash."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder shared by all executors before running this job"
            )
        path = tempfile.mkdtemp(prefix="stratum-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder; nothing is created yet."""
    return f"{shared_dir(spark)}/stratum/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
