"""Where jobs write: folders under the cluster's shared checkpoint directory.

Jobs that materialise tables (captures, stacks, JSON lines, streaming sinks
and checkpoints) write below the folder named by ``spark.checkpoint.dir``, the
shared storage every executor can reach.  It is read from the session; only a
local session with no setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        configured = tempfile.mkdtemp(prefix="stacklens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared directory."""
    return os.path.join(shared_dir(spark), "stacklens", job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Later steps read the files, so a lost executor costs a re-read and never
    a second run of the steps before.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    A larger one comes back marked for a merge join, which shuffles both
    sides.  Pass a frame that is cheap to count, such as one from :func:`written`.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df.hint("merge")
