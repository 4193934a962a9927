"""Session-level helpers: lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when it is proven to have at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster
    the setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storeledger-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    import uuid

    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    This cuts the lineage in a way that survives lost executors, evaluates
    costly columns once, and gives the optimizer the true size of the table.
    """
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteratively built DataFrame.

    Uses a reliable checkpoint in the shared checkpoint folder, so a lost
    executor does not force a recomputation of earlier iterations.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Counting a plain Parquet scan reads only file footers. Beyond the bound the
    DataFrame is returned unchanged and the planner picks a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
