"""Shared-storage helpers.

Intermediate tables go under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system), never a machine-local
temporary folder, so every executor and a restarted driver can read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def scratch_path(spark: SparkSession, name: str) -> str | None:
    """A fresh, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        return None
    return f"{root}/genesieve/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    This cuts the lineage (a lost executor never recomputes the upstream scan)
    and gives the planner the table's real size, so a join against it is
    broadcast only when that measured size is below the session's broadcast
    threshold and falls back to a shuffle join otherwise.  With no path the
    DataFrame is returned unchanged."""
    if path is None:
        return df
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows,
    checked with a count that stops at ``max_rows + 1``; otherwise unchanged,
    so the join falls back to a shuffle join (with adaptive skew splitting)."""
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
