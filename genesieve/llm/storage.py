"""Intermediate tables and files of the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from genesieve.session import materialize, scratch_path


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder that the driver and all executors can reach, under ``spark.checkpoint.dir``.

    Only a session that runs within one machine may leave that setting out; it gets a temporary folder."""
    path = scratch_path(spark, name)
    if path is None:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="genesieve-"))
        path = scratch_path(spark, name)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so that later steps neither repeat its work nor depend on
    a live executor."""
    return materialize(df, shared_path(df.sparkSession, name))


def dealt_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` stored in buckets of ``key``. It is shuffled once, here; joins on the key then read it in place."""
    spark = df.sparkSession
    path = shared_path(spark, name)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.table(table)
