"""State of ``foreachBatch`` streams in Parquet folders, one partition ``batch_id=N`` per micro-batch.

A replayed batch overwrites its own partition and reads only earlier ones, so
replays change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the micro-batches that wrote below ``root``, also of those that had no rows; any Hadoop file system will do."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))


def earlier(spark: SparkSession, root: str, batch_id: int, ddl: str) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote under ``root``."""
    if not any(b < batch_id for b in batches(spark, root)):
        return spark.createDataFrame([], ddl + ", batch_id bigint")
    return spark.read.schema(ddl + ", batch_id bigint").parquet(root).where(F.col("batch_id") < batch_id)


def snapshot(spark: SparkSession, root: str, batch_id: int, ddl: str) -> DataFrame:
    """Rows of the last batch before ``batch_id``, which may be none."""
    before = [b for b in batches(spark, root) if b < batch_id]
    return spark.read.schema(ddl).parquet(partition(root, before[-1])) if before else spark.createDataFrame([], ddl)
