"""Which blocks each file holds, so that work on some blocks opens only the files that can have them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.archives import RAW_TABLES, SCHEMAS, table_path

#: Blocks of one step in the lookup of files by block.
STEP = 1000
RANGE_DDL = "table_name string, path string, chain_id bigint, lowest bigint, highest bigint"


def files_holding(ranges: DataFrame, blocks: DataFrame) -> set[str]:
    """Paths among ``ranges`` (path, chain_id, lowest, highest) that may hold some of ``blocks`` (chain_id, block_number)."""
    steps = F.sequence(F.floor(F.col("lowest") / STEP), F.floor(F.col("highest") / STEP))
    asked = blocks.select("chain_id", F.floor(F.col("block_number") / STEP).alias("step")).distinct()
    held = ranges.select("path", "chain_id", F.explode(steps).alias("step"))
    return {r.path for r in held.join(asked, ["chain_id", "step"]).select("path").distinct().collect()}


class LandedFiles:
    """An index of the raw files below ``base_dir``, kept in ``folder``: each file's lowest and highest block per chain.

    ``refresh`` reads the two key columns of files that landed since the last
    time, and nothing of those already known.
    """

    def __init__(self, spark: SparkSession, base_dir: str, folder: str):
        self.spark, self.base_dir, self.folder = spark, base_dir, folder

    def ranges(self) -> DataFrame:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return self.spark.createDataFrame([], RANGE_DDL)
        return self.spark.read.schema(RANGE_DDL).parquet(self.folder)

    def refresh(self) -> None:
        known = {r.path for r in self.ranges().select("path").distinct().collect()}
        for name in RAW_TABLES:
            landed = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.base_dir, name)).inputFiles()
            new = [path for path in landed if path not in known]
            if not new:
                continue
            keys = self.spark.read.schema("chain_id bigint, block_number bigint").parquet(*new)
            found = keys.groupBy(F.col("_metadata.file_path").alias("path"), "chain_id").agg(
                F.min("block_number").alias("lowest"), F.max("block_number").alias("highest"))
            found.select(F.lit(name).alias("table_name"), "path", "chain_id", "lowest", "highest").coalesce(1).write.mode("append").parquet(self.folder)

    def paths(self, name: str, blocks: DataFrame) -> list[str]:
        """Files of raw table ``name`` that may hold some of ``blocks``."""
        return sorted(files_holding(self.ranges().where(F.col("table_name") == name), blocks))
