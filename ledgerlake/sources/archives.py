"""Readers for raw node archives and load metadata, always with explicit schemas.

Archives are Parquet tables as a loader receives them from nodes: one row per
fetched block, per block's receipt list and per transaction's call tree, with
the node's JSON-RPC text in ``payload``. Reading with a declared schema keeps
Spark from sampling files to infer one, and lets Parquet prune columns and push
range filters (``chain_id``, ``block_number``) into the scan.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_BLOCKS = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

RAW_RECEIPTS = RAW_BLOCKS

RAW_TRACES = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error_code", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
])

CHAINS = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("chain_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("tip_buffer", T.LongType()),
])

CHAIN_HEADS = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("head", T.LongType()),
])

LOAD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("chain_name", T.StringType()),
    T.StructField("start_block", T.LongType()),
    T.StructField("end_block", T.LongType()),
    T.StructField("tip_buffer", T.LongType()),
    T.StructField("datasets", T.ArrayType(T.StringType())),
    T.StructField("requested_at", T.TimestampType()),
])

TELEMETRY = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("head", T.LongType()),
])

SCHEMAS = {
    "raw_blocks": RAW_BLOCKS,
    "raw_receipts": RAW_RECEIPTS,
    "raw_traces": RAW_TRACES,
    "chains": CHAINS,
    "chain_heads": CHAIN_HEADS,
    "load_requests": LOAD_REQUESTS,
    "telemetry": TELEMETRY,
}


RAW_TABLES = ("raw_blocks", "raw_receipts", "raw_traces")


def table_path(base_dir: str, name: str) -> str:
    """Location of one table below ``base_dir``; for raw tables, of every file that has landed (``raw_blocks*.parquet``)."""
    return os.path.join(base_dir, f"{name}*.parquet" if name in RAW_TABLES else f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one archive or metadata table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Archive:
    """The raw tables of one archive folder, read lazily with explicit schemas.

    An optional chain and inclusive block range become filters on the scan,
    which Parquet pushes down to row groups; an optional ``blocks`` table of
    (chain_id, block_number) keeps only those blocks (a semi join), and with an
    index of the ``landed`` files only files that can hold them are opened.
    ``until`` leaves out fetches from that time on. With ``cache`` each raw table is
    read once and kept (memory, spilling to disk) for every build that uses it;
    a lost cached block is recomputed from the files.
    """

    def __init__(self, spark: SparkSession, base_dir: str, chain_id: int | None = None,
                 start: int | None = None, end: int | None = None, cache: bool = False,
                 blocks: DataFrame | None = None, until: datetime | None = None, landed=None):
        self.blocks = blocks
        self.until = until
        self.landed = landed
        self.spark = spark
        self.base_dir = base_dir
        self.chain_id = chain_id
        self.start = start
        self.end = end
        self.cache = cache
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._read:
            if name in RAW_TABLES and self.landed is not None and self.blocks is not None:
                paths = self.landed.paths(name, self.blocks)
                reader = self.spark.read.schema(SCHEMAS[name])
                df = reader.parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[name])
            else:
                df = read_table(self.spark, self.base_dir, name)
            if name in RAW_TABLES:
                if self.until is not None:
                    df = df.where(F.col("fetched_at") < F.lit(self.until))
                if self.chain_id is not None:
                    df = df.where(F.col("chain_id") == F.lit(self.chain_id))
                if self.start is not None:
                    df = df.where(F.col("block_number") >= F.lit(self.start))
                if self.end is not None:
                    df = df.where(F.col("block_number") <= F.lit(self.end))
                if self.blocks is not None:
                    df = df.join(self.blocks.select("chain_id", "block_number"), ["chain_id", "block_number"],
                                 "left_semi")
                if self.cache:
                    df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._read[name] = df
        return self._read[name]

    def release(self) -> None:
        """Drop cached raw tables."""
        for df in self._read.values():
            if df.is_cached:
                df.unpersist()
