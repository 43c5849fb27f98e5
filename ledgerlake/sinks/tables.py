"""Stored tables: layout, family schemas, idempotent appends and the load manifest.

Beside the tables of a load, its warehouse folder holds ``_manifest`` and
``_rejects``, partitioned by ``namespace`` (a chain's name with '-' made '_').

``idempotent_append`` adds rows to a plain Parquet table partitioned by
``block_date``. It never overwrites a partition: each batch is anti-joined, on
insert ids, against the stored rows of its own block range (a range filter that
reaches the Parquet scan), and only new rows are written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import chains, ids
from ledgerlake.operators.blocks import BLOCKS_COLUMNS
from ledgerlake.operators.receipts import LOGS_COLUMNS
from ledgerlake.operators.traces import TRACES_COLUMNS
from ledgerlake.operators.transactions import TRANSACTIONS_COLUMNS
from ledgerlake.session import scratch_folder, shared_dir

COMMON_TX = TRANSACTIONS_COLUMNS[:24]
ETHEREUM_TX_EXTRA = ["max_fee_per_blob_gas", "blobs", "commitments", "proofs"]
ZKSYNC_TX_EXTRA = ["l1_batch_number", "l1_batch_tx_index"]
ZKSYNC_BLOCK_EXTRA = ["l1_batch_number", "l1_batch_timestamp"]

# Columns a stored row must fill, per table (the warehouse's REQUIRED columns).
REQUIRED = {
    "blocks": ["id", "chain_id", "block_time", "block_date", "block_number", "block_hash", "parent_hash",
               "gas_limit", "gas_used", "extra_data", "difficulty", "miner", "logs_bloom", "sha3_uncles",
               "receipts_root", "state_root", "transactions_root"],
    "transactions": ["id", "chain_id", "block_time", "block_date", "tx_hash", "tx_type", "from_address",
                     "gas_limit", "gas_used", "effective_gas_price", "cumulative_gas_used"],
    "logs": ["id", "chain_id", "address", "data"],
    "traces": ["id", "chain_id", "block_time", "block_date", "trace_type", "subtraces", "from_address", "gas",
               "gas_used", "input"],
}

MANIFEST = "_manifest"
REJECTS = "_rejects"


def stored_columns(table: str, family: str) -> list[str]:
    """Columns of a stored table for a schema family, in stored order."""
    if table == "blocks":
        return BLOCKS_COLUMNS[:24] + (ZKSYNC_BLOCK_EXTRA if family == chains.ZKSYNC else [])
    if table == "transactions":
        return COMMON_TX + (ZKSYNC_TX_EXTRA if family == chains.ZKSYNC else ETHEREUM_TX_EXTRA)
    if table == "logs":
        return list(LOGS_COLUMNS)
    if table == "traces":
        return list(TRACES_COLUMNS)
    raise ValueError(f"unknown dataset {table!r}")


def all_columns(table: str) -> list[str]:
    """Columns of a table across both families, in stored order."""
    return {"blocks": BLOCKS_COLUMNS, "transactions": TRANSACTIONS_COLUMNS, "logs": LOGS_COLUMNS,
            "traces": TRACES_COLUMNS}[table]


def table_path(warehouse: str, namespace: str, table: str) -> str:
    """Where one chain's rows of ``table`` lie."""
    return os.path.join(warehouse, table, f"namespace={namespace}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, empty with ``schema`` when nothing was written yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty day-partitioned table at ``path`` unless one exists; True when created now."""
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    empty.write.mode("errorifexists").partitionBy("block_date").parquet(path)
    return True


def insert_id_of(table: str, fallback_block: Column) -> Column:
    """Insert id of a row of ``table`` from its stored columns."""
    c = F.col
    if table == "blocks":
        return ids.insert_id("blocks", c("block_number"), fallback_block)
    if table == "transactions":
        return ids.insert_id("transactions", c("block_number"), fallback_block, tx_hash=c("tx_hash"))
    if table == "logs":
        return ids.insert_id("logs", c("block_number"), fallback_block, tx_hash=c("tx_hash"),
                             tx_index=c("tx_index"), log_index=c("log_index"))
    if table == "traces":
        return ids.insert_id("traces", c("block_number"), fallback_block, tx_hash=c("tx_hash"),
                             trace_address=c("trace_address"))
    raise ValueError(f"unknown dataset {table!r}")


def with_insert_ids(rows: DataFrame, table: str, lowest_block: int | None) -> DataFrame:
    """Rows with ``insert_id``; a null block number falls back to the batch's lowest block."""
    fallback = F.lit(lowest_block).cast("long")
    return rows.withColumn("insert_id", insert_id_of(table, fallback))


def stage(batch: DataFrame) -> DataFrame:
    """Cut a batch from its lineage with a reliable checkpoint in the shared folder.

    A table build is computed once here; every later step (bounds, the
    anti-join, the write, manifests) reads the checkpointed files, and a task
    retried after an executor loss re-reads them instead of re-running the build.
    """
    shared_dir(batch.sparkSession)
    return batch.checkpoint(eager=True)


@contextmanager
def staging_by_chain(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that computes rows once and keeps them by chain, for work that takes one chain after another.

    Such work reads its own chain's rows, and of these the columns it needs. The rows
    lie in a new folder below the shared one, which is removed at the end.
    """
    root = scratch_folder(spark, "by-chain")

    def keep(rows: DataFrame) -> DataFrame:
        path = os.path.join(root, uuid.uuid4().hex)
        rows.write.partitionBy("chain_id").parquet(path)
        return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    try:
        yield keep
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def idempotent_append(spark: SparkSession, path: str, batch: DataFrame, table: str,
                      columns: list[str], span: tuple[int, int] | None = None) -> int:
    """Append the rows of ``batch`` whose insert id is not stored yet; returns rows written.

    The batch is deduplicated on insert id (one copy kept), then anti-joined
    against the stored rows of the same block range, read with a range filter
    that prunes Parquet row groups. The rows to write are checkpointed before
    the append, so a retried task never re-runs the anti-join against files
    this very append has started to write. Rows are spread by day with a
    rebalance hint so one large day does not become one task. With ``span``, the
    lowest and highest block that the batch may hold, it is computed only once;
    otherwise stage it first.
    """
    rows = batch.select(*columns)
    if span is None:
        bounds = rows.agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi"),
                          F.count(F.lit(1)).alias("n")).first()
        if not bounds["n"]:
            return 0
        span = bounds["lo"], bounds["hi"]
    lo, hi = span
    new = with_insert_ids(rows, table, lo).dropDuplicates(["insert_id"])
    if table_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        if lo is not None:
            stored = stored.where(F.col("block_number").between(lo, hi) | F.col("block_number").isNull())
        stored_ids = with_insert_ids(stored, table, lo).select("insert_id")
        new = new.join(stored_ids, "insert_id", "left_anti")
    out = stage(new.drop("insert_id"))
    n = out.count()
    if n:
        out.hint("rebalance", "block_date").write.mode("append").partitionBy("block_date").parquet(path)
    return n


# Columns an insert id is made of, per table, with their stored types.
ID_COLUMNS = {
    "blocks": "chain_id bigint, block_number bigint, block_date date",
    "transactions": "chain_id bigint, block_number bigint, tx_hash string, block_date date",
    "logs": "chain_id bigint, block_number bigint, tx_hash string, tx_index bigint, log_index bigint, "
            "block_date date",
    "traces": "chain_id bigint, block_number bigint, tx_hash string, trace_address array<int>, block_date date",
}


def stored_insert_ids(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Insert id, chain, block number and day of every stored row of a table."""
    rows = spark.read.schema(ID_COLUMNS[table]).parquet(path)
    lowest = rows.groupBy("chain_id").agg(F.min("block_number").alias("_lowest"))
    return rows.join(F.broadcast(lowest), "chain_id").select(
        insert_id_of(table, F.col("_lowest")).alias("insert_id"), "chain_id", "block_number", "block_date")


MANIFEST_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("chain_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("min_block", T.LongType()),
    T.StructField("max_block", T.LongType()),
    T.StructField("blocks", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])


def manifest_rows(loaded_blocks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per (chain_id, dataset): range and count of loaded blocks, and the number of rows in ``tables``.

    Loaded blocks count even when they produced no row in a dataset.
    """
    blocks = loaded_blocks.select("chain_id", "block_number").distinct()
    span = blocks.groupBy("chain_id").agg(
        F.min("block_number").alias("min_block"), F.max("block_number").alias("max_block"),
        F.count(F.lit(1)).alias("blocks"))
    out = None
    for name, rows in tables.items():
        counts = rows.groupBy("chain_id").agg(F.count(F.lit(1)).alias("rows"))
        r = span.join(counts, "chain_id", "left").select(
            "chain_id", F.lit(name).alias("dataset"), "min_block", "max_block", "blocks",
            F.coalesce(F.col("rows"), F.lit(0)).alias("rows"))
        out = r if out is None else out.unionByName(r)
    return out


def append_manifest(spark: SparkSession, warehouse: str, namespaces: dict[int, str], load_id: str, rows: DataFrame) -> None:
    """Record a load's manifest rows in their chains' namespaces; called after every table of the load is written."""
    names = F.broadcast(spark.createDataFrame(list(namespaces.items()), "chain_id bigint, namespace string"))
    out = rows.join(names, "chain_id").select(F.lit(load_id).alias("load_id"), "chain_id", "dataset", "min_block", "max_block", "blocks",
                                              "rows", F.current_timestamp().alias("written_at"), "namespace")
    out.coalesce(1).write.mode("append").partitionBy("namespace").parquet(os.path.join(warehouse, MANIFEST))


def append_rejects(spark: SparkSession, warehouse: str, namespace: str, rejects: DataFrame) -> None:
    """Record rejected units of a load that are not recorded yet."""
    path = table_path(warehouse, namespace, REJECTS)
    rejects.subtract(read_stored(spark, path, rejects.schema)).write.mode("append").parquet(path)


def read_manifest(spark: SparkSession, warehouse: str, namespace: str) -> DataFrame:
    return read_stored(spark, table_path(warehouse, namespace, MANIFEST), MANIFEST_SCHEMA)
