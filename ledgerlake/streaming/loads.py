"""Micro-batch loads: raw fetches streamed into the four stored tables.

Blocks, receipt lists and traces are streamed alike. Whatever arrives names a
block; each micro-batch brings the stored rows of the blocks that it names up to
date with all that has landed by then. So a receipt list that lands after its
block completes it, and a later fetch replaces the rows of an earlier one. An
index of the landed files tells which of them can hold the batch's blocks;
the others are not opened. All tables change at once, and a batch that is
replayed finds nothing left to change.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.tables import DATASETS
from ledgerlake.plans.updates import update_tables
from ledgerlake.session import scratch_folder
from ledgerlake.sinks.store import Store
from ledgerlake.sinks.tables import stage
from ledgerlake.sources.archives import RAW_TABLES, read_table
from ledgerlake.sources.landed import STEP, LandedFiles
from ledgerlake.streaming.snapshots import partition, snapshot
from ledgerlake.streaming.sources import archive_stream

#: Blocks that are built and written at a time; a micro-batch that names more is written in portions.
MOST_BLOCKS = 10_000
FOLLOW_DDL = "chain_id bigint, block_number bigint, head bigint"


def arrivals(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Chain and number of the block that each landing row of a raw table belongs to, as a stream."""
    streams = (archive_stream(spark, base_dir, name, files_per_trigger).select("chain_id", "block_number") for name in RAW_TABLES)
    return reduce(DataFrame.unionByName, streams)


def portions(blocks: DataFrame, most_blocks: int) -> Iterator[DataFrame]:
    """``blocks`` in pieces of neighbouring ones, of about ``most_blocks`` each, so that each piece needs few files.

    The cuts are made between steps of 1000 blocks, of which one count each is read.
    """
    at = F.struct("chain_id", F.floor(F.col("block_number") / STEP).alias("step"))
    size, first = 0, None
    steps = [tuple(r.at) + (r["count"],) for r in blocks.groupBy(at.alias("at")).count().orderBy("at").collect()]
    for i, (chain, step, n) in enumerate(steps, 1):
        first, size = first or (chain, step), size + n
        if size >= most_blocks or i == len(steps):
            low, high = (F.struct(F.lit(c).cast("long"), F.lit(s).cast("long")) for c, s in (first, (chain, step)))
            yield blocks.where((at >= low) & (at <= high))
            size, first = 0, None


def write_blocks(store: Store, base_dir: str, landed: LandedFiles, blocks: DataFrame, datasets: tuple[str, ...] = tuple(DATASETS),
                 most_blocks: int = MOST_BLOCKS) -> None:
    """Brings the stored rows of ``blocks`` (chain_id, block_number) up to date, about ``most_blocks`` at a time."""
    landed.refresh()
    for portion in portions(stage(blocks.distinct()), most_blocks):
        update_tables(store, base_dir, portion, datasets, landed=landed)
        store.remove_replaced()


def _start(stream: DataFrame, write, checkpoint_dir: str, available_now: bool, processing_time: str):
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()
    if available_now:
        q.awaitTermination()
    return q


def micro_batch_load(spark: SparkSession, base_dir: str, root: str,
                     datasets: tuple[str, ...] = tuple(DATASETS), files_per_trigger: int | None = None,
                     available_now: bool = True, processing_time: str = "5 seconds"):
    """Start the load into ``<root>/tables``; with ``available_now`` wait until every landed file is loaded."""
    store, landed = Store(spark, f"{root}/tables"), LandedFiles(spark, base_dir, f"{root}/landed")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_blocks(store, base_dir, landed, batch, datasets)

    return _start(arrivals(spark, base_dir, files_per_trigger), write, f"{root}/checkpoint", available_now, processing_time)


def follow_head(spark: SparkSession, base_dir: str, root: str, files_per_trigger: int | None = None,
                available_now: bool = True, processing_time: str = "5 seconds"):
    """Load blocks as they arrive, each once some head poll is its chain's tip buffer ahead of it.

    Head polls are streamed beside the raw tables. The highest head of each
    chain counts, so a poll that goes back unloads nothing. Blocks that no poll
    admits yet wait in a snapshot, which holds the heads as well; it is written
    after the tables, so a replayed batch finds the same blocks waiting.
    """
    store, landed = Store(spark, f"{root}/tables"), LandedFiles(spark, base_dir, f"{root}/landed")
    waiting_dir, none = f"{root}/waiting", F.lit(None).cast("long")
    polls = archive_stream(spark, base_dir, "chain_heads", files_per_trigger).select("chain_id", none.alias("block_number"), "head")
    stream = arrivals(spark, base_dir, files_per_trigger).withColumn("head", none).unionByName(polls)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = stage(snapshot(session, waiting_dir, batch_id, FOLLOW_DDL).unionByName(batch).distinct())
        # Heads and buffers hold one row per chain.
        heads = known.groupBy("chain_id").agg(F.max("head").alias("top"))
        buffers = read_table(session, base_dir, "chains").select("chain_id", F.coalesce("tip_buffer", F.lit(0)).alias("tip_buffer"))
        gates = heads.join(buffers, "chain_id").select("chain_id", (F.col("top") - F.col("tip_buffer")).alias("last"))
        blocks = known.where("block_number is not null").join(F.broadcast(gates), "chain_id", "left")
        admitted = F.coalesce(F.col("block_number") <= F.col("last"), F.lit(False))
        write_blocks(store, base_dir, landed, blocks.where(admitted).select("chain_id", "block_number"))
        left = blocks.where(~admitted).select("chain_id", "block_number", "head").unionByName(
            heads.select("chain_id", none.alias("block_number"), F.col("top").alias("head")))
        left.write.mode("overwrite").parquet(partition(waiting_dir, batch_id))

    return _start(stream, write, f"{root}/checkpoint", available_now, processing_time)


def stream_micro_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream every landed raw file into the four tables; rows stored per table afterwards."""
    root = scratch_folder(spark, "micro-batch-load")
    micro_batch_load(spark, base_dir, root)
    files = Store(spark, f"{root}/tables").version().files
    return spark.createDataFrame([(d, sum(f.row_count for f in files if f.table_name == d)) for d in DATASETS], "dataset string, rows bigint")


def follow_chain_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow the landed files to their end, a tip buffer behind each chain's head; highest block and blocks stored per chain."""
    root = scratch_folder(spark, "follow-head")
    follow_head(spark, base_dir, root)
    store = Store(spark, f"{root}/tables")
    version = store.version()
    if "blocks" not in version.schemas:
        return spark.createDataFrame([], "chain_id bigint, max_block bigint, blocks bigint")
    return store.read(version, "blocks").groupBy("chain_id").agg(F.max("block_number").alias("max_block"), F.count("*").alias("blocks"))
