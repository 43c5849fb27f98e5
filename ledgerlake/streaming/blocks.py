"""Streams of raw block fetches: replay deduplication and the ZKsync L1 holdback.

Both run as ``foreachBatch`` jobs over the raw block stream and keep their
state in tables under the session's shared folder. Replayed batches change
nothing there, so the stream's checkpoint decides what is done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import chains, hexnum
from ledgerlake.plans.updates import store_tables
from ledgerlake.session import scratch_folder
from ledgerlake.sinks.store import Store
from ledgerlake.sinks.tables import stage
from ledgerlake.streaming.snapshots import earlier, partition
from ledgerlake.streaming.sources import archive_stream

# How long a block version's first fetch is remembered for deduplication.
DEDUP_HORIZON = dt.timedelta(days=2)

VERSION_DDL = "chain_id bigint, block_number bigint, block_hash string, fetched_at timestamp, payload string"
HOLDBACK_DDL = "chain_id bigint, max_block bigint, blocks bigint, first_waiting bigint"


# The final result stated in SQL over the whole raw block table (a reference for tests).
STREAM_REPLAY_DEDUP_SQL = """
SELECT chain_id, block_number,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.hash') END AS block_hash,
       min(fetched_at) AS fetched_at, payload
FROM raw_blocks
WHERE payload IS NOT NULL
GROUP BY chain_id, block_number, payload
"""


def replay_dedup_batches(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Emit each fetched block version once, with the earliest ``fetched_at`` among its copies.

    Exact resends collapse in the stream itself (a watermarked deduplication
    on ``fetched_at``, state kept for two days). Each micro-batch then keeps
    the earliest copy of every version it holds and drops versions already
    emitted within the horizon, read back from the output with a pushed-down
    ``fetched_at`` filter, so state never grows with the chain's history.
    """
    fetches = (stream.where(F.col("payload").isNotNull())
               .withColumn("version", F.sha2(F.col("payload"), 256))
               .withWatermark("fetched_at", f"{DEDUP_HORIZON.days} days")
               .dropDuplicatesWithinWatermark(["chain_id", "block_number", "version", "fetched_at"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("chain_id", "block_number", "version").agg(
            F.min("fetched_at").alias("fetched_at"), F.min("payload").alias("payload"))
        lowest = first.agg(F.min("fetched_at")).first()[0]
        new = first
        if lowest is not None:
            seen = earlier(spark, out_dir, batch_id, VERSION_DDL + ", version string").where(
                F.col("fetched_at") >= F.lit(lowest - DEDUP_HORIZON))
            new = first.join(seen.select("chain_id", "block_number", "version"),
                             ["chain_id", "block_number", "version"], "left_anti")
        out = new.select("chain_id", "block_number", F.get_json_object("payload", "$.hash").alias("block_hash"),
                         "fetched_at", "payload", "version")
        out.write.mode("overwrite").parquet(partition(out_dir, batch_id))

    w = fetches.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()
    if available_now:
        q.awaitTermination()
    return q


def stream_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw block fetches to their end; one row per distinct fetched block version."""
    root = scratch_folder(spark, "replay-dedup")
    replay_dedup_batches(archive_stream(spark, base_dir, "raw_blocks"), f"{root}/out", f"{root}/checkpoint")
    out = earlier(spark, f"{root}/out", 1 << 62, VERSION_DDL + ", version string")
    return out.select("chain_id", "block_number", "block_hash", "fetched_at", "payload")


def _l1_fetches(batch: DataFrame) -> DataFrame:
    """Latest fetch per ZKsync block within a batch, with its L1 batch number (null when unknown)."""
    zk = batch.where(chains.is_zksync(F.col("chain_id")) & F.col("payload").isNotNull()
                     & F.ltrim(F.col("payload")).startswith("{"))
    latest = zk.groupBy("chain_id", "block_number").agg(F.max(F.struct("fetched_at", "payload")).alias("_f"))
    return latest.select("chain_id", "block_number", F.col("_f.fetched_at").alias("fetched_at"),
                         hexnum.hex_to_long(F.get_json_object("_f.payload", "$.l1BatchNumber")).alias("l1_batch_number"))


#: What is kept of each block, in the stored tables ``loaded`` and ``waiting``.
HELD = ["chain_id", "block_number", "fetched_at", "l1_batch_number"]


def l1_holdback_batches(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True):
    """Load ZKsync blocks only below the first block whose latest fetch lacks its L1 batch.

    Each micro-batch merges its fetches with the waiting blocks, keeps the
    latest fetch of each, cuts each chain at its lowest block without an L1
    batch and loads the blocks below the cut. Nothing that waits is ever dropped
    as late. A late block without an L1 batch calls back the loaded blocks above
    it: they wait again. Of the loaded blocks only files are read that can hold
    the batch's own or those called back. Both tables change together, and a
    replayed batch changes nothing.
    """
    store = Store(stream.sparkSession, f"{root}/blocks")
    key = ["chain_id", "block_number"]

    def held(version, table: str, files: set[str] | None = None) -> DataFrame:
        if table not in version.schemas:
            return store.spark.createDataFrame([], "chain_id bigint, block_number bigint, fetched_at timestamp, l1_batch_number bigint")
        return store.read(version, table, files).select(*HELD)

    def write(batch: DataFrame, batch_id: int) -> None:
        version, new = store.version(), stage(_l1_fetches(batch))
        again = held(version, "loaded", store.files_holding(version, "loaded", new)).join(new.select(*key), key, "left_semi")
        known = new.unionByName(held(version, "waiting")).unionByName(again)
        merged = stage(known.groupBy(*key).agg(F.max(F.struct("fetched_at", "l1_batch_number")).alias("s")).select(*key, "s.*"))
        # One row per chain.
        cuts = merged.where("l1_batch_number is null").groupBy("chain_id").agg(F.min("block_number").alias("cut"))
        lowest = {r.chain_id: r.cut for r in cuts.collect()}
        above = {f.file for f in version.of("loaded") if f.highest > lowest.get(f.chain_id, f.highest)}
        recalled = held(version, "loaded", above).join(merged, key, "left_anti")
        rows = merged.unionByName(recalled).join(F.broadcast(cuts), "chain_id", "left")
        ready = F.col("cut").isNull() | (F.col("block_number") < F.col("cut"))
        # Of the files read for a recall, blocks below the cut just stay as they are.
        stored = rows.select(*HELD, F.to_date("fetched_at").alias("block_date"), F.col("block_number").alias("fetched_block"), ready.alias("ready"))
        store_tables(store, {"loaded": stored.where("ready").drop("ready"), "waiting": stored.where("not ready").drop("ready")}, rows.select(*key))
        store.remove_replaced()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="3 seconds")).start()
    if available_now:
        q.awaitTermination()
    return q


def holdback_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ZKsync chain: highest and count of loaded blocks, and the lowest block still waiting on its L1 batch."""
    store = Store(spark, f"{root}/blocks")
    version = store.version()
    if not version.schemas:
        return spark.createDataFrame([], HOLDBACK_DDL)
    done = store.read(version, "loaded").groupBy("chain_id").agg(F.max("block_number").alias("max_block"), F.count("*").alias("blocks"))
    waiting = store.read(version, "waiting").groupBy("chain_id").agg(
        F.min(F.when(F.col("l1_batch_number").isNull(), F.col("block_number"))).alias("first_waiting"))
    return done.join(waiting, "chain_id", "full").select(
        "chain_id", "max_block", F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"), "first_waiting")


def stream_l1_holdback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw block fetches to their end under the L1 holdback; the final per-chain report."""
    root = scratch_folder(spark, "l1-holdback")
    l1_holdback_batches(archive_stream(spark, base_dir, "raw_blocks"), root, f"{root}/checkpoint")
    return holdback_report(spark, root)
