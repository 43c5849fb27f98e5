"""What must be fetched from a node again before the four tables are complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import chains
from ledgerlake.operators import blocks as blocks_op
from ledgerlake.operators import receipts as receipts_op
from ledgerlake.operators import traces as traces_op
from ledgerlake.operators.ordered import with_previous
from ledgerlake.plans.tables import ChainTables

BLOCK = ["chain_id", "block_number"]


def _entries(rows: DataFrame, feed: str, reason: Column | str, first: str = "block_number", last: str = "block_number", tx_hash: str | None = None) -> DataFrame:
    return rows.select(F.lit(feed).alias("feed"), "chain_id", F.col(first).alias("first_block"), F.col(last).alias("last_block"),
                       (F.col(tx_hash) if tx_hash else F.lit(None).cast("string")).alias("tx_hash"),
                       (F.lit(reason) if isinstance(reason, str) else reason).alias("reason")).where("reason is not null")


def block_refetches(t: ChainTables) -> DataFrame:
    """Runs of numbers that were never fetched, and blocks whose fetches are empty, rejected or lack their L1 batch."""
    raw = t.archive.raw_blocks
    numbers = with_previous(raw.select(*BLOCK).distinct(), ["chain_id"], "block_number", [])
    gaps = numbers.where(F.col("block_number") > F.col("prev_block_number") + 1).select(
        "chain_id", (F.col("prev_block_number") + 1).alias("first"), (F.col("block_number") - 1).alias("last"))
    chosen = blocks_op.with_block_status(t.decoded_blocks).withColumn("asked", F.col("key_block"))
    unbatched = chains.is_zksync(F.col("chain_id")) & F.col("l1_batch_number").isNull()
    return _entries(gaps, "blocks", "missing", "first", "last").unionByName(
        _entries(blocks_op.null_payload_keys(raw), "blocks", "empty")).unionByName(
        _entries(chosen, "blocks", F.when(~F.col("loadable"), F.lit("bad")).when(unbatched, F.lit("no_batch")), "asked", "asked"))


def receipt_refetches(t: ChainTables, accepted: DataFrame) -> DataFrame:
    """Accepted blocks whose receipts were never fetched, came empty, or aren't those of the block's transactions in order."""
    fetched = t.archive.raw_receipts.groupBy(*BLOCK).agg(F.count("payload").alias("payloads"))
    lists = receipts_op.parse_receipt_lists(t.archive.raw_receipts).select(
        "chain_id", F.col("key_block").alias("block_number"), F.transform("receipts", lambda r: r["transactionHash"]).alias("found"))
    state = accepted.join(fetched, BLOCK, "left").join(lists, BLOCK, "left")
    reason = (F.when(F.col("payloads").isNull(), F.lit("missing")).when(F.col("payloads") == 0, F.lit("empty"))
              .when(~F.col("found").eqNullSafe(F.col("hashes")), F.lit("bad")))
    return _entries(state, "receipts", reason)


def trace_refetches(t: ChainTables, accepted: DataFrame) -> DataFrame:
    """Transactions of accepted blocks that have no call tree. Trees that are too large for the node are left out."""
    txs = accepted.select(*BLOCK, F.explode("hashes").alias("tx_hash")).distinct()
    # Which fetches brought a tree is a narrow question; only failures need a look at the fetch in use.
    outcomes = traces_op.choose_trace_fetches(t.archive.raw_traces).select(*traces_op.TRACE_KEY, "outcome")
    fine = F.col("outcome").isin(traces_op.OUTCOME_TREE, traces_op.OUTCOME_OVERSIZED)
    reason = F.when(F.col("outcome").isNull(), F.lit("missing")).when(~fine, F.lit("failed"))
    return _entries(txs.join(outcomes, traces_op.TRACE_KEY, "left"), "traces", reason, tx_hash="tx_hash")


def refetch_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of blocks, receipt list and call tree to fetch again, with the reason."""
    t = ChainTables(spark, base_dir)
    accepted = blocks_op.with_block_status(t.decoded_blocks).where("loadable").select(
        *BLOCK, F.transform("txs", lambda tx: F.get_json_object(tx, "$.hash")).alias("hashes"))
    return reduce(DataFrame.unionByName, [block_refetches(t), receipt_refetches(t, accepted), trace_refetches(t, accepted)])
