"""Audits of the four tables against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import traces as traces_op
from ledgerlake.plans.tables import ChainTables
from ledgerlake.sinks.tables import stage

CHECKS = ("tx_block", "log_tx", "trace_tx", "tx_trace", "log_block_hash", "block_gas")


def _tally(rows: DataFrame, name: str, fails: Column) -> DataFrame:
    return rows.groupBy("chain_id").agg(F.count("*").alias("checked"), F.count_if(fails).alias("violations")).select(
        "chain_id", F.lit(name).alias("check_name"), "checked", "violations")


def _without(rows: DataFrame, others: DataFrame, key: str, name: str) -> DataFrame:
    """Tally of ``rows`` that find no row with their ``key`` among ``others`` of the same chain."""
    known = others.select("chain_id", key).distinct().withColumn("known", F.lit(True))
    return _tally(rows.select("chain_id", key).join(known, ["chain_id", key], "left"), name, F.col("known").isNull())


def audit(blocks: DataFrame, transactions: DataFrame, logs: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows examined and rows that fail, per chain and check.

    ``tx_block``, ``log_tx``, ``trace_tx`` and ``tx_trace`` look for rows without
    their counterpart, ``log_block_hash`` for logs that name another block hash than
    the blocks table does, ``block_gas`` for blocks whose gas differs from their
    transactions' sum. Hashes must come in one case.
    """
    # Logs see the least and greatest hash of their number: one row per block, however often a number is repeated.
    hashes = blocks.groupBy("chain_id", "block_number").agg(F.min("block_hash").alias("low"), F.max("block_hash").alias("high"))
    same_hash = F.coalesce((F.col("block_hash") == F.col("low")) & (F.col("block_hash") == F.col("high")), F.lit(False))
    gas = transactions.groupBy("chain_id", "block_number").agg(F.sum("gas_used").alias("spent"))
    tallies = [
        _without(transactions, blocks, "block_number", "tx_block"),
        _without(logs, transactions, "tx_hash", "log_tx"),
        _without(roots, transactions, "tx_hash", "trace_tx"),
        _without(transactions, roots, "tx_hash", "tx_trace"),
        _tally(logs.join(hashes, ["chain_id", "block_number"]), "log_block_hash", ~same_hash),
        _tally(blocks.join(gas, ["chain_id", "block_number"], "left"), "block_gas", F.col("gas_used") != F.coalesce("spent", F.lit(0))),
    ]
    chains = reduce(DataFrame.unionByName, (t.select("chain_id") for t in (blocks, transactions, logs, roots))).distinct()
    expected = chains.select("chain_id", F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
    found = expected.join(reduce(DataFrame.unionByName, tallies), ["chain_id", "check_name"], "left")
    return found.select("chain_id", "check_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("checked", "violations")))


def cross_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the tables as they are built; only the columns compared are kept, written once for all checks."""
    t = ChainTables(spark, base_dir)
    block_hash, tx_hash = F.lower("block_hash").alias("block_hash"), F.lower("tx_hash").alias("tx_hash")
    frames = traces_op.flatten_frames(traces_op.chosen_trees(t.archive.raw_traces), ["trace_address", "frame_ok"])
    return audit(
        stage(t.blocks.select("chain_id", "block_number", block_hash, "gas_used")),
        stage(t.transactions.select("chain_id", "block_number", tx_hash, "gas_used")),
        stage(t.logs.select("chain_id", "block_number", tx_hash, block_hash)),
        stage(frames.where("frame_ok and size(trace_address) = 0").select("chain_id", tx_hash)),
    )
