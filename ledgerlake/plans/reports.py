"""Reports over the built tables: daily activity, fees, contracts, batches and call trees.

Each report is one job of ``(spark, base_dir)``: it builds the tables it
needs with ``ChainTables`` and aggregates them with grouped, map-side
combined aggregations. Exact wei amounts use decimal(38,0) or, past that,
base-10 text summed in nine-digit chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import chains, hexnum, timefn
from ledgerlake.operators import ordered
from ledgerlake.operators import traces as traces_op
from ledgerlake.plans.tables import ChainTables

WEI = "decimal(38,0)"


def _wei_product(a, b):
    """Exact product of two integer amounts as decimal(38,0); null if it does not fit."""
    return F.try_multiply(a.cast(WEI), b.cast(WEI))


def _wei_total(amount, *factors):
    """Exact sum of non-negative amounts; null, never a partial sum, if it or one of them does not fit.

    An amount that is null although all its ``factors`` are known did not fit.
    """
    lost = amount.isNull()
    for f in factors:
        lost = lost & f.isNotNull()
    return F.when(F.count_if(lost) == 0, F.try_sum(amount)).cast(WEI)


def daily_tx_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, failures, gas used and fees per chain, UTC day and transaction type."""
    tx = ChainTables(spark, base_dir).transactions
    g = tx.groupBy("chain_id", "block_date", "tx_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("status") == F.lit(False), 1)).alias("failed"),
        F.sum("gas_used").alias("gas_used"),
        _wei_total(_wei_product(F.col("gas_used"), F.col("effective_gas_price")),
                   F.col("gas_used"), F.col("effective_gas_price")).alias("fees"),
    )
    return g.select(
        "chain_id", "block_date", "tx_type", "transactions", "failed", "gas_used",
        "fees",
        F.when(F.col("gas_used") != 0, F.col("fees").cast("double") / F.col("gas_used")).alias("avg_gas_price"),
    )


def top_contracts_by_calls(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per chain, the ``k`` addresses receiving the most transactions, with their share."""
    tx = ChainTables(spark, base_dir).transactions
    per_addr = tx.groupBy("chain_id", "to_address").agg(F.count(F.lit(1)).alias("calls"))
    totals = per_addr.groupBy("chain_id").agg(F.sum("calls").alias("_total"))
    ranked = ordered.top_k(per_addr.where(F.col("to_address").isNotNull()), ["chain_id"],
                           [F.col("calls").desc(), F.col("to_address").asc()], k, "to_address")
    return ranked.join(totals, "chain_id").select(
        "chain_id", F.col("rank").cast("int").alias("rank"), "to_address", "calls",
        (F.col("calls") / F.col("_total")).alias("share"),
    )


def log_events_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logs per chain, day, emitting address and event signature (first topic)."""
    logs = ChainTables(spark, base_dir).logs
    return logs.groupBy("chain_id", "block_date", "address", F.get(F.col("topics"), 0).alias("topic0")).agg(
        F.count(F.lit(1)).alias("logs"), F.countDistinct("tx_hash").alias("transactions"),
    )


def contract_creations_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain and day: contract-creating transactions, successes and distinct creators."""
    tx = ChainTables(spark, base_dir).transactions.where(F.col("to_address").isNull())
    return tx.groupBy("chain_id", "block_date").agg(
        F.count(F.lit(1)).alias("creations"),
        F.count(F.when(F.col("status"), 1)).alias("succeeded"),
        F.count("contract_address").alias("with_address"),
        F.countDistinct("from_address").alias("creators"),
    )


def blob_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain and day: blob transactions, blob hashes referenced and header blob gas used."""
    t = ChainTables(spark, base_dir)
    blocks = t.blocks.where(F.col("blob_gas_used").isNotNull()).groupBy("chain_id", "block_date").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("blob_gas_used").alias("blob_gas_used"))
    txs = t.transactions.where(F.col("tx_type") == 3).groupBy("chain_id", "block_date").agg(
        F.count(F.lit(1)).alias("blob_txs"),
        F.sum(F.size("blob_versioned_hashes")).alias("blob_hashes"))
    j = blocks.join(txs, ["chain_id", "block_date"], "left")
    return j.select("chain_id", "block_date", F.coalesce("blob_txs", F.lit(0)).alias("blob_txs"),
                    F.coalesce("blob_hashes", F.lit(0)).cast("long").alias("blob_hashes"),
                    "blob_gas_used", "blocks")


def l1_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ZKsync L1 batch: blocks, transactions, block range, time span and seal delay."""
    t = ChainTables(spark, base_dir)
    blocks = t.blocks.where(chains.is_zksync(F.col("chain_id")) & F.col("l1_batch_number").isNotNull())
    per_block = t.transactions.groupBy("chain_id", "block_number").agg(F.count(F.lit(1)).alias("_txs"))
    j = blocks.join(per_block, ["chain_id", "block_number"], "left")
    g = j.groupBy("chain_id", "l1_batch_number").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.coalesce(F.sum("_txs"), F.lit(0)).alias("transactions"),
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"),
        F.max("l1_batch_timestamp").alias("batch_time"),
    )
    return g.withColumn("seal_delay", F.unix_seconds("batch_time") - F.unix_seconds("last_time"))


def _frames(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    return traces_op.frame_rows(ChainTables(spark, base_dir).archive.raw_traces, list(fields))


def call_tree_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per traced transaction: frames, deepest level, failing frames, distinct callees, root type."""
    f = _frames(spark, base_dir, "error", "to_address", "trace_type")
    return f.groupBy("chain_id", "tx_hash").agg(
        F.count(F.lit(1)).alias("frames"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count("error").alias("error_frames"),
        F.countDistinct("to_address").alias("callees"),
        F.max(F.when(F.col("depth") == 0, F.col("trace_type"))).alias("root_type"),
    )


def reverted_calls_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed call frames per chain, called address and exact error text."""
    f = _frames(spark, base_dir, "error", "to_address").where(F.col("error").isNotNull())
    return f.groupBy("chain_id", "to_address", "error").agg(
        F.count(F.lit(1)).alias("frames"),
        F.countDistinct("tx_hash").alias("transactions"),
        F.count(F.when(F.col("depth") == 0, 1)).alias("root_frames"),
    )


def value_transferred_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact wei moved by successful transactions per chain and day, as base-10 text."""
    tx = ChainTables(spark, base_dir).transactions.where(F.col("status"))
    g = tx.groupBy("chain_id", "block_date").agg(
        F.count(F.when(F.col("value") != "0", 1)).alias("transfers"),
        F.max(hexnum.decimal_text_order(F.col("value"))).alias("_max"),
        *hexnum.sum_chunk_aggs(F.col("value"), "_v"),
    )
    g = hexnum.chunks_to_text(g, "_v", "total_value")
    return g.select("chain_id", "block_date", "transfers", "total_value", F.col("_max.t").alias("max_value"))


def block_time_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded block, the previous loaded block of its chain and the gaps in number and seconds."""
    b = ChainTables(spark, base_dir).blocks.select(
        "chain_id", "block_number", timefn.epoch_seconds(F.col("block_time")).alias("secs"))
    p = ordered.with_previous(b, ["chain_id"], "block_number", ["secs"])
    return p.select(
        "chain_id", "block_number", F.col("prev_block_number").alias("prev_block"),
        (F.col("block_number") - F.col("prev_block_number")).alias("number_gap"),
        (F.col("secs") - F.col("prev_secs")).alias("seconds_gap"),
    )


def fee_burn_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Ethereum-family chain and day: base fee burnt and priority fees paid, in wei."""
    t = ChainTables(spark, base_dir)
    eth = ~chains.is_zksync(F.col("chain_id"))
    fees = t.blocks.where(eth & F.col("base_fee_per_gas").isNotNull()).select(
        "chain_id", "block_number", "base_fee_per_gas")
    tx = t.transactions.where(eth).join(fees, ["chain_id", "block_number"])
    base = F.col("base_fee_per_gas").cast(WEI)
    burnt = _wei_product(F.col("gas_used"), base)
    tip_price = F.greatest(F.col("effective_gas_price") - base, F.lit(0).cast(WEI))
    g = tx.groupBy("chain_id", "block_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        _wei_total(burnt, F.col("gas_used"), base).alias("burnt"),
        _wei_total(_wei_product(F.col("gas_used"), tip_price), F.col("gas_used"), tip_price).alias("tips"),
    )
    return g.select("chain_id", "block_date", "transactions", "burnt", "tips")


def parent_link_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded blocks whose parent hash differs from the stored hash of block n - 1."""
    b = ChainTables(spark, base_dir).blocks
    cur = b.select("chain_id", "block_number", "parent_hash")
    prev = b.select("chain_id", (F.col("block_number") + 1).alias("block_number"),
                    F.col("block_hash").alias("prev_hash"))
    j = cur.join(prev, ["chain_id", "block_number"])
    return j.where(F.lower("parent_hash") != F.lower("prev_hash")).select(
        "chain_id", "block_number", "parent_hash", "prev_hash")


def block_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of block numbers missing between the lowest and highest loaded block of each chain."""
    b = ChainTables(spark, base_dir).blocks.select("chain_id", "block_number").distinct()
    p = ordered.with_previous(b, ["chain_id"], "block_number", [])
    gaps = p.where(F.col("block_number") - F.col("prev_block_number") > 1)
    return gaps.select(
        "chain_id", (F.col("prev_block_number") + 1).alias("gap_start"),
        (F.col("block_number") - 1).alias("gap_end"),
        (F.col("block_number") - F.col("prev_block_number") - 1).alias("missing"),
    )


def active_senders_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct senders and receivers per chain and day."""
    tx = ChainTables(spark, base_dir).transactions
    return tx.groupBy("chain_id", "block_date").agg(
        F.countDistinct(F.lower("from_address")).alias("senders"),
        F.countDistinct(F.lower("to_address")).alias("receivers"),
        F.count(F.lit(1)).alias("transactions"),
    )


# Relative standard deviation of the distinct-count sketch: three deviations stay within 5%.
SENDERS_RSD = 0.01


def approx_active_senders_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct senders per chain and day from a HyperLogLog++ sketch; transactions exact."""
    tx = ChainTables(spark, base_dir).transactions
    return tx.groupBy("chain_id", "block_date").agg(
        F.approx_count_distinct(F.lower("from_address"), SENDERS_RSD).alias("senders"),
        F.count(F.lit(1)).alias("transactions"),
    )


# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_gas_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of effective gas price per chain and UTC hour."""
    tx = ChainTables(spark, base_dir).transactions
    hour = timefn.utc_timestamp(F.floor(timefn.epoch_seconds(F.col("block_time")) / 3600) * 3600)
    g = tx.groupBy("chain_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("effective_gas_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select("chain_id", "hour", "n", *[F.col("_q")[i].cast(WEI).alias(name)
                                               for i, name in enumerate(["p50", "p90", "p99"])])


# Share of a chain's transactions an address must receive to be reported.
HEAVY_HITTER_SHARE = 0.01


def approx_top_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses receiving at least 1% of a chain's transactions, with their counts.

    Counting every address exactly is one partially aggregated ``groupBy``:
    the map side combines before the shuffle, so even the hottest address
    costs one row per task. The reported counts are therefore exact, which
    meets any error bound a sketch would promise.
    """
    tx = ChainTables(spark, base_dir).transactions
    per_addr = tx.groupBy("chain_id", "to_address").agg(F.count(F.lit(1)).alias("calls"))
    totals = per_addr.groupBy("chain_id").agg(F.sum("calls").alias("_n"))
    j = per_addr.where(F.col("to_address").isNotNull()).join(totals, "chain_id")
    return j.where(F.col("calls") >= F.lit(HEAVY_HITTER_SHARE) * F.col("_n")).select(
        "chain_id", "to_address", "calls")


def block_utilization_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain and day: loaded blocks, empty blocks and gas used as a share of the gas limit."""
    t = ChainTables(spark, base_dir)
    counts = t.decoded_blocks.select("chain_id", F.col("key_block").alias("block_number"), "n_tx")
    b = t.blocks.join(counts, ["chain_id", "block_number"], "left")
    g = b.groupBy("chain_id", "block_date").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(F.col("n_tx") == 0, 1)).alias("empty_blocks"),
        F.sum("gas_used").alias("gas_used"), F.sum("gas_limit").alias("gas_limit"),
        F.max("n_tx").alias("max_txs"),
    )
    return g.select("chain_id", "block_date", "blocks", "empty_blocks", "gas_used", "gas_limit",
                    F.when(F.col("gas_limit") != 0, F.col("gas_used") / F.col("gas_limit")).alias("utilization"),
                    "max_txs")
