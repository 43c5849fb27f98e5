"""Decode receipt lists, and explode their logs into the logs table.

A raw receipt row holds every receipt of one block as a JSON array. It is
parsed once with a declared schema; receipts and logs are exploded from that
parse. Position and time of a log come from the log object itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import chains, hexnum, ids, timefn
from ledgerlake.operators.fetches import BLOCK_KEY, latest_payload

_S = T.StringType()

LOG = T.StructType([
    T.StructField("address", _S), T.StructField("topics", T.ArrayType(_S)), T.StructField("data", _S),
    T.StructField("blockNumber", _S), T.StructField("blockHash", _S),
    T.StructField("blockTimestamp", _S), T.StructField("transactionHash", _S),
    T.StructField("transactionIndex", _S), T.StructField("logIndex", _S),
])

RECEIPT = T.StructType([
    T.StructField(k, _S) for k in [
        "transactionHash", "transactionIndex", "blockNumber", "blockHash", "type", "status", "root",
        "from", "to", "contractAddress", "gasUsed", "effectiveGasPrice", "cumulativeGasUsed",
        "l1BatchNumber", "l1BatchTxIndex",
    ]
] + [T.StructField("logs", T.ArrayType(LOG))])

RECEIPT_LIST = T.ArrayType(RECEIPT)

LOGS_COLUMNS = [
    "id", "chain_id", "block_time", "block_date", "block_number", "block_hash", "tx_hash",
    "tx_index", "log_index", "address", "topics", "data",
]


def parse_receipt_lists(raw_receipts: DataFrame) -> DataFrame:
    """Per chosen receipt fetch: ``chain_id``, ``key_block`` and ``receipts`` (null unless a list)."""
    chosen = latest_payload(raw_receipts, BLOCK_KEY).withColumnRenamed("block_number", "key_block")
    is_list = F.ltrim(F.col("payload")).startswith("[")
    return chosen.select(
        "chain_id", "key_block",
        F.when(is_list, F.from_json(F.col("payload"), RECEIPT_LIST)).alias("receipts"),
    )


# Receipt quantities: (column, receipt key, kind); L1 fields are read on ZKsync chains only.
RECEIPT_QUANTITIES = [
    ("tx_index", "transactionIndex", "long"), ("block_number", "blockNumber", "long"),
    ("receipt_type", "type", "long"), ("status_code", "status", "long"), ("gas_used", "gasUsed", "long"),
    ("cumulative_gas_used", "cumulativeGasUsed", "long"), ("effective_gas_price", "effectiveGasPrice", "dec38"),
]
RECEIPT_L1_QUANTITIES = [("l1_batch_number", "l1BatchNumber"), ("l1_batch_tx_index", "l1BatchTxIndex")]


def with_receipt_fields(df: DataFrame, r: str = "r", prefix: str = "") -> DataFrame:
    """Typed fields of the parsed receipt struct column ``r``, named with ``prefix``.

    Adds ``{prefix}quantities_ok``: every quantity the transactions table
    stores is present where required and valid for its type, and the status
    is 0 or 1 when present.
    """
    rc = F.col(r)
    zk = chains.is_zksync(F.col("chain_id"))
    specs = [(prefix + n, rc[k], kind) for n, k, kind in RECEIPT_QUANTITIES]
    specs += [(prefix + n, F.when(zk, rc[k]), "long") for n, k in RECEIPT_L1_QUANTITIES]
    df = hexnum.with_quantities(df, specs)
    ok = F.lit(True)
    for n, _, _ in specs:
        ok = ok & F.col(f"{n}_ok")
    ok = (ok & rc["effectiveGasPrice"].isNotNull() & rc["gasUsed"].isNotNull()
          & rc["cumulativeGasUsed"].isNotNull()
          & (rc["status"].isNull() | F.col(prefix + "status_code").isin(0, 1)))
    df = df.withColumns({
        prefix + "tx_hash": rc["transactionHash"],
        prefix + "block_hash": rc["blockHash"],
        prefix + "from_address": rc["from"],
        prefix + "to_address": rc["to"],
        prefix + "contract_address": rc["contractAddress"],
        prefix + "status": F.when(rc["status"].isNotNull(), F.col(prefix + "status_code") == 1),
        prefix + "n_logs": F.coalesce(F.size(rc["logs"]), F.lit(0)).cast("long"),
        prefix + "quantities_ok": F.coalesce(ok, F.lit(False)),
    })
    return df.drop(prefix + "status_code", *[f"{n}_ok" for n, _, _ in specs])


RECEIPT_COLUMNS = ["tx_hash", "tx_index", "receipt_type", "status", "from_address", "to_address",
                   "contract_address", "gas_used", "effective_gas_price", "cumulative_gas_used", "n_logs",
                   "l1_batch_number", "l1_batch_tx_index"]


def decode_receipts(raw_receipts: DataFrame) -> DataFrame:
    """One typed row per receipt of every chosen receipt list, ``pos`` counting from 0."""
    lists = parse_receipt_lists(raw_receipts)
    exploded = lists.select("chain_id", "key_block", F.posexplode("receipts").alias("pos", "r"))
    d = with_receipt_fields(exploded, "r", "r_")
    return d.select(
        "chain_id", F.col("key_block").alias("block_number"), F.col("pos").cast("long").alias("pos"),
        *[F.col("r_" + n).alias(n) for n in RECEIPT_COLUMNS],
    )


def explode_logs(lists: DataFrame) -> DataFrame:
    """One row per log object of every receipt, with receipt and log positions."""
    receipts = lists.select("chain_id", "key_block", F.posexplode("receipts").alias("rpos", "r"))
    return receipts.select(
        "chain_id", "key_block", "rpos", F.col("r.transactionHash").alias("receipt_tx_hash"),
        F.posexplode("r.logs").alias("lpos", "l"),
    )


def logs_table_rows(logs: DataFrame) -> DataFrame:
    """Typed logs-table columns plus ``reject_reason`` for each exploded log."""
    l = F.col("l")
    secs = hexnum.hex_to_long(l["blockTimestamp"])
    time_ok = secs.isNull() | timefn.seconds_in_range(secs)
    missing = l["transactionHash"].isNull() | l["logIndex"].isNull() | l["transactionIndex"].isNull()
    bad = ~(
        hexnum.long_quantity_ok(l["blockNumber"]) & hexnum.long_quantity_ok(l["transactionIndex"])
        & hexnum.long_quantity_ok(l["logIndex"]) & hexnum.long_quantity_ok(l["blockTimestamp"])
        & F.coalesce(time_ok, F.lit(False))
    )
    safe_secs = F.when(F.coalesce(time_ok, F.lit(False)), secs)
    return logs.select(
        "chain_id", "key_block", "rpos", "lpos", "l",
        ids.log_id(F.col("chain_id"), l["transactionHash"], hexnum.hex_to_long(l["logIndex"])).alias("id"),
        timefn.utc_timestamp(safe_secs).alias("block_time"),
        timefn.utc_date(safe_secs).alias("block_date"),
        hexnum.hex_to_long(l["blockNumber"]).alias("block_number"),
        l["blockHash"].alias("block_hash"),
        l["transactionHash"].alias("tx_hash"),
        hexnum.hex_to_long(l["transactionIndex"]).alias("tx_index"),
        hexnum.hex_to_long(l["logIndex"]).alias("log_index"),
        l["address"].alias("address"),
        F.coalesce(l["topics"], F.array().cast("array<string>")).alias("topics"),
        l["data"].alias("data"),
        F.when(bad, F.lit("bad_quantity")).when(missing, F.lit("missing_key")).alias("reject_reason"),
    )


def logs_table(raw_receipts: DataFrame, *kept: str) -> DataFrame:
    """Rows of the logs table over every chosen receipt list, in stored column order, then the ``kept`` columns of their lists."""
    rows = logs_table_rows(explode_logs(parse_receipt_lists(raw_receipts)))
    return rows.where(F.col("reject_reason").isNull()).select(*LOGS_COLUMNS, *kept)


def log_rejects(raw_receipts: DataFrame) -> DataFrame:
    """Rejects of the logs dataset: bad logs per transaction, and receipt fetches without a list."""
    lists = parse_receipt_lists(raw_receipts)
    rows = logs_table_rows(explode_logs(lists))
    bad_logs = rows.where(F.col("reject_reason").isNotNull()).select(
        "chain_id", F.col("key_block").alias("block_number"), "tx_hash",
        F.lit("logs").alias("dataset"), F.col("reject_reason").alias("reason"),
    )
    not_list = lists.where(F.col("receipts").isNull()).select(
        "chain_id", F.col("key_block").alias("block_number"), F.lit(None).cast("string").alias("tx_hash"),
        F.lit("logs").alias("dataset"), F.lit("null_payload").alias("reason"),
    )
    from ledgerlake.operators.blocks import null_payload_keys
    all_null = null_payload_keys(raw_receipts).select(
        "chain_id", "block_number", F.lit(None).cast("string").alias("tx_hash"),
        F.lit("logs").alias("dataset"), F.lit("null_payload").alias("reason"),
    )
    return bad_logs.unionByName(not_list).unionByName(all_null)
