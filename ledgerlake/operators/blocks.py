"""Decode block payloads into typed headers and the day-partitioned blocks table.

One ``from_json`` per chosen block with a narrow, all-string schema; the body
is read as ``array<string>`` so that full transaction objects, hash-only
bodies and absent bodies can be told apart without a second parse of the
payload. Transaction objects stay as JSON text for ``transactions.py``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import chains, hexnum, ids, timefn
from ledgerlake.operators.fetches import BLOCK_KEY, latest_payload

_S = T.StringType()

# Header keys read from a Block object; every leaf is text in the node's JSON-RPC shape.
HEADER_KEYS = [
    "number", "hash", "parentHash", "timestamp", "nonce", "gasLimit", "gasUsed",
    "baseFeePerGas", "blobGasUsed", "excessBlobGas", "extraData", "difficulty",
    "totalDifficulty", "size", "miner", "logsBloom", "sha3Uncles", "receiptsRoot",
    "stateRoot", "transactionsRoot", "withdrawalsRoot", "l1BatchNumber", "l1BatchTimestamp",
]

BLOCK_PAYLOAD = T.StructType(
    [T.StructField(k, _S) for k in HEADER_KEYS]
    + [T.StructField("transactions", T.ArrayType(_S))]
)

# Header quantities decoded to 64-bit integers: (payload key, column, required).
LONG_FIELDS = [
    ("number", "block_number", True),
    ("timestamp", "timestamp_s", True),
    ("gasLimit", "gas_limit", True),
    ("gasUsed", "gas_used", True),
    ("baseFeePerGas", "base_fee_per_gas", False),
    ("blobGasUsed", "blob_gas_used", False),
    ("excessBlobGas", "excess_blob_gas", False),
    ("size", "size", False),
]
ZKSYNC_LONG_FIELDS = [
    ("l1BatchNumber", "l1_batch_number"),
    ("l1BatchTimestamp", "l1_batch_timestamp_s"),
]
# Required text fields of the stored table: (payload key, column).
REQUIRED_TEXT = [
    ("hash", "block_hash"), ("parentHash", "parent_hash"), ("extraData", "extra_data"),
    ("miner", "miner"), ("logsBloom", "logs_bloom"), ("sha3Uncles", "sha3_uncles"),
    ("receiptsRoot", "receipts_root"), ("stateRoot", "state_root"),
    ("transactionsRoot", "transactions_root"),
]

BLOCKS_COLUMNS = [
    "id", "chain_id", "block_time", "block_date", "block_number", "block_hash", "parent_hash",
    "nonce", "gas_limit", "gas_used", "base_fee_per_gas", "blob_gas_used", "excess_blob_gas",
    "extra_data", "difficulty", "total_difficulty", "size", "miner", "logs_bloom",
    "sha3_uncles", "receipts_root", "state_root", "transactions_root", "withdrawals_root",
    "l1_batch_number", "l1_batch_timestamp",
]

BODY_FULL = "full"
BODY_HASH_ONLY = "hash_only"
BODY_MISSING = "missing"
BODY_NULL = "null_payload"


def _body_kind(txs: Column) -> Column:
    not_object = F.exists(txs, lambda x: ~F.ltrim(x).startswith("{"))
    return (
        F.when(txs.isNull(), F.lit(BODY_MISSING))
        .when(F.size(txs) == 0, F.lit(BODY_FULL))
        .when(not_object, F.lit(BODY_HASH_ONLY))
        .otherwise(F.lit(BODY_FULL))
    )


def decode_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Typed header fields, body kind and raw transaction texts per chosen block; see ``decode_fetches``."""
    return decode_fetches(latest_payload(raw_blocks, BLOCK_KEY))


def decode_fetches(fetches: DataFrame, *kept: str) -> DataFrame:
    """Typed header fields, body kind and raw transaction texts of each block fetch, with the ``kept`` columns.

    Output keeps the raw key (``chain_id``, ``key_block``) next to the decoded
    header; ``quantities_ok`` and ``time_ok`` say whether the header can be
    stored, ``body`` whether its transactions can be read.
    """
    chosen = fetches.withColumnRenamed("block_number", "key_block")
    is_object = F.ltrim(F.col("payload")).startswith("{")
    p = F.from_json(F.col("payload"), BLOCK_PAYLOAD)
    df = chosen.select(
        "chain_id", "key_block", "fetched_at", *kept,
        is_object.alias("is_object"),
        F.when(is_object, p).alias("p"),
        *([] if "payload" in kept else ["payload"]),
    )
    zk = chains.is_zksync(F.col("chain_id"))
    specs = [(name, F.col(f"p.{key}"), "long") for key, name, _ in LONG_FIELDS]
    specs += [(name, F.when(zk, F.col(f"p.{key}")), "long") for key, name in ZKSYNC_LONG_FIELDS]
    df = hexnum.with_quantities(df, specs)
    oks = [F.col(f"{name}_ok") for name, _, _ in specs]
    oks += [F.col(f"p.{key}").isNotNull() for key, _, required in LONG_FIELDS if required]
    cols = {name: F.col(f"p.{key}") for key, name in REQUIRED_TEXT}
    cols["nonce"] = F.col("p.nonce")
    cols["withdrawals_root"] = F.col("p.withdrawalsRoot")
    cols["difficulty_hex"] = F.col("p.difficulty")
    cols["total_difficulty_hex"] = F.col("p.totalDifficulty")
    cols["txs"] = F.col("p.transactions")
    cols["header_ok"] = _all(oks)
    # Keys that have no column of their own, for families that give them one later.
    cols["other_keys"] = F.when(F.col("is_object"), F.map_filter(
        F.from_json("payload", "map<string,string>"), lambda key, value: ~key.isin(BLOCK_PAYLOAD.names) & value.isNotNull()))
    cols["body"] = F.when(~F.col("is_object") | F.col("p").isNull(), F.lit(BODY_NULL)) \
        .otherwise(_body_kind(F.col("p.transactions")))
    df = df.withColumns(cols)
    df = df.drop("p", *([] if "payload" in kept else ["payload"]), *[f"{name}_ok" for name, _, _ in specs])
    df = hexnum.with_uint256_text(df, [
        (F.col("difficulty_hex"), "difficulty"),
        (F.col("total_difficulty_hex"), "total_difficulty"),
    ])
    diff_ok = F.col("difficulty").isNotNull() & (
        F.col("total_difficulty_hex").isNull() | F.col("total_difficulty").isNotNull())
    secs = timefn.repaired_seconds(F.col("block_number"), F.col("timestamp_s"))
    df = df.withColumns({
        "quantities_ok": F.col("header_ok") & F.coalesce(diff_ok, F.lit(False)),
        "texts_ok": _all([F.col(name).isNotNull() for _, name in REQUIRED_TEXT]),
        "n_tx": F.when(F.col("txs").isNotNull(), F.size("txs").cast("long")),
        "repaired": timefn.genesis_repaired(F.col("block_number"), F.col("timestamp_s")),
        "time_s": secs,
    })
    return df.withColumn(
        "time_ok",
        F.coalesce(timefn.seconds_in_range(F.col("time_s")), F.lit(False))
        & F.coalesce(timefn.seconds_in_range(F.col("l1_batch_timestamp_s")), F.lit(True)),
    )


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def block_reject_reason(decoded: DataFrame) -> Column:
    """First reason a decoded block cannot be stored, or null when it can. A header must carry the number that was asked for."""
    return (
        F.when(F.col("body") == BODY_NULL, F.lit("null_payload"))
        .when(F.col("body") == BODY_HASH_ONLY, F.lit("hash_only_body"))
        .when(F.col("body") == BODY_MISSING, F.lit("missing_transactions"))
        .when(~F.col("quantities_ok") | ~F.col("time_ok") | (F.col("block_number") != F.col("key_block")), F.lit("bad_quantity"))
        .when(~F.col("texts_ok"), F.lit("missing_key"))
    )


def with_block_status(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and ``loadable`` to decoded blocks."""
    return decoded.withColumn("reject_reason", block_reject_reason(decoded)).withColumn(
        "loadable", F.col("reject_reason").isNull()
    )


def family_columns(blocks: DataFrame, families: tuple[chains.Family, ...]) -> dict[str, Column]:
    """The header columns that ``families`` add, from the ``other_keys`` of rows with ``chain_id``; null on other chains.

    A key that has a column already gives none again.
    """
    out: dict[str, Column] = {}
    for family in families:
        ours = F.col("chain_id").isin(*family.chain_ids)
        for key, column, kind in family.extra_block_keys:
            if column in BLOCKS_COLUMNS:
                continue
            raw = F.try_element_at("other_keys", F.lit(key))
            value = {"text": lambda: raw, "long": lambda: hexnum.hex_to_long(raw), "texts": lambda: F.from_json(raw, "array<string>")}[kind]()
            out[column] = F.when(ours, value).otherwise(out[column]) if column in out else F.when(ours, value)
    return out


def blocks_table(decoded: DataFrame, families: tuple[chains.Family, ...] = (), *kept: str) -> DataFrame:
    """Rows of the blocks table for every loadable decoded block, in stored column order, then the columns that ``families`` add and those ``kept``."""
    ok = with_block_status(decoded).where(F.col("loadable"))
    return ok.select(
        ids.block_id(F.col("chain_id"), F.col("block_hash")).alias("id"),
        "chain_id",
        timefn.utc_timestamp(F.col("time_s")).alias("block_time"),
        timefn.utc_date(F.col("time_s")).alias("block_date"),
        *[c for c in BLOCKS_COLUMNS[4:24]],
        "l1_batch_number",
        timefn.utc_timestamp(F.col("l1_batch_timestamp_s")).alias("l1_batch_timestamp"),
        *(value.alias(name) for name, value in family_columns(ok, families).items()), *kept,
    )


def block_rejects(raw_blocks: DataFrame, decoded: DataFrame) -> DataFrame:
    """Rejects of the blocks dataset: one row per fetched block that cannot be stored.

    Keys whose every fetch had a null payload never reach ``decoded``; they are
    found with an anti join on the narrow key columns only.
    """
    bad = with_block_status(decoded).where(~F.col("loadable")).select(
        "chain_id", F.col("key_block").alias("block_number"),
        F.lit(None).cast("string").alias("tx_hash"), F.lit("blocks").alias("dataset"),
        F.col("reject_reason").alias("reason"),
    )
    null_only = null_payload_keys(raw_blocks).select(
        "chain_id", "block_number", F.lit(None).cast("string").alias("tx_hash"),
        F.lit("blocks").alias("dataset"), F.lit("null_payload").alias("reason"),
    )
    return bad.unionByName(null_only)


def null_payload_keys(raw: DataFrame, key: list[str] = BLOCK_KEY) -> DataFrame:
    """Keys whose every fetch had a null payload."""
    return (
        raw.select(*key, "payload").groupBy(*key)
        .agg(F.count("payload").alias("_n"))
        .where(F.col("_n") == 0)
        .select(*key)
    )


def decode_block_headers(raw_blocks: DataFrame) -> DataFrame:
    """Typed header fields per chosen block whose payload is a JSON object."""
    d = decode_blocks(raw_blocks).where(F.col("body") != BODY_NULL)
    return d.select(
        "chain_id", "block_number", "block_hash", "parent_hash", "timestamp_s", "gas_limit",
        "gas_used", "base_fee_per_gas", "blob_gas_used", "excess_blob_gas", "size",
        "l1_batch_number", "l1_batch_timestamp_s", F.col("header_ok").alias("valid"),
    )
