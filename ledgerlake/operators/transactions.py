"""Transaction objects, fee rules per type and family, and the transactions table.

Block bodies and receipt lists are both keyed by (chain_id, block_number) and
come out of the fetch choice already hash-partitioned on that key, so they
join at block level without another shuffle. The two lists are then cut to
the shorter length and exploded together: pairing by list position is
``arrays_zip`` plus ``posexplode``, not a second join on the position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import chains, hexnum, ids, timefn
from ledgerlake.operators import blocks as blocks_op
from ledgerlake.operators import receipts as receipts_op

_S = T.StringType()
_A = T.ArrayType(_S)

TX = T.StructType(
    [T.StructField(k, _S) for k in [
        "hash", "type", "blockNumber", "blockHash", "transactionIndex", "nonce", "from", "to",
        "input", "value", "gas", "gasPrice", "maxFeePerGas", "maxPriorityFeePerGas",
        "maxFeePerBlobGas", "l1BatchNumber", "l1BatchTxIndex",
    ]]
    + [T.StructField(k, _A) for k in ["blobVersionedHashes", "blobs", "commitments", "proofs"]]
)

# Typed envelopes every Ethereum-style node knows; ZKsync treats any other type as native.
STANDARD_TYPES = (0, 1, 2, 3, 4)
LEGACY_FEE_TYPES = (0, 1)
DYNAMIC_FEE_TYPES = (2, 3, 4)
BLOB_TYPE = 3
ZKSYNC_NATIVE_REQUIRED_KEYS = ("nonce", "gas", "to")

TRANSACTIONS_COLUMNS = [
    "id", "chain_id", "block_time", "block_date", "block_number", "block_hash", "tx_hash",
    "tx_index", "tx_type", "status", "nonce", "from_address", "to_address", "contract_address",
    "input", "value", "gas_price", "gas_limit", "gas_used", "max_fee_per_gas",
    "max_priority_fee_per_gas", "effective_gas_price", "cumulative_gas_used",
    "blob_versioned_hashes", "max_fee_per_blob_gas", "blobs", "commitments", "proofs",
    "l1_batch_number", "l1_batch_tx_index",
]



def _empty() -> Column:
    return F.array().cast("array<string>")


def extra_columns(families: tuple[chains.Family, ...]) -> list[str]:
    """Columns that ``families`` add to transactions."""
    return list(dict.fromkeys(column for f in families for _, column, _ in f.extra_tx_keys))


def parse_tx(tx_json: Column, families: tuple[chains.Family, ...] = ()) -> list[Column]:
    """Parse a transaction object once: its fields as ``t`` and its key names as ``tx_keys``.

    Absent and null keys differ for ZKsync native types, so the key list is
    read from the text as well.
    """
    own = dict.fromkeys(key for f in families for key, _, _ in f.extra_tx_keys if key not in TX.names)
    schema = T.StructType(TX.fields + [T.StructField(key, _S) for key in own])
    return [F.from_json(tx_json, schema).alias("t"), F.json_object_keys(tx_json).alias("tx_keys")]


# Transaction quantities: (column, payload key, kind). Which fee fields a row keeps depends on its type.
TX_QUANTITIES = [
    ("tx_type", "type", "long"), ("nonce", "nonce", "long"), ("gas_limit", "gas", "long"),
    ("tx_position", "transactionIndex", "long"), ("tx_block_number", "blockNumber", "long"),
    ("gas_price_any", "gasPrice", "dec38"), ("max_fee_any", "maxFeePerGas", "dec38"),
    ("max_prio_any", "maxPriorityFeePerGas", "dec38"), ("blob_fee_any", "maxFeePerBlobGas", "dec38"),
]
TX_L1_QUANTITIES = [("tx_l1_batch_number", "l1BatchNumber"), ("tx_l1_batch_tx_index", "l1BatchTxIndex")]


def _family_fields(df: DataFrame, families: tuple[chains.Family, ...]) -> DataFrame:
    """The columns that families add, null on other chains; ``tx_extras_ok`` is false where an amount is no hex quantity."""
    columns = {c: F.lit(None) for c in extra_columns(families)}
    ok = F.lit(True)
    for f in families:
        ours = F.col("chain_id").isin(*f.chain_ids)
        for key, column, kind in f.extra_tx_keys:
            raw = F.col("t")[key]
            value = {"text": raw, "boolean": raw.try_cast("boolean"), "uint256": hexnum.uint256_text(raw)}[kind]
            columns[column] = F.when(ours, value).otherwise(columns[column])
            ok = ok & (~ours | raw.isNull() | value.isNotNull())
    return df.withColumns(columns | {"tx_extras_ok": ok})


def with_tx_fields(df: DataFrame, families: tuple[chains.Family, ...] = ()) -> DataFrame:
    """Typed transaction fields under the fee rules, from parsed columns ``t`` and ``tx_keys``.

    Types 0 and 1 keep ``gas_price``; 2, 3 and 4 keep both max fees; 3 also
    the blob fee and hashes. On ZKsync both max fees are read for every type,
    and its native types (anything else) keep ``gas_price`` too but need the
    keys nonce, gas and to. Adds ``type_known``, ``keys_ok`` and
    ``tx_quantities_ok`` (every used quantity valid, value within 256 bits).
    ``families`` bring transaction types and columns of their own.
    """
    t = F.col("t")
    zk = chains.is_zksync(F.col("chain_id"))
    specs = [(n, t[k], kind) for n, k, kind in TX_QUANTITIES]
    specs += [(n, F.when(zk, t[k]), "long") for n, k in TX_L1_QUANTITIES]
    df = hexnum.with_quantities(df, specs)
    ty = F.col("tx_type")
    df = _family_fields(df, families)
    added = F.lit(False)
    for f in families:
        added = added | (F.col("chain_id").isin(*f.chain_ids) & ty.isin(*f.tx_types))
    df = df.withColumns({
        "_added": F.coalesce(added, F.lit(False)),
        "_std": F.coalesce(ty.isin(*STANDARD_TYPES), F.lit(False)),
        "_legacy": F.coalesce(ty.isin(*LEGACY_FEE_TYPES), F.lit(False)),
        "_dynamic": F.coalesce(ty.isin(*DYNAMIC_FEE_TYPES), F.lit(False)),
        "_blob": F.coalesce(ty == BLOB_TYPE, F.lit(False)),
        "_zk": zk,
        "value_hex": t["value"],
    })
    df = hexnum.with_uint256_text(df, [(F.col("value_hex"), "value")])
    native = F.col("_zk") & ~F.col("_std")
    uses_gas_price = F.col("_legacy") | native | F.col("_added")
    uses_max_fees = F.col("_dynamic") | F.col("_zk")
    keys = F.col("tx_keys")
    has_keys = F.lit(True)
    for k in ZKSYNC_NATIVE_REQUIRED_KEYS:
        has_keys = has_keys & F.array_contains(keys, k)
    ok = (
        F.col("tx_type_ok") & t["type"].isNotNull() & F.col("nonce_ok") & F.col("gas_limit_ok")
        & F.col("tx_position_ok") & F.col("tx_extras_ok")
        & (~uses_gas_price | F.col("gas_price_any_ok"))
        & (~uses_max_fees | (F.col("max_fee_any_ok") & F.col("max_prio_any_ok")))
        & (~F.col("_blob") | F.col("blob_fee_any_ok"))
        & F.col("tx_l1_batch_number_ok") & F.col("tx_l1_batch_tx_index_ok")
        & (F.col("value_hex").isNull() | F.col("value").isNotNull())
    )
    blob = F.col("_blob")
    df = df.withColumns({
        "tx_hash": t["hash"],
        "input": t["input"],
        "gas_price": F.when(uses_gas_price, F.col("gas_price_any")),
        "max_fee_per_gas": F.when(uses_max_fees, F.col("max_fee_any")),
        "max_priority_fee_per_gas": F.when(uses_max_fees, F.col("max_prio_any")),
        "max_fee_per_blob_gas": F.when(blob, F.col("blob_fee_any")),
        "blob_versioned_hashes": F.when(blob, F.coalesce(t["blobVersionedHashes"], _empty())).otherwise(_empty()),
        "blobs": F.when(blob, F.coalesce(t["blobs"], _empty())).otherwise(_empty()),
        "commitments": F.when(blob, F.coalesce(t["commitments"], _empty())).otherwise(_empty()),
        "proofs": F.when(blob, F.coalesce(t["proofs"], _empty())).otherwise(_empty()),
        "type_known": F.col("_std") | F.col("_zk") | F.col("_added"),
        "keys_ok": F.coalesce(~native | has_keys, F.lit(False)),
        "tx_quantities_ok": F.coalesce(ok, F.lit(False)),
    })
    return df.drop("_added", "tx_extras_ok", "_std", "_legacy", "_dynamic", "_blob", "_zk", "gas_price_any", "max_fee_any",
                   "max_prio_any", "blob_fee_any", *[f"{n}_ok" for n, _, _ in specs])


def full_bodies(decoded_blocks: DataFrame, loadable_only: bool) -> DataFrame:
    """Decoded blocks whose body is a list of full transaction objects."""
    d = blocks_op.with_block_status(decoded_blocks).where(F.col("body") == blocks_op.BODY_FULL)
    if loadable_only:
        d = d.where(F.col("loadable"))
    return d


def explode_transactions(raw_blocks: DataFrame) -> DataFrame:
    """One typed row per transaction object in every full body, ``pos`` from 0."""
    bodies = full_bodies(blocks_op.decode_blocks(raw_blocks), loadable_only=False)
    rows = bodies.select("chain_id", "key_block", F.posexplode("txs").alias("pos", "tx"))
    rows = with_tx_fields(rows.select("chain_id", "key_block", "pos", *parse_tx(F.col("tx"))))
    return rows.select(
        "chain_id", F.col("key_block").alias("block_number"), F.col("pos").cast("long").alias("pos"),
        "tx_hash", "tx_type", "nonce", "input", "value", "gas_limit", "gas_price", "max_fee_per_gas",
        "max_priority_fee_per_gas", "max_fee_per_blob_gas", "blob_versioned_hashes",
        F.col("tx_l1_batch_number").alias("l1_batch_number"),
        F.col("tx_l1_batch_tx_index").alias("l1_batch_tx_index"),
        (F.col("type_known") & F.col("keys_ok")).alias("supported"),
    )


def foreign_block_times(lists: DataFrame, times: DataFrame) -> DataFrame:
    """Per block whose receipts name other block numbers: a map from those numbers to header seconds.

    Receipts almost always carry their own block's number. The few that name
    another block are resolved here at block level: one row per referencing
    block, so the later join on ``(chain_id, key_block)`` reuses the
    partitioning of the body-receipt join instead of shuffling every
    transaction row by its receipt's block number.
    """
    refs = lists.select(
        "chain_id", "key_block",
        F.explode(F.array_distinct(F.transform("receipts", lambda r: r["blockNumber"]))).alias("_bn_hex"),
    )
    refs = refs.withColumn("block_number", hexnum.hex_to_long(F.col("_bn_hex"))).where(
        F.col("block_number") != F.col("key_block"))
    j = refs.join(times, ["chain_id", "block_number"])
    return j.groupBy("chain_id", "key_block").agg(
        F.map_from_entries(F.collect_set(F.struct("block_number", "time_s"))).alias("foreign_times"))


def paired_rows(decoded_blocks: DataFrame, raw_receipts: DataFrame,
                times: DataFrame | None = None) -> DataFrame:
    """Transactions of loadable full bodies with their receipt by position.

    One row per transaction object. ``r`` is the receipt at the same position
    (null past the end of a shorter list or when the block has no receipt
    list); ``n_receipts`` is null when there is no list at all. With
    ``times`` (chain_id, block_number, time_s), ``foreign_times`` maps the
    other block numbers named by the block's receipts to their seconds.
    """
    bodies = full_bodies(decoded_blocks, loadable_only=True).select(
        "chain_id", "key_block", "txs", "time_s", F.col("block_hash").alias("header_hash"))
    lists = receipts_op.parse_receipt_lists(raw_receipts)
    joined = bodies.join(lists, ["chain_id", "key_block"], "left")
    extra = []
    if times is not None:
        joined = joined.join(foreign_block_times(lists, times), ["chain_id", "key_block"], "left")
        extra = ["foreign_times"]
    n_r = F.size(F.col("receipts"))
    receipts_padded = F.when(F.col("receipts").isNull(), F.array_repeat(F.lit(None).cast(receipts_op.RECEIPT), F.size("txs"))) \
        .otherwise(F.col("receipts"))
    zipped = F.arrays_zip(F.col("txs").alias("tx"), receipts_padded.alias("r"))
    return joined.select(
        "chain_id", "key_block", "time_s", *extra,
        F.when(F.col("receipts").isNotNull(), n_r.cast("long")).alias("n_receipts"),
        F.size("txs").cast("long").alias("n_tx"),
        F.posexplode(F.slice(zipped, 1, F.size("txs"))).alias("pos", "z"),
    ).select("chain_id", "key_block", "time_s", *extra, "n_receipts", "n_tx", "pos",
             F.col("z.tx").alias("tx"), F.col("z.r").alias("r"))


def typed_pairs(decoded_blocks: DataFrame, raw_receipts: DataFrame,
                 times: DataFrame | None = None, families: tuple[chains.Family, ...] = (), kept: tuple[str, ...] = ()) -> DataFrame:
    """Transactions paired with their receipts, typed, each with the ``reject_reason`` that keeps it out of the table.

    ``kept`` may name the payload objects themselves, ``t`` and ``r``.
    """
    p = paired_rows(decoded_blocks, raw_receipts, times)
    extra = ["foreign_times"] if times is not None else []
    p = p.select("chain_id", "key_block", "time_s", *extra, "pos", "r", "n_receipts", *parse_tx(F.col("tx"), families))
    p = with_tx_fields(p, families)
    p = receipts_op.with_receipt_fields(p, "r", "r_")
    reason = (
        F.when(F.col("n_receipts").isNull(), F.lit("null_payload"))
        .when(~F.col("tx_quantities_ok") | (F.col("r").isNotNull() & ~F.col("r_quantities_ok")),
              F.lit("bad_quantity"))
        .when(~F.col("type_known"), F.lit("unknown_tx_type"))
        .when(~F.col("keys_ok"), F.lit("missing_key"))
        .when(F.col("r").isNull(), F.lit("receipt_mismatch"))
    )
    receipt_type = F.col("r_receipt_type")
    return p.select(
        "chain_id", "key_block", "time_s", *extra, "pos",
        F.col("tx_hash").alias("body_tx_hash"),
        F.col("r_block_number").alias("block_number"), F.col("r_block_hash").alias("block_hash"),
        F.col("r_tx_hash").alias("tx_hash"), F.col("r_tx_index").alias("tx_index"),
        F.when(F.coalesce(receipt_type, F.lit(0)) == 0, F.col("tx_type")).otherwise(receipt_type).alias("tx_type"),
        F.col("r_status").alias("status"), "nonce",
        F.col("r_from_address").alias("from_address"), F.col("r_to_address").alias("to_address"),
        F.col("r_contract_address").alias("contract_address"), "input", "value", "gas_price", "gas_limit",
        F.col("r_gas_used").alias("gas_used"), "max_fee_per_gas", "max_priority_fee_per_gas",
        F.col("r_effective_gas_price").alias("effective_gas_price"),
        F.col("r_cumulative_gas_used").alias("cumulative_gas_used"),
        "blob_versioned_hashes", "max_fee_per_blob_gas", "blobs", "commitments", "proofs",
        F.col("tx_l1_batch_number").alias("l1_batch_number"),
        F.col("tx_l1_batch_tx_index").alias("l1_batch_tx_index"),
        *extra_columns(families), reason.alias("reject_reason"), *kept,
    )


def transactions_table(decoded_blocks: DataFrame, raw_receipts: DataFrame,
                       blocks_table: DataFrame | None = None, families: tuple[chains.Family, ...] = (), kept: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the transactions table, in stored column order, then the columns that ``families`` add and those ``kept`` of the blocks.

    Block time and date come from the blocks-table row of the receipt's block
    number, else the epoch. That is almost always the block the body came
    from, whose time is already on the row; the rare other numbers are
    resolved per block (``foreign_block_times``), so every payload is decoded
    once and no transaction row is shuffled for the lookup.
    """
    if blocks_table is None:
        blocks_table = blocks_op.blocks_table(decoded_blocks)
    times = blocks_table.select("chain_id", "block_number", timefn.epoch_seconds(F.col("block_time")).alias("time_s"))
    rows = typed_pairs(decoded_blocks, raw_receipts, times, families).where(F.col("reject_reason").isNull())
    own = F.col("block_number") == F.col("key_block")
    secs = F.coalesce(F.when(own, F.col("time_s")).otherwise(F.try_element_at("foreign_times", F.col("block_number"))),
                      F.lit(0).cast("long"))
    return rows.select(
        ids.tx_id(F.col("chain_id"), F.col("tx_hash")).alias("id"), "chain_id",
        timefn.utc_timestamp(secs).alias("block_time"), timefn.utc_date(secs).alias("block_date"),
        *TRANSACTIONS_COLUMNS[4:], *extra_columns(families), *kept,
    )


def transaction_rejects(decoded_blocks: DataFrame, raw_receipts: DataFrame,
                        families: tuple[chains.Family, ...] = ()) -> DataFrame:
    """Rejects of the transactions dataset, one row per rejected transaction of a loadable block."""
    rows = typed_pairs(decoded_blocks, raw_receipts, families=families).where(F.col("reject_reason").isNotNull())
    return rows.select(
        "chain_id", F.col("key_block").alias("block_number"), F.col("body_tx_hash").alias("tx_hash"),
        F.lit("transactions").alias("dataset"), F.col("reject_reason").alias("reason"),
    )
