"""Checks decoded rows against the stored tables' schemas, value by value.

Decoded rows carry quantities as exact base-10 text, whatever their size, so a
value that its column cannot hold is named instead of being lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import hexnum, ids, timefn
from ledgerlake.operators import blocks as blocks_op
from ledgerlake.operators import receipts as receipts_op
from ledgerlake.operators import traces as traces_op
from ledgerlake.operators import transactions as tx_op
from ledgerlake.operators.fetches import latest_payload
from ledgerlake.plans.tables import DATASETS, ChainTables
from ledgerlake.sinks import tables as sink

# Payload keys of the quantities in each table's rows.
TX_KEYS = {"nonce": "nonce", "gas_price": "gasPrice", "gas_limit": "gas", "max_fee_per_gas": "maxFeePerGas",
           "max_priority_fee_per_gas": "maxPriorityFeePerGas", "max_fee_per_blob_gas": "maxFeePerBlobGas"}
RECEIPT_KEYS = {"block_number": "blockNumber", "tx_index": "transactionIndex", "gas_used": "gasUsed",
                "effective_gas_price": "effectiveGasPrice", "cumulative_gas_used": "cumulativeGasUsed"}
LOG_KEYS = {"block_number": "blockNumber", "tx_index": "transactionIndex", "log_index": "logIndex"}


def exact_text(raw: Column) -> Column:
    """A hex quantity as base-10 text; what is no quantity stays as it is."""
    return F.coalesce(hexnum.uint256_text(raw), raw)


def decoded_blocks(t: ChainTables) -> DataFrame:
    """Rows of blocks with a full body."""
    d = blocks_op.decode_fetches(latest_payload(t.archive.raw_blocks), "payload").where(F.col("body") == blocks_op.BODY_FULL)
    keys = {column: key for key, column, _ in blocks_op.LONG_FIELDS if column in sink.all_columns("blocks")} | {"l1_batch_number": "l1BatchNumber"}
    header = F.from_json("payload", ", ".join(f"{key} string" for key in keys.values()))
    d = d.withColumn("h", header).withColumns({column: exact_text(F.col("h")[key]) for column, key in keys.items()})
    in_range = F.coalesce(timefn.seconds_in_range(F.col("time_s")), F.lit(False))
    seconds, batch_seconds = F.when(in_range, F.col("time_s")), F.when(F.col("time_ok"), F.col("l1_batch_timestamp_s"))
    return d.withColumns({"id": ids.block_id(F.col("chain_id"), F.col("block_hash")), "block_time": timefn.utc_timestamp(seconds),
                          "block_date": timefn.utc_date(seconds), "l1_batch_timestamp": timefn.utc_timestamp(batch_seconds)})


def decoded_transactions(t: ChainTables) -> DataFrame:
    """Rows of transactions with a receipt. The fee rules leave out fees that a type doesn't have, unless the row is at fault."""
    pairs = tx_op.typed_pairs(t.decoded_blocks, t.archive.raw_receipts, kept=("t", "r")).where("r is not null")
    whole = F.col("reject_reason").isNull()
    texts = {c: F.when(whole, F.col(c).cast("string")).otherwise(exact_text(F.col("t")[key])) for c, key in TX_KEYS.items()}
    texts |= {c: exact_text(F.col("r")[key]) for c, key in RECEIPT_KEYS.items()}
    return pairs.withColumns(texts | {"id": ids.tx_id(F.col("chain_id"), F.col("tx_hash")), "block_time": timefn.utc_timestamp(F.col("time_s")),
                                      "block_date": timefn.utc_date(F.col("time_s"))})


def decoded_rows(t: ChainTables, dataset: str) -> DataFrame:
    """Rows of a table as its payloads have them, before any is rejected, with columns that the table doesn't store."""
    if dataset == "blocks":
        return decoded_blocks(t)
    if dataset == "transactions":
        return decoded_transactions(t)
    if dataset == "logs":
        logs = receipts_op.logs_table_rows(receipts_op.explode_logs(t.receipt_lists))
        return logs.withColumns({c: exact_text(F.col("l")[key]) for c, key in LOG_KEYS.items()})
    trees = traces_op.with_block_context(traces_op.chosen_trees(t.archive.raw_traces), t.blocks, t.body_positions, t.archive.raw_traces)
    frames = traces_op.flatten_frames(trees)
    return frames.withColumn("id", ids.trace_id(F.col("chain_id"), F.col("tx_hash"), F.col("trace_type"), F.col("trace_address")))


def conform(rows: DataFrame, name: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split rows of table ``name`` into stored rows and a verdict per row.

    Valid rows keep exactly ``schema``'s columns in order, cast to its types;
    a row whose required column is null, or whose value does not fit its type
    (an integer of 2^63 or more, a fee of 10^38 or more), is rejected with the
    first failing column as reason. Unknown columns are dropped.
    """
    required = set(sink.REQUIRED[name])
    checks_ = []
    casted = {}
    for f in schema.fields:
        if f.name in rows.columns:
            src = F.col(f.name)
            val = src if rows.schema[f.name].dataType == f.dataType else src.try_cast(f.dataType)
        else:
            src = F.lit(None)
            val = F.lit(None).cast(f.dataType)
        casted[f.name] = val
        fails = val.isNull() if f.name in required else (src.isNotNull() & val.isNull())
        checks_.append(F.when(fails, F.lit(f.name)))
    reason = F.coalesce(*checks_) if checks_ else F.lit(None).cast("string")
    d = rows.select(*[casted[f.name].alias(f.name) for f in schema.fields], reason.alias("_reason"))
    valid = d.where(F.col("_reason").isNull()).drop("_reason")
    verdicts = d.select(F.lit(name).alias("table_name"), "id", F.col("_reason").isNull().alias("passed"),
                        F.col("_reason").alias("reason"))
    return valid, verdicts


def conform_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for every decoded row of the four tables against its stored schema."""
    t = ChainTables(spark, base_dir)
    verdicts = (conform(decoded_rows(t, d), d, t.table(d).select(*sink.all_columns(d)).schema)[1] for d in DATASETS)
    return reduce(DataFrame.unionByName, verdicts)
