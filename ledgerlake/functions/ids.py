"""Row identities: primary ids of the stored tables and warehouse insert ids.

Primary ids name a row by chain and hashes; insert ids name a row within a
load by block number and are what collapses resent rows on append.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _concat_required(*parts: Column) -> Column:
    """Plain ``concat``: any null part gives a null id (never a shortened one)."""
    return F.concat(*[p.cast("string") for p in parts])


def block_id(chain_id: Column, block_hash: Column) -> Column:
    return _concat_required(F.lit("block_"), chain_id, F.lit("_"), block_hash)


def tx_id(chain_id: Column, tx_hash: Column) -> Column:
    return _concat_required(F.lit("tx_"), chain_id, F.lit("_"), tx_hash)


def log_id(chain_id: Column, tx_hash: Column, log_index: Column) -> Column:
    return _concat_required(F.lit("log_"), chain_id, F.lit("_"), tx_hash, F.lit("_"), log_index)


def trace_id(chain_id: Column, tx_hash: Column, trace_type: Column, trace_address: Column) -> Column:
    """'trace_{chain}_{tx}_{type}' followed by '_{i}' for every path element."""
    path = F.array_join(F.transform(trace_address, lambda i: F.concat(F.lit("_"), i.cast("string"))), "")
    return _concat_required(F.lit("trace_"), chain_id, F.lit("_"), tx_hash, F.lit("_"), trace_type,
                            F.coalesce(path, F.lit(None).cast("string")))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def insert_id(table: str, block_number: Column, fallback_block: Column, **cols: Column) -> Column:
    """Warehouse insert id of one row; a null block number falls back to the batch's lowest block.

    blocks 'block-{n}'; transactions 'tx-{n}-{tx_hash}';
    logs 'log-{n}-{tx_hash}-{tx_index}-{log_index}';
    traces 'trace-{n}-{tx_hash}-' then the path joined by '-' (a root id ends in a dash).
    Other null parts are written as empty text.
    """
    n = F.coalesce(block_number, fallback_block).cast("string")
    if table == "blocks":
        return F.concat(F.lit("block-"), _text(n))
    if table == "transactions":
        return F.concat(F.lit("tx-"), _text(n), F.lit("-"), _text(cols["tx_hash"]))
    if table == "logs":
        return F.concat(F.lit("log-"), _text(n), F.lit("-"), _text(cols["tx_hash"]), F.lit("-"),
                        _text(cols["tx_index"]), F.lit("-"), _text(cols["log_index"]))
    if table == "traces":
        path = F.coalesce(F.array_join(F.transform(cols["trace_address"], lambda i: i.cast("string")), "-"),
                          F.lit(""))
        return F.concat(F.lit("trace-"), _text(n), F.lit("-"), _text(cols["tx_hash"]), F.lit("-"), path)
    raise ValueError(f"unknown table {table!r}")
