"""Balances, contract creations and the audit of the tables against each other, on rows made up for the test."""

import json
from datetime import datetime

from ledgerlake.operators import traces
from ledgerlake.plans import audits


def test_audit_counts_rows_without_counterpart(spark):
    blocks = spark.createDataFrame([(1, 1, "0x1", 30), (1, 2, "0x2", 5), (2, 1, "0x1", 0)], "chain_id long, block_number long, block_hash string, gas_used long")
    txs = spark.createDataFrame([(1, 1, "a", 10), (1, 1, "b", 20), (1, 3, "c", 1)], "chain_id long, block_number long, tx_hash string, gas_used long")
    logs = spark.createDataFrame([(1, 1, "a", "0x1"), (1, 1, "z", "0x9"), (1, 9, None, None), (1, 2, "b", None)],
                                 "chain_id long, block_number long, tx_hash string, block_hash string")
    roots = spark.createDataFrame([(1, "a"), (1, "q")], "chain_id long, tx_hash string")
    got = {(r.chain_id, r.check_name): (r.checked, r.violations) for r in audits.audit(blocks, txs, logs, roots).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == 1} == {
        "tx_block": (3, 1), "log_tx": (4, 2), "trace_tx": (2, 1), "tx_trace": (3, 2), "log_block_hash": (3, 2), "block_gas": (2, 1)}
    assert got[2, "block_gas"] == (1, 0) and got[2, "log_tx"] == (0, 0) and len(got) == 12
