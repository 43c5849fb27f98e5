"""Transactions from hand-written block and receipt payloads: fee rules per type and family, pairing.

All hashes, addresses and payloads here are made up for the test.
"""

import datetime as dt
import json

import pytest

from ledgerlake.plans import families
from ledgerlake.plans.tables import ChainTables

FETCHED = dt.datetime(2026, 5, 5)


def _header(n, txs):
    return {
        "number": hex(n), "hash": f"0xb{n}", "parentHash": f"0xb{n - 1}", "timestamp": hex(1_777_000_000 + n),
        "gasLimit": "0x1000", "gasUsed": "0x10", "baseFeePerGas": "0x7", "extraData": "0x", "difficulty": "0x0",
        "miner": "0xm", "logsBloom": "0x0", "sha3Uncles": "0xu", "receiptsRoot": "0xr", "stateRoot": "0xs",
        "transactionsRoot": "0xt", "size": "0x100", "l1BatchNumber": "0x3", "l1BatchTimestamp": hex(1_777_000_000),
        "transactions": txs,
    }


def _tx(h, ty, **extra):
    tx = {"hash": h, "type": hex(ty), "nonce": "0x1", "from": "0xf", "to": "0xto", "input": "0x", "value": "0x5",
          "gas": "0x5208", "transactionIndex": "0x0"}
    tx.update(extra)
    return tx


def _receipt(h, n, ty="0x0", **extra):
    r = {"transactionHash": h, "transactionIndex": "0x0", "blockNumber": hex(n), "blockHash": f"0xb{n}",
         "type": ty, "status": "0x1", "from": "0xf", "to": "0xto", "gasUsed": "0x5208",
         "effectiveGasPrice": "0x9", "cumulativeGasUsed": "0x5208", "logs": []}
    r.update(extra)
    return r


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("archive")
    blocks = [
        (1, 7, _header(7, [_tx("0xa", 2, gasPrice="0x9", maxFeePerGas="0x8", maxPriorityFeePerGas="0x1"),
                           _tx("0xb", 3, maxFeePerGas="0x8", maxPriorityFeePerGas="0x1", maxFeePerBlobGas="0x2",
                               blobVersionedHashes=["0xv"])])),
        (1, 8, _header(8, [_tx("0xc", 0, gasPrice="0x9", maxFeePerGas="0x8"), _tx("0xd", 0, gasPrice="0x9"),
                           _tx("0xe", 0, gasPrice="0x9")])),
        (324, 9, _header(9, [_tx("0xz", 113, gasPrice="0x9", maxFeePerGas="0x8", maxPriorityFeePerGas="0x1"),
                             _tx("0xy", 0, gasPrice="0x9", maxFeePerGas="0x8", maxPriorityFeePerGas="0x1")])),
    ]
    receipts = [
        (1, 7, [_receipt("0xa", 7, "0x2", root="0xroot", status=None), _receipt("0xb", 7, "0x3")]),
        (1, 8, [_receipt("0xc", 8), _receipt("0xd", 8)]),
        (324, 9, [_receipt("0xz", 9, "0x0"), _receipt("0xy", 9, "0x0")]),
    ]
    spark.createDataFrame([(c, n, FETCHED, json.dumps(p)) for c, n, p in blocks],
                          "chain_id long, block_number long, fetched_at timestamp, payload string") \
        .write.parquet(str(d / "raw_blocks.parquet"))
    spark.createDataFrame([(c, n, FETCHED, json.dumps(p)) for c, n, p in receipts],
                          "chain_id long, block_number long, fetched_at timestamp, payload string") \
        .write.parquet(str(d / "raw_receipts.parquet"))
    t = ChainTables(spark, str(d))
    rows = {r["tx_hash"]: r for r in t.transactions.collect()}
    rejects = t.rejects_of("transactions").collect()
    return rows, rejects


def test_type2_drops_gas_price(built):
    a = built[0]["0xa"]
    assert a["gas_price"] is None and int(a["max_fee_per_gas"]) == 8
    assert a["status"] is None          # the receipt holds a state root


def test_type3_without_sidecar(built):
    b = built[0]["0xb"]
    assert b["blob_versioned_hashes"] == ["0xv"]
    assert b["blobs"] == [] and b["commitments"] == [] and b["proofs"] == []
    assert int(b["max_fee_per_blob_gas"]) == 2


def test_legacy_fee_rules_by_family(built):
    assert built[0]["0xc"]["max_fee_per_gas"] is None               # Ethereum type 0
    assert int(built[0]["0xy"]["max_fee_per_gas"]) == 8              # ZKsync reads max fees for every type


def test_receipt_type_zero_keeps_transaction_type(built):
    z = built[0]["0xz"]
    assert z["tx_type"] == 113 and int(z["gas_price"]) == 9


def test_shorter_receipt_list_wins(built):
    rows, rejects = built
    assert "0xc" in rows and "0xd" in rows and "0xe" not in rows
    assert [(r["tx_hash"], r["reason"]) for r in rejects] == [("0xe", "receipt_mismatch")]
    assert rows["0xc"]["value"] == "5" and rows["0xc"]["id"] == "tx_1_0xc"


def test_deposits_load_once_their_family_is_given(spark, tmp_path):
    txs = [_tx("0xa", 126, gasPrice="0x9", maxFeePerGas="0x8", sourceHash="0xs", mint=hex(2**200), isSystemTx="true"),
           _tx("0xb", 2, maxFeePerGas="0x8", maxPriorityFeePerGas="0x1"), _tx("0xc", 99, gasPrice="0x9")]
    for name, payload in {"raw_blocks": _header(7, txs), "raw_receipts": [_receipt(t["hash"], 7) for t in txs]}.items():
        spark.createDataFrame([(c, 7, FETCHED, json.dumps(payload)) for c in (1, 10)],
                              "chain_id long, block_number long, fetched_at timestamp, payload string").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r["tx_hash"]: r for r in families.build_op_transactions(spark, str(tmp_path)).collect()}
    assert set(rows) == {"0xa", "0xb"} and rows["0xb"]["source_hash"] is None and {r["chain_id"] for r in rows.values()} == {10}
    a = rows["0xa"]
    assert (int(a["gas_price"]), a["max_fee_per_gas"], a["source_hash"], a["mint"], a["is_system_tx"]) == (9, None, "0xs", str(2**200), True)
    assert {r["tx_hash"] for r in ChainTables(spark, str(tmp_path)).transactions.collect()} == {"0xb"}
