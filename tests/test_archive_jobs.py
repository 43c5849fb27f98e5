"""Jobs over one small archive, against rows worked out by hand.

All payloads, names and events are made up. Chain 1 has blocks 10, 11, 13 and 14,
and three that can't be stored: 15 lists only hashes, 16 has no payload, 17 a
malformed quantity. Block 13 was first seen in another version. Chain 324 is of
the ZKsync family; its block 7 waits for its batch.
"""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import types as T

from ledgerlake.plans import conformity
from ledgerlake.sources.archives import SCHEMAS

MIDNIGHT = 1_777_852_800
DAY = date(2026, 5, 4)
BIG = 2**70


def at(seconds):
    return datetime.fromtimestamp(MIDNIGHT + seconds)


def tx(name, kind, sender, to, value, **more):
    return {"hash": name, "type": hex(kind), "from": sender, "to": to, "value": hex(value), "nonce": "0x1", "gas": "0x64", "input": "0x"} | more


def block(number, seconds, txs=(), gas=0, parent=None, version="", **more):
    texts = {k: "0x0" for k in ("extraData", "difficulty", "miner", "logsBloom", "sha3Uncles", "receiptsRoot", "stateRoot", "transactionsRoot")}
    return {"number": hex(number), "hash": f"0xb{number}{version}", "parentHash": parent or f"0xb{number - 1}", "timestamp": hex(MIDNIGHT + seconds),
            "gasLimit": "0x64", "gasUsed": hex(gas), "transactions": list(txs), **texts} | more


def receipt(number, seconds, sent, gas, price, total, status="0x1", logs=(), **more):
    place = {"blockNumber": hex(number), "blockHash": f"0xb{number}", "transactionHash": sent["hash"], "transactionIndex": "0x0"}
    logs = [place | {"address": "0xtoken", "topics": topics, "data": "0x", "logIndex": hex(i), "blockTimestamp": hex(MIDNIGHT + seconds)} for i, topics in logs]
    return place | {"type": sent["type"], "from": sent["from"], "to": sent["to"], "status": status, "gasUsed": hex(gas), "effectiveGasPrice": hex(price),
                    "cumulativeGasUsed": hex(total), "logs": logs} | more


def frame(kind, to, *calls, **more):
    return {"type": kind, "from": "0xa", "to": to, "value": "0x5", "gas": "0x9", "gasUsed": "0x8", "input": "0x", "calls": list(calls)} | more


t1 = tx("t1", 0, "0xA", "0xc1", 5, gasPrice="0xa")
t2 = tx("t2", 1, "0xa", "0xc1", 0, gasPrice="0xa")
t3 = tx("t3", 3, "0xb", "0xc2", BIG, maxFeePerGas="0x14", maxPriorityFeePerGas="0x1", maxFeePerBlobGas="0x1", blobVersionedHashes=["0x1", "0x2"])
t4 = tx("t4", 4, "0xb", None, 1, maxFeePerGas="0x14", maxPriorityFeePerGas="0x2")
t5 = tx("t5", 2, "0xb", "0xc1", 9, maxFeePerGas="0x14", maxPriorityFeePerGas="0x2")
t6 = tx("t6", 113, "0xz", "0xc1", 0, gasPrice="0x2")
t7 = tx("t7", 2, "0xz", "0xc1", 3, maxFeePerGas="0x2", maxPriorityFeePerGas="0x1")
t8 = {k: v for k, v in tx("t8", 254, "0xz", "0xc1", 3, gasPrice="0x2").items() if k != "nonce"}

BLOCKS = [
    (1, 3600, block(10, 10, [t1, t2, t3], 61, baseFeePerGas="0x7", blobGasUsed="0x40000")),
    (1, 3600, block(10, 10, [t1, t2, t3], 61, baseFeePerGas="0x7", blobGasUsed="0x40000")),
    (1, 3600, block(11, 22, baseFeePerGas="0x7", blobGasUsed="0x0")),
    (1, 3600, block(13, 46, version="-orphan")),
    (1, 7200, block(13, 46, [t4], 40, baseFeePerGas="0x7")),
    (1, 3600, block(14, 58, [t5], 50, parent="0xother", baseFeePerGas="0x7")),
    (1, 3600, block(15, 70, ["t9"])),
    (1, 3600, None),
    (1, 3600, block(17, 94, gasUsed="0xzz")),
    (324, 172800, block(5, 5, [t6], 5, l1BatchNumber="0x1", l1BatchTimestamp=hex(MIDNIGHT + 100))),
    (324, 172800, block(6, 7, [t7, t8], 10, l1BatchNumber="0x1", l1BatchTimestamp=hex(MIDNIGHT + 100))),
    (324, 172800, block(7, 9, l1BatchNumber=None)),
]
RECEIPTS = {
    (1, 10): [receipt(10, 10, t1, 21, 10, 21, logs=[(0, ["0xsig", "0x1"]), (1, ["0xsig"])]), receipt(10, 10, t2, 10, 10, 31, logs=[(1, [])]),
              receipt(10, 10, t3, 30, 8, 99)],
    (1, 11): [],
    (1, 13): [receipt(13, 46, t4, 40, 9, 40, contractAddress="0xnew")],
    (1, 14): [receipt(14, 58, t5, 50, 6, 50, status="0x0")],
    (324, 5): [receipt(5, 5, t6, 5, 2, 5)],
    (324, 6): [receipt(6, 7, t7, 5, 2, 5), receipt(6, 7, t8, 5, 2, 10)],
}
TRACES = [
    (1, 10, "t1", frame("CALL", "0xc1", frame("CALL", "0xc2", error="reverted"), frame("STATICCALL", "0xc1", frame("CALL", "0xc2"))), None, None),
    (1, 10, "t2", None, -32008, "too large"),
    (1, 13, "t4", frame("CREATE", "0xnew"), None, None),
    (1, 14, "t5", frame("CALL", "0xc1", error="out of gas"), None, None),
    (324, 5, "t6", frame("Call", "0xc1"), None, None),
]
EVENTS = [  # chain, seconds, kind, name, ok, took, rows, block, head
    (1, 0, "block", "processed", True, 0.5, None, 10, 14), (1, 30, "block", "processed", True, 0.2, None, 11, 14),
    (1, 30, "block", "processed", True, 0.2, None, 11, 14), (1, 61, "block", "processed", True, 0.3, None, 13, 12),
    *[(1, 80 + i, "rpc", "get", took is not None, took, None, 10, None) for i, took in enumerate([0.025, 0.25, 7.0, None, 20.0])],
    (324, 150, "rpc", "get", False, None, None, 5, None),
    (1, 200, "sink", "blocks", True, 0.125, 10, None, None), (1, 400, "sink", "blocks", True, 61.0, 11, None, None)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    numbers = [10, 10, 11, 13, 13, 14, 15, 16, 17, 5, 6, 7]
    rows = {
        "raw_blocks": [(c, n, at(s), b and json.dumps(b)) for n, (c, s, b) in zip(numbers, BLOCKS)],
        "raw_receipts": [(c, n, at(3600), json.dumps(r)) for (c, n), r in RECEIPTS.items()],
        "raw_traces": [(c, n, at(3600), h, p and json.dumps(p), code, text) for c, n, h, p, code, text in TRACES],
        "chains": [(1, "main-one", "ethereum", 2), (324, "era-one", None, 0)],
        "chain_heads": [(1, at(0), 14), (1, at(60), 12), (1, at(60), 12), (1, at(86500), 15), (1, at(86560), 13), (324, at(0), 7)],
        "load_requests": [(1, "main-one", 10, 13, 2, [" Blocks", "logs", "blocks"], at(0)), (2, "era-one", None, 6, 0, ["traces", "receipts"], at(0)),
                          (3, "main-one", None, None, 2, ["logs"], at(0))],
        "telemetry": [(c, at(s), *more) for c, s, *more in EVENTS],
    }
    folder = tmp_path_factory.mktemp("archive")
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def histogram(chain, name, bounds, counts, total, n):
    return [(chain, name, bound, count, total, n) for bound, count in zip([*bounds, "+Inf"], counts, strict=True)]


STORED = [(1, 10, 10), (1, 11, 22), (1, 13, 46), (1, 14, 58), (324, 5, 5), (324, 6, 7), (324, 7, 9)]
CALLS = [(1, "t1", (), 2, "0xc1", None), (1, "t1", (0,), 0, "0xc2", "reverted"), (1, "t1", (1,), 1, "0xc1", None), (1, "t1", (1, 0), 0, "0xc2", None),
         (1, "t4", (), 0, "0xnew", None), (1, "t5", (), 0, "0xc1", "out of gas"), (324, "t6", (), 0, "0xc1", None)]
SENT = [(1, 10, "t1"), (1, 10, "t2"), (1, 10, "t3"), (1, 13, "t4"), (1, 14, "t5"), (324, 5, "t6"), (324, 6, "t7")]


def plain(row):
    return tuple(tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v for v in row)


def test_rows_that_do_not_fit_their_table_are_named(spark):
    rows = spark.createDataFrame(
        [("a", 1, "5", "7", "x"), ("b", 1, str(2**63), "7", "x"), ("c", 1, "5", str(10**38), "x"), ("d", None, "5", "7", "x"), ("e", 1, "5", None, "x")],
        "id string, chain_id long, gas_used string, gas_price string, unknown string")
    valid, verdicts = conformity.conform(rows, "transactions", T.StructType.fromDDL("chain_id long, id string, gas_used long, gas_price decimal(38,0)"))
    assert valid.columns == ["chain_id", "id", "gas_used", "gas_price"] and sorted(map(plain, valid.collect())) == [(1, "a", 5, 7), (1, "e", 5, None)]
    assert {r.id: r.reason for r in verdicts.collect()} == {"a": None, "b": "gas_used", "c": "gas_price", "d": "chain_id", "e": None}
