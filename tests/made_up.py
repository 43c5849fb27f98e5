"""Made-up fetches for tests: small blocks with one transaction each, their receipts and call trees."""

import json
import os
from datetime import datetime, timedelta

from ledgerlake.sources.archives import SCHEMAS

START = 1_777_000_000
FETCHED = datetime(2026, 5, 5)
TEXTS = {k: f"0x{k}" for k in ("miner", "logsBloom", "sha3Uncles", "receiptsRoot", "stateRoot", "transactionsRoot")}


def block(n, hash_=None, day=0, **more):
    tx = {"hash": f"0xt{n}", "type": "0x2", "nonce": "0x0", "from": "0xf", "to": "0xto", "input": "0x", "value": "0x10", "gas": "0x9",
          "maxFeePerGas": "0x3", "maxPriorityFeePerGas": "0x1", "transactionIndex": "0x0"}
    return {"number": hex(n), "hash": hash_ or f"0xb{n}", "parentHash": f"0xb{n - 1}", "timestamp": hex(START + 86400 * day + n), "gasLimit": "0x64",
            "gasUsed": "0xa", "extraData": "0x", "difficulty": "0xff", "transactions": [tx], **TEXTS, **more}


def receipts(n, named=None, tx_hash=None, **more):
    """Receipt list of block ``n``; its receipt and log may name another block."""
    number, tx_hash = hex(n if named is None else named), tx_hash or f"0xt{n}"
    log = {"address": "0xtoken", "topics": ["0xsig"], "data": "0x01", "blockNumber": number, "blockHash": f"0xb{n}",
           "blockTimestamp": hex(START + n), "transactionHash": tx_hash, "transactionIndex": "0x0", "logIndex": "0x4"}
    return [{"transactionHash": tx_hash, "transactionIndex": "0x0", "blockNumber": number, "blockHash": f"0xb{n}", "type": "0x2", "status": "0x1",
             "from": "0xf", "to": "0xto", "gasUsed": "0xa", "effectiveGasPrice": "0x2", "cumulativeGasUsed": "0xa", "logs": [log], **more}]


def frame(*calls, **more):
    return {"type": "CALL", "from": "0xf", "to": "0xto", "value": "0x10", "gas": "0x9", "gasUsed": "0x8", "input": "0x", "calls": list(calls), **more}


def fetch(chain, n, payload, hours=0):
    return chain, n, FETCHED + timedelta(hours=hours), payload if payload is None else json.dumps(payload)


def trace(chain, n, payload, hours=0, code=None):
    return chain, n, FETCHED + timedelta(hours=hours), f"0xt{n}", payload if payload is None else json.dumps(payload), code, None


def land(spark, folder, name, rows, number=0):
    """Writes rows as one landed file of table ``name``; numbers tell a table's files apart."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(str(folder), f"{name}-{number:04d}.parquet"))


def land_all(spark, folder, blocks=(), lists=(), traces=(), number=0):
    for name, rows in (("raw_blocks", blocks), ("raw_receipts", lists), ("raw_traces", traces)):
        land(spark, folder, name, list(rows), number)
