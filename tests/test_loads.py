"""Loads of a small archive from request to stored rows: gates, repeats, manifest figures and the rows' values. All payloads are made up."""

import json
from datetime import date, datetime

import pytest

from ledgerlake.plans import checks, drills
from ledgerlake.plans.tables import ChainTables
from ledgerlake.sinks.store import Store
from ledgerlake.sources.archives import SCHEMAS

FETCHED = datetime(2026, 5, 5)
START = 1_777_000_000
CHAIN = 324  # a chain of the ZKsync family


def _block(n, batch):
    tx = {"hash": f"0xt{n}", "type": "0x2", "nonce": "0x0", "from": "0xf", "to": "0xto", "input": "0x", "value": "0x10", "gas": "0x9",
          "gasPrice": "0x1", "maxFeePerGas": "0x3", "maxPriorityFeePerGas": "0x1", "transactionIndex": "0x0"}
    texts = {k: f"0x{k}" for k in ("miner", "logsBloom", "sha3Uncles", "receiptsRoot", "stateRoot", "transactionsRoot")}
    return {"number": hex(n), "hash": f"0xb{n}", "parentHash": f"0xb{n - 1}", "timestamp": hex(START + n), "gasLimit": "0x64", "gasUsed": "0xa",
            "extraData": "0x", "difficulty": "0xff", "l1BatchNumber": batch, "l1BatchTimestamp": hex(START), "transactions": [tx], **texts}


def _receipts(n):
    log = {"address": "0xtoken", "topics": ["0xsig"], "data": "0x01", "blockNumber": hex(n), "blockHash": f"0xb{n}",
           "blockTimestamp": hex(START + n), "transactionHash": f"0xt{n}", "transactionIndex": "0x0", "logIndex": "0x4"}
    return [{"transactionHash": f"0xt{n}", "transactionIndex": "0x0", "blockNumber": hex(n), "blockHash": f"0xb{n}", "type": "0x2", "status": "0x1",
             "from": "0xf", "to": "0xto", "gasUsed": "0xa", "effectiveGasPrice": "0x2", "cumulativeGasUsed": "0xa", "logs": [log]}]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    frame = {"type": "CALL", "from": "0xf", "to": "0xto", "value": "0x10", "gas": "0x9", "gasUsed": "0x8", "input": "0x"}
    batches = {1: "0x1", 2: "0x1", 3: None, 4: "0x2", 9: "0x2"}
    rows = {
        "raw_blocks": [(CHAIN, n, FETCHED, json.dumps(_block(n, b))) for n, b in batches.items()] * 2,
        "raw_receipts": [(CHAIN, n, FETCHED, json.dumps(_receipts(n))) for n in batches],
        "raw_traces": [(CHAIN, n, FETCHED, f"0xt{n}", json.dumps(frame | {"calls": [frame]}), None, None) for n in batches],
        "chains": [(CHAIN, "era-one", "zksync", 2)],
        "chain_heads": [(CHAIN, FETCHED, 10), (CHAIN, datetime(2026, 5, 6), 8)],
        "load_requests": [
            (1, "era-one", None, 1, 2, ["blocks"], FETCHED),
            (2, "era-one", 1, None, 2, [" Traces", "blocks", "logs", "logs", "transactions"], FETCHED),
            (3, "era-one", 4, None, 2, ["blocks"], FETCHED),      # starts above the block that waits for its batch; 9 is too near the head
            (4, "era-one", 5, 4, 2, ["logs"], FETCHED),
            (5, "era_one", 1, 4, 2, ["blocks"], FETCHED),
            (6, "era-one", 1, 4, 2, ["receipts"], FETCHED)],
    }
    folder = tmp_path_factory.mktemp("archive")
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stopped_loads_end_like_clean_ones(spark, archive):
    resumed = {tuple(r) for r in drills.resume_backfill(spark, archive).collect()}
    assert resumed == {(1, "blocks", 1, 1, 1, 1), (2, "blocks", 1, 2, 2, 2), (2, "transactions", 1, 2, 2, 2), (2, "logs", 1, 2, 2, 2),
                       (2, "traces", 1, 2, 2, 4), (3, "blocks", 4, 4, 1, 1), (4, "logs", None, None, 0, 0)}


def test_overlapping_appends_store_each_row_once(spark, archive):
    ids = [r.insert_id for r in drills.idempotent_append(spark, archive).collect()]
    assert len(ids) == len(set(ids)) == 5 + 5 + 5 + 10


def test_high_water_marks(spark, archive, tmp_path):
    assert {tuple(r) for r in drills.table_high_water(spark, archive).collect()} == {(CHAIN, d, 9) for d in ("blocks", "transactions", "logs", "traces")}
    # One table of blocks up to 3, one without rows; the others are missing.
    store, t = Store(spark, str(tmp_path)), ChainTables(spark, archive)
    assert store.version().high_water() == {}
    for name, rows in {"blocks": t.sourced("blocks").where("block_number < 4"), "logs": t.sourced("logs").where("false")}.items():
        store.commit(store.version(), store.write(name, rows), schemas={name: rows.drop("fetched_block").schema})
    assert store.version().high_water() == {(CHAIN, "blocks"): 3} and store.read(store.version(), "logs").count() == 0


def test_many_writes_are_merged_by_day(spark, archive):
    found = {r.dataset: (r.rows, r.chains, r.files_before > 1, r.files_after) for r in drills.compact_stored_days(spark, archive, writes=3).collect()}
    assert found == {"blocks": (5, 1, True, 1), "transactions": (5, 1, True, 1), "logs": (5, 1, True, 1), "traces": (10, 1, True, 1)}


def test_batch_fields_of_receipts(spark, tmp_path):
    for chain in (CHAIN, 1):  # only nodes of the ZKsync family have them
        rows = [(chain, 1, FETCHED, json.dumps([_receipts(1)[0] | {"l1BatchNumber": "0x7", "l1BatchTxIndex": "0x2"}]))]
        spark.createDataFrame(rows, SCHEMAS["raw_receipts"]).write.parquet(str(tmp_path / f"raw_receipts-{chain}.parquet"))
    found = {r.chain_id: (r.l1_batch_number, r.l1_batch_tx_index) for r in checks.decode_receipts(spark, str(tmp_path)).collect()}
    assert found == {CHAIN: (7, 2), 1: (None, None)}
