"""Streams over several landing files, made up here or split from the archive tables."""

import json
import os
from datetime import datetime, timedelta

import pytest
from made_up import FETCHED, block, fetch, frame, land_all, receipts, trace
from pyspark.sql import functions as F

from ledgerlake.functions import chains
from ledgerlake.plans import checks, tables
from ledgerlake.sources.archives import SCHEMAS
from ledgerlake.streaming import blocks, loads, rejects, telemetry, upserts


def land(spark, folder, name, files, rows):
    """Writes made-up fetches of one raw table, one landing file for each list of rows."""
    path = os.path.join(folder, f"{name}-{files:04d}.parquet")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(path)


def test_holdback_follows_late_blocks(spark, tmp_path):
    chain, start = min(chains.ZKSYNC_CHAIN_IDS), datetime(2026, 5, 4)
    arrivals = [(1, None), (1, "0x5"), (2, "0x5"), (4, "0x6"), (3, None)]

    def report(upto):
        root = str(tmp_path / "state")
        for i, (number, l1) in enumerate(arrivals[:upto]):
            if not os.path.exists(tmp_path / f"raw_blocks-{i:04d}.parquet"):
                land(spark, tmp_path, "raw_blocks", i, [(chain, number, start + timedelta(hours=i), json.dumps({"number": hex(number), "l1BatchNumber": l1}))])
            blocks.l1_holdback_batches(blocks.archive_stream(spark, str(tmp_path), "raw_blocks"), root, f"{root}/checkpoint")
        return [tuple(r)[1:] for r in blocks.holdback_report(spark, root).collect()]

    assert report(1) == [(None, 0, 1)]
    assert report(3) == [(2, 2, None)]
    assert report(4) == [(4, 3, None)]
    assert report(5) == [(2, 2, 3)]  # block 4 waits again behind block 3


def test_follow_head_equals_the_gated_build(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    confirmed = checks.confirmed_blocks(spark, base).where("confirmed").select("chain_id", "block_number")
    built = tables.build_blocks_table(spark, base).join(confirmed, ["chain_id", "block_number"], "left_semi")
    want = built.groupBy("chain_id").agg(F.max("block_number"), F.count("*"))
    assert sorted(map(tuple, loads.follow_chain_head(spark, base).collect())) == sorted(map(tuple, want.collect())) != []


def test_rpc_health_keeps_files_that_land_out_of_order(spark, tmp_path):
    start = datetime(2026, 5, 4)
    for i, hour in enumerate((5, 1, 3)):  # made-up requests, the latest of which land first
        land(spark, tmp_path, "telemetry", i, [(1, start + timedelta(hours=hour), "rpc", "eth_call", True, 0.5, None, None, None)])
    found = telemetry.stream_rpc_health(spark, str(tmp_path)).select(F.hour("window_start"), "requests").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (3, 1), (5, 1)]


@pytest.mark.parametrize("start", [loads.micro_batch_load, loads.follow_head, rejects.keep_ledger])
def test_files_that_piled_up_take_one_micro_batch(spark, tmp_path, start):
    for n in range(3):  # made-up fetches
        land_all(spark, tmp_path, [fetch(1, n, block(n))], [fetch(1, n, receipts(n))], [trace(1, n, frame())], number=n)
    land(spark, tmp_path, "chain_heads", 0, [(1, datetime(2026, 5, 5), 9)])
    spark.createDataFrame([(1, "ethereum", "ethereum", 0)], SCHEMAS["chains"]).write.parquet(str(tmp_path / "chains.parquet"))
    start(spark, str(tmp_path), str(tmp_path / "root"))
    assert [name for name in os.listdir(tmp_path / "root/checkpoint/offsets") if name.isdigit()] == ["0"]


def drain_head_lag(stream, out, checkpoint):
    return upserts.run_to_drain(telemetry.head_lag(stream), telemetry.HEAD_LAG_KEY, out, checkpoint)


@pytest.mark.parametrize("name, drain", [
    ("telemetry", drain_head_lag),
    ("raw_blocks", blocks.replay_dedup_batches),
    ("raw_blocks", blocks.l1_holdback_batches),
])
def test_one_micro_batch_reads_all_files_that_piled_up(spark, tmp_path, name, drain):
    for n in range(3):  # made-up events and fetches
        row = (324, FETCHED, "block", "processed", True, 0.5, None, n, 9) if name == "telemetry" else fetch(324, n, block(n))
        land(spark, tmp_path, name, n, [row])
    query = drain(blocks.archive_stream(spark, str(tmp_path), name), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [p.batchId for p in query.recentProgress if p.numInputRows] == [0]
