"""The worklist of refetches by hand, and latency summaries against exact ranks. All fetches and requests are made up."""

import math
import random
from datetime import date, datetime, timedelta

from made_up import block, fetch, frame, land_all, receipts, trace

from ledgerlake.plans import latency
from ledgerlake.plans.refetches import refetch_worklist

ZK = 324


def test_refetch_worklist(spark, tmp_path):
    blocks = [fetch(1, n, block(n)) for n in (1, 2, 3, 8, 9)] + [fetch(1, 4, None), fetch(1, 9, None, 5), fetch(1, 10, block(10, transactions=["0xt10"]))]
    blocks += [fetch(ZK, 1, block(1, l1BatchNumber="0x1")), fetch(ZK, 2, block(2, l1BatchNumber=None))]
    lists = [fetch(1, 1, receipts(1)), fetch(1, 2, None), fetch(1, 3, receipts(3, tx_hash="0xother")), fetch(1, 8, []), fetch(1, 10, None)]
    lists += [fetch(ZK, n, receipts(n)) for n in (1, 2)]
    traces = [trace(1, 1, frame()), trace(1, 2, None, code=-32000), trace(1, 2, None, 1, code=-32008), trace(1, 3, None, code=-32000), trace(1, 8, None),
              trace(ZK, 1, frame())]
    land_all(spark, tmp_path, blocks, lists, traces)
    found = sorted((tuple(r) for r in refetch_worklist(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted([
        ("blocks", 1, 5, 7, None, "missing"), ("blocks", 1, 4, 4, None, "empty"), ("blocks", 1, 10, 10, None, "bad"), ("blocks", ZK, 2, 2, None, "no_batch"),
        ("receipts", 1, 2, 2, None, "empty"), ("receipts", 1, 3, 3, None, "bad"), ("receipts", 1, 8, 8, None, "bad"), ("receipts", 1, 9, 9, None, "missing"),
        ("traces", 1, 3, 3, "0xt3", "failed"), ("traces", 1, 8, 8, "0xt8", "failed"), ("traces", 1, 9, 9, "0xt9", "missing"),
        ("traces", ZK, 2, 2, "0xt2", "missing")], key=str)


def test_merged_summaries_keep_their_ranks(spark, tmp_path):
    rnd, start = random.Random(1), datetime(2026, 5, 4)
    rows = [(1, "busy", start + timedelta(seconds=rnd.randrange(7200)), rnd.lognormvariate(0, 2)) for _ in range(60_000)]
    rows += [(1, "quiet", start, 3.0), (1, "quiet", start, None), (1, "failed", start, None)]
    path = str(tmp_path / "minutes")
    latency.write_summaries(spark.createDataFrame(rows, "chain_id long, name string, ts timestamp, seconds double"), path)
    summaries = latency.read_summaries(spark, path)
    assert summaries.count() == 121
    shares = {"low": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    found = {r.name: r for r in latency.percentiles(summaries, shares, "day").collect()}
    assert tuple(found["quiet"]) == (1, "quiet", date(2026, 5, 4), 1, 3.0, 3.0, 3.0, 3.0) and set(found) == {"busy", "quiet"}
    values = sorted(r[3] for r in rows if r[1] == "busy")
    assert found["busy"].requests == len(values)
    for name, share in shares.items():
        assert abs(values.index(found["busy"][name]) + 1 - max(1, math.ceil(share * len(values)))) <= 0.01 * len(values)
    # A day that is summarized again is replaced, not added.
    latency.write_summaries(spark.createDataFrame(rows[-3:], "chain_id long, name string, ts timestamp, seconds double"), path)
    assert latency.read_summaries(spark, path).count() == 1
