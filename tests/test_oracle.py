"""Queries against the SQL that states their result, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from ledgerlake.plans import metrics
from ledgerlake.streaming import blocks as stream_blocks
from ledgerlake.streaming import telemetry as stream_telemetry

CASES = [
    ("rpc_request_counts", metrics.rpc_request_counts, metrics.RPC_REQUEST_COUNTS_SQL),
    ("stream_rpc_health", stream_telemetry.stream_rpc_health, stream_telemetry.STREAM_RPC_HEALTH_SQL),
    ("stream_head_lag", stream_telemetry.stream_head_lag, stream_telemetry.STREAM_HEAD_LAG_SQL),
    ("stream_replay_dedup", stream_blocks.stream_replay_dedup, stream_blocks.STREAM_REPLAY_DEDUP_SQL),
]
TABLES = ["telemetry", "raw_blocks"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    got = query(spark, base)
    cols = ", ".join(got.columns)
    want = con.execute(f"SELECT {cols} FROM ({sql})").fetchall()
    assert _rows(got.collect()) == _rows(want)
