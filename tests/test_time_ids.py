"""Block times with the genesis repair, and the two kinds of row identity."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions import ids, timefn


def test_genesis_repair_keeps_time_of_day(spark):
    df = spark.createDataFrame([(0, 3661), (1, 3661)], "n long, s long")
    secs = timefn.repaired_seconds(F.col("n"), F.col("s"))
    rows = df.select(timefn.utc_timestamp(secs).alias("t"), timefn.utc_date(secs).alias("d")).collect()
    assert rows[0]["t"] == dt.datetime(2020, 1, 1, 1, 1, 1)
    assert rows[1]["t"] == dt.datetime(1970, 1, 1, 1, 1, 1)
    assert rows[0]["d"] == dt.date(2020, 1, 1)


def test_root_trace_ids(spark):
    df = spark.createDataFrame([(1, 7, "H", "call", [])], "c long, n long, h string, ty string, p array<int>")
    r = df.select(
        ids.trace_id(F.col("c"), F.col("h"), F.col("ty"), F.col("p")).alias("id"),
        ids.insert_id("traces", F.col("n"), F.lit(None).cast("long"), tx_hash=F.col("h"),
                      trace_address=F.col("p")).alias("insert_id"),
    ).first()
    assert r["id"] == "trace_1_H_call"
    assert r["insert_id"] == "trace-7-H-"


def test_nested_ids_and_null_block_fallback(spark):
    df = spark.createDataFrame([(1, None, "H", "call", [1, 0])], "c long, n long, h string, ty string, p array<int>")
    r = df.select(
        ids.trace_id(F.col("c"), F.col("h"), F.col("ty"), F.col("p")).alias("id"),
        ids.insert_id("traces", F.col("n"), F.lit(5).cast("long"), tx_hash=F.col("h"),
                      trace_address=F.col("p")).alias("insert_id"),
    ).first()
    assert r["id"] == "trace_1_H_call_1_0"
    assert r["insert_id"] == "trace-5-H-1-0"
