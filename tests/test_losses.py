"""Nothing is lost silently: amounts that don't fit, unreadable traces, and two spellings of one block number. All rows are made up."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from ledgerlake.operators import receipts, traces, transactions
from ledgerlake.plans import reports
from ledgerlake.sources.archives import SCHEMAS


def test_a_total_that_does_not_fit_is_null(spark):
    rows = spark.createDataFrame([("a", 21000, "10"), ("a", None, "10"), ("b", 21000, "9"), ("b", 21000, "1" + "0" * 37), ("c", None, "1")],
                                 "k string, gas long, price string").withColumn("price", F.col("price").cast("decimal(38,0)"))
    product = reports._wei_product(F.col("gas"), F.col("price"))
    totals = rows.groupBy("k").agg(reports._wei_total(product, F.col("gas"), F.col("price")).alias("t"))
    assert {r.k: r.t for r in totals.collect()} == {"a": 210000, "b": None, "c": None}


def test_unreadable_traces_are_rejected(spark):
    frame = {"type": "CALL", "from": "0x1", "gas": "0x5", "gasUsed": "0x1", "input": "0x"}
    payloads = {"good": json.dumps(frame | {"calls": [frame]}), "list": "[]", "text": "no json", "call": json.dumps(frame | {"calls": [frame, 7]}),
                "calls": json.dumps(frame | {"calls": "x"})}
    raw = spark.createDataFrame([(1, 5, datetime(2026, 5, 4), tx, text, None, None) for tx, text in payloads.items()], SCHEMAS["raw_traces"])
    assert {r.tx_hash for r in traces.trace_rejects(raw).collect()} == {"list", "text", "call", "calls"}
    usable = traces.flatten_frames(traces.chosen_trees(raw)).where("frame_ok")
    assert [tuple(r) for r in usable.groupBy("tx_hash").count().collect()] == [("good", 2)]
    assert {r.tx_hash for r in traces.frame_rows(raw).collect()} == {"good", "call", "calls"}


def test_two_spellings_of_a_foreign_block(spark):
    rows = [(1, 7, datetime(2026, 5, 4), json.dumps([{"blockNumber": "0x6"}, {"blockNumber": "0x06"}]))]
    lists = receipts.parse_receipt_lists(spark.createDataFrame(rows, SCHEMAS["raw_receipts"]))
    times = spark.createDataFrame([(1, 6, 1000)], "chain_id long, block_number long, time_s long")
    assert [r.foreign_times for r in transactions.foreign_block_times(lists, times).collect()] == [{6: 1000}]
