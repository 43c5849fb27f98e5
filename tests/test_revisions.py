"""Stored state that late fetches revise: the reject ledger and the daily rollup. Made-up fetches, but for the archive's own days."""

from datetime import datetime

from pyspark.sql import functions as F

from ledgerlake.plans import rollups
from ledgerlake.plans.tables import ChainTables
from ledgerlake.sources.archives import SCHEMAS
from ledgerlake.streaming import rejects


def test_ledger_names_the_first_repair_after_the_first_reject(spark):
    at = [datetime(2026, 5, 4, h) for h in range(6)]
    deep = '{"calls":[' * 1000 + "{}" + "]}" * 1000
    receipts = [(1, 1, at[0], "[]"), (1, 1, at[1], None), (1, 1, at[1], None), (1, 1, at[2], "{}"), (1, 1, at[4], "[]"), (1, 1, at[3], "[]"), (1, 2, at[0], "[]")]
    traces = [(1, 1, at[0], "x", "[]", None, None), (1, 1, at[0], "y", None, None, "odd"), (1, 1, at[0], "z", None, -32000, "late"),
              (1, 1, at[1], "z", deep, None, None), (1, 1, at[0], "deep", deep, None, None)]
    judged = rejects.verdicts(spark.createDataFrame([(1, 5, at[0], None)], SCHEMAS["raw_blocks"]),
                              spark.createDataFrame(receipts, SCHEMAS["raw_receipts"]), spark.createDataFrame(traces, SCHEMAS["raw_traces"]))
    assert {tuple(r) for r in rejects.entries(judged).collect()} == {
        ("blocks", 1, 5, None, 1, at[0], None), ("receipts", 1, 1, None, 2, at[1], at[3]),
        ("traces", 1, 1, "x", 1, at[0], None), ("traces", 1, 1, "z", 1, at[0], at[1])}


def test_rollup_ends_equal_to_the_transactions_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = rollups.revise_daily_rollup(spark, base)
    want = ChainTables(spark, base).transactions.groupBy("chain_id", "block_date").agg(F.count("*"), F.sum("gas_used"))
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(map(tuple, want.collect()))
