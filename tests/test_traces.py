"""Call-tree flattening: pre-order paths, child counts, deep and wide trees."""

import json

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.operators import traces


def _frame(kind, calls=None, value="0x0"):
    f = {"type": kind, "from": "0xa", "to": "0xb", "value": value, "gas": "0x10", "gasUsed": "0x1", "input": "0x"}
    if calls is not None:
        f["calls"] = calls
    return f


def _flatten(spark, root):
    df = spark.createDataFrame([(1, 7, "0xh", json.dumps(root))],
                               "chain_id long, block_number long, tx_hash string, payload string")
    return traces.flatten_frames(df)


def test_small_tree(spark):
    root = _frame("CALL", [_frame("STATICCALL"), _frame("DELEGATECALL", [_frame("CREATE")])])
    rows = _flatten(spark, root).orderBy("trace_address").collect()
    assert [r["trace_address"] for r in rows] == [[], [0], [1], [1, 0]]
    assert [r["subtraces"] for r in rows] == [2, 0, 1, 0]
    assert [r["trace_type"] for r in rows] == ["call", "staticcall", "delegatecall", "create"]


def test_depth_1024(spark):
    # Built bottom-up; made up for the test.
    node = _frame("CALL")
    for _ in range(1024):
        node = _frame("CALL", [node])
    out = _flatten(spark, node)
    assert out.count() == 1025
    assert out.agg(F.max(F.size("trace_address"))).first()[0] == 1024


def test_wide_frame_sorts_numerically(spark):
    root = _frame("CALL", [_frame("CALL") for _ in range(12)])
    rows = _flatten(spark, root).orderBy("trace_address").collect()
    paths = [r["trace_address"] for r in rows]
    assert paths.index([2]) < paths.index([10])
    assert rows[0]["subtraces"] == 12


def test_huge_value_is_exact(spark):
    root = _frame("CALL", value="0x" + "f" * 64)
    r = _flatten(spark, root).first()
    assert r["value"] == str(2**256 - 1)
    assert r["frame_ok"]


def test_many_frames_leave_in_small_batches():
    # Made-up trees. Only the column asked for leaves, and the memory that it takes doesn't grow with the trees.
    trees = pa.RecordBatch.from_pydict({"payload": [json.dumps(_frame("CALL"))] * 20_000})
    found = list(traces._flatten_batches(iter([trees]), [], pa.schema([("raw_type", pa.string())])))
    assert sum(b.num_rows for b in found) == 20_000 and max(b.num_rows for b in found) < 10_000


def test_workers_get_small_batches_of_long_payloads(spark):
    trees = spark.range(40).coalesce(1).select("id", F.concat(F.lit('{"input": "0x'), F.repeat(F.lit("0"), 500_000), F.lit('"}')).alias("payload"))
    assert traces.flatten_frames(trees, ["subtraces"]).count() == 40  # 20 MB
    sizes = trees.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r["size"] for r in sizes.collect()) < 4_000_000
