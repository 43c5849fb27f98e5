"""Call-tree fetches: choice per transaction, flattening, block context and the traces table.

A call tree arrives as one JSON object per transaction, nested up to the
EVM's call depth. Spark's JSON functions return null beyond a few hundred
levels, so flattening runs in ``mapInArrow``: each Arrow batch of chosen
payloads is parsed with ``json.loads`` and walked with an explicit stack
(no recursion), emitting one row per frame in pre-order. Exact 256-bit
quantities become base-10 text there too, since Python integers are exact
and the frame is already in hand.

Block context (time, date, hash, transaction position) is attached per
transaction, before flattening, so the lookup joins carry one row per tree
rather than one per frame.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import ids, timefn
from ledgerlake.session import bound_batches, ship_package

TRACE_KEY = ["chain_id", "block_number", "tx_hash"]

# The node's error code for a trace larger than its response limit; such traces are skipped.
TRACE_TOO_LARGE = -32008

OUTCOME_TREE = "tree"
OUTCOME_OVERSIZED = "oversized"
OUTCOME_FAILED = "failed"
OUTCOME_ERROR_RESULT = "error_result"
OUTCOME_EMPTY = "empty"

# Block hash used when a traced transaction's block is not in the blocks table.
ZERO_HASH = "0x" + "0" * 64

TRACES_COLUMNS = [
    "id", "chain_id", "block_time", "block_date", "block_number", "block_hash", "tx_hash",
    "tx_index", "trace_type", "subtraces", "trace_address", "from_address", "to_address",
    "value", "gas", "gas_used", "input", "output", "error",
]

# Columns the flattener adds to every input row it passes through.
FRAME_FIELDS = [
    T.StructField("trace_address", T.ArrayType(T.IntegerType())),
    T.StructField("raw_type", T.StringType()),
    T.StructField("trace_type", T.StringType()),
    T.StructField("subtraces", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value_hex", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("gas_hex", T.StringType()),
    T.StructField("gas", T.StringType()),
    T.StructField("gas_used_hex", T.StringType()),
    T.StructField("gas_used", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("inner_gas", T.StringType()),   # gas used by its direct calls together
    T.StructField("undone", T.BooleanType()),     # the frame, or one above it, has an error
    T.StructField("frame_ok", T.BooleanType()),   # every frame of the tree decodes
]

_HEX_CHARS = frozenset("0123456789abcdefABCDEF")
_MAX_UINT256_DIGITS = 64
# Frames, and characters of their payloads, collected before an output batch is handed back to Spark.
_OUT_BATCH_ROWS = 2048
_OUT_BATCH_CHARS = 1_000_000


def choose_trace_fetches(raw_traces: DataFrame) -> DataFrame:
    """One row per (chain_id, block_number, tx_hash) with the fetch that decides it.

    ``payload`` is the latest non-null payload (ties: greater text); when no
    fetch had one, the latest row's error fields give the ``outcome``.
    ``attempts`` counts every row, repeats included. One aggregation with
    map-side combining, so repeated fetches shrink before the shuffle.
    """
    latest_tree = F.max(F.when(F.col("payload").isNotNull(), F.struct("fetched_at", "payload")))
    latest_row = F.max(F.struct("fetched_at", F.col("error_code"), F.col("error_message")))
    g = raw_traces.groupBy(*TRACE_KEY).agg(
        latest_tree.alias("_tree"), latest_row.alias("_last"), F.count(F.lit(1)).alias("attempts"),
    )
    code = F.col("_last.error_code")
    outcome = (
        F.when(F.col("_tree").isNotNull(), F.lit(OUTCOME_TREE))
        .when(code == TRACE_TOO_LARGE, F.lit(OUTCOME_OVERSIZED))
        .when(code.isNotNull(), F.lit(OUTCOME_FAILED))
        .when(F.col("_last.error_message").isNotNull(), F.lit(OUTCOME_ERROR_RESULT))
        .otherwise(F.lit(OUTCOME_EMPTY))
    )
    return g.select(
        *TRACE_KEY, outcome.alias("outcome"), "attempts",
        F.col("_tree.fetched_at").alias("fetched_at"), F.col("_tree.payload").alias("payload"),
        code.alias("error_code"), F.col("_last.error_message").alias("error_message"),
    )


def chosen_trees(raw_traces: DataFrame) -> DataFrame:
    """Transactions whose chosen fetch holds a call tree: key columns and ``payload``."""
    return choose_trace_fetches(raw_traces).where(F.col("outcome") == OUTCOME_TREE).select(*TRACE_KEY, "payload")


def _uint256_text(h: object) -> tuple[str | None, bool]:
    """Exact base-10 text of hex text with an optional 0x prefix, and whether it was valid."""
    if not isinstance(h, str):
        return None, False
    digits = h[2:] if h[:2] in ("0x", "0X") else h
    if not digits or not _HEX_CHARS.issuperset(digits):
        return None, False
    sig = digits.lstrip("0")
    if len(sig) > _MAX_UINT256_DIGITS:
        return None, False
    return str(int(sig, 16)) if sig else "0", True


def _text(v: object) -> str | None:
    return v if isinstance(v, str) else None


def _flatten_batches(batches: Iterator[pa.RecordBatch], passthrough: list[str],
                     out_schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Walk every payload's call tree with a stack; emit one output row per frame."""
    # Only what is asked for is collected, and the mark of usable trees.
    names = list(dict.fromkeys([*out_schema.names, "frame_ok"]))
    sums_gas = "inner_gas" in names

    def empty() -> dict[str, list]:
        return {n: [] for n in names}

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({n: out[n] for n in out_schema.names}, schema=out_schema)

    out = empty()
    count = chars = 0
    for batch in batches:
        cols = {n: batch.column(n).to_pylist() for n in passthrough}
        for r, payload in enumerate(batch.column("payload")):
            text = payload.as_py()
            try:
                root = json.loads(text) if text is not None else None
            except ValueError:
                root = None
            if text is None:
                continue
            first = len(out["frame_ok"])
            chars += len(text)
            if not isinstance(root, dict):  # unreadable: one row without a path marks the tree
                for n in names:
                    out[n].append(cols[n][r] if n in cols else None)
                out["frame_ok"][-1] = False
                count += 1
                continue
            whole = True
            stack = [(root, [], False)]
            while stack:
                frame, path, undone = stack.pop()
                error = _text(frame.get("error"))
                undone = undone or error is not None
                calls = frame.get("calls")
                children = [c for c in calls if isinstance(c, dict)] if isinstance(calls, list) else []
                whole = whole and (calls is None or isinstance(calls, list) and len(children) == len(calls))
                raw_type = _text(frame.get("type"))
                value, value_ok = _uint256_text(frame.get("value"))
                gas, gas_ok = _uint256_text(frame.get("gas"))
                gas_used, gas_used_ok = _uint256_text(frame.get("gasUsed"))
                has_value = frame.get("value") is not None
                # Only where asked for, as it reads each call's gas twice.
                inner = sum(int(_uint256_text(c.get("gasUsed"))[0] or 0) for c in children) if sums_gas else 0
                found = {
                    "trace_address": path,
                    "raw_type": raw_type,
                    "trace_type": raw_type.lower() if raw_type is not None else None,
                    "subtraces": len(children),
                    "from_address": _text(frame.get("from")),
                    "to_address": _text(frame.get("to")),
                    "value_hex": _text(frame.get("value")),
                    "value": value,
                    "gas_hex": _text(frame.get("gas")),
                    "gas": gas,
                    "gas_used_hex": _text(frame.get("gasUsed")),
                    "gas_used": gas_used,
                    "inner_gas": str(inner),
                    "input": _text(frame.get("input")),
                    "output": _text(frame.get("output")),
                    "error": error,
                    "undone": undone,
                    "frame_ok": gas_ok and gas_used_ok and (value_ok or not has_value) and raw_type is not None,
                }
                for n in names:
                    out[n].append(cols[n][r] if n in cols else found[n])
                count += 1
                for i in range(len(children) - 1, -1, -1):
                    stack.append((children[i], path + [i], undone))
            # A tree is usable only as a whole: one bad frame marks all of its frames.
            if not whole or not all(out["frame_ok"][first:]):
                out["frame_ok"][first:] = [False] * (len(out["frame_ok"]) - first)
            if count >= _OUT_BATCH_ROWS or chars >= _OUT_BATCH_CHARS:
                yield packed()
                out = empty()
                count = chars = 0
    if count:
        yield packed()


def flatten_frames(trees: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per call frame of every ``payload`` tree; other columns pass through.

    ``trace_address`` is the path from the root (root ``[]``, child ``i``
    appends ``i``), ``subtraces`` the number of direct children, ``trace_type``
    the frame type in lower case, ``value``/``gas``/``gas_used`` exact base-10
    text (``*_hex`` keeps the payload text). ``error`` is the frame's own.
    A payload that is no JSON object gives one row without ``trace_address``;
    neither its ``frame_ok`` nor that of a tree with an unreadable call is true.
    ``undone`` tells whether the frame or one above it has an error. Name the
    ``fields`` of frames that are needed, so that only they leave Python.
    """
    ship_package(trees.sparkSession)
    bound_batches(trees.sparkSession)
    passthrough = [c for c in trees.columns if c != "payload"]
    out_struct = T.StructType([trees.schema[c] for c in passthrough]
                              + [f for f in FRAME_FIELDS if fields is None or f.name in fields])
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out_struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _flatten_batches(batches, passthrough, arrow_schema)

    return trees.mapInArrow(run, out_struct)


def body_positions(decoded_blocks: DataFrame) -> DataFrame:
    """(chain_id, block_number, tx_hash, pos) for every transaction object of a full body.

    A hash repeated within one body keeps its first position, so the lookup side is unique.
    """
    from ledgerlake.operators import blocks as blocks_op
    bodies = decoded_blocks.where(F.col("body") == blocks_op.BODY_FULL)
    rows = bodies.select("chain_id", F.col("key_block").alias("block_number"),
                         F.posexplode("txs").alias("pos", "tx"))
    rows = rows.select("chain_id", "block_number", F.col("pos").cast("long").alias("pos"),
                       F.get_json_object("tx", "$.hash").alias("tx_hash"))
    return rows.groupBy("chain_id", "block_number", "tx_hash").agg(F.min("pos").alias("pos"))


def with_block_context(tx_rows: DataFrame, blocks_table: DataFrame, positions: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Attach block time, date, hash and transaction position to per-transaction rows.

    Misses get the Unix epoch, its date and the zero hash; a hash absent from
    the body gets a null position. All lookups are shuffle joins: no side has a
    size bound, as all grow with the chain. They run on the rows' keys alone, so
    wide rows, which are partitioned by these keys already, move no further.
    ``keys`` may come from a narrower table that holds those of all rows.
    """
    keys = (tx_rows if keys is None else keys).select(*TRACE_KEY).distinct()
    ctx = blocks_table.select("chain_id", "block_number", "block_time", "block_date",
                              F.col("block_hash").alias("_block_hash"))
    found = keys.join(ctx, ["chain_id", "block_number"], "left")
    found = found.join(positions.withColumnRenamed("pos", "tx_index"), TRACE_KEY, "left")
    j = tx_rows.join(found, TRACE_KEY, "left")
    epoch = F.lit(0).cast("long")
    return j.withColumns({
        "block_time": F.coalesce(F.col("block_time"), timefn.utc_timestamp(epoch)),
        "block_date": F.coalesce(F.col("block_date"), timefn.utc_date(epoch)),
        "block_hash": F.coalesce(F.col("_block_hash"), F.lit(ZERO_HASH)),
    }).drop("_block_hash")


def usable_frames(raw_traces: DataFrame, blocks_table: DataFrame, positions: DataFrame, fields: list[str]) -> DataFrame:
    """Frames that the traces table holds, with their block's context and the named ``fields``."""
    trees = with_block_context(chosen_trees(raw_traces), blocks_table, positions, raw_traces)
    return flatten_frames(trees, [*fields, "frame_ok"]).where(F.col("frame_ok"))


def traces_table(raw_traces: DataFrame, blocks_table: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows of the traces table, in stored column order, for every usable frame."""
    frames = usable_frames(raw_traces, blocks_table, positions, TRACES_COLUMNS)
    return frames.select(
        ids.trace_id(F.col("chain_id"), F.col("tx_hash"), F.col("trace_type"), F.col("trace_address")).alias("id"),
        *TRACES_COLUMNS[1:],
    )


def frame_rows(raw_traces: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Frames of every chosen tree with key, path, depth and the payload's raw quantities, or just the named ``fields``."""
    frames = flatten_frames(chosen_trees(raw_traces), fields and [*fields, "trace_address"]).where(F.col("trace_address").isNotNull())
    return frames.withColumn("depth", F.size("trace_address"))


def trace_rejects(raw_traces: DataFrame) -> DataFrame:
    """Rejects of the traces dataset: oversized skips, failed calls and trees with bad frames."""
    chosen = choose_trace_fetches(raw_traces)
    skipped = chosen.where(F.col("outcome").isin(OUTCOME_OVERSIZED, OUTCOME_FAILED)).select(
        *TRACE_KEY, F.lit("traces").alias("dataset"),
        F.when(F.col("outcome") == OUTCOME_OVERSIZED, F.lit("trace_too_large"))
        .otherwise(F.lit("trace_error")).alias("reason"),
    )
    bad = (
        flatten_frames(chosen.where(F.col("outcome") == OUTCOME_TREE).select(*TRACE_KEY, "payload"), ["frame_ok"])
        .where(~F.col("frame_ok"))
        .select(*TRACE_KEY).distinct()
        .select(*TRACE_KEY, F.lit("traces").alias("dataset"), F.lit("bad_quantity").alias("reason"))
    )
    return skipped.unionByName(bad)
