"""Decoded views of the raw archives and the checks a loader runs on them.

Views show one decoding step on its own (headers, transaction objects,
receipts, call frames, block times); checks find what a load would trip
over (bad hex, missing keys, list mismatches, broken trees, repeated
fetches) without stopping at the first fault. Every job reads whole
tables; per-block windows are bounded by one block's lists, and per-chain
orders go through ``operators.ordered`` so no task holds a whole chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import chains, hexnum, timefn
from ledgerlake.operators import blocks as blocks_op
from ledgerlake.operators import receipts as receipts_op
from ledgerlake.operators import traces as traces_op
from ledgerlake.operators import transactions as tx_op
from ledgerlake.operators.fetches import BLOCK_KEY
from ledgerlake.plans.tables import ChainTables
from ledgerlake.sources.archives import read_table

KNOWN_DATASETS = ["blocks", "transactions", "logs", "traces"]


# ---------------------------------------------------------------------------
# Decoded views

def decode_block_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed header fields of every chosen block payload, with a validity flag."""
    return blocks_op.decode_block_headers(ChainTables(spark, base_dir).archive.raw_blocks)


def explode_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per transaction object of every chosen full body."""
    return tx_op.explode_transactions(ChainTables(spark, base_dir).archive.raw_blocks)


def decode_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per receipt of every chosen receipt list."""
    return receipts_op.decode_receipts(ChainTables(spark, base_dir).archive.raw_receipts)


def flatten_call_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per frame of every chosen call tree, with path, depth and child count."""
    f = traces_op.frame_rows(ChainTables(spark, base_dir).archive.raw_traces)
    return f.select("chain_id", "block_number", "tx_hash", "trace_address", F.col("depth").cast("int"),
                    "trace_type", "subtraces", "from_address", "to_address", "value", "gas", "gas_used",
                    "error")


def exact_uint256_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value, gas and gasUsed of every frame as exact base-10 text, with validity."""
    f = traces_op.frame_rows(ChainTables(spark, base_dir).archive.raw_traces)
    fields = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(hex_col).alias("hex"), F.col(dec_col).alias("decimal"))
        for name, hex_col, dec_col in [("value", "value_hex", "value"), ("gas", "gas_hex", "gas"),
                                       ("gasUsed", "gas_used_hex", "gas_used")]
    ])
    e = f.select("chain_id", "tx_hash", "trace_address", F.explode(fields).alias("x"))
    return e.where(F.col("x.hex").isNotNull()).select(
        "chain_id", "tx_hash", "trace_address", "x.field", "x.hex", "x.decimal",
        F.col("x.decimal").isNotNull().alias("valid"))


def block_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC time and date of every chosen block, repairing a genesis block dated in 1970."""
    d = ChainTables(spark, base_dir).decoded_blocks
    ok = F.col("timestamp_s").isNotNull() & F.coalesce(timefn.seconds_in_range(F.col("time_s")), F.lit(False))
    return d.where(ok).select(
        "chain_id", F.col("key_block").alias("block_number"),
        timefn.utc_timestamp(F.col("time_s")).alias("block_time"),
        timefn.utc_date(F.col("time_s")).alias("block_date"),
        F.coalesce(F.col("repaired"), F.lit(False)).alias("repaired"),
    )


def chain_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema family and namespace of each chain, resolved from its id alone."""
    c = read_table(spark, base_dir, "chains")
    fam = chains.family_of(F.col("chain_id"))
    return c.select(
        "chain_id", "chain_name", fam.alias("family"), F.col("family").alias("table_family"),
        chains.namespace_of(F.col("chain_name")).alias("namespace"),
        (F.col("family").isNull() | (F.col("family") == fam)).alias("agrees"),
    )


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain names as namespaces, and every frame type text in lower case."""
    c = read_table(spark, base_dir, "chains").select(
        F.lit("chain").alias("kind"), F.col("chain_name").alias("label"),
        chains.namespace_of(F.col("chain_name")).alias("normalized"))
    f = traces_op.frame_rows(ChainTables(spark, base_dir).archive.raw_traces, ["raw_type"])
    types = f.where(F.col("raw_type").isNotNull()).select("raw_type").distinct().select(
        F.lit("trace_type").alias("kind"), F.col("raw_type").alias("label"),
        F.lower("raw_type").alias("normalized"))
    return c.unionByName(types).distinct()


def trace_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction hash of every chosen full body, and whether a usable trace exists."""
    t = ChainTables(spark, base_dir)
    bodies = t.decoded_blocks.where(F.col("body") == blocks_op.BODY_FULL)
    rows = bodies.select("chain_id", F.col("key_block").alias("block_number"),
                         F.posexplode("txs").alias("pos", "tx"))
    rows = rows.select("chain_id", "block_number", F.get_json_object("tx", "$.hash").alias("tx_hash"),
                       F.col("pos").cast("long").alias("pos"))
    traced = (t.archive.raw_traces.where(F.col("payload").isNotNull())
              .select(*traces_op.TRACE_KEY).distinct().withColumn("has_trace", F.lit(True)))
    j = rows.join(traced, traces_op.TRACE_KEY, "left")
    return j.select("chain_id", "block_number", "tx_hash", "pos",
                    F.coalesce(F.col("has_trace"), F.lit(False)).alias("has_trace"))


def _pairs(t: ChainTables) -> DataFrame:
    """Positions present in both a chosen full body and a chosen receipt list."""
    bodies = tx_op.full_bodies(t.decoded_blocks, loadable_only=False).select("chain_id", "key_block", "txs")
    lists = receipts_op.parse_receipt_lists(t.archive.raw_receipts).where(F.col("receipts").isNotNull())
    j = bodies.join(lists, ["chain_id", "key_block"])
    zipped = F.arrays_zip(F.col("txs").alias("tx"), F.col("receipts").alias("r"))
    n = F.least(F.size("txs"), F.size("receipts"))
    p = j.select("chain_id", F.col("key_block").alias("block_number"),
                 F.size("txs").cast("long").alias("n_tx"), F.size("receipts").cast("long").alias("n_receipts"),
                 F.posexplode_outer(F.slice(zipped, 1, n)).alias("pos", "z"))
    tx = F.from_json(F.col("z.tx"), "hash string, type string")
    p = p.select("chain_id", "block_number", "n_tx", "n_receipts", F.col("pos").cast("long").alias("pos"),
                 tx.alias("t"), F.col("z.r").alias("r"))
    rtype = hexnum.hex_to_long(F.col("r.type"))
    return p.select(
        "chain_id", "block_number", "pos",
        F.col("t.hash").alias("tx_hash"), F.col("r.transactionHash").alias("receipt_tx_hash"),
        F.when(F.coalesce(rtype, F.lit(0)) == 0, hexnum.hex_to_long(F.col("t.type"))).otherwise(rtype).alias("tx_type"),
        F.coalesce(F.lower(F.col("t.hash")) == F.lower(F.col("r.transactionHash")), F.lit(False)).alias("hash_match"),
        "n_tx", "n_receipts",
    )


def pair_tx_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and receipts paired by list position, with whether their hashes agree."""
    return _pairs(ChainTables(spark, base_dir)).where(F.col("pos").isNotNull())


def tx_receipt_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks whose transaction and receipt lists differ in length or in a shared position's hash."""
    p = _pairs(ChainTables(spark, base_dir))
    g = p.groupBy("chain_id", "block_number").agg(
        F.first("n_tx").alias("n_tx"), F.first("n_receipts").alias("n_receipts"),
        F.min(F.when(F.col("pos").isNotNull() & ~F.col("hash_match"), F.col("pos"))).alias("first_bad_pos"),
    )
    return g.where((F.col("n_tx") != F.col("n_receipts")) | F.col("first_bad_pos").isNotNull()).select(
        "chain_id", "block_number", "n_tx", "n_receipts", "first_bad_pos",
        F.abs(F.col("n_tx") - F.col("n_receipts")).alias("dropped"))


def trace_block_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block time, date, hash and transaction position of every traced transaction."""
    t = ChainTables(spark, base_dir)
    traced = t.archive.raw_traces.where(F.col("payload").isNotNull()).select(*traces_op.TRACE_KEY).distinct()
    j = traces_op.with_block_context(traced, t.blocks, t.body_positions)
    return j.select("chain_id", "block_number", "tx_hash", "block_time", "block_date", "block_hash", "tx_index")


# ---------------------------------------------------------------------------
# Checks on decoded rows

def cumulative_gas_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts whose cumulative gas differs from the running sum of gas used in their block."""
    r = receipts_op.decode_receipts(ChainTables(spark, base_dir).archive.raw_receipts)
    w = Window.partitionBy("chain_id", "block_number").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("expected", F.sum("gas_used").over(w))
    return r.where(~F.col("cumulative_gas_used").eqNullSafe(F.col("expected"))).select(
        "chain_id", "block_number", "pos", "cumulative_gas_used", "expected")


def log_index_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks whose log indexes do not run 0, 1, 2, ... across their receipts in order."""
    lists = receipts_op.parse_receipt_lists(ChainTables(spark, base_dir).archive.raw_receipts)
    logs = receipts_op.explode_logs(lists)
    w = Window.partitionBy("chain_id", "key_block").orderBy("rpos", "lpos")
    logs = logs.select("chain_id", "key_block", "rpos", "lpos",
                       hexnum.hex_to_long(F.col("l.logIndex")).alias("log_index"))
    logs = logs.withColumn("position", (F.row_number().over(w) - 1).cast("long"))
    g = logs.groupBy("chain_id", "key_block").agg(
        F.count(F.lit(1)).alias("logs"),
        F.countDistinct("log_index").alias("distinct_indexes"),
        F.max("log_index").alias("max_index"),
        F.min(F.when(~F.col("log_index").eqNullSafe(F.col("position")), F.col("position"))).alias("first_bad"),
    )
    return g.where(F.col("first_bad").isNotNull()).select(
        "chain_id", F.col("key_block").alias("block_number"), "logs", "distinct_indexes", "max_index", "first_bad")


def trace_tree_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flattened tree: roots, unique paths, orphans and whether child counts add up.

    Trees are flattened once. Each frame counts at its own path and at that of
    its parent, so a parent that is missing shows as a path with calls but no frame.
    """
    f = traces_op.frame_rows(ChainTables(spark, base_dir).archive.raw_traces, ["subtraces"])
    key, depth = ["chain_id", "tx_hash"], F.size("trace_address")

    def at(path: Column, own: int, subtraces: Column) -> Column:
        return F.struct(path.alias("path"), F.lit(own).alias("own"), subtraces.cast("long").alias("subtraces"))

    parent = F.when(depth > 0, at(F.slice("trace_address", 1, F.greatest(depth - 1, F.lit(0))), 0, F.lit(0)))
    places = f.select(*key, F.explode(F.array_compact(F.array(at(F.col("trace_address"), 1, F.col("subtraces")), parent))).alias("p")).select(*key, "p.*")
    paths = places.groupBy(*key, "path").agg(F.sum("own").alias("own"), F.count_if(F.col("own") == 0).alias("calls"), F.sum("subtraces").alias("subtraces"))
    g = paths.groupBy(*key).agg(
        F.sum("own").alias("frames"), F.sum(F.when(F.size("path") == 0, F.col("own")).otherwise(0)).alias("roots"),
        F.count_if(F.col("own") > 0).alias("unique_paths"), F.sum(F.when(F.col("own") == 0, F.col("calls")).otherwise(0)).alias("orphans"),
        F.sum("subtraces").alias("subtrace_sum"))
    ok = ((F.col("roots") == 1) & (F.col("unique_paths") == F.col("frames")) & (F.col("orphans") == 0)
          & (F.col("subtrace_sum") == F.col("frames") - 1))
    return g.select(*key, "frames", "roots", "unique_paths", "orphans", "subtrace_sum", ok.alias("ok"))


def reorged_block_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block numbers fetched with more than one hash, and the version a load keeps."""
    raw = ChainTables(spark, base_dir).archive.raw_blocks.where(F.col("payload").isNotNull())
    h = raw.select(*BLOCK_KEY, "fetched_at", F.get_json_object("payload", "$.hash").alias("hash")).where(
        F.col("hash").isNotNull())
    g = h.groupBy(*BLOCK_KEY).agg(
        F.countDistinct("hash").alias("versions"),
        F.max(F.struct("fetched_at", "hash")).alias("_kept"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    )
    return g.where(F.col("versions") >= 2).select(*BLOCK_KEY, "versions", F.col("_kept.hash").alias("kept_hash"),
                                                  "first_seen", "last_seen")


def duplicate_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table and chain: exact repeats, keys fetched more than once, and versions.

    Whole rows are compared through a SHA-256 digest of the payload, so the
    shuffle carries 32 bytes per row instead of the payload text.
    """
    a = ChainTables(spark, base_dir).archive
    out = None
    for name, key in [("raw_blocks", BLOCK_KEY), ("raw_receipts", BLOCK_KEY),
                      ("raw_traces", traces_op.TRACE_KEY)]:
        raw = getattr(a, name)
        others = [c for c in raw.columns if c not in key and c != "payload"]
        digest = F.sha2(F.col("payload"), 256).alias("_digest")
        whole = raw.select(*key, *others, digest).groupBy(*key, *others, "_digest").agg(
            F.count(F.lit(1)).alias("_copies"))
        per_key = whole.groupBy(*key).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
            F.countDistinct("_digest").alias("_payloads"))
        per_chain = per_key.groupBy("chain_id").agg(
            F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("keys"),
            (F.sum("_rows") - F.sum("_distinct_rows")).alias("exact_repeats"),
            F.count(F.when(F.col("_distinct_rows") >= 2, 1)).alias("refetched_keys"),
            F.count(F.when(F.col("_payloads") >= 2, 1)).alias("versions"),
        )
        r = per_chain.select(F.lit(name).alias("table_name"), "chain_id", "rows", "keys", "exact_repeats",
                             "refetched_keys", "versions")
        out = r if out is None else out.unionByName(r)
    return out


def fetch_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain, how long after its block time each block was first fetched."""
    raw = ChainTables(spark, base_dir).archive.raw_blocks.where(F.col("payload").isNotNull())
    ts = hexnum.hex_to_long(F.get_json_object("payload", "$.timestamp"))
    rows = raw.select(*BLOCK_KEY, "fetched_at", ts.alias("ts")).where(F.col("ts").isNotNull())
    first = rows.groupBy(*BLOCK_KEY).agg(F.min(F.struct("fetched_at", "ts")).alias("_f"))
    delay = (F.unix_micros(F.col("_f.fetched_at")) / F.lit(1e6)) - F.col("_f.ts").cast("double")
    d = first.select("chain_id", delay.alias("delay"))
    return d.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("blocks"), F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"), F.count(F.when(F.col("delay") > 86400, 1)).alias("late_blocks"),
    )


def head_poll_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head polls that report less than the best head already seen on their chain.

    The running maximum is computed per (chain, UTC day) with a window and
    carried across days through one row per day, so no task holds a chain.
    """
    polls = read_table(spark, base_dir, "chain_heads").distinct()
    day = F.floor(F.unix_seconds("polled_at") / 86400).cast("long")
    p = polls.withColumn("_day", day)
    w = (Window.partitionBy("chain_id", "_day").orderBy(F.col("polled_at").asc(), F.col("head").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    p = p.withColumn("_in_day", F.max("head").over(w))
    days = p.groupBy("chain_id", "_day").agg(F.max("head").alias("_day_max"))
    wd = Window.partitionBy("chain_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.max("_day_max").over(wd)).select("chain_id", "_day", "_before")
    p = p.join(days, ["chain_id", "_day"])
    best = F.greatest(F.col("_in_day"), F.col("_before"))
    p = p.withColumn("best_head", best)
    return p.where(F.col("head") < F.col("best_head")).select(
        "chain_id", "polled_at", "head", "best_head", (F.col("best_head") - F.col("head")).alias("behind"))


def validate_block_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body kind of every fetched block: full, hash_only, missing or null_payload."""
    t = ChainTables(spark, base_dir)
    d = t.decoded_blocks.select(
        "chain_id", F.col("key_block").alias("block_number"), "body",
        F.when(F.col("body").isin(blocks_op.BODY_FULL, blocks_op.BODY_HASH_ONLY), F.col("n_tx")).alias("n_tx"))
    nulls = blocks_op.null_payload_keys(t.archive.raw_blocks).select(
        *BLOCK_KEY, F.lit(blocks_op.BODY_NULL).alias("body"), F.lit(None).cast("long").alias("n_tx"))
    out = d.unionByName(nulls)
    return out.withColumn("valid", F.col("body") == blocks_op.BODY_FULL)


def validate_required_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded rows lacking a key their table needs, one row per (unit, missing key)."""
    t = ChainTables(spark, base_dir)
    # Logs need their transaction hash, log index and transaction index.
    logs = receipts_op.explode_logs(receipts_op.parse_receipt_lists(t.archive.raw_receipts))
    log_keys = [("transactionHash", "transactionHash"), ("logIndex", "logIndex"),
                ("transactionIndex", "transactionIndex")]
    lf = logs.select(
        "chain_id", F.col("key_block").alias("block_number"), F.lit("logs").alias("dataset"),
        F.col("l.transactionHash").alias("tx_hash"), hexnum.hex_to_long(F.col("l.logIndex")).alias("position"),
        F.explode(F.array(*[F.when(F.col(f"l.{k}").isNull(), F.lit(name)) for k, name in log_keys]))
        .alias("missing_key"),
    ).where(F.col("missing_key").isNotNull())
    # Trace rows need a transaction hash.
    tr = t.archive.raw_traces.where(F.col("tx_hash").isNull()).select(
        "chain_id", "block_number", F.lit("traces").alias("dataset"), F.col("tx_hash"),
        F.lit(None).cast("long").alias("position"), F.lit("tx_hash").alias("missing_key")).distinct()
    # Transactions: ZKsync native types need nonce, gas and to; every type must be known to its family.
    bodies = tx_op.full_bodies(t.decoded_blocks, loadable_only=False)
    txs = bodies.select("chain_id", F.col("key_block").alias("block_number"),
                        F.posexplode("txs").alias("pos", "tx"))
    txs = txs.select("chain_id", "block_number", "pos", *tx_op.parse_tx(F.col("tx")))
    ty = hexnum.hex_to_long(F.col("t.type"))
    zk = chains.is_zksync(F.col("chain_id"))
    standard = ty.isin(*tx_op.STANDARD_TYPES)
    native = zk & ~F.coalesce(standard, F.lit(False))
    unknown = ~zk & ~F.coalesce(standard, F.lit(False))
    missing = [F.when(native & ~F.array_contains(F.col("tx_keys"), k), F.lit(k))
               for k in tx_op.ZKSYNC_NATIVE_REQUIRED_KEYS] + [F.when(unknown, F.lit("type"))]
    tf = txs.select(
        "chain_id", "block_number", F.lit("transactions").alias("dataset"), F.col("t.hash").alias("tx_hash"),
        F.col("pos").cast("long").alias("position"), F.explode(F.array(*missing)).alias("missing_key"),
    ).where(F.col("missing_key").isNotNull())
    return lf.unionByName(tr).unionByName(tf).distinct()


def trace_fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every transaction's trace fetches and the number of attempts."""
    c = traces_op.choose_trace_fetches(ChainTables(spark, base_dir).archive.raw_traces)
    return c.select(*traces_op.TRACE_KEY, "outcome", "attempts")


# Quantities checked in block payloads: (field label, JSON path inside the object, target type).
HEADER_QUANTITIES = [("number", "long"), ("timestamp", "long"), ("gasLimit", "long"), ("gasUsed", "long"),
                     ("baseFeePerGas", "long"), ("size", "long")]
TX_QUANTITIES = [("nonce", "long"), ("gas", "long"), ("type", "long"), ("transactionIndex", "long"),
                 ("gasPrice", "dec38"), ("maxFeePerGas", "dec38"), ("maxPriorityFeePerGas", "dec38")]


def _quantity_faults(obj: Column, fields: list[tuple[str, str]]) -> Column:
    """Array of (field, raw) structs for every present quantity of ``obj`` that is invalid."""
    out = []
    for name, kind in fields:
        raw = obj[name]
        ok = hexnum.long_quantity_ok(raw) if kind == "long" else hexnum.dec38_quantity_ok(raw)
        out.append(F.when(~ok, F.struct(F.lit(name).alias("field"), raw.alias("raw"))))
    return F.filter(F.array(*out), lambda x: x.isNotNull())


def hex_quantity_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header and transaction quantities that are not valid hex for their target type."""
    t = ChainTables(spark, base_dir)
    chosen = t.decoded_blocks.select("chain_id", F.col("key_block").alias("block_number"), "txs", "body")
    raw = blocks_op.latest_payload(t.archive.raw_blocks).select(
        *BLOCK_KEY, F.from_json("payload", ", ".join(f"{k} string" for k, _ in HEADER_QUANTITIES)).alias("h"))
    hdr = raw.select(*BLOCK_KEY, F.lit(None).cast("long").alias("pos"),
                     F.explode(_quantity_faults(F.col("h"), HEADER_QUANTITIES)).alias("x"))
    txs = chosen.where(F.col("body") == blocks_op.BODY_FULL).select(
        "chain_id", "block_number", F.posexplode("txs").alias("pos", "tx"))
    txs = txs.select("chain_id", "block_number", F.col("pos").cast("long").alias("pos"),
                     F.from_json("tx", ", ".join(f"{k} string" for k, _ in TX_QUANTITIES)).alias("t"))
    txf = txs.select("chain_id", "block_number", "pos", F.explode(_quantity_faults(F.col("t"), TX_QUANTITIES)).alias("x"))
    return hdr.unionByName(txf).select("chain_id", "block_number", "pos", "x.field", "x.raw")


# ---------------------------------------------------------------------------
# Gates and request handling

def latest_heads(spark: SparkSession, base_dir: str, as_of: Column | None = None) -> DataFrame:
    """Highest head per chain polled at or before ``as_of`` (all polls when None)."""
    h = read_table(spark, base_dir, "chain_heads")
    if as_of is not None:
        h = h.where(F.col("polled_at") <= as_of)
    return h.groupBy("chain_id").agg(F.max("head").alias("head"))


def confirmed_blocks(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Whether each fetched block is at least its chain's tip buffer behind the head at ``as_of``.

    Without ``as_of`` the latest poll decides. Heads and chains hold one row
    per chain, a size bounded by the number of chains, so both are broadcast.
    """
    raw = read_table(spark, base_dir, "raw_blocks").select(*BLOCK_KEY).distinct()
    heads = latest_heads(spark, base_dir, F.lit(as_of).cast("timestamp") if as_of else None)
    buffers = read_table(spark, base_dir, "chains").select("chain_id", "tip_buffer")
    j = raw.join(F.broadcast(heads), "chain_id", "left").join(F.broadcast(buffers), "chain_id", "left")
    ok = F.coalesce(F.col("head") - F.col("block_number") >= F.coalesce(F.col("tip_buffer"), F.lit(0)), F.lit(False))
    return j.select(*BLOCK_KEY, "head", ok.alias("confirmed"))


def l1_ready(decoded_blocks: DataFrame) -> DataFrame:
    """ZKsync blocks with their L1 batch and whether they lie below the chain's first unready block.

    The cut is a grouped minimum (one row per chain), joined back: no window
    over a whole chain.
    """
    d = decoded_blocks.where(chains.is_zksync(F.col("chain_id")) & (F.col("body") != blocks_op.BODY_NULL)).select(
        "chain_id", F.col("key_block").alias("block_number"), "l1_batch_number")
    cuts = d.groupBy("chain_id").agg(F.min(F.when(F.col("l1_batch_number").isNull(), F.col("block_number"))).alias("cut"))
    j = d.join(F.broadcast(cuts), "chain_id")
    ready = F.col("cut").isNull() | (F.col("block_number") < F.col("cut"))
    return j.select("chain_id", "block_number", "l1_batch_number", ready.alias("ready"), "cut")


def l1_ready_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """ZKsync blocks below the first block whose L1 batch is still unknown."""
    return l1_ready(ChainTables(spark, base_dir).decoded_blocks).drop("cut")


def normalized_datasets(names: Column) -> Column:
    """Requested table names trimmed, in lower case, without repeats."""
    return F.array_distinct(F.transform(names, lambda n: F.lower(F.trim(n))))


def select_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised table list of each load request, the raw feeds it needs, and unknown names."""
    r = read_table(spark, base_dir, "load_requests")
    names = normalized_datasets(F.col("datasets"))
    known = F.array(*[F.lit(k) for k in KNOWN_DATASETS])
    tables = F.array_sort(F.filter(names, lambda n: F.array_contains(known, n)))
    unknown = F.array_sort(F.filter(names, lambda n: ~F.array_contains(known, n)))
    r = r.select("request_id", tables.alias("tables"), unknown.alias("unknown"))

    def has(*ks: str) -> Column:
        out = F.lit(False)
        for k in ks:
            out = out | F.array_contains("tables", k)
        return out

    return r.select("request_id", "tables", has("blocks", "transactions", "traces").alias("block_feed"),
                    has("transactions", "logs").alias("receipt_feed"), has("traces").alias("trace_feed"),
                    (F.size("unknown") == 0).alias("valid"), "unknown")


# Block numbers per generated chunk when expanding a request's range.
RANGE_CHUNK = 10000


def expand_range(df: DataFrame, start: Column, end: Column, out: str = "block_number",
                 chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per integer from ``start`` to ``end`` inclusive for each input row.

    Ranges are cut into chunks first and the chunks spread over partitions,
    so a request for a hundred million blocks never becomes one huge array.
    """
    d = df.withColumn("_s", start).withColumn("_e", end).where(F.col("_s") <= F.col("_e"))
    n_chunks = F.call_function("div", F.col("_e") - F.col("_s"), F.lit(chunk))
    d = d.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)))
    d = d.repartition("_s", "_c")
    lo = F.col("_s") + F.col("_c") * chunk
    hi = F.least(lo + (chunk - 1), F.col("_e"))
    d = d.withColumn(out, F.explode(F.sequence(lo, hi)))
    return d.drop("_s", "_e", "_c")


def block_range_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block numbers of each bounded load request, both ends inclusive."""
    r = read_table(spark, base_dir, "load_requests").where(F.col("end_block").isNotNull())
    c = read_table(spark, base_dir, "chains").select("chain_id", "chain_name")
    j = r.join(F.broadcast(c), "chain_name")
    e = expand_range(j.select("request_id", "chain_id", "start_block", "end_block"),
                     F.coalesce(F.col("start_block"), F.lit(0).cast("long")), F.col("end_block"))
    return e.select("request_id", "chain_id", "block_number")
