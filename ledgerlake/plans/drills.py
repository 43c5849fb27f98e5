"""Drills: jobs that bring stored tables into a difficult state and then show that the loader copes with it.

Each works on a whole archive in a new folder below the session's shared
folder: loads that stop half-way, overlapping appends, tables in many small files.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import chains
from ledgerlake.plans import loads
from ledgerlake.plans.tables import DATASETS, ChainTables
from ledgerlake.session import scratch_folder
from ledgerlake.sinks import tables as sink
from ledgerlake.sinks.store import Store, compact

#: Independent tables or warehouses that are written at a time.
SIDE_BY_SIDE = 8


def table_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores all four tables of every chain, then tells each one's highest block."""
    warehouse = scratch_folder(spark, "warehouse")
    loads.fan_out_write(spark, base_dir, warehouse=warehouse)
    marks = Store(spark, warehouse).version().high_water()
    return spark.createDataFrame([(chain, d, top) for (chain, d), top in marks.items()], "chain_id bigint, dataset string, max_block bigint")


def compact_stored_days(spark: SparkSession, base_dir: str, writes: int = 10) -> DataFrame:
    """Stores the four tables in many writes, as frequent small loads do, and merges each day's files; files per day before and after."""
    store, t = Store(spark, scratch_folder(spark, "compaction")), ChainTables(spark, base_dir)
    built = {d: sink.stage(t.sourced(d)) for d in DATASETS}
    for i in range(writes):
        before, added = store.version(), []
        for d, rows in built.items():
            added += store.write(d, rows.where(F.pmod(F.xxhash64("chain_id", "fetched_block"), F.lit(writes)) == i))
        store.commit(before, added, schemas={d: rows.drop("fetched_block").schema for d, rows in built.items()})

    def days() -> dict[tuple, tuple]:
        found: dict[tuple, list] = {}
        for f in store.version().files:
            found.setdefault((f.table_name, f.block_date), []).append(f)
        return {day: (sum(f.row_count for f in files), len({f.chain_id for f in files}), len({f.file for f in files})) for day, files in found.items()}

    many = days()
    compact(store)
    return spark.createDataFrame([(*day, rows, n_chains, many[day][2], files) for day, (rows, n_chains, files) in days().items()],
                                 "dataset string, block_date date, rows bigint, chains bigint, files_before bigint, files_after bigint")


def idempotent_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain and table: store the lower half of the blocks, then append the whole range twice.

    Returns the insert ids of every stored row of the four tables afterwards
    (insert ids carry their table's prefix, so they never collide across tables).
    """
    wh = scratch_folder(spark, "warehouse")
    t = ChainTables(spark, base_dir)
    chain_rows = loads._chain_rows(spark, base_dir, None)
    spans = {r["chain_id"]: r for r in t.blocks.groupBy("chain_id").agg(
        F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).collect()}

    def append_all(d: str, staged: DataFrame, c: Row) -> DataFrame:
        family = chains.ZKSYNC if c["chain_id"] in chains.ZKSYNC_CHAIN_IDS else chains.ETHEREUM
        cols = sink.stored_columns(d, family)
        path = sink.table_path(wh, c["chain_name"].replace("-", "_"), d)
        batch = staged.where(F.col("chain_id") == F.lit(c["chain_id"]))
        sink.create_table(spark, path, batch.select(*cols).schema)
        span = spans.get(c["chain_id"])
        if span is not None:
            mid = (span["lo"] + span["hi"]) // 2
            sink.idempotent_append(spark, path, batch.where(F.col("block_number") <= mid), d, cols)
        sink.idempotent_append(spark, path, batch, d, cols)
        sink.idempotent_append(spark, path, batch, d, cols)
        return sink.stored_insert_ids(spark, path, d)

    # Each chain's tables are independent, so their jobs run side by side.
    with sink.staging_by_chain(spark) as keep, ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        staged = dict(zip(DATASETS, pool.map(keep, [t.table(d).select(*sink.all_columns(d)) for d in DATASETS])))
        ids = list(pool.map(lambda at: append_all(at[0], staged[at[0]], at[1]), [(d, c) for d in DATASETS for c in chain_rows]))
    return reduce(DataFrame.unionByName, ids)


def resume_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid request alone in its warehouse: stopped when only its first table has rows, and only half of them; then resumed."""

    def stop_and_resume(req: loads.LoadRequest) -> list[tuple]:
        store = Store(spark, scratch_folder(spark, "warehouse"))
        span = loads.loaded_blocks(spark, base_dir, req, builds.states).agg(F.min("block_number"), F.max("block_number")).first()
        if span[0] is not None:
            stopped = dataclasses.replace(req, end=(span[0] + span[1]) // 2)
            loads.run_load(store, base_dir, stopped, datasets=req.datasets[:1], builds=builds)
        rows = {r["dataset"]: r for r in loads.resume_backfill(store, base_dir, req.request_id, builds).collect()}
        return [(req.request_id, d, *(tuple(rows[d])[1:] if d in rows else (None, None, 0, 0))) for d in req.datasets]

    with sink.staging_by_chain(spark) as keep, ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        builds = loads.builds_of(ChainTables(spark, base_dir), tuple(DATASETS), keep)
        figures = [row for rows in pool.map(stop_and_resume, loads.valid_requests(spark, base_dir)) for row in rows]
    return spark.createDataFrame(figures, "request_id bigint, dataset string, min_block bigint, max_block bigint, blocks bigint, rows bigint")
