"""Table builds over an archive folder: blocks, transactions, logs, traces and their rejects.

``ChainTables`` reads the raw archives of one folder with explicit schemas
and builds each table lazily, once per instance, so a job that needs the
blocks table for both its own rows and a lookup plans it a single time.
Every build runs over all chains at once; nothing here applies head or L1
gates (see ``plans.loads`` for gated loads).

Two modes, as for any loader: ``quarantine`` keeps going and returns the
rejected units in ``rejects``; ``strict`` fails on the first reject.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import chains
from ledgerlake.operators import blocks as blocks_op
from ledgerlake.operators import receipts as receipts_op
from ledgerlake.operators import traces as traces_op
from ledgerlake.operators import transactions as tx_op
from ledgerlake.sources.archives import Archive
from ledgerlake.sources.landed import LandedFiles

# Reasons a unit is rejected, in the order a unit with several faults reports them.
REJECT_REASONS = [
    "null_payload", "hash_only_body", "missing_transactions", "bad_quantity", "unknown_tx_type",
    "missing_key", "receipt_mismatch", "trace_too_large", "trace_error",
]

REJECT_KEY = ["chain_id", "block_number", "tx_hash", "dataset"]

DATASETS = ["blocks", "transactions", "logs", "traces"]


class RejectedRows(RuntimeError):
    """Raised by strict builds when a unit cannot be stored."""


class ChainTables:
    """The four tables and their rejects, built lazily from one archive folder."""

    def __init__(self, spark: SparkSession, base_dir: str, chain_id: int | None = None,
                 start: int | None = None, end: int | None = None, cache_raw: bool = False,
                 blocks: DataFrame | None = None, families: tuple[chains.Family, ...] = (), until: datetime | None = None,
                 landed: LandedFiles | None = None, other_blocks: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.families = families
        self.archive = Archive(spark, base_dir, chain_id=chain_id, start=start, end=end, cache=cache_raw,
                               blocks=blocks, until=until, landed=landed)
        #: Rows of the blocks table outside this archive's selection, which receipts inside it may name.
        self.other_blocks = other_blocks

    @cached_property
    def decoded_blocks(self) -> DataFrame:
        return blocks_op.decode_blocks(self.archive.raw_blocks)

    @cached_property
    def blocks(self) -> DataFrame:
        return blocks_op.blocks_table(self.decoded_blocks, self.families)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._transactions()

    def _transactions(self, *kept: str) -> DataFrame:
        blocks = self.blocks.select("chain_id", "block_number", "block_time")
        if self.other_blocks is not None:
            blocks = blocks.unionByName(self.other_blocks.select(*blocks.columns))
        return tx_op.transactions_table(self.decoded_blocks, self.archive.raw_receipts, blocks, self.families, kept)

    @cached_property
    def receipt_lists(self) -> DataFrame:
        return receipts_op.parse_receipt_lists(self.archive.raw_receipts)

    @cached_property
    def logs(self) -> DataFrame:
        return receipts_op.logs_table(self.archive.raw_receipts)

    @cached_property
    def body_positions(self) -> DataFrame:
        return traces_op.body_positions(self.decoded_blocks)

    @cached_property
    def traces(self) -> DataFrame:
        return traces_op.traces_table(self.archive.raw_traces, self.blocks, self.body_positions)

    def table(self, name: str) -> DataFrame:
        if name not in DATASETS:
            raise ValueError(f"unknown dataset {name!r}")
        return getattr(self, name)

    def sourced(self, name: str) -> DataFrame:
        """A table with ``fetched_block``, the block that each row's fetch was asked for. Receipts and logs may name another.

        Blocks also bring the ``other_keys`` of their payloads.
        """
        if name == "blocks":
            rows = blocks_op.blocks_table(self.decoded_blocks, self.families, "other_keys")
            return rows.withColumn("fetched_block", F.col("block_number"))
        if name == "transactions":
            return self._transactions("key_block").withColumnRenamed("key_block", "fetched_block")
        if name == "logs":
            return receipts_op.logs_table(self.archive.raw_receipts, "key_block").withColumnRenamed("key_block", "fetched_block")
        return self.table(name).withColumn("fetched_block", F.col("block_number"))

    def rejects_of(self, dataset: str) -> DataFrame:
        """Rejected units of one dataset, one row per unit with its first reason."""
        raw = self.archive
        if dataset == "blocks":
            r = blocks_op.block_rejects(raw.raw_blocks, self.decoded_blocks)
        elif dataset == "transactions":
            r = tx_op.transaction_rejects(self.decoded_blocks, raw.raw_receipts, self.families)
        elif dataset == "logs":
            r = receipts_op.log_rejects(raw.raw_receipts)
        elif dataset == "traces":
            r = traces_op.trace_rejects(raw.raw_traces)
        else:
            raise ValueError(f"unknown dataset {dataset!r}")
        return first_reason(r)

    @cached_property
    def rejects(self) -> DataFrame:
        out = None
        for d in DATASETS:
            r = self.rejects_of(d)
            out = r if out is None else out.unionByName(r)
        return out


def first_reason(rejects: DataFrame) -> DataFrame:
    """Collapse repeated units, keeping the earliest reason in ``REJECT_REASONS`` order."""
    rank = F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason"))
    return (
        rejects.select(*REJECT_KEY, F.struct(rank.alias("rank"), F.col("reason").alias("reason")).alias("_r"))
        .groupBy(*REJECT_KEY).agg(F.min("_r").alias("_r"))
        .select(*REJECT_KEY, F.col("_r.reason").alias("reason"))
    )


def checked(t: ChainTables, dataset: str, mode: str) -> DataFrame:
    """Rows of a build; in strict mode first make sure there is no reject at all."""
    if mode == "strict":
        first = t.rejects_of(dataset).limit(1).collect()
        if first:
            r = first[0]
            raise RejectedRows(f"{r['dataset']} rejects chain {r['chain_id']} block {r['block_number']} "
                               f"tx {r['tx_hash']}: {r['reason']}")
    elif mode != "quarantine":
        raise ValueError(f"unknown mode {mode!r}")
    return t.table(dataset)


def build_blocks_table(spark: SparkSession, base_dir: str, mode: str = "quarantine") -> DataFrame:
    """The blocks table of every chain in ``base_dir``; rejected blocks are left out."""
    return checked(ChainTables(spark, base_dir), "blocks", mode)


def build_transactions_table(spark: SparkSession, base_dir: str, mode: str = "quarantine") -> DataFrame:
    """The transactions table: body transactions paired by position with receipts."""
    return checked(ChainTables(spark, base_dir), "transactions", mode)


def build_logs_table(spark: SparkSession, base_dir: str, mode: str = "quarantine") -> DataFrame:
    """The logs table: one row per log of every chosen receipt list."""
    return checked(ChainTables(spark, base_dir), "logs", mode)


def build_traces_table(spark: SparkSession, base_dir: str, mode: str = "quarantine") -> DataFrame:
    """The traces table: every chosen call tree flattened, with block context."""
    return checked(ChainTables(spark, base_dir), "traces", mode)


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit the four builds reject, with its dataset and first reason."""
    return ChainTables(spark, base_dir).rejects


def rejects_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected units per chain, dataset and reason, with the block range they span."""
    r = ChainTables(spark, base_dir).rejects
    return r.groupBy("chain_id", "dataset", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.countDistinct("block_number").alias("blocks"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def per_block_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each loaded block contributes to each of the four tables.

    Each table is first counted per block (map-side partial counts), so the
    joins carry one narrow row per block rather than table rows.
    """
    t = ChainTables(spark, base_dir)
    key = ["chain_id", "block_number"]
    out = t.blocks.select(*key).groupBy(*key).agg(F.count(F.lit(1)).alias("blocks"))
    for name in ["transactions", "logs", "traces"]:
        counts = t.table(name).where(F.col("block_number").isNotNull()).groupBy(*key).agg(
            F.count(F.lit(1)).alias(name))
        out = out.join(counts, key, "left")
    return out.select(*key, "blocks", *[F.coalesce(F.col(n), F.lit(0)).alias(n)
                                        for n in ["transactions", "logs", "traces"]])
