"""A stored rollup of transactions per day that late fetches keep revising.

Each update takes one day's fetches. Only the blocks that they name are decoded
again, and each leaves one short row with its day and figures in a stored table.
Only days whose rows there changed are summed again. Days whose figures change
get a new version in the rollup, the others are not written. Each update writes
its own partition, so one that is repeated after a failure replaces itself.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.tables import ChainTables
from ledgerlake.plans.updates import fetch_days, fetched_on, update_tables
from ledgerlake.session import scratch_folder
from ledgerlake.sinks.store import Store
from ledgerlake.sources.landed import LandedFiles
from ledgerlake.streaming.snapshots import earlier, partition

DAY = ["chain_id", "block_date"]
FEEDS = ("raw_blocks", "raw_receipts")
ROLLUP_DDL = ("chain_id bigint, block_date date, transactions bigint, gas_used bigint, "
              "first_loaded date, last_revised date, revisions bigint")


def newest(versions: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row of the latest update."""
    rest = [c for c in versions.columns if c not in (*key, "batch_id")]
    last = versions.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("v"))
    return last.select(*key, "v.*")


def block_figures(t: ChainTables, table: str) -> DataFrame:
    """What the rollup keeps of a table: the time of each block, and the sums of each block's transactions."""
    rows = t.sourced(table)
    if table == "blocks":
        return rows.select("chain_id", "block_number", "block_time", "block_date", "fetched_block")
    return rows.groupBy("chain_id", "block_number", "block_date", "fetched_block").agg(
        F.count("*").alias("transactions"), F.sum("gas_used").alias("gas_used"))


def update_rollup(store: Store, base_dir: str, root: str, day: date, landed: LandedFiles | None = None) -> None:
    """Bring the rollup below ``root`` up to the end of ``day``; days are taken in order. ``store`` keeps the blocks' figures."""
    spark, number = store.spark, (day - date(1970, 1, 1)).days
    before = {f.file for f in store.version().files}
    update_tables(store, base_dir, fetched_on(spark, base_dir, day, FEEDS), ("blocks", "transactions"), landed=landed, build=block_figures,
                  until=datetime.combine(day + timedelta(days=1), datetime.min.time()))
    after = store.version()
    files = after.of("transactions")
    # Files are never altered, so a day changed only if it has other files than before. Those it lost are in the rollup.
    same = {f.block_date for f in files} - {f.block_date for f in files if f.file not in before}
    stored = read_rollup(spark, root, number)
    touched = ~F.coalesce(F.col("block_date").isin(*same), F.lit(False))
    figures = store.read(after, "transactions", {f.file for f in files if f.block_date not in same}).groupBy(*DAY).agg(
        F.sum("transactions").alias("transactions"), F.sum("gas_used").alias("gas_used"))
    both = stored.where(touched).withColumnsRenamed({"transactions": "old_transactions", "gas_used": "old_gas"}).join(figures, DAY, "full")
    now = {c: F.coalesce(c, F.lit(0)) for c in ("transactions", "gas_used")}
    changed = both.where((now["transactions"] != F.coalesce("old_transactions", F.lit(0))) | (now["gas_used"] != F.coalesce("old_gas", F.lit(0))))
    changed.select(
        *DAY, *(c.alias(name) for name, c in now.items()), F.coalesce("first_loaded", F.lit(day)).alias("first_loaded"),
        F.lit(day).alias("last_revised"), F.coalesce(F.col("revisions") + 1, F.lit(0)).cast("bigint").alias("revisions"),
    ).write.mode("overwrite").parquet(partition(f"{root}/days", number))


def read_rollup(spark: SparkSession, root: str, before: int = 2**62) -> DataFrame:
    """The rollup after all updates, or after those of days numbered below ``before``."""
    return newest(earlier(spark, f"{root}/days", before, ROLLUP_DDL), DAY)


def revise_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and gas per chain and day after one update per day of fetches, with each day's revisions."""
    root = scratch_folder(spark, "daily-rollup")
    store, landed = Store(spark, f"{root}/figures"), LandedFiles(spark, base_dir, f"{root}/landed")
    landed.refresh()
    for day in fetch_days(spark, base_dir, FEEDS):
        update_rollup(store, base_dir, root, day, landed)
        store.remove_replaced()
    return read_rollup(spark, root).where("transactions > 0")
