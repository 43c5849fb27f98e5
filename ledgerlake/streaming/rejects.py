"""A ledger of rejected fetches, kept as they arrive, with the later fetch that repairs each.

Every arriving fetch is judged alone and leaves one narrow verdict. A unit
(a block, a receipt list or a transaction's trace) that a micro-batch touches
gets a new entry from all of its verdicts so far, so batches may come in any
order and size. Of the stored verdicts only files are read that can hold the
batch's blocks, and a replayed batch changes nothing.
"""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import blocks as blocks_op
from ledgerlake.plans.updates import store_tables
from ledgerlake.session import scratch_folder, ship_package
from ledgerlake.sinks.store import Store
from ledgerlake.sinks.tables import stage
from ledgerlake.streaming.sources import archive_stream

UNIT = ["feed", "chain_id", "block_number", "tx_hash"]
UNIT_DDL = "feed string, chain_id bigint, block_number bigint, tx_hash string"
ENTRY_DDL = f"{UNIT_DDL}, rejections bigint, first_rejected_at timestamp, repaired_at timestamp"


def _is_object(text: str | None) -> bool:
    try:
        return text is not None and isinstance(json.loads(text), dict)
    except ValueError:
        return False


@F.pandas_udf(T.BooleanType())
def deep_object(texts: pd.Series) -> pd.Series:
    """Whether each text is a JSON object, for call trees deeper than Spark's JSON functions follow."""
    return texts.map(_is_object).astype(bool)


def _verdicts(fetches: DataFrame, feed: str, block: str, tx_hash: Column, rejected: Column, content: Column) -> DataFrame:
    # Only rejected fetches are counted, so only they need their content to tell repeats apart.
    return fetches.select(F.lit(feed).alias("feed"), "chain_id", F.col(block).alias("block_number"), tx_hash.alias("tx_hash"), "fetched_at",
                          rejected.alias("rejected"), F.when(rejected, content).alias("content"))


def verdicts(blocks: DataFrame, receipts: DataFrame, traces: DataFrame) -> DataFrame:
    """Whether each fetch is rejected. A trace without payload and error code is neither accepted nor rejected, and left out."""
    none, digest = F.lit(None).cast("string"), F.sha2(F.coalesce("payload", F.lit("")), 256)
    judged = blocks_op.with_block_status(blocks_op.decode_fetches(blocks.withColumn("digest", digest), "digest"))
    is_list = F.ltrim("payload").startswith("[") & F.from_json("payload", "array<string>").isNotNull()
    shallow = F.try_parse_json("payload").isNotNull()
    braced = F.coalesce(F.ltrim("payload").startswith("{"), F.lit(False))
    is_object = braced & (shallow | deep_object(F.when(braced & ~shallow, F.col("payload"))))
    asked = traces.where("payload is not null or error_code is not null")
    error = F.concat_ws(" ", digest, "error_code", "error_message")
    return reduce(DataFrame.unionByName, [
        _verdicts(judged, "blocks", "key_block", none, ~F.col("loadable"), F.col("digest")),
        _verdicts(receipts, "receipts", "block_number", none, ~F.coalesce(is_list, F.lit(False)), digest),
        _verdicts(asked, "traces", "block_number", F.col("tx_hash"), ~F.coalesce(is_object, F.lit(False)), error),
    ])


def entries(judged: DataFrame) -> DataFrame:
    """Ledger entries of the units with a rejected fetch: how many, the first, and the first accepted fetch after that."""
    rejected = F.col("rejected")
    first = judged.groupBy(*UNIT).agg(
        F.count_distinct(F.when(rejected, F.struct("fetched_at", "content"))).alias("rejections"),
        F.min(F.when(rejected, F.col("fetched_at"))).alias("first_rejected_at"),
        F.array_sort(F.collect_set(F.when(~rejected, F.col("fetched_at")))).alias("accepted"),
    ).where("rejections > 0")
    later = F.filter("accepted", lambda at: at > F.col("first_rejected_at"))
    return first.select(*UNIT, "rejections", "first_rejected_at", F.get(later, 0).alias("repaired_at"))


def keep_ledger(spark: SparkSession, base_dir: str, root: str, files_per_trigger: int | None = None, available_now: bool = True,
                processing_time: str = "5 seconds"):
    """Stream the raw tables into the ledger below ``root``; with ``available_now`` wait until all landed files are judged."""
    ship_package(spark)
    arriving = verdicts(*(archive_stream(spark, base_dir, name, files_per_trigger) for name in ("raw_blocks", "raw_receipts", "raw_traces")))

    store = Store(spark, f"{root}/ledger")

    def write(batch: DataFrame, batch_id: int) -> None:
        new, version = stage(batch.distinct()), store.version()
        touched = new.select("chain_id", "block_number").distinct()
        known = new
        if version.schemas:
            stored = store.read(version, "verdicts", store.files_holding(version, "verdicts", touched)).select(*new.columns)
            known = stage(new.unionByName(stored.join(touched, ["chain_id", "block_number"], "left_semi")).distinct())
        source = F.col("block_number").alias("fetched_block")
        store_tables(store, {"verdicts": known.select("*", F.to_date("fetched_at").alias("block_date"), source),
                             "entries": entries(known).select("*", F.to_date("first_rejected_at").alias("block_date"), source)}, touched)
        store.remove_replaced()

    start = arriving.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    query = (start.trigger(availableNow=True) if available_now else start.trigger(processingTime=processing_time)).start()
    if available_now:
        query.awaitTermination()
    return query


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The entry of every unit with a rejected fetch."""
    store = Store(spark, f"{root}/ledger")
    version = store.version()
    return store.read(version, "entries").drop("block_date") if version.schemas else spark.createDataFrame([], ENTRY_DDL)


def load_reject_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit with a rejected fetch among the landed files, and when it was repaired."""
    root = scratch_folder(spark, "reject-ledger")
    keep_ledger(spark, base_dir, root)
    return read_ledger(spark, root)
