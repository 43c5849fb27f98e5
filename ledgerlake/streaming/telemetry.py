"""Streaming views of loader telemetry: RPC health per minute and chain-tip lag per ten minutes.

Both read the telemetry table as a stream, collapse exact resends with a
watermarked deduplication on the event time, and aggregate tumbling windows
in update mode into an upsert log, so the final table equals the batch
aggregation while closed windows leave the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import scratch_folder
from ledgerlake.sources.archives import TELEMETRY
from ledgerlake.streaming import upserts
from ledgerlake.streaming.sources import archive_stream

# Rows arriving up to this long after the newest event time still count.
RPC_LATENESS = "10 minutes"
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]

RPC_HEALTH_KEY = ["chain_id", "name", "window_start"]
RPC_HEALTH_DDL = ("chain_id bigint, name string, window_start timestamp, requests bigint, errors bigint, "
                  "mean_seconds double")
HEAD_LAG_KEY = ["chain_id", "window_start"]
HEAD_LAG_DDL = "chain_id bigint, window_start timestamp, blocks bigint, max_block bigint, lag bigint"


# The final results stated in SQL over the whole telemetry table (references for tests).
STREAM_RPC_HEALTH_SQL = """
SELECT chain_id, name, time_bucket(INTERVAL '1 minute', ts) AS window_start,
       count(*) AS requests,
       count(*) FILTER (WHERE NOT ok) AS errors,
       avg(seconds) AS mean_seconds
FROM (SELECT DISTINCT * FROM telemetry WHERE kind = 'rpc')
GROUP BY ALL
"""

STREAM_HEAD_LAG_SQL = """
SELECT chain_id, time_bucket(INTERVAL '10 minutes', ts) AS window_start,
       count(*) AS blocks,
       max(block_number) AS max_block,
       coalesce(greatest(first(head - block_number ORDER BY ts DESC, block_number DESC, head DESC), 0), 0) AS lag
FROM (SELECT DISTINCT * FROM telemetry WHERE kind = 'block' AND name = 'processed')
GROUP BY ALL
"""


def _deduplicated(events: DataFrame, lateness: str) -> DataFrame:
    """Exact resends collapse; the event time is part of the key, so state expires with the watermark."""
    return events.withWatermark("ts", lateness).dropDuplicates(TELEMETRY_COLUMNS)


def rpc_health(events: DataFrame, lateness: str = RPC_LATENESS) -> DataFrame:
    """Per chain, RPC method and one-minute window: requests, errors and mean latency."""
    rpc = _deduplicated(events.where(F.col("kind") == "rpc"), lateness)
    g = rpc.groupBy("chain_id", "name", F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("ok"), 1)).alias("errors"),
        F.avg("seconds").alias("mean_seconds"),
    )
    return g.select("chain_id", "name", F.col("w.start").alias("window_start"), "requests", "errors", "mean_seconds")


def head_lag(events: DataFrame, lateness: str = RPC_LATENESS) -> DataFrame:
    """Per chain and ten-minute window: processed blocks, highest block and lag of the latest one."""
    done = _deduplicated(events.where((F.col("kind") == "block") & (F.col("name") == "processed")), lateness)
    g = done.groupBy("chain_id", F.window("ts", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.max("block_number").alias("max_block"),
        F.max(F.struct("ts", "block_number", "head")).alias("_last"),
    )
    lag = F.greatest(F.col("_last.head") - F.col("_last.block_number"), F.lit(0).cast("long"))
    return g.select("chain_id", F.col("w.start").alias("window_start"), "blocks", "max_block", lag.alias("lag"))


def _drain(spark: SparkSession, base_dir: str, view, key: list[str], ddl: str, purpose: str) -> DataFrame:
    root = scratch_folder(spark, purpose)
    upserts.run_to_drain(view(archive_stream(spark, base_dir, "telemetry")), key, f"{root}/out", f"{root}/checkpoint")
    return upserts.latest_rows(spark, f"{root}/out", key, ddl)


def stream_rpc_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the telemetry table to its end; the final per-minute RPC health rows."""
    return _drain(spark, base_dir, rpc_health, RPC_HEALTH_KEY, RPC_HEALTH_DDL, "rpc-health")


def stream_head_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the telemetry table to its end; the final ten-minute chain-tip lag rows."""
    return _drain(spark, base_dir, head_lag, HEAD_LAG_KEY, HEAD_LAG_DDL, "head-lag")
