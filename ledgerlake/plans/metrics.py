"""Loader telemetry as tables: progress, throughput, RPC counts, latency histograms, freshness.

A loader's counters, gauges and histograms are recomputed here from its
event table (``telemetry``), per chain. Exact repeats of an event (the same
row sent twice) collapse first. Histograms are cumulative, as a metrics
scraper expects: one ``count_if(x <= bound)`` per bound in a single
aggregation pass, then unpivoted to one row per bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.archives import read_table

# Bucket bounds of the RPC latency histogram, in seconds, as the metric labels them.
RPC_LATENCY_BOUNDS = ["0.025", "0.05", "0.075", "0.1", "0.15", "0.2", "0.3", "0.5", "1", "5", "10"]
# Bucket bounds of the write latency histogram, in seconds.
SINK_LATENCY_BOUNDS = ["0.1", "0.25", "0.5", "1", "2", "5", "10", "20", "30", "60"]
# Bucket bounds of the rows-per-write histogram.
SINK_BATCH_BOUNDS = ["10", "50", "100", "500", "1000", "5000", "10000"]
INF = "+Inf"

# A node counts as fresh while its last request is younger than this many seconds.
FRESHNESS_SECONDS = 300


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry rows with exact repeats collapsed."""
    return read_table(spark, base_dir, "telemetry").distinct()


def _processed(spark: SparkSession, base_dir: str) -> DataFrame:
    e = events(spark, base_dir)
    return e.where((F.col("kind") == "block") & (F.col("name") == "processed"))


def metrics_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain: distinct blocks processed, the latest processed block, its time, head and lag."""
    p = _processed(spark, base_dir)
    g = p.groupBy("chain_id").agg(
        F.countDistinct("block_number").alias("blocks"),
        F.max(F.struct("ts", "block_number", "seconds", "head")).alias("_last"),
    )
    latest = F.col("_last.block_number")
    head = F.col("_last.head")
    return g.select("chain_id", "blocks", latest.alias("latest_block"), F.col("_last.seconds").alias("latest_seconds"),
                    head.alias("head"), F.when(head.isNotNull(), F.greatest(head - latest, F.lit(0))).alias("lag"))


def metrics_throughput(spark: SparkSession, base_dir: str, width: int = 60) -> DataFrame:
    """Distinct blocks processed per chain in epoch-aligned windows of ``width`` seconds."""
    p = _processed(spark, base_dir)
    w = F.window("ts", f"{width} seconds")
    g = p.groupBy("chain_id", w.alias("w")).agg(F.countDistinct("block_number").alias("blocks"))
    return g.select("chain_id", F.col("w.start").alias("window_start"), "blocks",
                    (F.col("blocks") / F.lit(float(width))).alias("blocks_per_second"))


# The same counts stated in SQL over the telemetry table (a reference for tests).
RPC_REQUEST_COUNTS_SQL = """
SELECT chain_id, name,
       count(*) AS requests,
       count(*) FILTER (WHERE NOT ok) AS errors,
       count(*) FILTER (WHERE NOT ok) / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM telemetry)
WHERE kind = 'rpc'
GROUP BY chain_id, name
"""


def rpc_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, errors and error rate per chain and RPC method; retries count as requests."""
    e = events(spark, base_dir).where(F.col("kind") == "rpc")
    g = e.groupBy("chain_id", "name").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(~F.col("ok"), 1)).alias("errors"))
    return g.withColumn("error_rate", F.col("errors") / F.col("requests"))


def cumulative_histogram(rows: DataFrame, value: Column, bounds: list[str], group: list[str],
                         total_name: str, total_type: str) -> DataFrame:
    """One row per group and bound: rows with ``value <= bound`` (all rows at +Inf), sum and count."""
    aggs = [F.count(F.when(value <= F.lit(float(b)), 1)).alias(f"_le{i}") for i, b in enumerate(bounds)]
    g = rows.groupBy(*group).agg(*aggs, F.count(F.lit(1)).alias("_inf"),
                                 F.sum(value).cast(total_type).alias(total_name), F.count(value).alias("n"))
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_le{i}").alias("count")) for i, b in enumerate(bounds)],
                      F.struct(F.lit(INF).alias("le"), F.col("_inf").alias("count")))
    return g.select(*group, F.inline(buckets), total_name, "n")


def rpc_latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative RPC latency histogram per chain and method, with sum and count."""
    e = events(spark, base_dir).where((F.col("kind") == "rpc") & F.col("seconds").isNotNull())
    return cumulative_histogram(e, F.col("seconds"), RPC_LATENCY_BOUNDS, ["chain_id", "name"],
                                "total_seconds", "double")


def sink_latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative write latency histogram per chain and table, with sum and count."""
    e = events(spark, base_dir).where((F.col("kind") == "sink") & F.col("seconds").isNotNull())
    return cumulative_histogram(e, F.col("seconds"), SINK_LATENCY_BOUNDS, ["chain_id", "name"],
                                "total_seconds", "double")


def sink_batch_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative histogram of rows per write, per chain and table, with sum and count."""
    e = events(spark, base_dir).where((F.col("kind") == "sink") & F.col("row_count").isNotNull())
    return cumulative_histogram(e, F.col("row_count"), SINK_BATCH_BOUNDS, ["chain_id", "name"],
                                "total_rows", "long")


def node_freshness(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Per chain, whether an RPC request was made in the five minutes before ``as_of``.

    Without ``as_of`` the instant is the latest event in the table.
    """
    e = events(spark, base_dir)
    chains = e.select("chain_id").distinct()
    at = F.lit(as_of).cast("timestamp") if as_of else e.agg(F.max("ts")).first()[0]
    at_col = F.lit(at).cast("timestamp")
    last = e.where((F.col("kind") == "rpc") & (F.col("ts") <= at_col)).groupBy("chain_id").agg(
        F.max("ts").alias("last_request"))
    j = chains.join(last, "chain_id", "left")
    age = (F.unix_micros(at_col) - F.unix_micros(F.col("last_request"))) / F.lit(1e6)
    return j.select("chain_id", "last_request", age.alias("age_seconds"),
                    F.coalesce(age < FRESHNESS_SECONDS, F.lit(False)).alias("healthy"))
