"""Latency percentiles of any span, from one small stored summary per chain, RPC method and minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.metrics import events
from ledgerlake.session import scratch_folder

#: Size of a summary (a KLL sketch): up to that many requests it is exact, beyond them its ranks are off by about 0.2%.
#: However many requests it covers, it holds no more than a few times that many numbers.
ACCURACY = 2000
SUMMARY_DDL = "chain_id bigint, name string, minute timestamp, requests bigint, sketch binary, day date"


def write_summaries(requests: DataFrame, path: str) -> None:
    """Stores a summary for each minute of ``requests`` (chain_id, name, ts, seconds); days that they cover are replaced as a whole.

    Requests without a latency, which failed, don't count.
    """
    minutes = requests.where("seconds is not null").groupBy("chain_id", "name", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count("*").alias("requests"), F.kll_sketch_agg_double("seconds", ACCURACY).alias("sketch"))
    minutes.withColumn("day", F.to_date("minute")).hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_DDL).parquet(path)


def percentiles(summaries: DataFrame, shares: dict[str, float], *span: Column | str) -> DataFrame:
    """Per chain, method and ``span`` (any grouping of whole minutes): requests, and the latency that each share of them stays within."""
    merged = summaries.groupBy("chain_id", "name", *span).agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch"))
    return merged.select(*[c for c in merged.columns if c != "sketch"],
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()))


def rpc_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of RPC latency per chain, method and day, from stored summaries of its minutes."""
    path = f"{scratch_folder(spark, 'latency')}/minutes"
    write_summaries(events(spark, base_dir).where("kind = 'rpc'"), path)
    return percentiles(read_summaries(spark, path), {"p50": 0.5, "p95": 0.95, "p99": 0.99}, "day")
