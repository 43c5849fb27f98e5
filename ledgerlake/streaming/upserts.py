"""A fault-tolerant sink for streaming aggregations whose rows are revised as data arrives.

Each micro-batch (update mode) appends the revised rows of its keys to a
Parquet log, tagged with the batch id. Readers take, per key, the row of the
highest batch id. A replayed batch writes the same rows with the same id, so
replays change nothing; the log holds a few versions per key, and windows
that the watermark has closed are never revised again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sinks.tables import table_exists


def run_to_drain(stream: DataFrame, key: list[str], out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, processing_time: str | None = None):
    """Start an update-mode query writing revised rows to ``out_dir``; with ``available_now`` wait until drained."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)

    w = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def latest_rows(spark: SparkSession, out_dir: str, key: list[str], schema_ddl: str) -> DataFrame:
    """The newest revision of every key in an upsert log (empty with ``schema_ddl`` when none was written)."""
    if not table_exists(spark, out_dir):
        return spark.createDataFrame([], schema_ddl)
    log = spark.read.parquet(out_dir)
    cols = [c for c in log.columns if c != "_batch_id"]
    best = log.groupBy(*key).agg(F.max(F.struct("_batch_id", *[c for c in cols if c not in key])).alias("_r"))
    return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in key])
