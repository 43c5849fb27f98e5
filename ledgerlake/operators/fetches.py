"""Choose one fetch per key from raw archives.

A loader may fetch the same block several times: exact resends, later
refetches (e.g. with the L1 batch filled in), an orphaned first version, or a
failed fetch with a null payload. Every table build starts from the same rule:
per key, the fetch with a non-null payload and the latest ``fetched_at``; ties
go to the greater payload text, so exact repeats collapse.

The choice is one ``groupBy(key).agg(max(struct(fetched_at, payload)))``: Spark
combines map-side before the shuffle, so repeats cost nothing extra, and the
output is hash-partitioned on the key, which later block-level joins reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_KEY = ["chain_id", "block_number"]
TRACE_KEY = ["chain_id", "block_number", "tx_hash"]


def latest_payload(raw: DataFrame, key: list[str] = BLOCK_KEY) -> DataFrame:
    """Per key, the latest non-null fetch: key columns, ``fetched_at`` and ``payload``."""
    best = (
        raw.where(F.col("payload").isNotNull())
        .groupBy(*key)
        .agg(F.max(F.struct("fetched_at", "payload")).alias("_best"))
    )
    return best.select(*key, F.col("_best.fetched_at").alias("fetched_at"),
                       F.col("_best.payload").alias("payload"))


def all_keys(raw: DataFrame, key: list[str] = BLOCK_KEY) -> DataFrame:
    """Every distinct key that was fetched at least once, with whether any fetch had a payload."""
    return raw.groupBy(*key).agg(
        F.max(F.col("payload").isNotNull()).alias("has_payload"),
        F.count(F.lit(1)).alias("attempts"),
    )
