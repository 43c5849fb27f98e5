"""Block time derivation, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# A genesis block dated within the first year after the epoch moves to this day.
GENESIS_REPAIR_LIMIT = 31536000
GENESIS_REPAIR_DAY = 1577836800   # 2020-01-01T00:00:00Z


def genesis_repaired(block_number: Column, seconds: Column) -> Column:
    """True when the genesis repair applies: block 0 with a time before 1971."""
    return (block_number == 0) & (seconds < GENESIS_REPAIR_LIMIT)


def repaired_seconds(block_number: Column, seconds: Column) -> Column:
    """Header seconds, with block 0 before 1971 moved to 2020-01-01 at the same time of day."""
    return F.when(
        genesis_repaired(block_number, seconds),
        F.lit(GENESIS_REPAIR_DAY) + F.pmod(seconds, F.lit(SECONDS_PER_DAY)),
    ).otherwise(seconds)


def utc_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, computed from whole days (no session zone)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)

# Seconds that a TIMESTAMP column can hold: 0001-01-01 to 9999-12-31.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799


def seconds_in_range(seconds: Column) -> Column:
    return seconds.between(MIN_SECONDS, MAX_SECONDS)
