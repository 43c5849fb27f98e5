"""Pack a table's rows, in order, into write batches under a byte cap.

A warehouse insert call takes at most a fixed number of bytes. Rows are sized
as their JSON text plus a fixed per-row overhead and packed greedily in
(block_number, insert id) order: a row joins the current batch unless that
would take the batch over the cap, and a row larger than the cap goes alone.

Where a batch ends depends on all rows before it, yet no task reads a whole
table. The order is cut into ranges of a few caps. Each range works out how it
would end for every fill that the batch open at its start may have; those
outcomes, one short row a range, are followed in order; then each range numbers
its rows from the fill and batch it really starts with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import ship_package
from ledgerlake.sinks.tables import stage

# Largest insert request, in bytes, and the overhead counted for every row.
WRITE_BATCH_CAP = 9_488_000
ROW_OVERHEAD_BYTES = 200

# A range ends after this many caps' worth of bytes, at the next border between slices of this many blocks.
RANGE_CAPS = 16
SLICE_BLOCKS = 64


def row_bytes(json_text) -> F.Column:
    """Size of a row in an insert request: bytes of its JSON text plus the per-row overhead."""
    return (F.octet_length(json_text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long")


def greedy_batch_numbers(sizes: np.ndarray, cap: int, fill: int, batch: int) -> tuple[np.ndarray, int, int]:
    """Batch number of each size in order, continuing from the current ``fill`` and ``batch``.

    ``batch`` is -1 before the first row. Returns the numbers and the final fill and batch.
    """
    out = np.empty(len(sizes), dtype=np.int64)
    for i, size in enumerate(sizes.tolist()):
        if batch < 0 or fill + size > cap:
            batch += 1
            fill = size
        else:
            fill += size
        out[i] = batch
    return out, fill, batch


def range_outcomes(sizes: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How a range of rows ends, for every room that the batch open at its start may have left.

    The first of ``rooms`` above the room left gives the outcome: the fill of the
    last batch, and how many batches began. If none is above it, all rows join
    the open batch. Rooms with equal outcomes are one entry.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    following = np.maximum(np.searchsorted(ends, starts + cap, "right"), np.arange(1, len(sizes) + 1))
    last = np.arange(min(np.searchsorted(ends, cap, "right") + 1, len(sizes)))
    rooms, begun = ends[last], np.ones(len(last), dtype=np.int64)
    while (more := following[last] < len(sizes)).any():
        last = np.where(more, following[last], last)
        begun += more
    differs = np.append((np.diff(last) != 0) | (np.diff(begun) != 0), True)
    return rooms[differs], (ends[-1] - starts[last])[differs], begun[differs]


def sized_batches(rows: DataFrame, group: list[str], order: list[str], size_col: str = "row_bytes",
                  cap: int = WRITE_BATCH_CAP, range_caps: int = RANGE_CAPS, slice_blocks: int = SLICE_BLOCKS) -> DataFrame:
    """Add ``batch_no`` (from 0 per ``group``) to every row by greedy packing under ``cap``.

    ``order`` starts with a block number; nulls come first. ``rows`` should be
    narrow: they are staged once and grouped by range.
    """
    ship_package(rows.sparkSession)
    staged = stage(rows.withColumn("_slice", F.coalesce(F.floor(F.col(order[0]) / slice_blocks), F.lit(-1))))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = staged.groupBy(*group, "_slice").agg(F.sum(size_col).alias("_bytes")).select(
        *group, "_slice", F.floor(F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)) / (cap * range_caps)).alias("_range"))
    ranged = staged.join(slices, [*group, "_slice"]).drop("_slice")
    key, columns = [*group, "_range"], rows.columns
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranged.select(*key).schema)

    def in_order(part: pd.DataFrame) -> pd.DataFrame:
        return part.sort_values(order, na_position="first")

    def outcomes(part: pd.DataFrame) -> pd.DataFrame:
        sizes = in_order(part)[size_col].to_numpy()
        return part[key].head(1).assign(total=sizes.sum(), outcomes=[[a.tolist() for a in range_outcomes(sizes, cap)]])

    def follow(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, fill, batch = None, 0, 0
        for part in parts:
            states = []
            for own, total, (rooms, fills, begun) in zip(part[group].itertuples(index=False, name=None), part["total"], part["outcomes"]):
                if own != current:
                    current, fill, batch = own, cap + 1, -1  # no room, so the first row begins batch 0
                states.append((fill, batch))
                i = np.searchsorted(rooms, cap - fill, "right")
                fill, batch = (fills[i], batch + begun[i]) if i < len(rooms) else (fill + total, batch)
            yield part[key].assign(_fill=[s[0] for s in states], _batch=[s[1] for s in states])

    def number(part: pd.DataFrame) -> pd.DataFrame:
        part = in_order(part)
        numbers, _, _ = greedy_batch_numbers(part[size_col].to_numpy(), cap, int(part["_fill"].iloc[0]), int(part["_batch"].iloc[0]))
        return part[columns].assign(batch_no=numbers)

    ends = ranged.select(*key, *order, size_col).groupBy(*key).applyInPandas(outcomes, f"{key_ddl}, total bigint, outcomes array<array<bigint>>")
    states = ends.repartition(*group).sortWithinPartitions(*key).mapInPandas(follow, f"{key_ddl}, _fill bigint, _batch bigint")
    return ranged.join(states, key).groupBy(*key).applyInPandas(number, T.StructType([*rows.schema, T.StructField("batch_no", T.LongType())]))
