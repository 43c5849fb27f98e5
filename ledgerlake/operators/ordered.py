"""Order-dependent operators that stay distributed when one group is huge.

A window partitioned only by chain puts a whole chain in one task. These
helpers split each chain into fixed-width ranges of the ordering column,
work inside each range with ordinary windows, and stitch range borders
together through a small table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one block-number range; a chain of 100 million blocks gives about 1,500 ranges.
DEFAULT_RANGE_WIDTH = 1 << 16


def with_previous(df: DataFrame, part: list[str], order: str, cols: list[str],
                  width: int = DEFAULT_RANGE_WIDTH, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for ``order`` and every ``c`` in ``cols``: values of the previous row.

    Rows are ordered by the integer column ``order``, which must be unique
    within ``part``. The first row of each range takes the last row of the
    nearest earlier non-empty range, found by a window over one row per range.
    """
    rng = F.floor(F.col(order) / F.lit(width)).cast("long")
    d = df.withColumn("_rng", rng)
    w = Window.partitionBy(*part, "_rng").orderBy(order)
    carried = [order] + [c for c in cols if c != order]
    d = d.withColumns({f"_lag_{c}": F.lag(c).over(w) for c in carried})
    d = d.withColumn("_first_in_range", F.row_number().over(w) == 1)
    last = d.groupBy(*part, "_rng").agg(F.max(F.struct(*carried)).alias("_last"))
    wr = Window.partitionBy(*part).orderBy("_rng")
    border = last.withColumn("_prev_last", F.lag("_last").over(wr)).select(*part, "_rng", "_prev_last")
    d = d.join(border, part + ["_rng"], "left")
    d = d.withColumns({
        f"{prefix}{c}": F.when(F.col("_first_in_range"), F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}"))
        for c in carried
    })
    return d.drop("_rng", "_first_in_range", "_prev_last", *[f"_lag_{c}" for c in carried])


def top_k(df: DataFrame, part: list[str], order: list[Column], k: int, spread_by: str,
          spread: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``part`` group under ``order``, with ``rank`` from 1.

    Two rounds keep any one group from landing whole in one task: rows are
    first ranked within ``spread`` hash slices of ``spread_by`` and cut to
    ``k`` per slice, and only those at most ``k * spread`` rows per group are
    ranked again. ``order`` must be a total order for ranks to be stable.
    """
    slice_ = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
    w1 = Window.partitionBy(*part, "_slice").orderBy(*order)
    cut = df.withColumn("_slice", slice_).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*part).orderBy(*order)
    out = cut.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return out.drop("_slice", "_r")
