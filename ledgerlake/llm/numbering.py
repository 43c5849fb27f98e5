"""Places of rows within their groups, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``place``, each row's place in its group by ``order`` (from 0), and ``members``, the rows of its group.

    Rows are sorted over all tasks, so a large group is spread over many of
    them; one short row for each group and task joins the parts. Nulls come
    first. Rows that are equal in group and order may stand in any order.
    """
    shared_dir(rows.sparkSession)
    laid = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
            .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint())
    parts = laid.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    parts = parts.select(group, "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("members"))
    return laid.join(parts, [group, "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")
