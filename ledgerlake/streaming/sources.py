"""Archive tables read as streams: every file matching a table's name is a new arrival.

A loader's landing folder receives one or more Parquet files per raw table
(``raw_blocks.parquet``, ``raw_blocks-0001.parquet``, ...). The stream source
is a glob over those names, so new files are picked up as they land, with
the table's declared schema. A micro-batch takes all files that have landed since
the last one. They need not be in the order of their rows' times, so a cut between
them would make a watermark drop the earlier rows of the later files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.archives import SCHEMAS


def archive_stream(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over every landed file of table ``name``, with its declared schema.

    ``files_per_trigger`` limits the files of a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(os.path.join(base_dir, f"{name}*.parquet"))
