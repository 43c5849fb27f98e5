"""Small helpers that the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field(name: str):
    """The column of exactly this name, also when it holds dots or blanks."""
    return F.col("`" + name.replace("`", "``") + "`")


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id and the text, as ``id`` and ``text``; a null text is an empty one.

    Operators start from this, so other columns of the input, whatever their
    names, never meet their own working columns.
    """
    return docs.select(field(id_column).cast("long").alias("id"),
                       F.coalesce(field(text_column), F.lit("")).alias("text"))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def binary_array(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def let(value, body):
    """``body(value)`` with ``value`` worked out once, however often the body, or a lambda in it, uses it."""
    return F.transform(F.array(value), body)[0]
