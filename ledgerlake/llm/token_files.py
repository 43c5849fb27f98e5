"""Token id files: one long id array in document order, with Elias-Fano encoded document boundaries.

A dataset is a Parquet folder, so that Spark's commit protocol covers lost
executors and any file system will do. Each row is a segment:

=============== ======================================================================
``shard``       place of the segment's file in document order
``before``      tokens of the shard that precede the segment
``n_docs``      documents in the segment
``n_tokens``    their tokens
``n_null``      leading documents whose id is null
``doc_ids``     the other documents' ids, ascending, as an Elias-Fano list
``ends``        where each document ends in ``tokens``, as an Elias-Fano list
``tokens``      the ids in a row, little-endian, two bytes each if the vocabulary allows it
``width``       bytes of an id: 2 or 4
=============== ======================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.encoding import encoder, read_tokenizer
from ledgerlake.llm.frames import binary_array, keyed_texts
from ledgerlake.session import ship_package

SEGMENT = ("shard int, before long, n_docs long, n_tokens long, n_null long, "
           "doc_ids binary, ends binary, tokens binary, width int")
SEGMENT_BYTES = 8_000_000


class EliasFano:
    """A sorted list of integers in about ``2 + log2(range / count)`` bits each.

    The low bits of each value stand in a packed array; the high bits are unary
    in a bit string in which value ``i`` sets bit ``high + i``. The place of every
    ``STEP``-th set bit is stored, so ``select`` reads a short stretch only.
    """

    HEAD, STEP = struct.Struct("<QqBQ"), 256  # count, least value, low bits, bytes of the high part

    def __init__(self, data: bytes):
        self.n, self.least, self.low, size = self.HEAD.unpack_from(data)
        at, samples = self.HEAD.size, -(-self.n // self.STEP)
        self.samples = np.frombuffer(data, "<u8", samples, at)
        at += 8 * samples
        self.high = np.frombuffer(data, np.uint8, size, at)
        self.lows = np.frombuffer(data, np.uint8, -(-self.n * self.low // 8), at + size)

    @classmethod
    def pack(cls, values: np.ndarray) -> bytes:
        n = len(values)
        if not n:
            return cls.HEAD.pack(0, 0, 0, 0)
        least = int(values[0])
        above = values.astype(np.int64).view(np.uint64) - np.uint64(least % 2**64)
        low = max(0, (int(above[-1]) // n).bit_length() - 1)
        ones = (above >> np.uint64(low)) + np.arange(n, dtype=np.uint64)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little").tobytes()
        lows = (above[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
        return (cls.HEAD.pack(n, least, low, len(high)) + ones[::cls.STEP].astype("<u8").tobytes() + high
                + np.packbits(lows.astype(np.uint8), bitorder="little").tobytes())

    def _value(self, i: np.ndarray, ones: np.ndarray) -> np.ndarray:
        bit = i[:, None] * self.low + np.arange(self.low)
        bits = (self.lows[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
        low = (bits.astype(np.uint64) << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        above = ((ones - i).astype(np.uint64) << np.uint64(self.low)) | low
        return (above + np.uint64(self.least % 2**64)).view(np.int64)

    def select(self, i: int) -> int:
        """Value ``i``, from the stored place before it."""
        place, skip = int(self.samples[i // self.STEP]), i % self.STEP
        byte, width = place >> 3, self.STEP
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + width], bitorder="little")) + 8 * byte
            ones = ones[ones >= place]
            if len(ones) > skip:
                return int(self._value(np.array([i]), ones[skip:skip + 1])[0])
            width *= 2

    def all(self) -> np.ndarray:
        """All values in order."""
        if not self.n:
            return np.zeros(0, np.int64)
        return self._value(np.arange(self.n), np.flatnonzero(np.unpackbits(self.high, bitorder="little")))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text, adds ``end_id`` to each, and writes the ids in ascending order of document id.

    Texts are dealt out by id ranges (rows that share an id by their text, so
    one repeated id doesn't fill a task), sorted and encoded once. A task holds
    one segment of about ``SEGMENT_BYTES``. Null ids come first. A null or empty
    text is the end token alone. No rows give a dataset without segments.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        width = 2 if max(words.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        shard, before, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            known = np.array([i for i in ids if i is not None], np.int64)
            tokens = np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes()
            return pa.record_batch(
                [pa.array([shard], pa.int32()), *(pa.array([v], pa.int64()) for v in (before, len(ids), int(ends[-1]), len(ids) - len(known))),
                 binary_array([EliasFano.pack(known)]), binary_array([EliasFano.pack(ends)]), binary_array([tokens]),
                 pa.array([width], pa.int32())],
                names=["shard", "before", "n_docs", "n_tokens", "n_null", "doc_ids", "ends", "tokens", "width"])

        for batch in batches:
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids.append(key)
                texts.append(words.encode(text.as_py()) + end)
                size += len(texts[-1])
                if size >= SEGMENT_BYTES:
                    yield segment()
                    before, ids, texts, size = before + size // 4, [], [], 0
        if ids:
            yield segment()

    order = ["id", F.xxhash64("text")]
    keyed = keyed_texts(docs, id_column, text_column)
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(segments, SEGMENT).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each stored document: ``id, start, tokens``.

    ``start`` counts the tokens of all documents before it in the dataset;
    ``tokens`` are its ids, little-endian, four bytes each. Only one row for each
    shard, its token count, is summed up in order to place the shards.
    """
    ship_package(spark)
    stored = spark.read.schema(SEGMENT).parquet(folder)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    bases = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["ends"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = [None] * row["n_null"] + EliasFano(row["doc_ids"]).all().tolist()
                tokens = np.frombuffer(row["tokens"], f"<u{row['width']}").astype("<u4").tobytes()
                for at in range(0, len(ids), 1000):
                    part = slice(at, at + 1000)
                    yield pa.record_batch(
                        [pa.array(ids[part], pa.int64()), pa.array(starts[part] + row["base"] + row["before"], pa.int64()),
                         binary_array([tokens[4 * a:4 * b] for a, b in zip(starts[part].tolist(), ends[part].tolist())])],
                        names=["id", "start", "tokens"])

    # There are as many shards as the writer had partitions, so their list is small.
    return stored.join(F.broadcast(bases), "shard").drop("shard").mapInArrow(documents, "id long, start long, tokens binary")
