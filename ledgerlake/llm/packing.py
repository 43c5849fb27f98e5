"""Packs tokenized documents into training sequences of one length, with a fixed number of open windows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlake.llm.encoding import encoder, read_tokenizer
from ledgerlake.llm.frames import binary_array, keyed_texts
from ledgerlake.session import ship_package

PIECE = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64())])


class OpenWindows:
    """Best-fit packing in bounded space: at most ``most`` windows are open at a time.

    A piece is (id, start, ids, doc_tokens), four bytes a token. It goes to the
    open window that it leaves fullest. If none has room, the fullest window is
    filled up with the piece's head and emitted, and the rest is placed again.
    """

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.open: list[list] = []  # [free tokens, pieces]

    def add(self, piece: tuple) -> Iterator[tuple]:
        key, start, ids, total = piece
        while len(ids) >= 4 * self.length:
            yield from self._emit([(key, start, ids[:4 * self.length], total)])
            start, ids = start + self.length, ids[4 * self.length:]
        while ids:
            n = len(ids) // 4
            window = min((w for w in self.open if w[0] >= n), key=lambda w: w[0], default=None)
            if window is None and len(self.open) < self.most:
                window = [self.length, []]
                self.open.append(window)
            if window is None:
                window = min(self.open, key=lambda w: w[0])
            take = min(n, window[0])
            window[1].append((key, start, ids[:4 * take], total))
            window[0] -= take
            start, ids = start + take, ids[4 * take:]
            if not window[0]:
                self.open = [w for w in self.open if w is not window]
                yield from self._emit(window[1])

    def close(self) -> Iterator[tuple]:
        """Merges what is left: whole sequences first, then one sequence for each power of two in the rest."""
        pieces = [p for w in sorted(self.open, key=lambda w: w[0]) for p in w[1]]
        left = sum(len(p[2]) // 4 for p in pieces)
        self.open = []
        while left:
            room = size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            filled = []
            while room:
                key, start, ids, total = pieces[0]
                take = min(room, len(ids) // 4)
                filled.append((key, start, ids[:4 * take], total))
                pieces[0] = (key, start + take, ids[4 * take:], total)
                if not pieces[0][2]:
                    pieces.pop(0)
                room -= take
            left -= size
            yield from self._emit(filled)

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1


def _batches(rows: Iterator[tuple], most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2]) + 64
        if size >= most_bytes:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.record_batch([binary_array(list(c)) if f.name == "ids" else pa.array(c, f.type)
                            for c, f in zip(columns, PIECE)], schema=PIECE)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, open_windows: int = 64,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence: ``id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers,
    ``start`` the tokens of its document before it, ``offset`` those of its
    sequence. Each document ends with ``end_id``. All sequences are exactly
    ``length`` long, but for the last few of each partition, whose lengths are
    powers of two, so nothing is padded. (``length`` is best a power of two.)

    Partitions are packed where they are read, without a shuffle; a task holds
    ``open_windows`` windows and the document at hand. Null and empty texts give
    the end token alone, repeated rows and null ids are packed like any others,
    and no rows give none. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        windows = OpenWindows(length, open_windows, TaskContext.get().partitionId() << 33)

        def rows():
            for batch in batches:
                for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                    ids = words.encode(text.as_py()) + end
                    yield from windows.add((key, 0, ids, len(ids) // 4))
            yield from windows.close()

        return _batches(rows())

    return keyed_texts(docs, id_column, text_column).mapInArrow(
        pack, "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
