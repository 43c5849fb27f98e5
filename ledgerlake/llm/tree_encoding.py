"""BPE ids of texts of any length: long texts are encoded in parts at once, and the parts joined exactly."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.encoding import WordEncoder, encoder, read_tokenizer
from ledgerlake.llm.frames import binary_array, keyed_texts
from ledgerlake.session import ship_package

ENCODED = "id long, ids binary, decoded string"


def _joins_backwards(char: str) -> bool:
    """Whether normalization may merge a character with the one before it: marks, and Hangul vowels and finals."""
    return unicodedata.category(char)[0] == "M" or "ᅠ" <= char <= "ᇿ"


def cut(text: str, size: int) -> list[str]:
    """The text in parts of ``size`` characters; a part grows rather than end before a combining mark."""
    parts, at = [], 0
    while at < len(text):
        to = min(at + size, len(text))
        while to < len(text) and _joins_backwards(text[to]):
            to += 1
        parts.append(text[at:to])
        at = to
    return parts or [""]


def _shared(a: list[int], b: list[int]) -> int:
    """How many ids two lists share from their starts."""
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return min(len(a), len(b)) if n is None else n


def join(left: tuple[str, list[int]], right: tuple[str, list[int]], encode: Callable[[str], list[int]],
         reach: int = 64) -> tuple[str, list[int]]:
    """The encoding of two neighbouring texts together, given the encoding of each.

    A window around the join is encoded anew. On either side there must be a
    token that the window shares with that side's own ids; beyond it nothing can
    change, since a BPE encoding is right if each two neighbouring tokens are.
    While one side disagrees, the window doubles, at most to both whole texts.
    """
    (a, ids_a), (b, ids_b) = left, right
    while True:
        start, stop = max(0, len(a) - reach), min(len(b), reach)
        while start and _joins_backwards(a[start]):
            start -= 1
        while stop < len(b) and _joins_backwards(b[stop]):
            stop += 1
        both = encode(a[start:] + b[:stop])
        if not start and stop == len(b):
            return a + b, both
        edge_a, edge_b = (encode(a[start:]) if start else ids_a), (encode(b[:stop]) if stop < len(b) else ids_b)
        # Ids of the window that stand for the left text alone, and for the right text alone.
        head = _shared(edge_a, both)
        tail = min(_shared(edge_b[::-1], both[::-1]), len(both) - head)
        sure_a = not start or head + _shared(edge_a[::-1], ids_a[::-1]) > len(edge_a)
        sure_b = stop == len(b) or tail + _shared(edge_b, ids_b) > len(edge_b)
        if sure_a and sure_b:
            kept_a, kept_b = len(ids_a) - len(edge_a) + head, len(edge_b) - tail
            return a + b, ids_a[:kept_a] + both[head:len(both) - tail] + ids_b[kept_b:]
        reach *= 2


def join_all(parts: list[tuple[str, list[int]]], encode: Callable[[str], list[int]]) -> list[int]:
    """Joins neighbours in pairs, then the pairs, up to the whole text."""
    while len(parts) > 1:
        pairs = [join(a, b, encode) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[2 * len(pairs):]
    return parts[0][1]


def encode_and_decode(docs: DataFrame, tokenizer_file: str, part_chars: int = 8192,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``id, ids`` (little-endian unsigned 32-bit) and ``decoded``, the text of the ids.

    Ids and text equal those of the tokenizer's own ``encode`` and ``decode`` of
    the whole text, special tokens included. A text of more than ``part_chars``
    characters is cut into parts that different tasks encode; only these texts
    are shuffled. This is exact for split patterns that don't look behind them.

    Null and empty texts have no ids and decode to an empty text. Repeated rows
    and null ids give one row each; no rows give none. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    keyed = keyed_texts(docs, id_column, text_column)
    is_long = F.length("text") > part_chars

    def decoded(keys: list, ids: list[bytes]) -> pa.RecordBatch:
        lists = [memoryview(x).cast("I").tolist() for x in ids]
        texts = encoder(definition.value).tokenizer.decode_batch(lists, skip_special_tokens=False)
        return pa.record_batch([pa.array(keys, pa.int64()), binary_array(ids), pa.array(texts, pa.string())],
                               names=["id", "ids", "decoded"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield decoded(part["id"].to_pylist(), [words.encode(t.as_py()) for t in part["text"]])

    def short(words: WordEncoder) -> str:
        """Ids travel in two bytes each if the vocabulary allows it."""
        return "<u2" if words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts = cut(row["text"], part_chars)
                yield pa.record_batch([pa.array([row["row"]] * len(texts)), pa.array([row["id"]] * len(texts), pa.int64()),
                                       pa.array(range(len(texts)), pa.int32()), pa.array(texts, pa.string())],
                                      names=["row", "id", "part", "text"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        for batch in batches:
            ids = [np.frombuffer(words.encode(t.as_py()), "<u4").astype(short(words)).tobytes() for t in batch["text"]]
            yield batch.append_column("ids", binary_array(ids))

    def joined(rows: pa.Table) -> pa.Table:
        words = encoder(definition.value)
        leaves = [(r["text"], np.frombuffer(r["ids"], short(words)).tolist()) for r in rows.sort_by("part").to_pylist()]
        ids = join_all(leaves, lambda text: memoryview(words.encode(text)).cast("I").tolist())
        return pa.Table.from_batches([decoded([rows["id"][0].as_py()], [np.array(ids, "<u4").tobytes()])])

    split = (keyed.where(is_long).withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(parts, "row long, id long, part int, text string")
             .repartition("row", "part")
             .mapInArrow(encoded, "row long, id long, part int, text string, ids binary"))
    return keyed.where(~is_long).mapInArrow(whole, ENCODED).unionByName(split.groupBy("row").applyInArrow(joined, ENCODED))
