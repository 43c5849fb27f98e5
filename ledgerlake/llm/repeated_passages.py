"""Removes passages that an earlier document, or an earlier place in the same one, already holds word for word.

Every passage of ``width`` words holds a whole block of ``width // 2`` words
that starts at a multiple of that number in its own document. So the fixed,
non-overlapping blocks of all documents are the index; every rolling run of as
many words probes it. Around the hits, and only there, whole passages are
compared, and passages found twice add up to maximal repeats.

Documents are dealt out to shelves, which are ranges of ids: what stands on a
lower shelf is earlier. Between shelves travel only sorted hashes, each once per
shelf however often its passage occurs there, packed as small differences.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.llm.frames import binary_array, field, text_bytes
from ledgerlake.session import ship_package

#: Text bytes that a shelf is meant to hold. A longer document has a shelf to itself at most.
SHELF_BYTES = 8_000_000
#: Small corpora are dealt to as many shelves, so that their passages are found by the same way.
LEAST_SHELVES = 8
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
#: Text bytes whose words are hashed at a time.
STRETCH = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of some texts, hashed: ``hashes``, the text each is in (``doc``) and its place there (``place``).

    The hash of a stretch is a polynomial in an odd base, so the hash of any run
    inside it is a difference of two sums, times a power of the base's inverse.
    """

    def __init__(self, texts: pa.ChunkedArray):
        data, offsets = text_bytes(texts)
        word = ~SPACES[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[firsts] = word[firsts]
        closes = word.copy()
        closes[:-1] &= ~word[1:]
        lasts = firsts[1:] - 1
        closes[lasts] = word[lasts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        counts = np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
        self.counts = counts
        self.doc = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.place = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.hashes = np.empty(len(starts), np.uint64)
        powers, inverses = _powers(ODD, STRETCH), _powers(ODD_INVERSE, STRETCH)
        at = 0
        while at < len(starts):
            to = int(np.searchsorted(ends, starts[at] + STRETCH, "right"))
            if to <= at:  # one word longer than a stretch
                self.hashes[at] = xxhash.xxh64_intdigest(data[starts[at]:ends[at]])
                at += 1
                continue
            begin = starts[at]
            stretch = data[begin:ends[to - 1]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[stretch] * powers[:len(stretch)])])
            a, b = starts[at:to] - begin, ends[at:to] - begin
            self.hashes[at:to] = _mixed((sums[b] - sums[a]) * inverses[a])
            at = to

    def runs(self, width: int) -> np.ndarray:
        """A hash for each run of ``width`` words, by its first word; zero where the text ends sooner."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        if n < width:
            return out
        for at in range(0, n - width + 1, STRETCH):
            part = self.hashes[at:at + STRETCH + width - 1]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _powers(ODD, len(part)))])
            k = len(part) - width + 1
            out[at:at + k] = _mixed((sums[width:] - sums[:k]) * _powers(ODD_INVERSE, k)) | np.uint64(1)
        out[:n - width + 1][self.doc[:n - width + 1] != self.doc[width - 1:]] = 0
        out[n - width + 1:] = 0
        return out


def _pack(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, all lowest bytes first; the high ones are zeros, which the shuffle compresses away."""
    return np.diff(values, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel(), dtype=np.uint64)


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _deal(shelf: int, values: np.ndarray, bits: int, slots: int, marked: np.ndarray | None = None) -> pa.Table:
    """Sorted hashes of ``bits`` bits, in rows for each of ``slots`` equal ranges; ``marked``: those of index blocks."""
    edges = np.array([(i << bits) // slots for i in range(1, slots)], np.uint64)
    cuts = [0, *np.searchsorted(values, edges).tolist(), len(values)]
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    marks = np.zeros(len(values), bool) if marked is None else marked
    return pa.table({"slot": pa.array([r[0] for r in rows], pa.int32()), "shelf": pa.array([shelf] * len(rows), pa.int32()),
                     "hashes": binary_array([_pack(values[a:b]) for _, a, b in rows]),
                     "marks": binary_array([np.packbits(marks[a:b]).tobytes() for _, a, b in rows])})


DEALT = "slot int, shelf int, hashes binary, marks binary"
FOUND = "shelf int, hashes binary"


def _gather(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of a slot in order, their shelves, their marks, and the number of the equal group each is in."""
    parts = [_unpack(h) for h in rows["hashes"].to_pylist()]
    values = np.concatenate(parts)
    shelves = np.repeat(rows["shelf"].to_numpy(), [len(p) for p in parts])
    marks = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=len(p)) for m, p in zip(rows["marks"].to_pylist(), parts)])
    order = np.argsort(values, kind="stable")
    values = values[order]
    group = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    return values, shelves[order], marks[order], group


def _answer(values: np.ndarray, shelves: np.ndarray, chosen: np.ndarray) -> pa.Table:
    """The chosen hashes, one row for each shelf they concern."""
    values, shelves = values[chosen], shelves[chosen]
    order = np.argsort(shelves, kind="stable")
    values, shelves = values[order], shelves[order]
    own, at = np.unique(shelves, return_index=True)
    return pa.table({"shelf": pa.array(own, pa.int32()), "hashes": binary_array([_pack(v) for v in np.split(values, at[1:])] if len(own) else [])})


def shared_blocks(rows: pa.Table) -> pa.Table:
    """Runs that are on two shelves or more and an index block on one of them: for each of these shelves."""
    values, shelves, marks, group = _gather(rows)
    shared = (np.bincount(group) > 1) & (np.bincount(group, marks) > 0)
    return _answer(values, shelves, shared[group])


def later_passages(rows: pa.Table) -> pa.Table:
    """Passages that a lower shelf holds as well: for each but the lowest."""
    values, shelves, _, group = _gather(rows)
    lowest = np.full(group[-1] + 1, np.iinfo(np.int32).max)
    np.minimum.at(lowest, group, shelves)
    return _answer(values, shelves, shelves > lowest[group])


def _known(found: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(_unpack(h) for h in found["hashes"].to_pylist())]))


def _keep(text: str, kept: np.ndarray | None) -> str:
    words = text.encode().split()
    return b" ".join(words if kept is None else compress(words, kept.tolist())).decode()


def remove_repeats(docs: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words that stay, one blank apart.

    Removed is each word inside a run of ``width`` words that also starts
    earlier: in a document with a smaller id, or before in the same one. Runs are
    judged on the input, not on what is left. Words are split at ASCII white
    space and compared as they are.

    A null or empty text has no words. Rows that share an id, and rows with a
    null id, which come first, follow each other by a hash of their texts, equal
    rows in any order, so exactly one copy stays whole. No rows give none. An
    input column named like one of the three new ones is replaced.
    """
    spark, block = docs.sparkSession, max(1, width // 2)
    ship_package(spark)
    new = ["n_words", "n_removed", "kept_text"]
    carried = [c for c in docs.columns if c.lower() not in new]
    at_id, at_text = carried.index(id_column), carried.index(text_column)
    names = [f"c{i}" for i in range(len(carried))]
    rows = docs.select(*(field(c).alias(n) for c, n in zip(carried, names)))
    key, text = F.coalesce(F.col(names[at_id]).cast("long"), F.lit(-2**63)), F.col(names[at_text])
    total = rows.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    slots = shelves = max(LEAST_SHELVES, total // SHELF_BYTES)
    # Wide enough that few runs meet by chance; those only cost a comparison of whole passages.
    bits = min(62, max(32, int(total).bit_length() + 16))
    borders = np.array(rows.agg(F.percentile_approx(key, [i / shelves for i in range(1, shelves)] or [0.5], 10 * shelves + 100))
                       .first()[0] or [], np.int64) if shelves > 1 else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def shelf_of(keys: pd.Series, hashes: pd.Series) -> pd.Series:
        """Rows of an id that fills several shelves are spread over these by their texts."""
        low, high = np.searchsorted(borders, keys, "left"), np.searchsorted(borders, keys, "right")
        return pd.Series(low + (hashes.to_numpy() % (high - low + 1)))

    shelved = rows.withColumn("shelf", shelf_of(key, F.xxhash64(text)))

    def in_order(shelf: pa.Table) -> tuple[pa.Table, pa.ChunkedArray]:
        texts = pc.fill_null(shelf[names[at_text]], "")
        ids = shelf[names[at_id]].to_pylist()
        ties = [xxhash.xxh64_intdigest(t.as_py()) for t in texts]
        order = pa.array(sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, ties[i])), pa.int64())
        return shelf.take(order), texts.take(order)

    def blocks(shelf: pa.Table) -> pa.Table:
        words = Words(pc.fill_null(shelf[names[at_text]], ""))
        runs = words.runs(block)
        whole = runs > 0
        runs >>= np.uint64(64 - bits)
        values = np.unique(runs[whole])
        index = np.unique(runs[whole & (words.place % block == 0)])
        return _deal(shelf["shelf"][0].as_py(), values, bits, slots, _within(values, index))

    def passages(shelf: pa.Table, found: pa.Table) -> pa.Table:
        """Whole passages around shared runs."""
        if not shelf.num_rows or not found.num_rows:
            return _deal(0, np.zeros(0, np.uint64), 64, slots)
        words = Words(pc.fill_null(shelf[names[at_text]], ""))
        hits = np.concatenate([[0], np.cumsum(_within(words.runs(block) >> np.uint64(64 - bits), _known(found)))])
        runs = words.runs(width)
        last = np.minimum(np.arange(len(runs)) + width - block + 1, len(runs))
        return _deal(shelf["shelf"][0].as_py(), np.unique(runs[(hits[last] > hits[:-1]) & (runs > 0)]), 64, slots)

    def strip(shelf: pa.Table, found: pa.Table) -> pa.Table:
        if not shelf.num_rows:
            return out_type.empty_table()
        shelf, texts = in_order(shelf)
        words = Words(texts)
        runs = words.runs(width)
        again = np.ones(len(runs), bool)
        again[np.unique(runs, return_index=True)[1]] = False
        again = (again | _within(runs, _known(found))) & (runs > 0)
        covered = np.cumsum(again)
        covered[width:] -= covered[:-width].copy()
        ends = np.cumsum(words.counts)
        removed = np.diff(np.concatenate([[0], np.cumsum(covered > 0)])[np.concatenate([[0], ends])])
        kept = [_keep(t.as_py(), covered[e - n:e] == 0 if r else None)
                for t, n, e, r in zip(texts, words.counts.tolist(), ends.tolist(), removed.tolist())]
        return pa.table([*(shelf[n] for n in names), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(kept, pa.string())], names=[*names, *new])

    out = StructType([*rows.schema, StructField(new[0], LongType()), StructField(new[1], LongType()), StructField(new[2], StringType())])
    out_type = pa.schema([(f.name, pa.null()) for f in out])
    by_shelf = shelved.groupBy("shelf")
    shared = by_shelf.applyInArrow(blocks, DEALT).groupBy("slot").applyInArrow(shared_blocks, FOUND)
    later = (by_shelf.cogroup(shared.groupBy("shelf")).applyInArrow(passages, DEALT)
             .groupBy("slot").applyInArrow(later_passages, FOUND))
    result = by_shelf.cogroup(later.groupBy("shelf")).applyInArrow(strip, out)
    return result.select(*(F.col(n).alias(c) for n, c in zip(names, carried)), *new)
