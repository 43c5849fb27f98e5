"""Near-duplicate documents: SimHash fingerprints, linked where few bits differ by a vantage-point tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components, local_components
from ledgerlake.llm.frames import binary_array, keyed_texts
from ledgerlake.session import shared_dir, ship_package

SEED = 42
#: Fingerprints that fit the tree's vantage points and radii: a sample of at most this many.
SAMPLE = 4096
#: Fingerprints that one shard of the tree is meant to hold.
SHARD = 16_384
#: Comparisons made at once; subtrees of no more are compared directly.
BLOCK = 1 << 20


def fingerprint(text: str, words: int) -> int:
    """Each bit is set if it is set in over half of the hashes of the text's runs of ``words`` words.

    A shorter text is one run; a text without words has fingerprint zero.
    """
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(b + 1 for b in blanks)], [*blanks, len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    runs = zip(starts, ends[words - 1:]) if len(ends) >= words else [(0, len(joined))]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in runs], "<u8")
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def distances(points: np.ndarray, point) -> np.ndarray:
    return np.bitwise_count(points ^ point)


class Links:
    """Links between fingerprints, kept as few: a full list is replaced by one link for each node to its component."""

    def __init__(self, room: int = 1 << 20):
        self.room, self.a, self.b, self.size = room, [], [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a.append(a)
        self.b.append(b)
        self.size += len(a)
        if self.size > self.room:
            self.thin()

    def thin(self) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.concatenate([np.zeros(0, np.uint64), *self.a]), np.concatenate([np.zeros(0, np.uint64), *self.b])
        nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        roots = nodes[local_components(len(nodes), places[:len(a)], places[len(a):])]
        far = nodes != roots
        self.a, self.b, self.size = [nodes[far]], [roots[far]], 0
        return nodes[far], roots[far]


def link_within(points: np.ndarray, bits: int, links: Links) -> None:
    """Links all pairs of ``points`` (all different) that differ in at most ``bits`` bits."""
    if len(points) ** 2 <= BLOCK:
        return link_between(points, points, bits, links)
    away = distances(points, points[0])
    radius = int(np.median(away))
    inner = away <= radius
    if inner.all():
        return link_between(points, points, bits, links)
    link_within(points[inner], bits, links)
    link_within(points[~inner], bits, links)
    # By the triangle inequality only points near the sphere can have partners beyond it.
    link_between(points[inner & (away > radius - bits)], points[~inner & (away <= radius + bits)], bits, links)


def link_between(a: np.ndarray, b: np.ndarray, bits: int, links: Links) -> None:
    """Links all pairs of one point of ``a`` and one of ``b`` that differ in 1 to ``bits`` bits."""
    if not len(a) or not len(b):
        return
    if len(a) * len(b) > BLOCK and len(a) > 64:
        away, far = distances(a, a[0]), distances(b, a[0])
        radius = int(np.median(away))
        inner = away <= radius
        if not inner.all():
            link_between(a[inner], b[far <= radius + bits], bits, links)
            link_between(a[~inner], b[far > radius - bits], bits, links)
            return
    step = max(1, BLOCK // len(b))
    for at in range(0, len(a), step):
        apart = np.bitwise_count(a[at:at + step, None] ^ b[None, :])
        i, j = np.nonzero((apart <= bits) & (apart > 0))
        links.add(a[at + i], b[j])


def grow(sample: np.ndarray, depth: int) -> list | None:
    """The upper tree, [vantage point, radius, inner tree, outer tree], down to ``depth`` levels."""
    if not depth or len(sample) < 4:
        return None
    away = distances(sample, sample[0])
    radius = int(np.median(away))
    return [sample[0], radius, grow(sample[away <= radius], depth - 1), grow(sample[away > radius], depth - 1)]


def place(tree: list | None, points: np.ndarray, bits: int, visit: bool = False, shard: int = 1) -> Iterator[tuple]:
    """(shard, whether they only visit, points): each point's own shard, and shards with partners near its border.

    A pair across a sphere is met once: the inner point visits the outer side.
    """
    if not len(points):
        return
    if tree is None:
        yield shard, visit, points
        return
    vantage, radius, inside, outside = tree
    away = distances(points, vantage)
    if visit:
        yield from place(inside, points[away <= radius + bits], bits, True, 2 * shard)
        yield from place(outside, points[away > radius - bits], bits, True, 2 * shard + 1)
    else:
        inner = away <= radius
        yield from place(inside, points[inner], bits, False, 2 * shard)
        yield from place(outside, points[~inner], bits, False, 2 * shard + 1)
        yield from place(outside, points[inner & (away > radius - bits)], bits, True, 2 * shard + 1)


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that join all of ``prints`` (column ``print``, all different) with at most ``bits`` bits between them.

    Not every pair is listed, but every pair is joined through listed ones. The
    upper tree is fitted on a sample of a few for each shard; all fingerprints are placed in it
    and compared exactly. Fingerprints travel in packed arrays.
    """
    spark = prints.sparkSession
    depth = max(0, (prints.count() // SHARD).bit_length())
    # A few points for each shard, however many shards there are, so that these stay equally full.
    drawn = prints.orderBy(F.xxhash64("print"), "print").limit(max(SAMPLE, 8 << depth)).collect()
    sample = np.array([r[0] for r in drawn], np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(grow(sample, depth))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(place(tree.value, batch["print"].to_numpy().view(np.uint64), bits))
            if found:
                shards, visits, points = zip(*found)
                yield pa.record_batch([pa.array(shards, pa.int64()), pa.array(visits), binary_array([p.tobytes() for p in points])],
                                      names=["shard", "visit", "points"])

    def linked(rows: pa.Table) -> pa.Table:
        own, guests = (np.frombuffer(b"".join(p for p, v in zip(rows["points"].to_pylist(), rows["visit"].to_pylist()) if v is role), np.uint64)
                       for role in (False, True))
        links = Links()
        link_within(own, bits, links)
        link_between(own, guests, bits, links)
        a, b = links.thin()
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.mapInArrow(placed, "shard long, visit boolean, points binary")
            .groupBy("shard").applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int, bits: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``id, print`` (the 64-bit fingerprint as a long), ``group_print`` and ``group_id``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    ``group_id`` is the least id that links lead to, ``group_print`` names the
    group itself. Copies share a fingerprint and are compared once for all.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows give one row each. A null id is never a group's least id; a
    group of such ids alone has a null ``group_id``. No rows give none.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["id"], pa.array(prints.view(np.int64))], names=["id", "print"])

    printed = keyed_texts(docs, id_column, text_column).mapInArrow(prints_of, "id long, print long").checkpoint()
    distinct = printed.groupBy("print").agg(F.min("id").alias("least_id")).checkpoint()
    roots = components(fingerprint_links(distinct.select("print"), bits))
    grouped = (distinct.join(roots, distinct["print"] == roots["node"], "left")
               .select("print", "least_id", F.coalesce("root", "print").alias("group_print"))).checkpoint()
    # Both sides are written first: between plain scans Spark can split the join of a group that has very many members.
    ids = grouped.groupBy("group_print").agg(F.min("least_id").alias("group_id")).checkpoint()
    return printed.join(grouped.join(ids, "group_print").drop("least_id"), "print").select("id", "print", "group_print", "group_id")
