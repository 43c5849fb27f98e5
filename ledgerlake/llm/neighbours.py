"""Nearest neighbours by cosine: collision counting over sorted projections, then exact scores.

Each block of vectors is projected on random lines, and each projection sorted.
A query opens a window around its own place on every line. A vector that is in
the windows of enough lines is scored exactly. As long as too few of these are
within the radius that the windows stand for, all windows widen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import field
from ledgerlake.session import ship_package

LINES = 64
#: Lines on which a vector must be in the window. A vector as far off as half the window's width is on 68 % of them on average.
COLLISIONS = 39
#: First radius (half a window's width), and its growth from round to round. Vectors have length 1, so no two are more than 2 apart.
FIRST_RADIUS, GROWTH = 0.8, 1.1
#: The search ends once enough vectors are found within this many times the radius.
REACH = 1.0
#: Ranks within a block fit two bytes.
BLOCK_ROWS, QUERY_ROWS = 32_768, 65_536


class Block:
    """Vectors (rows) with their ids, ready for queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray):
        self.ids, self.vectors, self.lines = ids, vectors, lines
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        units = vectors / self.norms[:, None]
        self.rough = units.astype(np.float32)
        places = units @ lines
        order = np.argsort(places, axis=0).T
        self.sorted = np.take_along_axis(places.T, order, axis=1)
        # Where each vector stands on each line: it is in a window if its rank lies between the window's ends.
        self.ranks = np.empty(order.shape, np.uint16 if len(ids) < 1 << 16 else np.uint32)
        np.put_along_axis(self.ranks, order, np.arange(len(ids), dtype=self.ranks.dtype)[None, :], axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, the nearest first; equal ones by id."""
        norm = np.sqrt((query * query).sum())
        unit = query / norm
        center = unit @ self.lines
        known = self.ids == query_id
        found, near = [np.zeros(0, np.int64)], [np.zeros(0)]
        radius = FIRST_RADIUS
        while True:
            counts = np.zeros(len(self.ids), np.uint8)
            for ranks, line, place in zip(self.ranks, self.sorted, center):
                first, stop = np.searchsorted(line, (place - radius, place + radius)).astype(ranks.dtype)
                counts += ranks - first < stop - first
            enough = np.flatnonzero((counts >= COLLISIONS) & ~known)
            known[enough] = True
            found.append(enough)
            near.append(self.rough[enough] @ unit.astype(np.float32))
            cosines = np.concatenate(near)
            # Cosines of vectors of length 1 and their distance: d * d = 2 - 2 * cosine.
            if radius >= 2 * GROWTH or (cosines >= 1 - (REACH * radius) ** 2 / 2).sum() >= k:
                break
            radius *= GROWTH
        if len(cosines) < k:  # even the widest windows miss a few of those far off
            rest = np.flatnonzero(~known)
            found.append(rest)
            cosines = np.concatenate([cosines, self.rough[rest] @ unit.astype(np.float32)])
        rows = np.concatenate(found)
        if len(rows) > k:
            rows = rows[cosines >= np.partition(cosines, -k)[-k] - 1e-5]
        # Summed in one order for each row, so equal vectors have equal scores.
        exact = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows][best], exact[best]


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors by id; of rows that share an id, the least vector."""
    ids = rows["id"].to_numpy()
    flat = rows["vector"].combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    vectors = flat.flatten().to_numpy().reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = sorted(range(len(ids)), key=lambda i: (ids[i], vectors[i].tolist()))
        ids, vectors = ids[order], vectors[order]
        first = np.unique(ids, return_index=True)[1]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            seed: int = 7) -> DataFrame:
    """For each query its ``k`` nearest other vectors: ``query_id, rank`` (from 1), ``id, score``.

    ``is_query`` marks the rows that are queries; every row is a candidate. The
    search is approximate: each vector returned has its exact cosine, a few of
    the nearest may be missing.

    Vectors are dealt out to blocks by their ids; each block meets the queries in
    portions. Rows with a null id or vector, a null, infinite or missing number,
    or length zero take no part, nor do vectors of another size than most. Rows
    that share an id count as one. Fewer than ``k`` candidates are all returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = field(vector_column).cast("array<double>")
    usable = (vectors.select(field(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
              .where("id is not null and vector is not null")
              .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"))
    size, n, asked = (sizes.orderBy(F.desc("n"), "size").first() or (0, 0, 0))[:3]
    usable = usable.where(F.size("vector") == size)
    blocks, portions = -(-n // BLOCK_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    block, portion = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(portions)).cast("int")
    stored = usable.select("id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(portions - 1))).alias("portion"))
    queries = usable.where("asks").select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), portion.alias("portion"))
    lines = np.random.default_rng(seed).standard_normal((size, LINES))

    def search(rows: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if rows.num_rows and asking.num_rows:
            here = Block(*_matrix(rows), lines)
            for query_id, query in zip(*_matrix(asking)):
                ids, scores = here.search(query_id, query, k)
                out["query_id"] += [int(query_id)] * len(ids)
                out["id"] += ids.tolist()
                out["score"] += scores.tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "id": pa.array(out["id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    found = (stored.groupBy("block", "portion").cogroup(queries.groupBy("block", "portion"))
             .applyInArrow(search, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
