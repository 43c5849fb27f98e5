"""A Merkle tree over a dataset's rows, and the root that the tree would have if a row were another.

Digests are SHA-256 as lower-case hex text. A node is the digest of up to 16
consecutive nodes below it. Each group of rows has a tree of its own; the roots
of these, in the order of the groups, are the leaves of the tree above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import field
from ledgerlake.llm.numbering import numbered
from ledgerlake.session import shared_dir, ship_package

#: Children of a node, and the characters of a digest.
WIDTH, DIGEST = 16, 64
PATH = "array<struct<slot: int, digests: string>>"
PROOF = "id long, leaf string, subroot string, root string, siblings string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, and a dash for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of the trees over ``tree, place, members, digest``, leaves first.

    ``members`` is the number of nodes that a tree has on a level; the root has 1.
    Nodes above the leaves keep the ``digests`` of their children, one after another.
    """
    levels = [leaves]
    width = leaves.agg(F.max("members")).first()[0] or 1
    while width > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        above = levels[-1].where("members > 1").groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place")).agg(
            F.ceil(F.first("members") / WIDTH).alias("members"), F.array_join(run["digest"], "").alias("digests"))
        levels.append(above.withColumn("digest", F.sha2("digests", 256)).checkpoint())
        width = -(-width // WIDTH)
    return levels


def paths_up(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's ``path``: its slot among its parent's children, and these children's digests, from level to level.

    ``above`` holds, for each ``tree``, the ``path`` on from its root, and columns that all its leaves get.
    """
    shared = [c for c in above.columns if c not in ("tree", "path")]
    found = None
    for level, parents in zip(reversed(levels), [None, *reversed(levels[1:])]):
        top = level.where("members = 1").select("tree", "place").join(above, "tree")
        if parents is not None:
            step = F.struct((F.col("place") % WIDTH).cast("int").alias("slot"), "digests")
            below = level.where("members > 1").select("tree", "place", F.floor(F.col("place") / WIDTH).alias("parent"))
            up = parents.select("tree", F.col("place").alias("parent"), "digests").join(
                found.withColumnRenamed("place", "parent"), ["tree", "parent"])
            top = top.unionByName(below.join(up, ["tree", "parent"]).select(
                "tree", "place", F.concat(F.array(step), F.col("path")).cast(PATH).alias("path"), *shared))
        found = top
    return found


class Parent:
    """A node with a copy of its hash state before each child, so that another child costs only what stands to its right."""

    def __init__(self, digests: str):
        self.digests = digests
        state = hashlib.sha256()
        self.states = []
        for at in range(0, len(digests), DIGEST):
            self.states.append(state.copy())
            state.update(digests[at:at + DIGEST].encode())

    def fold(self, slot: int, digest: str) -> str:
        """The node's digest with ``digest`` in place of the child in ``slot``."""
        state = self.states[slot].copy()
        state.update((digest + self.digests[(slot + 1) * DIGEST:]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return self.digests[:slot * DIGEST] + self.digests[(slot + 1) * DIGEST:]


def _proofs(batches: Iterator[pa.RecordBatch], most_chars: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """For each run of leaves, every leaf's siblings and the root that its other digest, or else its own, leads to."""
    parent = lru_cache(256)(Parent)  # neighbouring runs share the nodes above them
    names = [column.split()[0] for column in PROOF.split(", ")]
    types = [pa.int64()] + [pa.string()] * 5
    rows, chars = [], 0
    for batch in batches:
        for run in batch.to_pylist():
            path = [(parent(step["digests"]), step["slot"]) for step in run["path"]]
            shared = "".join(node.siblings(slot) for node, slot in path)
            own = Parent("".join(leaf["digest"] for leaf in run["leaves"])) if run["grouped"] else None
            for slot, leaf in enumerate(run["leaves"]):
                siblings = (own.siblings(slot) if own else "") + shared
                folded = leaf["digest"] if leaf["other"] is None else leaf["other"]
                if own:
                    folded = own.fold(slot, folded)
                for node, place in path:
                    folded = node.fold(place, folded)
                rows.append((leaf["id"], leaf["digest"], run["subroot"], run["root"], siblings, folded))
                chars += len(siblings)
            if chars > most_chars:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, chars = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def prove_rows(rows: DataFrame, digest: Column, other: Column, id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """Each row's proof in the dataset's tree: ``id, leaf, subroot, root, siblings, folded_root``.

    ``digest`` gives a row's leaf, ``other`` the leaf that it is to be checked
    as, or null for its own. ``subroot`` is the root of its group's tree and
    ``root`` that of all; ``siblings`` are the digests beside its way up, and
    ``folded_root`` is where that way ends from the other leaf. It equals
    ``root`` only if the row is unchanged.

    Within a group leaves are in the order of their ids (nulls first, then by
    digest), groups in that of their names' bytes (null first). Only ids and
    digests leave the scan; a group of any size is spread over many tasks, and
    each task folds whole runs of leaves. Repeated rows are leaves of their own.
    No rows give none.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    ship_package(spark)
    # Named groups start with 1, so the nameless one is the empty text, which comes first.
    tree = F.coalesce(F.concat(F.lit("1"), field(group_column)), F.lit(""))
    leaves = rows.select(field(id_column).cast("long").alias("id"), tree.alias("tree"), digest.alias("digest"), other.alias("other")).checkpoint()
    placed = numbered(leaves, "tree", "id", "digest")
    leaf = F.struct("place", "id", "digest", "other")
    runs = placed.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place")).agg(
        F.first("members").alias("leaf_members"), F.array_sort(F.collect_list(leaf)).alias("leaves")).checkpoint()

    # From here on a run is a leaf. A lone row has no node above it: its run's digest is its own.
    joined = F.array_join("leaves.digest", "")
    grouped = F.col("leaf_members") > 1
    low = runs.select("tree", "place", F.ceil(F.col("leaf_members") / WIDTH).alias("members"),
                      F.when(grouped, F.sha2(joined, 256)).otherwise(joined).alias("digest")).checkpoint()
    levels = tree_levels(low)
    subroots = levels[0].where("members = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("members = 1").select("tree", "digest"))
    upper = numbered(subroots.select(F.col("tree").alias("name"), "digest", F.lit("").alias("tree")), "tree", "name").checkpoint()
    upper_levels = tree_levels(upper)
    top = upper_levels[-1].where("members = 1").select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    of_roots = paths_up(upper_levels, top).join(upper, ["tree", "place"]).select(
        F.col("name").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    paths = paths_up(levels, of_roots.checkpoint())
    ready = runs.join(paths, ["tree", "place"]).select(grouped.alias("grouped"), "leaves", "path", "subroot", "root")
    return ready.mapInArrow(_proofs, PROOF)
