"""Stored tables that change together: a reader sees all of a change or none of it.

Every write of a table goes to a folder of its own,
``<root>/<table>/write=<id>/block_date=<day>/``, and counts only once a version
names its files. A version is a small Parquet table below ``<root>/_versions``
with a row for each file and chain; Spark's success marker makes it valid. So a
write that fails, at whatever point, leaves the tables as they were, and the
files that a change replaces stay readable until they are removed.

Besides its own columns each row has ``fetched_block``, the block whose fetch it
comes from. Files are kept with the range of these per chain, which tells what
to open for given blocks without a look at the data. One job writes at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.landed import files_holding

FILES_DDL = ("table_name string, block_date date, file string, bytes bigint, chain_id bigint, lowest bigint, highest bigint, "
             "row_count bigint, strays bigint, top bigint, fields string")
SOURCE = T.StructField("fetched_block", T.LongType())


@dataclass(frozen=True)
class StoredFile:
    """One chain's rows in one file.

    ``lowest`` and ``highest`` bound the blocks they were fetched for; ``strays``
    counts the rows that name another block than that, and ``top`` is the highest
    block that any names.
    """

    table_name: str
    block_date: object
    file: str
    bytes: int
    chain_id: int
    lowest: int
    highest: int
    row_count: int
    strays: int
    top: int | None


@dataclass
class Version:
    """The files and the columns of every table at one time."""

    number: int = 0
    files: list[StoredFile] = field(default_factory=list)
    schemas: dict[str, T.StructType] = field(default_factory=dict)

    def of(self, table: str) -> list[StoredFile]:
        return [f for f in self.files if f.table_name == table]

    def high_water(self) -> dict[tuple[int, str], int]:
        """Highest block that each chain's rows of each table name; tables without rows have none. No data is read for it."""
        marks: dict[tuple[int, str], int] = {}
        for f in self.files:
            if f.top is not None:
                marks[f.chain_id, f.table_name] = max(f.top, marks.get((f.chain_id, f.table_name), f.top))
        return marks


def widened(schema: T.StructType, more: T.StructType) -> T.StructType:
    """``schema`` with the fields of ``more`` that it lacks, after its own."""
    return T.StructType(schema.fields + [f for f in more.fields if f.name not in schema.names])


class Store:
    """The tables below one root folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._made: set[str] = set()  # paths that this object wrote, the only ones that it removes

    # Versions

    def _fs(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _version_path(self, number: int) -> str:
        return os.path.join(self.root, "_versions", f"version={number}")

    def versions(self) -> list[int]:
        """Numbers of the versions that were written completely."""
        fs, path = self._fs(os.path.join(self.root, "_versions"))
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        numbers = sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))
        return [n for n in numbers if fs.exists(self._fs(f"{self._version_path(n)}/_SUCCESS")[1])]

    def version(self, number: int | None = None) -> Version:
        """The newest version, or the one named. It holds a short row for each file and chain, not the tables' rows."""
        known = self.versions()
        if not known:
            return Version()
        number = known[-1] if number is None else number
        rows = self.spark.read.schema(FILES_DDL).parquet(self._version_path(number)).collect()
        return Version(number, [StoredFile(*r[:-1]) for r in rows if r.file is not None],
                       {r.table_name: T.StructType.fromJson(json.loads(r.fields)) for r in rows if r.file is None})

    def commit(self, before: Version, added: Iterable[StoredFile] = (), replaced: Iterable[str] = (),
               schemas: dict[str, T.StructType] | None = None) -> Version:
        """Makes ``before`` with the ``added`` files, and without those ``replaced``, the newest version."""
        gone = set(replaced)
        after = Version(before.number + 1, [f for f in before.files if f.file not in gone] + list(added), dict(before.schemas))
        for table, schema in (schemas or {}).items():
            after.schemas[table] = widened(after.schemas.get(table, T.StructType()), schema)
        rows = [(*(getattr(f, c) for c in StoredFile.__dataclass_fields__), None) for f in after.files]
        rows += [(table, *[None] * 9, schema.json()) for table, schema in after.schemas.items()]
        path = self._version_path(after.number)
        self.spark.createDataFrame(rows, FILES_DDL).coalesce(1).write.mode("overwrite").parquet(path)
        self._made.add(path)
        return after

    # Rows

    def read(self, version: Version, table: str, files: Iterable[str] | None = None, source: bool = False) -> DataFrame:
        """Rows of ``table``, of the named ``files`` alone if given; ``source`` adds ``fetched_block`` and the row's ``file``."""
        schema = version.schemas[table]
        return self._rows(table, schema, {f.file for f in version.of(table)} if files is None else set(files), source)

    def _rows(self, table: str, schema: T.StructType, files: set[str], source: bool) -> DataFrame:
        stored = widened(schema, T.StructType([SOURCE]))
        if not files:
            rows = self.spark.createDataFrame([], stored).withColumn("file", F.lit(""))
        else:
            base = os.path.join(self.root, table)
            rows = self.spark.read.schema(stored).option("basePath", base).parquet(*(f"{base}/{f}" for f in sorted(files)))
            rows = rows.withColumn("file", F.regexp_extract("_metadata.file_path", "write=.*", 0))
        return rows.select(*schema.names, *(["fetched_block", "file"] if source else []))

    def write(self, table: str, rows: DataFrame, spread: bool = False) -> list[StoredFile]:
        """Writes ``rows``, which have ``fetched_block``, by day; they count once a version names the files returned.

        Spark chooses the number of files, unless the rows are ``spread`` over tasks already.
        """
        folder = f"write={uuid.uuid4().hex}"
        path = os.path.join(self.root, table, folder)
        self._made.add(path)
        (rows if spread else rows.hint("rebalance", "block_date")).write.partitionBy("block_date").parquet(path)
        stored = self.spark.read.schema("chain_id bigint, block_number bigint, fetched_block bigint, block_date date").parquet(path)
        found = stored.groupBy("block_date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"), "chain_id").agg(
            F.min("fetched_block").alias("lowest"), F.max("fetched_block").alias("highest"), F.count("*").alias("n"),
            F.count_if(F.col("block_number") != F.col("fetched_block")).alias("strays"),
            F.max("block_number").alias("top")).collect()
        return [StoredFile(table, r.block_date, r.path[r.path.index(folder):], r.bytes, r.chain_id, r.lowest, r.highest, r.n, r.strays, r.top) for r in found]

    def files_holding(self, version: Version, table: str, blocks: DataFrame) -> set[str]:
        """Files of ``table`` that may hold rows fetched for ``blocks`` (chain_id, block_number)."""
        ranges = [(f.file, f.chain_id, f.lowest, f.highest) for f in version.of(table)]
        held = self.spark.createDataFrame(ranges, "path string, chain_id bigint, lowest bigint, highest bigint")
        return files_holding(held, blocks) if ranges else set()

    # Clearing up

    def _remove(self, path: str) -> None:
        fs, where = self._fs(path)
        fs.delete(where, True)
        self._made.discard(path)

    def remove_replaced(self) -> None:
        """Removes what no reader of the newest version needs: older versions and files that it doesn't name.

        Only what this object wrote itself is removed; other files stay.
        """
        newest = self.version()
        named = {f.file for f in newest.files}
        for path in sorted(self._made):
            if "/_versions/" in path:
                if path != self._version_path(newest.number):
                    self._remove(path)
                continue
            folder = os.path.basename(path)
            if not any(file.startswith(f"{folder}/") for file in named):
                self._remove(path)
                continue
            fs, where = self._fs(path)
            listed = fs.listFiles(where, True)
            while listed.hasNext():
                found = listed.next().getPath()
                file = folder + found.toString().partition(folder)[2]
                if file.endswith(".parquet") and file not in named:
                    fs.delete(found, False)


def compact(store: Store, most_bytes: int = 128 << 20) -> None:
    """Merges each day's files, table by table, into one for every started ``most_bytes``, in one change.

    Days that have no more files than that are left alone. A day is spread over
    as many tasks as it gets files. Readers find every row exactly once whenever
    this stops; replaced files are then removed, as far as this store wrote them.
    """
    before = store.version()
    added, replaced = [], set()
    for table in before.schemas:
        days: dict[object, dict[str, int]] = {}
        for f in before.of(table):
            days.setdefault(f.block_date, {})[f.file] = f.bytes
        # Merged files come out smaller, so a day gets one file for each full ``most_bytes``.
        wanted = {day: max(1, sum(files.values()) // most_bytes) for day, files in days.items() if len(files) > -(-sum(files.values()) // most_bytes)}
        if not wanted:
            continue
        old = {file for day in wanted for file in days[day]}
        files = store.spark.createDataFrame(list(wanted.items()), "day date, files bigint")
        rows = store.read(before, table, old, source=True).drop("file")
        part = F.pmod(F.xxhash64("chain_id", F.floor(F.col("fetched_block") / 1000)), "files")
        spread = (rows.join(F.broadcast(files), F.col("block_date").eqNullSafe(F.col("day"))).withColumn("part", part)
                  .repartition(min(sum(wanted.values()), 10_000), "block_date", "part").drop("day", "files", "part")
                  .sortWithinPartitions("block_date", "chain_id", "fetched_block"))
        added += store.write(table, spread, spread=True)
        replaced |= old
    if replaced:
        store.commit(before, added, replaced)
        store.remove_replaced()
