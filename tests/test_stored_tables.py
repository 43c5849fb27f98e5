"""Stored tables follow what is fetched, change as a whole and open only the files they need. All payloads are made up."""

from datetime import date

import pytest
from made_up import block, fetch, frame, land, land_all, receipts, trace
from pyspark.sql import functions as F

from ledgerlake.functions import chains
from ledgerlake.plans import families
from ledgerlake.plans.tables import DATASETS, ChainTables
from ledgerlake.sinks.store import Store, compact
from ledgerlake.sources.archives import Archive
from ledgerlake.sources.landed import LandedFiles
from ledgerlake.streaming import loads

ZK = 324


def stored(store, table, *columns):
    return sorted((tuple(r) for r in store.read(store.version(), table).select(*columns).collect()), key=str)


def as_built(spark, folder, store):
    """Whether every stored table equals its batch build."""
    t = ChainTables(spark, str(folder))
    return all(stored(store, d, *t.table(d).columns) == sorted(map(tuple, t.table(d).collect()), key=str) for d in DATASETS)


def test_only_files_with_the_blocks_are_opened(spark, tmp_path):
    for i, numbers in enumerate([(1, 2), (3000, 3001), (9000,)]):
        land_all(spark, tmp_path, [fetch(1, n, block(n)) for n in numbers], [fetch(2, n, receipts(n)) for n in numbers], number=i)
    landed = LandedFiles(spark, str(tmp_path), str(tmp_path / "index"))
    landed.refresh()
    land(spark, tmp_path, "raw_blocks", [fetch(1, 3002, block(3002))], 7)
    landed.refresh()
    asked = spark.createDataFrame([(1, 3001), (1, 9000)], "chain_id long, block_number long")
    archive = Archive(spark, str(tmp_path), blocks=asked, landed=landed)
    assert sorted(f.split("raw_blocks-")[1][:4] for f in archive.raw_blocks.inputFiles()) == ["0001", "0002", "0007"]
    assert sorted(r.block_number for r in archive.raw_blocks.collect()) == [3001, 9000]
    assert archive.raw_receipts.count() == 0 == len(archive.raw_receipts.inputFiles())


def test_a_header_of_another_block_is_rejected(spark, tmp_path):
    land_all(spark, tmp_path, [fetch(1, 5, block(5)), fetch(1, 6, block(5, "0xwrong"))],
             [fetch(1, n, receipts(n)) for n in (5, 6)] + [fetch(1, 7, receipts(7, named=5))], [trace(1, 5, frame())])
    t = ChainTables(spark, str(tmp_path))
    assert [tuple(r) for r in t.rejects_of("blocks").collect()] == [(1, 6, None, "blocks", "bad_quantity")]
    assert t.traces.count() == t.transactions.count() == t.blocks.count() == 1


def test_compaction_changes_files_only(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "tables"))
    rows = spark.range(600).select(F.lit(1).cast("long").alias("chain_id"), F.col("id").alias("block_number"), F.col("id").alias("fetched_block"),
                                   F.when(F.col("id") % 3 > 0, F.date_add(F.lit(date(2026, 5, 1)), (F.col("id") % 3).cast("int"))).alias("block_date"))
    for i in range(4):
        store.commit(store.version(), store.write("blocks", rows.where(F.pmod("block_number", F.lit(4)) == i)), schemas={"blocks": rows.drop("fetched_block").schema})
    want = stored(store, "blocks", "*")
    many = len({f.file for f in store.version().files})
    with monkeypatch.context() as m:  # stopped before the change counts
        m.setattr(Store, "commit", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            compact(store)
    assert stored(store, "blocks", "*") == want
    compact(store)
    after = store.version()
    assert stored(store, "blocks", "*") == want and len(want) == 600 and many >= 12 and len({f.file for f in after.files}) == 3
    assert len(list((tmp_path / "tables").rglob("block_date=*/*.parquet"))) == 3  # replaced files are gone
    compact(store)
    assert store.version().number == after.number and after.high_water() == {(1, "blocks"): 599}
