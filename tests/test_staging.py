"""Rows that are computed once for work that takes one chain after another. All rows are made up."""

import os

from ledgerlake.sinks.tables import staging_by_chain


def test_staged_rows_lie_by_chain_and_go_afterwards(spark):
    rows = spark.createDataFrame([("a", 1, 5), (None, 2, 6), ("b", 2, None)], "name string, chain_id long, block_number long")
    with staging_by_chain(spark) as keep:
        kept, none = keep(rows), keep(rows.where("chain_id > 2"))
        assert kept.schema == rows.schema and set(kept.collect()) == set(rows.collect())
        assert none.isEmpty()
        folders = {os.path.dirname(file).removeprefix("file:").replace("///", "/") for file in kept.inputFiles()}
        assert {os.path.basename(folder) for folder in folders} == {"chain_id=1", "chain_id=2"}
        assert all(map(os.path.isdir, folders))
    assert not any(map(os.path.exists, folders))
