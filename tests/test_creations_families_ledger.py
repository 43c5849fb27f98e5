"""Created contracts, chains that join a family, and the ledger of rejected fetches. All payloads are made up."""

from datetime import timedelta

from made_up import FETCHED, block, fetch, frame, land_all, receipts, trace

from ledgerlake.plans import families
from ledgerlake.sources.archives import SCHEMAS
from ledgerlake.streaming import rejects


def test_chains_join_families_by_metadata(spark, tmp_path):
    rows = [(1, "main", None, 0), (324, "era", None, 0), (777, "new-era", " ZKsync ", 0), (778, "other", "ethereum", 0)]
    spark.createDataFrame(rows, SCHEMAS["chains"]).write.parquet(str(tmp_path / "chains.parquet"))
    land_all(spark, tmp_path, [fetch(chain, 5, block(5, l1BatchNumber="0x9")) for chain, *_ in rows])
    found = {r.chain_id: (r.family, r.extra.get("l1_batch_number")) for r in families.extend_chain_family(spark, str(tmp_path)).collect()}
    assert found == {1: ("ethereum", None), 324: ("zksync", "9"), 777: ("zksync", "9"), 778: ("ethereum", None)}


def test_ledger_names_rejected_fetches_and_their_repair(spark, tmp_path):
    land_all(spark, tmp_path,
             [fetch(1, 5, block(5), 3), fetch(1, 6, block(6)), fetch(1, 6, None, 2), fetch(1, 7, block(7))],
             [fetch(1, 5, {"error": "busy"}), fetch(1, 6, receipts(6))],
             [trace(1, 5, frame(), 4), trace(1, 6, None)], number=1)
    # The earlier fetches land later, one of them twice.
    land_all(spark, tmp_path, [fetch(1, 5, None)] * 2 + [fetch(1, 5, None, 1)], [], [trace(1, 5, None, 2, code=-32000)], number=2)

    def at(hours):
        return FETCHED + timedelta(hours=hours)

    found = {tuple(r) for r in rejects.load_reject_ledger(spark, str(tmp_path)).collect()}
    assert found == {("blocks", 1, 5, None, 2, at(0), at(3)), ("blocks", 1, 6, None, 1, at(2), None),
                     ("receipts", 1, 5, None, 1, at(0), None), ("traces", 1, 5, "0xt5", 1, at(2), at(4))}
