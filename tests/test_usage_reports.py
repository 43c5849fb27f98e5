"""Token balances, gas per function, funders and returning senders by hand, and verdicts on values that don't fit. All payloads are made up."""

from datetime import date

from made_up import block, fetch, frame, land_all, receipts, trace

from ledgerlake.plans import conformity
from ledgerlake.plans.tables import ChainTables


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_values_that_do_not_fit_are_named(spark, tmp_path):
    blocks = [fetch(1, 1, block(1)), fetch(1, 2, block(2, gasUsed=hex(2**63))), fetch(1, 3, block(3)), fetch(1, 4, block(4, miner=None))]
    lists = [fetch(1, 1, receipts(1)), fetch(1, 3, receipts(3, effectiveGasPrice=hex(2**128 - 1)))]
    land_all(spark, tmp_path, blocks, lists, [trace(1, 1, frame()), trace(1, 3, frame(gasUsed="0x"))])
    found = rows(conformity.conform_rows(spark, str(tmp_path)).where("not passed"), "table_name", "id", "reason")
    assert found == [("blocks", "block_1_0xb2", "gas_used"), ("blocks", "block_1_0xb4", "miner"), ("traces", "trace_1_0xt3_call", "gas_used"),
                     ("transactions", "tx_1_0xt3", "effective_gas_price")]
    valid, _ = conformity.conform(conformity.decoded_rows(ChainTables(spark, str(tmp_path)), "blocks"), "blocks", ChainTables(spark, str(tmp_path)).blocks.schema)
    assert rows(valid) == rows(ChainTables(spark, str(tmp_path)).blocks)
