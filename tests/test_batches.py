"""Greedy packing of rows into write batches under a byte cap."""

import random

import numpy as np
import pytest

from ledgerlake.sinks import batches

SCHEMA = "chain_id long, table_name string, block_number long, insert_id string, row_bytes long"


def test_greedy_example():
    got, _, _ = batches.greedy_batch_numbers(np.array([6, 4, 1, 12, 3]), 10, 0, -1)
    assert got.tolist() == [0, 0, 1, 2, 3]


def test_packing_per_group_in_spark(spark):
    rows = [(1, "a", i, f"id{i:02d}", s) for i, s in enumerate([6, 4, 1, 12, 3])]
    rows += [(2, "a", i, f"id{i:02d}", s) for i, s in enumerate([5, 5, 5])]
    df = spark.createDataFrame(rows, SCHEMA)
    out = batches.sized_batches(df, ["chain_id", "table_name"], ["block_number", "insert_id"], cap=10)
    got = {(r["chain_id"], r["insert_id"]): r["batch_no"] for r in out.collect()}
    assert [got[(1, f"id{i:02d}")] for i in range(5)] == [0, 0, 1, 2, 3]
    assert [got[(2, f"id{i:02d}")] for i in range(3)] == [0, 0, 1]


@pytest.mark.parametrize("largest", [1, 4, 25])
def test_outcomes_of_a_range_equal_the_sequential_rule(largest):
    draw, cap = random.Random(largest), 20
    for _ in range(300):
        sizes = np.array([draw.randint(0 if largest == 4 else 1, largest) for _ in range(draw.randint(1, 60))])
        rooms, fills, begun = batches.range_outcomes(sizes, cap)
        for fill in range(cap + 6):
            i = np.searchsorted(rooms, cap - fill, "right")
            got = (fills[i], begun[i]) if i < len(rooms) else (fill + sizes.sum(), 0)
            assert got == batches.greedy_batch_numbers(sizes, cap, fill, 0)[1:]


def test_many_ranges_give_the_batches_of_one_pass(spark):
    draw = random.Random(5)
    rows = [(c, "a", None if i < 3 else i // 3, f"id{i:04d}", draw.randint(1, 12)) for c in (1, 2) for i in range(900 // c)]
    out = batches.sized_batches(spark.createDataFrame(rows, SCHEMA).repartition(5), ["chain_id", "table_name"], ["block_number", "insert_id"],
                                cap=10, range_caps=3, slice_blocks=2)
    got = {(r["chain_id"], r["insert_id"]): r["batch_no"] for r in out.collect()}
    for chain in (1, 2):
        own = [r for r in rows if r[0] == chain]
        want, _, _ = batches.greedy_batch_numbers(np.array([r[4] for r in own]), 10, 0, -1)
        assert [got[chain, r[3]] for r in own] == want.tolist()
    assert len(got) == len(rows)
