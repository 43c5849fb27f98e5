"""Hex quantities: validation, 64-bit and 128-bit decoding, exact 256-bit text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import hexnum


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "h string")
    return [r[0] for r in df.select(expr(F.col("h"))).collect()]


def test_long_decoding_and_rejects(spark):
    got = _one(spark, ["0x0", "ff", "0x", "0x1g", "0x8000000000000000", "0x7fffffffffffffff", None],
               hexnum.hex_to_long)
    assert got == [0, 255, None, None, None, 2**63 - 1, None]


def test_dec38_bounds(spark):
    got = _one(spark, ["0x" + "f" * 32, hex(10**38 - 1), hex(10**38), "0x10"], hexnum.hex_to_dec38)
    assert got[0] is None          # 2^128-1 is above 10^38
    assert int(got[1]) == 10**38 - 1
    assert got[2] is None
    assert int(got[3]) == 16


def test_uint256_extremes(spark):
    got = _one(spark, ["0x" + "f" * 64, "0x0", "0x" + "0" * 70 + "1", "0x" + "1" + "0" * 64, "zz", None],
               hexnum.uint256_text)
    assert got == [str(2**256 - 1), "0", "1", None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=40))
def test_uint256_matches_python(spark, values):
    texts = [hex(v) for v in values]
    assert _one(spark, texts, hexnum.uint256_text) == [str(v) for v in values]
