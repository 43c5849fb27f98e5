"""Exact hex-quantity decoding as native Spark column expressions.

Node payloads carry every quantity as ``0x`` hex text. These helpers turn that
text into ``long``, ``decimal(38,0)`` or exact base-10 text (for 256-bit
values) without leaving the JVM: validation is one regular expression, small
values go through ``conv``, values below 10^38 through decimal arithmetic, and
only the rare wider ones through the JVM's arbitrary-precision integer.

``conv`` alone is not enough: it stops at 64 bits and silently accepts junk
(``1g`` gives 1), so digits are always validated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional 0x prefix, leading zeros, then the significant hex digits (group 1).
_HEX_SIG_RE = r"^(?:0[xX])?0*([0-9a-fA-F]+)$"
_HEX_RE = r"^(?:0[xX])?([0-9a-fA-F]+)$"

LONG_MAX_HEX_DIGITS = 16
DEC38_LIMIT = 10**38

_TWO_64 = "18446744073709551616"


def hex_digits(c: Column) -> Column:
    """Significant hex digits ('0' for zero); null when absent or not valid hex.

    One regular expression both validates and strips the prefix and leading zeros.
    """
    return F.nullif(F.regexp_extract(c, _HEX_SIG_RE, 1), F.lit(""))


def is_hex(c: Column) -> Column:
    """True when the text is hex digits with an optional 0x prefix (null stays null)."""
    return c.rlike(_HEX_RE)


def hex_to_long(c: Column) -> Column:
    """Hex quantity as a signed 64-bit integer; null when absent, malformed or >= 2^63."""
    return _long_of_sig(hex_digits(c))


def _long_of_sig(sig: Column) -> Column:
    n = F.length(sig)
    fits = (n < LONG_MAX_HEX_DIGITS) | ((n == LONG_MAX_HEX_DIGITS) & (F.substring(sig, 1, 1) <= F.lit("7")))
    return F.when(fits, F.conv(sig, 16, 10).cast("long"))


def with_quantities(df: DataFrame, specs: list[tuple[str, Column, str]]) -> DataFrame:
    """Decode several hex quantities at once: for each (name, raw text, kind) add ``name`` and ``name_ok``.

    ``kind`` is ``long`` (below 2^63) or ``dec38`` (below 10^38). ``name_ok``
    is true when the raw text is absent or decodes. The work is staged in
    separate projections (digits, value, validity) so each regular expression
    runs once per value and generated methods stay small.
    """
    raw = {f"_raw_{n}": c for n, c, _ in specs}
    df = df.withColumns(raw)
    sig = {f"_sig_{n}": hex_digits(F.col(f"_raw_{n}")) for n, _, _ in specs}
    df = df.withColumns(sig)
    df = df.withColumns({
        n: (_long_of_sig(F.col(f"_sig_{n}")) if kind == "long" else _dec38_of_sig(F.col(f"_sig_{n}")))
        for n, _, kind in specs
    })
    df = df.withColumns({f"{n}_ok": F.col(f"_raw_{n}").isNull() | F.col(n).isNotNull() for n, _, _ in specs})
    return df.drop(*raw, *sig)


def long_quantity_ok(c: Column) -> Column:
    """False for present text that is not a valid quantity below 2^63; true when absent."""
    return c.isNull() | hex_to_long(c).isNotNull()


def present_ok(raw: Column, typed: Column) -> Column:
    """Validity from an already decoded column: absent is fine, present must decode."""
    return raw.isNull() | typed.isNotNull()


def _dec38_of_sig(sig: Column) -> Column:
    n = F.length(sig)
    padded = F.lpad(sig, 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    wide = F.try_add(F.try_multiply(hi, F.lit(_TWO_64).cast("decimal(20,0)")), lo)
    return (
        F.when(n <= 15, F.conv(sig, 16, 10).cast("decimal(38,0)"))
        .when(n <= 32, wide.cast("decimal(38,0)"))
    )


def hex_to_dec38(c: Column) -> Column:
    """Hex quantity as decimal(38,0); null when absent, malformed or >= 10^38."""
    return _dec38_of_sig(hex_digits(c))


def dec38_quantity_ok(c: Column) -> Column:
    """False for present text that is not valid hex below 10^38; true when absent."""
    return c.isNull() | hex_to_dec38(c).isNotNull()


def uint256_ok(c: Column) -> Column:
    """True when the text is valid hex of at most 64 significant digits."""
    return F.coalesce(F.length(hex_digits(c)) <= 64, F.lit(False))


def _bigint_text(sig: Column) -> Column:
    """Base-10 text of validated hex digits through the JVM's arbitrary-precision integer.

    ``reflect`` runs inside the executor JVM (no Python), one call per value;
    it is only reached for values wider than ``conv`` handles exactly.
    """
    return F.when(sig.isNotNull(), F.call_function("reflect", F.lit("scala.math.BigInt"), F.lit("apply"),
                                                    sig, F.lit(16)))


def _text_of_sig(sig: Column) -> Column:
    """Exact base-10 text of significant hex digits: ``conv`` up to 15 digits, wider through the JVM."""
    n = F.length(sig)
    return F.when(n <= 15, F.conv(sig, 16, 10)).when(n <= 64, _bigint_text(sig))


def uint256_text(c: Column) -> Column:
    """Exact base-10 text of a hex quantity of up to 256 bits.

    Null when the input is absent, not hex, or longer than 64 significant
    digits; '0' for zero; no leading zeros.
    """
    return _text_of_sig(hex_digits(c))


def with_uint256_text(df: DataFrame, pairs: list[tuple[Column, str]]) -> DataFrame:
    """Add exact base-10 text columns for several (hex column, output name) pairs.

    The digits are validated in one projection and rendered in the next, so
    the regular expression runs once per value.
    """
    sig_cols = {f"_sig_{out}": hex_digits(src) for src, out in pairs}
    df = df.withColumns(sig_cols)
    df = df.withColumns({out: _text_of_sig(F.col(f"_sig_{out}")) for _, out in pairs})
    return df.drop(*sig_cols)


# ---------------------------------------------------------------------------
# Exact sums of base-10 text, for totals beyond 64 bits.

_SUM_CHUNK = 9
_SUM_CHUNKS = 9   # 81 digits


def decimal_text_chunks(c: Column) -> list[Column]:
    """Split base-10 text (up to 81 digits) into nine-digit chunks, lowest first, as longs."""
    padded = F.lpad(c, _SUM_CHUNK * _SUM_CHUNKS, "0")
    out = []
    for j in range(_SUM_CHUNKS):
        start = _SUM_CHUNK * (_SUM_CHUNKS - 1 - j) + 1
        out.append(F.substring(padded, start, _SUM_CHUNK).cast("long"))
    return out


def sum_chunk_aggs(c: Column, prefix: str) -> list[Column]:
    """Aggregate expressions summing each chunk; combine with ``chunks_to_text``.

    Every chunk is below 10^9, so a long sum is exact for up to 9 * 10^9 rows
    per group, and the partial sums combine map-side like any other sum.
    """
    return [F.sum(F.coalesce(ch, F.lit(0))).alias(f"{prefix}{j}")
            for j, ch in enumerate(decimal_text_chunks(c))]


def chunks_to_text(df: DataFrame, prefix: str, out: str) -> DataFrame:
    """Normalise summed chunks with carries and render them as base-10 text.

    Single chunks may be negative (a difference of sums), the whole may not.
    """
    carry = F.lit(0).cast("long")
    tmp = []
    for j in range(_SUM_CHUNKS):
        df = df.withColumn(f"{prefix}t{j}", F.col(f"{prefix}{j}") + carry)
        tmp.append(f"{prefix}t{j}")
        carry = F.expr(f"(`{prefix}t{j}` - pmod(`{prefix}t{j}`, {10**_SUM_CHUNK})) div {10**_SUM_CHUNK}")
    parts = [carry.cast("string")]
    for j in reversed(range(_SUM_CHUNKS)):
        parts.append(F.lpad(F.pmod(f"{prefix}t{j}", F.lit(10**_SUM_CHUNK)).cast("string"), 9, "0"))
    text = F.regexp_replace(F.concat(*parts), "^0+", "")
    df = df.withColumn(out, F.when(text == "", F.lit("0")).otherwise(text))
    return df.drop(*tmp, *[f"{prefix}{j}" for j in range(_SUM_CHUNKS)])


def chunk_difference(df: DataFrame, a: str, b: str, a_text: Column, b_text: Column, out: str) -> DataFrame:
    """Text of sum ``a`` less sum ``b``, with a leading '-' if negative, from their chunks and texts."""
    sign = F.when(decimal_text_order(a_text) < decimal_text_order(b_text), F.lit(-1)).otherwise(F.lit(1))
    df = df.withColumns({f"_{out}{j}": sign * (F.col(f"{a}{j}") - F.col(f"{b}{j}")) for j in range(_SUM_CHUNKS)})
    df = chunks_to_text(df, f"_{out}", f"_{out}_text")
    return df.withColumn(out, F.when(sign < 0, F.concat(F.lit("-"), f"_{out}_text")).otherwise(F.col(f"_{out}_text"))).drop(f"_{out}_text")


def decimal_text_order(c: Column) -> Column:
    """A sort key that orders non-negative base-10 text numerically."""
    return F.struct(F.length(c).alias("n"), c.alias("t"))
