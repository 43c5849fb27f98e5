"""Mixes sources to target weights by repeating their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import field
from ledgerlake.llm.numbering import numbered
from ledgerlake.session import shared_dir

#: Parts that each source's documents are dealt to.
SLICES = 16
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """For sources with ``source_key`` and ``source_size``, the ``target`` of each.

    All sizes are shared out by weight; the weights take turns in the order of
    the keys. No target exceeds ``most`` times its source's size: what is above
    is shared again among the others. Each round reads two sums over all
    sources, exact integers, so repeated runs agree to the last digit.
    """
    ranked = numbered(sizes.withColumn("everything", F.lit(0)), "everything", "source_key")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = ranked.select("source_key", "source_size", turn.alias("weight")).checkpoint()
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    room, full = F.col("source_size") * most, (0, 0)
    while True:
        share = (total - full[0]) / (weight - full[1]) if total and weight > full[1] else 0.0
        above = F.col("weight") * share > room
        now = tuple(x or 0 for x in sources.where(above).agg(F.sum(room), F.sum("weight")).first())
        if now == full:
            return sources.withColumn("target", F.when(above, room.cast("double")).otherwise(F.col("weight") * share))
        full = now


def _for_each_slice(sources: DataFrame) -> DataFrame:
    return sources.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))


def _chance(draw: Column) -> Column:
    """A number from 0 to 1 that a row's hash and the draw's number decide."""
    return F.shiftrightunsigned(F.xxhash64("hash", draw), 11) / 2.0**53


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, draws: int = 32,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often a mix takes each document: ``id, source, size, source_size, target, copies``.

    A source's words (``source_size``) and its ``target`` give the rate at which
    it repeats. Each document is taken as often as the rate's whole part, and
    once more with a chance equal to the rest, which a hash of its id, its text
    and the draw's number decides. Of ``draws`` draws each source takes the one
    that comes nearest to its target, as a few long documents can lead a single
    one astray. Reruns agree, and no document is taken more than ``most`` times.

    Only ids and sizes are shuffled, no texts. Null texts have no words. Rows
    without a source are a source of their own, the last one. Rows with equal id
    and text are taken alike. No rows give none; other columns are left out.
    """
    shared_dir(docs.sparkSession)
    text = field(text_column)
    # Each source is dealt to several tasks, as one may hold a third of all documents.
    sized = docs.select(
        field(id_column).alias("id"), field(source_column).alias("source"), count_words(text).alias("size"),
        # Named sources start with 0, the nameless one is 1, which comes last.
        F.coalesce(F.concat(F.lit("0"), field(source_column)), F.lit("1")).alias("source_key"),
        F.xxhash64(field(id_column), text).alias("hash")).withColumn("slice", F.pmod("hash", F.lit(SLICES)).cast("int")).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    targets = source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, most).select(
        "*", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("rest"))

    taken = [F.sum(F.when(_chance(F.lit(i)) < F.col("rest"), F.col("size")).otherwise(0)) for i in range(draws)]
    parts = sized.join(_for_each_slice(targets), ["source_key", "slice"]).groupBy("source_key", "slice").agg(
        F.first("rest").alias("rest"), F.sum("size").alias("all"), *(t.alias(f"taken{i}") for i, t in enumerate(taken)))
    tried = parts.groupBy("source_key").agg(F.first("rest").alias("rest"), F.sum("all").alias("all"),
                                            F.array(*(F.sum(f"taken{i}") for i in range(draws))).alias("taken"))
    off = F.transform("taken", lambda words, i: F.struct(F.abs(words - F.col("rest") * F.col("all")).alias("off"), i.alias("draw")))
    chosen = targets.join(tried.select("source_key", F.array_min(off)["draw"].alias("draw")), "source_key").checkpoint()
    copies = F.col("whole") + (_chance(F.col("draw")) < F.col("rest")).cast("long")
    return sized.join(_for_each_slice(chosen), ["source_key", "slice"]).select("id", "source", "size", "source_size", "target", copies.alias("copies"))


def repeat_rows(rows: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its ``copies`` say, in place of that column a number for each ``copy``, from 1."""
    return rows.where(F.col(copies) > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop(copies)
