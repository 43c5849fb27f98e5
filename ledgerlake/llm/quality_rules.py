"""Quality rules over whole texts, kept as a ledger: what was measured, and one bit for each rule that failed.

Rules run once. Policies, which are versioned sets of rules, and ablations only
look at the bits, so a changed policy never reads the texts again. Everything is
a column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import keyed_texts, let

BLANKS = "\t\n\x0b\x0c\r "
#: Words in a row that count as repeated if they stand in a text twice.
RUN = 5

#: Each rule's name, and when a text fails it, given its measurements. The place in this list is the rule's bit: append only.
RULES = [
    ("few_words", lambda m: m["n_words"] < 10),
    ("repeated_words", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    ("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 5 * m["n_lines"]),
    ("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
]
BASE = ("few_words", "repeated_words")
#: Published policies stay as they are; a change is a new version.
POLICIES = {
    1: BASE,
    2: (*BASE, "symbols", "repeated_lines", "word_length"),
}
LATEST = max(POLICIES)


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in rules)


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return let(F.btrim(text, F.lit(BLANKS)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[ \t-\r]+")))


def repeated_words(words: Column) -> Column:
    """How many words are in a run of ``RUN`` words that the text holds twice or more.

    Runs are sorted by their hashes, so equal ones are neighbours; their places,
    sorted again, say what they cover.
    """
    size = F.size(words)

    def run(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(RUN))).alias("hash"), i.cast("long").alias("at"))

    def places(runs: Column) -> Column:
        return F.array_compact(F.transform(runs, lambda r, j: F.when(
            (r["hash"] == F.get(runs, j - 1)["hash"]) | (r["hash"] == F.get(runs, j + 1)["hash"]), r["at"])))

    def covered(found: Column) -> Column:
        return F.aggregate(F.transform(found, lambda p, j: F.least(F.lit(RUN).cast("long"), F.get(found, j + 1) - p)),
                           F.lit(0).cast("long"), lambda total, n: total + n)

    runs = F.sort_array(F.transform(F.sequence(F.lit(0), size - RUN), run))
    return F.when(size <= RUN, F.lit(0).cast("long")).otherwise(
        let(runs, lambda r: let(F.sort_array(places(r)), covered)))


def ledger(text: Column) -> Column:
    """A struct of a text's measurements and ``failed``, the bits of the rules that it fails. A null text is empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def measured(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"))

    def judged(m: Column) -> Column:
        bits = (F.when(fails(m), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, (_, fails) in enumerate(RULES))
        return m.withField("failed", reduce(Column.bitwiseOR, bits))

    return let(let(words_of(text), lambda w: let(lines, lambda x: measured(w, x))), judged)


def passes(failed: Column, rules: tuple[str, ...]) -> Column:
    """Whether a text with these failure bits fails none of ``rules``."""
    return failed.bitwiseAND(F.lit(mask(rules)).cast("long")) == 0


def write_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``id``, the measurements, and ``failed``.

    Null and empty texts have no words and fail ``few_words``. Repeated rows and
    null ids give one row each; no rows give none. Other columns are left out.
    """
    return keyed_texts(docs, id_column, text_column).select("id", ledger(F.col("text")).alias("m")).select("id", "m.*")


def ablations(entries: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """For each rule of a policy: ``rule, n_failed``, and ``n_alone``, the documents that stay if only this rule goes.

    Ledger rows are first counted by their bits, of which there are few kinds.
    """
    kinds = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules)).cast("long")).alias("bits")).count()
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("long").alias("bit")) for name in rules)))
    return (kinds.select("bits", "count", each.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) > 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_alone")))
