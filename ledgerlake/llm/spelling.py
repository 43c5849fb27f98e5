"""Groups spelling variants: words that differ by one character, led by much more frequent ones.

Words are cut into grams of variable length, one from each end. A gram starts
short and grows while more than ``LIST`` words begin (or end) with it, so the
dictionary of grams is pruned by frequency and no list of words that share a
gram is long. One changed character touches either gram, both or none,
which depends on its place alone: the bound of affected grams.

- Where it touches one gram at most, the words share the other: that gram's list holds both.
- Where it touches both, what stands before it is as common as what stands after it,
  and either list would be long. There the words are listed under all that is left of them
  without that character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import field
from ledgerlake.session import shared_dir

#: Shortest gram, and the most words that one gram's list may hold.
SHORTEST, LIST = 3, 40
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "[A-Za-zÀ-ÿ]+"


def small_letters(text: Column) -> Column:
    """Lower-cases A to Z alone. ``lower`` does that faster where a text has no other capitals."""
    return F.when(text.rlike(r"[\p{Lu}\p{Lt}&&[^A-Z]]"), F.translate(text, CAPITALS, SMALL)).otherwise(F.lower(text))


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, A to Z lower-cased: ``id, word``. Null texts have none."""
    words = F.regexp_extract_all(small_letters(field(text_column)), F.lit(RUN), F.lit(0))
    return docs.select(field(id_column).alias("id"), F.explode(words).alias("word"))


def gram_ends(words: DataFrame) -> DataFrame:
    """``words`` with the lengths of their first and last grams, ``head`` and ``tail``; beyond the word's length if no gram is rare."""
    length = F.char_length("word")
    sizes = F.explode(F.sequence(F.lit(SHORTEST), length)).alias("size")
    texts = {"head": F.substring("word", F.lit(1), F.col("size")), "tail": F.substring("word", F.char_length("word") - F.col("size") + 1, F.col("size"))}
    common = {end: words.select("word", sizes).groupBy(text.alias("gram")).count().where(F.col("count") > LIST).select("gram")
              for end, text in texts.items()}
    for end, text in texts.items():
        # All beginnings of a common gram are common, so the longest common one ends right before the word's own gram.
        longest = (words.select("word", sizes).withColumn("gram", text).join(common[end], "gram", "left_semi")
                   .groupBy("word").agg(F.max("size").alias("common")))
        words = words.join(longest, "word", "left").withColumn(end, F.coalesce(F.col("common") + 1, F.lit(SHORTEST))).drop("common")
    return words


def listed(words: DataFrame) -> DataFrame:
    """The lists that each word is in: ``key, role, word, n, first``.

    In lists of grams and of replaced characters (role 0) every word may be near
    every other. Lists of dropped characters tie the words that lose one (role 1)
    to the word that is left (role 2).
    """
    word, length = F.col("word"), F.char_length("word")
    entry = "struct<key: string, role: int>"

    def own(mark: str, key: Column, role: int) -> Column:
        return F.struct(F.concat(F.lit(mark), key).alias("key"), F.lit(role).alias("role"))

    grams = F.array(F.when(F.col("head") <= length, own("<", F.substring(word, F.lit(1), F.col("head")), 0)),
                    F.when(F.col("tail") <= length, own(">", F.substring(word, length - F.col("tail") + 1, F.col("tail")), 0)))
    # Characters, counted from 0, that lie in both grams: what is before and after each is common.
    from_, to = F.greatest(length - F.col("tail"), F.lit(0)), F.least(F.col("head"), length) - 1
    inner = F.when(from_ <= to, F.sequence(from_, to)).otherwise(F.array().cast("array<int>"))

    def without(i: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i), F.substring(word, i + 2, length))

    replaced = F.transform(inner, lambda i: F.struct(F.concat(i.cast("string"), F.lit("="), without(i)).alias("key"), F.lit(0).alias("role")))
    dropped = F.transform(F.array_distinct(F.transform(inner, without)), lambda left: own("-", left, 1))
    # Between two characters a further one fits that would touch both grams.
    gap = F.col("head") + F.col("tail") > length + 1
    left = F.array(F.when(gap, own("-", word, 2)))
    keys = F.concat(*(a.cast(f"array<{entry}>") for a in (grams, replaced, dropped, left)))
    return words.select("word", "n", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k")).select("k.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """For ``word, n``, the words that differ by exactly one inserted, deleted or replaced character: ``word, n, near, near_n``, both ways, once each."""
    lists = listed(gram_ends(words).checkpoint())
    a, b = (lists.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("role", "word", "n"))) for side in "ab")
    met = (F.col("role_a") + F.col("role_b")).isin(0, 3) & (F.col("word_a") < F.col("word_b"))
    pairs = a.join(b, "key").where(met & (F.levenshtein("word_a", "word_b", 1) == 1)).select("word_a", "n_a", "word_b", "n_b").distinct()
    both = F.explode(F.array(F.struct(F.col("word_a").alias("word"), F.col("n_a").alias("n"), F.col("word_b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("word_b").alias("word"), F.col("n_b").alias("n"), F.col("word_a").alias("near"), F.col("n_a").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*")


def group_spellings(runs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Spelling variants among the ``word`` column of ``runs``: ``word, form, root, n, n_near, form_n``.

    Words have ``min_length`` characters and ``min_count`` occurrences (``n``) at
    least. A word's ``form`` is its most frequent near word (of equal ones the
    first by code points), if that occurs ``ratio`` times as often; ``root`` is
    where the forms lead in the end, the word itself if it has none. ``n_near``
    counts near words.

    Occurrences are counted before anything is shuffled. A list holds no more
    words than ``LIST`` or, for words that lack one character, than letters fit
    there. Null words are left out; no rows give none.
    """
    shared_dir(runs.sparkSession)
    words = runs.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")).checkpoint()
    # Each form is ``ratio`` times as frequent, so the way to a root has few steps; each round doubles those taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    steps = 1
    while ratio ** steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        steps *= 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
