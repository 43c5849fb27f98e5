"""Finds licence notices in texts by the places of their rarest words. Everything is a column expression.

Each text is looked up by the licence words that it holds, those first that are
rarest in the corpus at hand. The two rarest of a notice's key phrase are its
anchors in this text: by their places in the phrase each says where it may
begin, and only where both agree is it looked at. The notice counts if the key
phrase stands there word for word, and enough of the notice around it. A phrase
cannot stand where its anchors don't, so the corpus decides on the work, not on labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import keyed_texts, let

#: Phrases that name a licence by themselves, wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, wording of the notice, and the key phrase in it, without which it doesn't count.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("apache-2.0", "licensed under the apache license 2 0", "apache license 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "hereby granted free of charge to any person"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2.0", "licensed under the mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
     "terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "under cc0", "cc0"),
]
#: Share of a notice's words that must stand in their places beside the key phrase.
LEAST_SHARE = 0.4
#: The last word of each phrase, by which it is looked up.
LEADS = sorted({p.split()[-1] for p in PHRASES})


def licence_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-/:-`{-\x7f]+"), "")


def _strings(values) -> Column:
    return F.array(*(F.lit(v) for v in values))


def document_counts(texts: DataFrame) -> dict[str, int]:
    """In how many texts each word stands by which phrases and notices are looked up; at most one entry for each such word."""
    known = sorted({w for _, _, key in NOTICES for w in key.split()}.union(LEADS))
    found = texts.select(F.explode(F.array_intersect(_strings(known), licence_words(F.col("text")))).alias("word"))
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _stands(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether the words of a phrase stand in a row from ``start`` on."""
    return reduce(Column.__and__, (F.coalesce(F.get(words, start + k) == w, F.lit(False)) for k, w in enumerate(phrase)))


def _starts(hits: Column, word: str | Column, place: int | Column) -> Column:
    """Where a phrase must begin that has ``word`` at ``place``, for each hit of the word."""
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - place)


def _anchors(held: Column, key: list[str]) -> Column:
    """The two rarest words of a key phrase (one, if it has no more), given a text's licence words by rarity; none if the text lacks a word of the phrase."""
    own = F.array_intersect(held, _strings(key))
    return F.when(F.size(own) == len(set(key)), F.slice(own, 1, 2)).otherwise(F.array().cast("array<string>"))


def _scan(words: Column, counts: dict[str, int]) -> Column:
    """All phrases and notices in a text: a struct of their places, labels and score."""
    notices = [(label, wording.split(), key.split()) for label, wording, key in NOTICES]
    rarest_first = sorted(counts, key=lambda w: (counts[w], w))

    def phrase_places(hits: Column, phrase: list[str], label: str) -> Column:
        starts = F.filter(_starts(hits, phrase[-1], len(phrase) - 1), lambda s: (s >= 0) & _stands(words, s, phrase))
        return F.transform(starts, lambda s: F.struct(s.alias("at"), F.lit(label).alias("label")))

    def notice_matches(hits: Column, anchors: Column, label: str, wording: list[str], key: list[str]) -> Column:
        at = next(i for i in range(len(wording)) if wording[i:i + len(key)] == key)

        def proposed(anchor: Column) -> Column:
            """Where the key phrase may begin by this word's places; the word may stand in it more than once."""
            places = F.filter(F.transform(_strings(key), lambda w, i: F.when(w == anchor, i)), lambda i: i.isNotNull())
            return F.flatten(F.transform(places, lambda place: _starts(hits, anchor, place)))

        starts = F.array_intersect(proposed(F.get(anchors, F.lit(0))), proposed(F.get(anchors, F.size(anchors) - 1)))
        sure = F.filter(starts, lambda s: (s >= 0) & _stands(words, s, key))
        shares = F.transform(sure, lambda s: F.struct(F.lit(label).alias("label"), (reduce(Column.__add__, (
            F.when((s + (k - at) >= 0) & (F.get(words, s + (k - at)) == w), 1).otherwise(0) for k, w in enumerate(wording))) / len(wording)).alias("share")))
        return F.when(F.size(anchors) > 0, F.filter(shares, lambda m: m["share"] >= LEAST_SHARE)).otherwise(
            F.array().cast("array<struct<label:string,share:double>>"))

    def found(hits: Column, anchors: Column) -> Column:
        places = [phrase_places(hits, p.split(), label) for p, label in PHRASES.items()]
        matched = [notice_matches(hits, F.get(anchors, F.lit(i)), *notice) for i, notice in enumerate(notices)]
        return let(F.concat(*places), lambda base: let(F.concat(*matched), lambda more: F.struct(
            F.size(base).cast("long").alias("n_base"),
            F.array_min(base["at"]).cast("long").alias("first_word"), F.array_max(base["at"]).cast("long").alias("last_word"),
            F.array_sort(F.array_distinct(base["label"])).alias("base_labels"),
            F.array_sort(F.array_union(base["label"], more["label"])).alias("labels"),
            F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max(more["share"]), F.lit(0.0))).alias("score"))))

    def looked_up(held: Column, anchors: Column) -> Column:
        sought = F.array_union(F.flatten(anchors), F.array_intersect(held, _strings(LEADS)))
        return let(sought, lambda sought: F.when(F.size(sought) > 0, F.filter(
            F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: F.array_contains(sought, h["word"]))
        ).otherwise(F.array().cast("array<struct<word:string,at:int>>")))

    return let(F.array_intersect(_strings(rarest_first), words), lambda held: let(
        F.array(*(_anchors(held, key) for _, _, key in notices)), lambda anchors: let(
            looked_up(held, anchors), lambda hits: found(hits, anchors))))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of ``PHRASES``; ``first_word`` and ``last_word``
    are the first and last of their starts, in words from 0. ``labels`` adds the
    notices found. ``score`` is 1 for a phrase, else the best share of a notice's
    words that stand in their places, else 0.

    The corpus is read once for its word counts and once for the scan, without a
    shuffle of texts. Null and empty texts have no words; repeated rows and null
    ids give one row each; no rows give none. Other columns are left out.
    """
    texts = keyed_texts(docs, id_column, text_column)
    counts = document_counts(texts)
    scanned = let(licence_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _scan(words, counts).alias("found")))
    return texts.select("id", scanned.alias("s")).select("id", "s.n_words", "s.found.*")
