"""Text operators against plain versions of themselves, on small made-up texts with odd rows among them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import licences, quality_rules, repeated_passages
from ledgerlake.llm.encoding import tokenizer_path
from ledgerlake.llm.fingerprints import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.repeated_passages import remove_repeats
from ledgerlake.llm.token_files import read_token_files, write_token_files
from ledgerlake.llm.tree_encoding import encode_and_decode

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, start string, n_words string, source string"


def made_up_texts() -> list[tuple]:
    """Invented words; copies, shared passages, repeated lines, odd white space, special tokens, long unbroken text."""
    rnd = random.Random(5)
    lexicon = ["".join(rnd.choices("etaoinshrdlu", k=rnd.randint(1, 9))) for _ in range(300)]
    passage = " ".join(rnd.choices(lexicon, k=60))
    texts = [" ".join(rnd.choices(lexicon, k=rnd.randint(1, 400))) for _ in range(40)]
    texts += [f"{t}\n{passage} {u}" for t, u in zip(texts[:8], texts[8:16])]
    texts += texts[:3] + [texts[5].replace("e", "E", 1), passage, passage + " " + passage]
    texts += ["", None, " \n\t ", "a", "a\x0bb\x1cc d\xa0e", "Don't stop <|endoftext|> now", "é è ﬁ İ 漢字 \x00", "x" * 9000, "ab'c " * 4000,
              "same line here\nsame line here\n\nother", "one two three four five one two three four five", "Licensed under CC BY-NC 4.0. All RIGHTS\nreserved"]
    return [(i, t, "x", "y", "z") for i, t in enumerate(texts)]


ROWS = made_up_texts()
TEXTS = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    own.no_truncation()
    own.no_padding()
    return own


def little_endian(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("shelf_bytes", [3_000, 8_000_000])
def test_repeated_passages(docs, monkeypatch, shelf_bytes):
    monkeypatch.setattr(repeated_passages, "SHELF_BYTES", shelf_bytes)
    seen, want = set(), {}
    for key, text in sorted(TEXTS.items()):
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i:i + 20])
            if run in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(run)
        want[key] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = remove_repeats(docs)
    assert found.columns == ["doc_id", "text", "start", "source", "n_words", "n_removed", "kept_text"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == want
    assert sum(w[1] for w in want.values()) > 500


def test_repeated_rows_and_ids_keep_one_copy(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(7, text)] * 3 + [(None, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(rows).collect()) == [0, 30, 30, 30]


def fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = {k: fingerprint(t) for k, t in TEXTS.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.id: (r.print % 2**64, r.group_id) for r in near_duplicates(docs, words=4, bits=4).collect()}
    assert found == {k: (prints[k], group[k]) for k in prints}


def test_quality_ledger(docs):
    want = {}
    for key, text in TEXTS.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(runs)
        repeated = {k for i, run in enumerate(runs) if counts[run] > 1 for k in range(i, i + 5)}
        want[key] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    entries = quality_rules.write_ledger(docs)
    rows = entries.collect()
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == want
    assert all(bool(r.failed & 1) == (r.n_words < 10) for r in rows)
    alone = {r.rule: (r.n_failed, r.n_alone) for r in quality_rules.ablations(entries, quality_rules.BASE).collect()}
    few, repeated = quality_rules.mask(("few_words",)), quality_rules.mask(("repeated_words",))
    assert alone["few_words"] == (sum(bool(r.failed & few) for r in rows), sum(r.failed & (few | repeated) == few for r in rows))


def test_runs_in_long_texts_are_told_apart(spark):
    # The hashes of "b c d e" with either number agree in their lower 46 bits.
    text = "a " * 200_000 + "b c d e 4870879 f b c d e 15766911"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality_rules.write_ledger(rows).first().n_repeat_words == 200_000


def test_licences(docs):
    found = {r.id: r for r in licences.scan_licences(docs).collect()}
    last = found[max(TEXTS)]
    assert (last.n_words, last.n_base, last.first_word, last.last_word) == (10, 2, 2, 7)
    assert (last.base_labels, last.labels, last.score) == (["cc-by", "reserved"], ["cc-by", "cc-by-nc", "reserved"], 1.0)
    assert all(r.n_base == 0 and r.first_word is None and r.labels == [] and r.score == 0 for k, r in found.items() if k != max(TEXTS))


def test_licence_labels_do_not_depend_on_other_texts(spark):
    # Made-up notices, worded otherwise than the known ones.
    texts = {"Distributed under the MIT License": ["mit"], "MIT License": ["mit"], "the mit, a license; MIT license": ["mit"], "license MIT": [],
             "Apache License 2.0": ["apache-2.0"], "CC0": ["cc0"], "in the public domain": [], "Under CC BY-SA 4.0": ["cc-by", "cc-by-sa"]}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = spark.createDataFrame([(9, "released license mit apache")] * 20, "doc_id long, text string")
    for corpus in (rows, rows.union(more)):
        found = {r.id: r for r in licences.scan_licences(corpus).where("id < 9").collect()}
        assert [found[i].labels for i in range(len(texts))] == list(texts.values())
        assert (found[0].score, found[1].score, found[4].score) == (0.8, 0.4, 4 / 7)


def plain_licences(text: str) -> tuple:
    """All columns of the licence scan, by a look at every place for every phrase."""
    words = [w for w in re.split(r"[\x00-/:-`{-\x7f]+", text.lower()) if w]

    def places(phrase):
        return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]

    base = [(i, label) for phrase, label in licences.PHRASES.items() for i in places(phrase.split())]
    shares = {}
    for label, wording, key in licences.NOTICES:
        wording, key = wording.split(), key.split()
        before = next(i for i in range(len(wording)) if wording[i:i + len(key)] == key)
        for start in places(key):
            share = sum(0 <= start - before + k < len(words) and words[start - before + k] == w for k, w in enumerate(wording)) / len(wording)
            if share >= licences.LEAST_SHARE:
                shares[label] = max(share, shares.get(label, 0))
    named = sorted({label for _, label in base})
    return (len(words), len(base), min(base)[0] if base else None, max(base)[0] if base else None, named, sorted({*named, *shares}),
            1.0 if base else max(shares.values(), default=0.0))


def test_licences_equal_a_plain_search(spark, docs):
    # Made-up texts: notices whole, cut, changed, repeated and run together, and words of theirs in other senses.
    rnd = random.Random(2)
    texts = ["Licensed under the Apache License Version 1.1", "we compared source and binary forms of lead poisoning", None, "", "MIT", "license license mit license"]
    for _, wording, key in licences.NOTICES:
        words = wording.split()
        texts += [wording, key, wording.upper() + " and " + wording, " ".join(words[3:]), " ".join(words[:-1])]
        words[rnd.randrange(len(words))] = "other"
        texts += [" ".join(words), " ".join(rnd.sample(words, len(words)))]
    rows = spark.createDataFrame([(i % 90, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")] * 2, "doc_id long, text string, labels string")
    found = licences.scan_licences(rows)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((r.doc_id, *plain_licences(r.text or ""))) for r in rows.collect())
    assert plain_licences(texts[0])[5] == plain_licences(texts[1])[5] == []
    assert {r.id: tuple(r)[1:] for r in licences.scan_licences(docs).collect()} == {k: plain_licences(t) for k, t in TEXTS.items()}


def test_encoding_equals_the_tokenizer(docs, tokenizer):
    ids = {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in TEXTS.items()}
    found = {r.id: (bytes(r.ids), r.decoded) for r in encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"), part_chars=150).collect()}
    assert found == {k: (little_endian(x), tokenizer.decode(x, skip_special_tokens=False)) for k, x in ids.items()}


def test_packing_loses_and_pads_nothing(docs, tokenizer):
    pieces, fill = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, length=256, open_windows=4).collect():
        pieces[r.id].append((r.start, bytes(r.ids), r.doc_tokens))
        fill[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for key, text in TEXTS.items():
        whole = little_endian([*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        parts = sorted(pieces[key])
        assert b"".join(p[1] for p in parts) == whole and {p[2] for p in parts} == {len(whole) // 4}
        assert [p[0] for p in parts] == [sum(len(q[1]) // 4 for q in parts[:i]) for i in range(len(parts))]
    for parts in fill.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256 and ends[-1].bit_count() == 1


def test_token_files_round_trip(spark, docs, tmp_path):
    own = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    write_token_files(docs, str(tmp_path / "tokens"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    at, want = 0, []
    for key, text in sorted(TEXTS.items()):
        ids = [*own.encode(text, add_special_tokens=False).ids, 0]
        want.append((key, at, little_endian(ids)))
        at += len(ids)
    assert sorted((r.id, r.start, bytes(r.tokens)) for r in read_token_files(spark, str(tmp_path / "tokens")).collect()) == want


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    file = tokenizer_path("word_bpe_49k.json")
    write_token_files(none, str(tmp_path / "none"), file, end_id=0)
    for found in (remove_repeats(none), near_duplicates(none, 4, 4), quality_rules.write_ledger(none), licences.scan_licences(none),
                  encode_and_decode(none, file), pack_documents(none, file, 1), read_token_files(spark, str(tmp_path / "none"))):
        assert found.count() == 0


def test_pipeline(spark, docs, tmp_path):
    table = docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.char_length("text").cast("long").alias("n_chars"))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    kept = table
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert all(len(WORD.findall(TEXTS[k])) >= 10 for k in left)
    copies = defaultdict(list)
    for k in left:
        copies[TEXTS[k]].append(k)
    assert all(len(c) == 1 for c in copies.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)


def test_stages_take_odd_tables(spark, docs, tmp_path):
    # Null ids, repeated rows, and extra columns named like the stages' own.
    extra = ("n_words", "n_removed", "kept_text", "id", "print", "group_id", "failed")
    table = docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.char_length("text").cast("long").alias("n_chars"),
                        *(F.lit(name).alias(name) for name in extra))
    table = table.union(table.where("doc_id in (1, 2)")).union(table.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    for rows in (table, table.limit(0)):
        kept = rows
        for _, stage in corpus_pipeline.STAGES[:3]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.columns == table.columns
            kept = spark.createDataFrame(kept.collect(), table.schema)
            assert all(r[name] == name for r in kept.collect() for name in extra)
        texts = [r.text for r in kept.collect() if r.text]  # a text may lose all its words
        assert len(texts) == len(set(texts)) and bool(texts) == (rows is table)
        assert bool(corpus_pipeline.pack_sequences(spark, kept, str(tmp_path)).count()) == bool(texts)
