"""Every query over a corpus against a plain version of what it states. Texts, pages and vectors are made up for the test."""

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from ledgerlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = ["behaviour", "harbours", "catalogue", "River", "stone", "Éclair", "of", "and", "letters", "window#", "a|b", "<i>", "quiet", "morning"]


def documents():
    """Random texts with near copies, shared passages, repeated lines, licence phrases, rare spellings, and null, blank and short ones."""
    draw = random.Random(4)

    def words(n):
        return [draw.choice(VOCABULARY) + draw.choice(["", "", str(draw.randrange(50))]) for _ in range(n)]

    texts = [" ".join(words(draw.randrange(5, 200))) for _ in range(30)]
    passage, long = " ".join(words(25)), words(400)
    texts += [f"{texts[0]} {passage}", f"{passage}\n{texts[1]}", texts[2], texts[2].upper(), " ".join(long), " ".join(long[:200] + ["other"] + long[201:])]
    texts += [None, "", " \x0b\t ", "one", "the same line here\n" * 6, f"{passage} {passage}", "Behaviour " * 40]
    texts += ["behavior catalogues behavior harbors harbors", "CC-BY code, all rights\nreserved; GNU General Public License. cc by", "naïve 日本語 \U0001f600 text\r\n"]
    return [(3 * i, t, "en", ["web", None, "books", "code"][i % 7 % 4], None if i == 5 else len(t or "")) for i, t in enumerate(texts)]


DOCUMENTS = documents()
TEXTS = {i: t or "" for i, t, *_ in DOCUMENTS}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    library = pytest.importorskip("tokenizers")
    return {name: library.Tokenizer.from_file(f"{folder}/{name}") for name in (queries.BYTE_LEVEL, queries.WORD_LEVEL)}


def found(query, spark, folder, *columns):
    return sorted(tuple(r) for r in query(spark, folder).select(*columns).collect())


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_unrepeated_texts(spark, corpus):
    seen, want = set(), []
    for i, text in TEXTS.items():
        words, gone = WORD.findall(text), set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        want.append((i, len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone))))
    assert found(queries.unrepeated_texts, spark, corpus, "doc_id", "n_words", "n_removed", "kept_sha256") == want
    assert sum(n > 0 for _, _, n, _ in want) > 4


def test_document_quality(spark, corpus):
    want = []
    for i, text in TEXTS.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {at + j for at, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    rows = queries.document_quality(spark, corpus).collect()
    assert sorted(tuple(r)[:7] for r in rows) == want
    assert all(r.kept == (r.failed_rules == 0) or not r.kept or not r.base_failed for r in rows)
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_document_licences(spark, corpus):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    want = {}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for at in range(len(words)) for phrase, label in phrases.items() if tuple(words[at:at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    rows = queries.document_licences(spark, corpus).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want and len(rows) == len(want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)
    assert sum(w[1] for w in want.values()) == 4


def test_document_groups(spark, corpus):
    prints = {}
    for i, text in TEXTS.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:  # as often as the longest chain of links can need
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert found(queries.document_groups, spark, corpus, "doc_id", "fingerprint", "component_id") == [(i, f"{p:016x}", group[i]) for i, p in prints.items()]
    assert len(set(group.values())) < len(group) - 3


def test_tokens_are_stored_packed_and_decoded(spark, corpus, tokenizers):
    start, want = 0, []
    for i, text in TEXTS.items():
        ids = [*tokenizers[queries.BYTE_LEVEL].encode(text, add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert found(queries.stored_tokens, spark, corpus, "doc_id", "start", "n_tokens", "ids_crc32") == want

    words = tokenizers[queries.WORD_LEVEL]
    ids = {i: words.encode(text, add_special_tokens=False).ids for i, text in TEXTS.items()}
    want = [(i, len(x), sha(packed(x)), sha(words.decode(x, skip_special_tokens=False))) for i, x in ids.items()]
    assert found(queries.encoded_documents, spark, corpus, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want

    pieces, filled = defaultdict(int), defaultdict(int)
    rows = queries.packed_sequences(spark, corpus).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        whole = [*ids[r.doc_id], 1]
        assert r.start == pieces[r.doc_id] and r.length > 0 and r.doc_tokens == len(whole)
        assert r.ids_crc32 == zlib.crc32(packed(whole[r.start:r.start + r.length]))
        pieces[r.doc_id] += r.length
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert pieces == {i: len(x) + 1 for i, x in ids.items()} and max(filled.values()) <= 2048


def test_manifest_proofs(spark, corpus):
    def leaf(*values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    rows = {r.doc_id: r for r in queries.manifest_proofs(spark, corpus).collect()}
    assert len(rows) == len(DOCUMENTS) and len({r.root for r in rows.values()}) == 1
    for i, text, lang, source, n_chars in DOCUMENTS:
        changed = zlib.crc32(str(i).encode()) % 5 == 0 and re.search("[A-Z]", text or "")
        assert rows[i].leaf == leaf(i, source, lang, n_chars, text) and rows[i].verified == (not changed) == (rows[i].folded_root == rows[i].root)
    assert {r.verified for r in rows.values()} == {True, False}


def test_mixed_documents(spark, corpus):
    sizes = {i: len(WORD.findall(t)) for i, t in TEXTS.items()}
    held = Counter()
    for i, _, _, source, _ in DOCUMENTS:
        held[source] += sizes[i]
    weight = {s: 1 + at % 3 for at, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    target, left = {}, sum(held.values())
    while len(target) < len(held):
        shares = {s: left * weight[s] / sum(weight[o] for o in held if o not in target) for s in held if s not in target}
        full = {s: 3 * held[s] for s, share in shares.items() if share > 3 * held[s]}
        target |= full or shares
        left -= sum(full.values())
    rows = {r.doc_id: r for r in queries.mixed_documents(spark, corpus).collect()}
    taken = Counter()
    for i, _, _, source, _ in DOCUMENTS:
        r = rows[i]
        assert (r.size, r.source_size) == (sizes[i], held[source]) and math.isclose(r.target, target[source])
        assert r.taken in {n * r.size for n in range(4)}
        taken[source] += r.taken
    # A source of few documents may miss its target by about half of one.
    assert all(abs(taken[s] - target[s]) <= max(n for i, n in sizes.items() if rows[i].source_size == held[s]) for s in held)


def near(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:at] + b[at + 1:] == a for at in range(len(b)))


def test_spelling_variants(spark, corpus):
    counts = Counter()
    for i, text in TEXTS.items():
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word if h % 31 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n > 1}
    beside = {w: sorted((o for o in counts if near(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= 10 * counts[w] else None for w, o in beside.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {w: (form[w], root(w), n, len(beside[w]), counts.get(form[w])) for w, n in counts.items()}
    rows = queries.spelling_variants(spark, corpus).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want and len(rows) == len(want)
    assert form["behavior"] == "behaviour"


def test_nearest_vectors(spark, tmp_path):
    draw = random.Random(5)
    vectors = {i: [draw.gauss(0, 1) for _ in range(16)] for i in range(130)}
    vectors |= {7: vectors[50], 8: [2 * x for x in vectors[50]], 9: [0.0] * 16, 10: None, 11: [math.nan] * 16}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    usable = {i: v for i, v in vectors.items() if v and 0 < math.hypot(*v) < math.inf}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    rows = sorted(queries.nearest_vectors(spark, str(tmp_path)).collect(), key=lambda r: (r.query_id, r.rank))
    assert [(r.query_id, r["rank"]) for r in rows] == [(q, n) for q in (0, 50, 100) for n in range(1, 6)]
    hits = 0
    for r in rows:
        assert math.isclose(r.score, cosine(usable[r.query_id], usable[r.vec_id]), abs_tol=1e-12) and r.vec_id != r.query_id
        best = sorted((i for i in usable if i != r.query_id), key=lambda i: -cosine(usable[r.query_id], usable[i]))[:5]
        hits += r.vec_id in best
    assert hits >= 0.9 * len(rows) and {r.vec_id for r in rows if r.query_id == 50 and r["rank"] < 3} == {7, 8}


def test_pages(spark, tmp_path):
    article = "The river rose twice that spring, and the town moved its market to the hill &amp; stayed. " * 3
    html = f"<body><nav><a href='/'>Home</a></nav><article><h1>Flood</h1><p>{article}</p></article><footer>Imprint</footer></body>"
    pages = [(1, "https://www.Example.com/en/a?b", html), (2, "http://example.com/en/", ""), (3, "x://shop.net/fr/1#c", None), (4, "no address", html), (5, None, html),
             (6, "https://notexample.com/en/", html), (7, "https://a.net/de", html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    text = "Flood\n" + article.replace("&amp;", "&").strip()
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in queries.page_articles(spark, str(tmp_path)).collect()}
    assert got == {i: (url, text if page else "", len(text) if page else 0) for i, url, page in pages}

    rows = {r.page_id: (r.host, r.path, r.rule) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert rows == {1: ("www.example.com", "/en/a", "www.example.com/en/"), 2: ("example.com", "/en/", "example.com/en/"), 3: ("shop.net", "/fr/1", "net/fr/"),
                    4: ("", "", None), 5: ("", "", None), 6: ("notexample.com", "/en/", "com/"), 7: ("a.net", "/de", None)}
    verdicts = {r.page_id: r.verdict for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert [verdicts[i] for i in (1, 2, 3, 6)] == ["allow", "block", "block", "allow"] and set(verdicts.values()) == {"allow", "block"}
