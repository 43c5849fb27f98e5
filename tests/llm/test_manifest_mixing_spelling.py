"""Manifest proofs, source mixes and spelling variants against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import spelling
from ledgerlake.llm.manifest import _proofs, prove_rows, row_digest
from ledgerlake.llm.mixing import mix_sources, repeat_rows
from ledgerlake.llm.numbering import numbered

# Extra columns are named like the operators' own.
SCHEMA = "doc_id long, source string, text string, tree string, place long, digest string, size string, hash string"


def rows():
    """Sources of 300 rows, 17 and 1, one without a name; null and repeated ids, null, empty and odd texts."""
    sizes = {"big": 300, "a.b": 17, None: 3, "": 1, "é": 16}
    out = [(i, s, f"{s} Words {i} " * (i % 7)) for s, n in sizes.items() for i in range(n)]
    out += [(None, "big", "no id"), (None, None, None), (5, "big", "again"), (5, "big", "again"), (6, "é", None), (7, "é", " \x0b")]
    return [(*r, "x", 1, "y", "z", "h") for r in out]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def walk(levels, at, node):
    """Siblings on the way up from leaf ``at``, and the root when that leaf is ``node``."""
    beside = []
    for level in levels[:-1]:
        first = at // 16 * 16
        before, after = level[first:at], level[at + 1:first + 16]
        beside += before + after
        node, at = digest(*before, node, *after), at // 16
    return beside, node


def test_proofs_lead_to_the_root_unless_a_row_changed(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, row_digest(F.col("doc_id"), F.lower("text")))
    found = prove_rows(docs, row_digest(F.col("doc_id"), F.col("text")), changed)

    def leaf(key, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)))

    groups = defaultdict(list)
    for key, source, text, *_ in rows():
        other = text.lower() if text is not None and key is not None and key % 3 == 0 else text
        groups[source].append((key is not None, key or 0, leaf(key, text), leaf(key, other), key))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in sorted(groups[s], key=lambda r: r[:3])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    want = []
    for at_top, name in enumerate(names):
        for at, (_, _, own, other, key) in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            low, subroot = walk(trees[name], at, other)
            high, root = walk(top, at_top, subroot)
            want.append((key, own, trees[name][-1][0], top[-1][0], "".join(low + high), root))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert 0 < sum(w[5] != w[3] for w in want) < len(want)


def test_an_unchanged_row_is_folded_up_to_the_root_too():
    own, beside = digest("own"), digest("beside")
    for other in (None, own):
        # The root stated here is made up, so only a fold gives the one that the row leads to.
        run = {"grouped": False, "leaves": [{"place": 0, "id": 1, "digest": own, "other": other}],
               "path": [{"slot": 1, "digests": beside + own}], "subroot": own, "root": "stated"}
        (found,) = _proofs(iter([pa.RecordBatch.from_pylist([run])]))
        assert found.to_pylist()[0]["folded_root"] == digest(beside, own)


def test_a_lone_row_is_its_own_root(spark):
    one = spark.createDataFrame([(1, None, "t")], "doc_id long, source string, text string")
    row = prove_rows(one, F.sha2("text", 256), F.sha2(F.lit("u"), 256)).first()
    assert tuple(row) == (1, digest("t"), digest("t"), digest("t"), "", digest("u"))


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    mixed = mix_sources(docs)
    found = mixed.collect()
    sizes = Counter()
    for _, source, text, *_ in rows():
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    want, free = {}, set(names)
    while True:  # what sources cannot take is shared again among the others
        share = (sum(sizes.values()) - sum(want.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        free -= full
    want |= {s: weight[s] * share for s in free}
    assert len(found) == len(rows()) and any(want[s] == 3 * sizes[s] for s in names if sizes[s])
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    assert abs(taken["big"] - want["big"]) < 0.01 * want["big"]
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))
    assert repeat_rows(mixed).count() == sum(r.copies for r in found)


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(a) + 1 == len(b) else False


@pytest.mark.parametrize("longest_list", [2, 40])
def test_spelling_variants(spark, monkeypatch, longest_list):
    monkeypatch.setattr(spelling, "LIST", longest_list)
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abé", k=rnd.randint(3, 9))) for _ in range(400)] + ["aaaaaaa", "aaaaaaaa", "xylophone"]
    runs = [w for w in words for _ in range(rnd.choice([1, 2, 3, 40, 900]))]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 2}
    want = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        want[word] = (best if best and counts[best] >= 10 * n else None, len(others))

    def root(word):
        return root(want[word][0]) if want[word][0] else word

    table = spark.createDataFrame([(w,) for w in runs] + [(None,)], "word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(table, min_length=6).collect()}
    assert found == {w: (f, root(w), counts[w], n, counts.get(f)) for w, (f, n) in want.items()}
    assert any(f for f, _ in want.values()) and max(n for _, n in want.values()) > 3


def test_letter_runs(spark):
    texts = [(1, "It's ÀB-Éa K\u212aİx×y 7up"), (2, None), (3, ""), (None, "Aa\nAA")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = [(r.id, r.word) for r in spelling.letter_runs(table).collect()]
    assert found == [(1, w) for w in ("it", "s", "Àb", "Éa", "k", "x×y", "up")] + [(None, "aa"), (None, "aa")]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prove_rows(none, F.sha2("text", 256), F.lit(None).cast("string")).count() == 0
    assert mix_sources(none).count() == spelling.group_spellings(spelling.letter_runs(none)).count() == numbered(none, "source", "doc_id").count() == 0
