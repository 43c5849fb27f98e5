"""Pages, addresses and vectors: hand-made cases, and comparisons with exhaustive search."""

import itertools
import random
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.article_text import extract_articles, main_text
from ledgerlake.llm.cuts import source_side
from ledgerlake.llm.neighbours import LINES, Block, nearest
from ledgerlake.llm.tree_encoding import cut
from ledgerlake.llm.token_files import EliasFano
from ledgerlake.llm.url_rules import RULES, judge_urls

# A made-up page with one of each kind of boilerplate.
PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, as all sites do.</p></div>
{start}<h1>A &amp; B</h1><p><b>Bold <br> start<p>Second
   paragraph.</p><ul><li>One<li>Two</ul><form><p>Subscribe</p></form>{stop}
<aside>Popular</aside><section id="comments"><article><p>A long comment by a reader, who liked it very much.</p></article></section>
<footer>&copy; Site</footer></body>"""
TEXT = "A & B\nBold start\nSecond paragraph.\nOne\nTwo"


def test_article_text(spark):
    assert main_text(PAGE.replace("{start}", "<article>").replace("{stop}", "</article>")) == TEXT
    assert main_text(PAGE.replace("{start}", "<div>").replace("{stop}", "</div>")) == TEXT
    rows = spark.createDataFrame([(1, "u", None, "x"), (1, None, "", "x"), (None, "u", "plain &lt; text", "x"), (2, "u", "<p>cut <b", "x")],
                                 "page_id long, url string, html string, text string")
    assert sorted(extract_articles(rows).toPandas()["text"]) == ["", "", "cut", "plain < text"]
    assert extract_articles(rows.limit(0)).count() == 0


def test_names_do_not_hide_articles():
    # Made-up pages whose class names hold words that also stand for boilerplate.
    line = "This sentence belongs to the article. " * 12
    body, kept = f"<h1>Title</h1><p>{line}</p><p>Short end.</p>", f"Title\n{line.strip()}\nShort end."
    for tag in ("main", "article"):
        assert main_text(f'<nav>Home</nav><div class="content-sidebar-wrap"><{tag}>{body}</{tag}><div class="sidebar">Popular</div></div>') == kept
    assert main_text(f'<article><h1>Title</h1><div class="notice-text"><p>{line}</p></div><p>Short end.</p></article>') == kept
    for aside in ('<div class="share"><p>Share this</p></div>', f'<div class="comments"><article><p>{line}</p></article></div>',
                  '<div class="related"><article><p>Another page</p></article></div>', f'<aside><article><p>{line}</p></article></aside>'):
        assert main_text(f"<main>{body}{aside}</main>") == kept
        assert main_text(f"<main>{body}</main>{aside}") == kept


def test_most_of_the_text_is_no_boilerplate():
    # Made-up pages; what they name or wrap like boilerplate is the article.
    line = "This sentence belongs to the article. " * 12
    body, kept = f"<h1>Title</h1><p>{line}</p><p>{line}</p>", f"Title\n{line.strip()}\n{line.strip()}"
    around = '<nav>Home</nav>{}<div class="sidebar"><p>Popular now</p></div><footer>Imprint</footer>'
    for page in (f'<div id="content"><div class="social-history">{body}</div></div>', f'<div class="ad-free">{body}</div>', f"<div><div>{body}</div></div>",
                 f'<div class="ad-free">{body}<div class="share">Share this</div></div>'):
        assert main_text(around.format(page)) == kept
        assert main_text(f'<form action="/">{around.format(page)}</form>') == kept


def test_stray_end_tags_cost_little():
    started = time.process_time()
    assert main_text("<article><p>Text" + "<b>" * 40_000 + "</i>" * 80_000 + "</p></article>") == "Text"
    assert time.process_time() - started < 3


def test_no_tag_swallows_the_page():
    for tag in ('<video-js id="a"></video-js>', '<svg class="icon"/>', "<svg><text>x</text></svg >", "<button>", '<iframe src="a"/>', "<script>'<!--'</script>"):
        assert main_text(f"<article><p>One {tag}</p><p>Two</p></article>") == "One\nTwo"
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a = 2</annotation></semantics></math>"
    assert main_text(f"<article><p>Let {formula} hold.</p><script>cut") == "Let a=2 hold."


def test_cut_is_minimal():
    rnd = random.Random(3)
    for _ in range(500):
        n = rnd.randint(1, 8)
        ties = [rnd.randint(-9, 9) for _ in range(n)]
        edges = [(rnd.randrange(n), rnd.randrange(n), rnd.randint(1, 6)) for _ in range(rnd.randint(0, 2 * n))]

        def cost(side):
            return sum(abs(t) for t, s in zip(ties, side) if s != (t > 0) and t) + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(source_side(ties, edges)) == min(cost(s) for s in itertools.product([True, False], repeat=n))


def test_url_rules(spark):
    urls = ["https://EXAMPLE.com/en/x?q", "http://www.example.com/en/", "http://a.www.example.com/en/1#f", "http://example.com", "x://example.com/e",
            "ftp://b.net/es/", "http://net/fr/a", "http://b.net/", "http://notexample.com/en/", "example.com/en/", "", None, "a://b://c", "http://com0/en/"]
    rules = [(len(h + p), h + p, h, p, v) for v, h, p in RULES]

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if (host == r[2] or host.endswith("." + r[2])) and path.startswith(r[3])]
        return (host, path, max(fits)[1], max(fits)[4]) if fits else (host, path, None, "allow")

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, verdict string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == {i: judge(u) for i, u in enumerate(urls * 2)}
    assert judge_urls(pages.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 32))
    points[100:400] = points[100]  # one frequent vector: ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    hits, units = 0, points / np.linalg.norm(points, axis=1)[:, None]
    for query in range(0, 3000, 50):
        cosines = np.round(units @ units[query], 12)
        cosines[query] = -2
        best = np.lexsort((np.arange(3000), -cosines))[:5].tolist()
        hits += len(set(best) & {i for i, _ in found[query]})
        assert all(abs(score - cosines[i]) < 1e-9 for i, score in found[query])
    assert hits >= 0.9 * 5 * 60 and found.keys() == set(range(0, 3000, 50))
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
    few = table.where("vec_id < 3")
    assert nearest(few, F.col("vec_id") == 0).count() == 2


def test_few_candidates_are_all_found():
    rng = np.random.default_rng(4)
    lines = rng.standard_normal((32, LINES))
    for point in rng.standard_normal((500, 32)):
        ids, cosines = Block(np.arange(2), np.stack([point, -point]), lines).search(0, point, k=5)
        assert ids.tolist() == [1] and abs(cosines[0] + 1) < 1e-9


def test_boundaries_in_little_space():
    rnd = random.Random(2)
    for values in ([], [0], [-3, -3, 9], [-2**63, 2**63 - 1], sorted(rnd.randrange(10**7) for _ in range(5000))):
        packed = EliasFano.pack(np.array(values, np.int64))
        stored = EliasFano(packed)
        assert stored.all().tolist() == values and [stored.select(i) for i in range(len(values))] == values
    assert len(packed) * 8 / 5000 < 2.3 + np.log2(10**7 / 5000)


def test_parts_start_with_whole_characters():
    assert cut("ae\u0301\u0301b", 2) == ["ae\u0301\u0301", "b"] and cut("", 5) == [""]
