"""Main text of web pages: blocks are labelled article or boilerplate by a minimum cut.

Each block of text is tied to "article" or "boilerplate" by what speaks for
either, and to its neighbours by how near they are on the page and in the
document tree. The cheapest cut between the two labels gives each block its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.cuts import source_side
from ledgerlake.llm.frames import field
from ledgerlake.session import ship_package

#: Elements whose content is never text of the page. Without an end tag, these go on to the end of the page, as in browsers;
UNPARSED = set("script style noscript template iframe title textarea".split())
#: these are passed over, and what follows counts;
SILENT = UNPARSED | set("svg object canvas audio video select button annotation annotation-xml".split())
#: and these are empty if they end in "/>". Annotations repeat a formula in another notation, which browsers don't show.
MAY_BE_EMPTY = {"svg", "annotation", "annotation-xml"}
END_TAGS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in SILENT}
#: Elements inside a line of text, those of formulas among them.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr "
             "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
             "mspace msqrt mstyle msub msubsup msup mtable mtext mtr munder munderover none".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one.
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in an element's class, id or role, that stand for boilerplate or for the article.
ASIDE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
ASIDE_WORDS = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
                  "cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
                  "respond replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = {"article", "content", "main", "story", "entry", "post"}
READER_WORDS = {"comment", "comments", "replies"}
#: An <article> in one of these is not the page's own.
OTHERS_WORDS = READER_WORDS | {"disqus", "promo", "promoted", "related", "respond", "sponsor", "sponsored"}
#: Beside one of these, a word says how the page is laid out, not what the element is ("with-sidebar").
LAYOUT_WORDS = {"has", "with", "without", "no", "open", "closed"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
LETTERS = re.compile(r"[a-z]+")
#: Unsure marks within each other that are told apart.
MOST_MARKS = 8


class Element:
    """An open element, and what it and those around it say about text inside.

    ``leaning`` is 1 for article, -1 for boilerplate, 0 for neither. It is
    ``weak`` if a mere word in a name speaks for boilerplate, and ``firm`` if only
    a <main> inside can change it. ``within`` tells of an article around.
    ``mark`` is the outermost element that boilerplate is unsure from, ``depth``
    how many such marks lie within each other.
    """

    __slots__ = ("tag", "parent", "leaning", "weak", "firm", "within", "link", "mark", "depth")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.leaning, self.weak, self.firm, self.within = (parent.leaning, parent.weak, parent.firm, parent.within) if parent else (0, False, False, False)
        self.link = tag == "a" or bool(parent and parent.link)
        self.mark, self.depth = (parent.mark, parent.depth) if parent else (None, 0)
        if self.firm and tag != "main" or tag in ("html", "body"):
            return
        words = {w for found in NAMES.findall(attributes) for w in LETTERS.findall("".join(found).lower())} if "=" in attributes else set()
        aside = not words.isdisjoint(ASIDE_WORDS) and words.isdisjoint(LAYOUT_WORDS)
        if tag in ASIDE_TAGS or aside and not words.isdisjoint(READER_WORDS):
            self.leaning, self.weak, self.firm, self.mark = -1, False, True, None
        elif tag in ARTICLE_TAGS:
            self.leaning, self.weak, self.firm, self.within, self.mark = 1, self.weak and tag != "main", False, True, None
        elif aside:
            self.leaning, self.weak, self.firm = -1, True, not words.isdisjoint(OTHERS_WORDS)
            self._unsure()
        elif self.weak and self.leaning < 0:
            return
        elif words & ARTICLE_WORDS and tag not in INLINE:
            self.leaning, self.within, self.mark = 1, True, None
        elif tag == "form" or self.leaning < 1 and (tag == "header" or words & {"header", "masthead"}):
            self.leaning = -1  # an article inside still counts, since forms may wrap whole pages
            self._unsure()

    def _unsure(self) -> None:
        if self.depth < MOST_MARKS:
            self.mark, self.depth = self, self.depth + 1


def blocks(html: str) -> list[tuple[str, int, Element]]:
    """Each block's text, how many of its characters are in links, and the element that it stands in."""
    found, parts, linked = [], [], 0
    here = holder = Element("", None)
    opened: Counter[str] = Counter()

    def leave(to: Element) -> None:
        """Closes all elements inside ``to``."""
        nonlocal here
        while here is not to:
            opened[here.tag] -= 1
            here = here.parent

    def end() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, linked, holder))
        parts, linked = [], 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(unescape(raw))
            linked += len(raw) if here.link else 0

    at, unended = 0, set()
    while token := TOKEN.search(html, at):
        text(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in ("br", "img", "mtd"):
            parts.append(" ")
            continue
        if tag in SILENT and not token["close"]:
            empty = token["more"].endswith("/")
            if empty and tag in MAY_BE_EMPTY:
                continue
            if tag not in unended and (stop := END_TAGS[tag].search(html, at)):
                at = stop.end()
            elif tag in UNPARSED and not empty:
                at = len(html)
            else:
                unended.add(tag)
            continue
        if tag not in INLINE:
            end()
        if token["close"]:
            if opened[tag]:  # else nothing to climb to
                up = here
                while up.tag != tag:
                    up = up.parent
                leave(up.parent)
        elif tag not in VOID:
            if any(opened[ended] for ended in CLOSES_ITSELF.get(tag, ())):
                up, last = here, here
                while up.parent and (up.tag in INLINE or up.tag in CLOSES_ITSELF[tag]):
                    last = up.parent if up.tag in CLOSES_ITSELF[tag] else last
                    up = up.parent
                leave(last)
            if not token["more"].endswith("/"):
                here = Element(tag, here, token["more"])
                opened[tag] += 1
        if tag not in INLINE:
            holder = here
    text(html[at:])
    end()
    return found


def without_false_marks(found: list[tuple[str, int, Element]]) -> list[tuple[str, int, Element]]:
    """The blocks, as if no unsure mark had been set on an element that holds most of the page's text outside links.

    A layout, or an article about social history, may have a name that also
    stands for boilerplate; no boilerplate is longer than the rest of the page.
    """
    inside: Counter[Element] = Counter()
    everything = 0
    for text, linked, holder in found:
        plain = max(0, len(text) - linked)
        everything += 0 if holder.firm and not holder.mark else plain
        mark = holder.mark
        while mark:
            inside[mark] += plain
            mark = mark.parent.mark
    out = []
    for text, linked, holder in found:
        while holder.mark and 2 * inside[holder.mark] > everything:
            holder = holder.mark.parent
        out.append((text, linked, holder))
    return out


def main_text(html: str) -> str:
    """The article's blocks, one to a line. Without any text it is empty."""
    found = without_false_marks(blocks(html))
    marked = any(holder.leaning > 0 for _, _, holder in found)
    ties, edges, last_in = [], [], {}
    for i, (text, linked, holder) in enumerate(found):
        tie = (8 if holder.weak else 24) * holder.leaning
        if holder.weak and marked and not holder.within:
            tie -= 16  # no better than what nothing speaks against
        elif not holder.leaning:
            tie = -16 if marked else 4  # without an article element, what nothing speaks against belongs to it
        tie += min(len(text), 400) // 50 - 12 * linked // len(text) // (2 if holder.leaning > 0 and not holder.weak else 1)
        ties.append(tie)
        if i:
            before = found[i - 1][2]
            edges.append((i - 1, i, 4 if before is holder or before.parent is holder.parent else 1))
        if holder.parent in last_in and last_in[holder.parent] < i - 1:
            edges.append((last_in[holder.parent], i, 2))
        last_in[holder.parent] = i
    return "\n".join(block[0] for block, kept in zip(found, source_side(ties, edges)) if kept)


def extract_articles(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row for each page: ``id, url, text``.

    Text is decoded, white space within a block is one blank, blocks are one to a
    line in the order of the page. Menus, headers, footers, side bars, notices,
    adverts, forms, scripts and comments are left out. Pages are read where they
    lie, one at a time. Null and empty pages have an empty text; repeated rows and
    null ids give one row each; no rows give none. Other columns are left out.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.record_batch([batch["id"], batch["url"], texts], names=["id", "url", "text"])

    return (pages.select(field(id_column).cast("long").alias("id"), field(url_column).alias("url"),
                         F.coalesce(field(html_column), F.lit("")).alias("html"))
            .mapInArrow(extract, "id long, url string, text string"))
