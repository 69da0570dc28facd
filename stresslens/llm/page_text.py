"""Main text of web pages, by removing what a site repeats on its pages.

Every box of a page (an element with other blocks inside) is hashed with all that it contains.
Spark counts these subtrees per host.  One that several pages with different texts have, and
that most pages of its host have or far more than on other hosts, belongs to the site's template
(menus, notices, footers) and is deleted, wherever it stands.  A paragraph is never deleted for being
repeated while it stands among others: articles quote each other.  Elements whose name or
class marks them as something other than the article go as well, since a small site does not
repeat enough to show them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import slices
from stresslens.session import new_run_dir

# Pages with different texts that must share a subtree before it can be part of a template
MIN_PAGES = 5
# How much more common a template is on its own host than on all others
HOST_FACTOR = 10

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|math|iframe|object|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that never hold content or children
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; every other element starts and ends a block
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that end an open one of the listed kinds when they start
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
# All that can stand in a head; anything else ends it and starts the body
_IN_HEAD = frozenset("head base link meta script style title noscript template".split())
# Elements that hold a paragraph, a heading or a cell, not other parts of a page
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre address caption figcaption summary legend".split())
_LISTS = frozenset("ul ol dl table article main section div body html".split())
# Elements that are not part of the article
_ASIDE = frozenset("nav footer aside form head menu dialog button".split())
# Names in class, id or role that mark a box as not part of the article ...
_MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar "
                   "navigation breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices alert popup modal "
                   "newsletter subscribe comment comments reply replies disqus share sharing social related widget login "
                   "search complementary contentinfo".split())
# ... also joined with each other and with these: "cookie-bar", "site_footer", but not "has-sidebar"
_LAYOUT = frozenset("site page main top bottom left right header bar box list area section block wrapper container form links "
                    "buttons items inner primary secondary".split())


@dataclass
class Page:
    """Text pieces in page order, each with its block, and elements as ranges of pieces."""

    pieces: list[str] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    elements: list[tuple[str, bool, int, int]] = field(default_factory=list)  # name, marked, first, end
    boxes: list[bool] = field(default_factory=list)  # per element, whether it holds other blocks


def parse(html: str) -> Page:
    """Read a page leniently: unclosed and stray tags are allowed, a cut-off tag is dropped."""
    page, block, at = Page(), 0, 0
    open_: list[list] = []  # name, marked, first piece, holds other blocks

    def text(raw: str) -> None:
        if raw:
            if open_ and open_[-1][0] == "head" and not raw.isspace():
                close(len(open_) - 1)
            page.pieces.append(unescape(raw) if "&" in raw else raw)
            page.blocks.append(block)

    def close(depth: int) -> None:
        while len(open_) > depth:
            name, marked, first, box = open_.pop()
            page.elements.append((name, marked, first, len(page.pieces)))
            page.boxes.append(box)

    for found in _MARKUP.finditer(html):
        text(html[at : found.start()])
        at = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if tag == "br":
            text(" ")
            continue
        if tag not in _INLINE:
            block += 1
        if found["close"]:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == tag:
                    close(depth)
                    break
            continue
        if open_ and open_[-1][0] == "head" and tag not in _IN_HEAD:
            close(len(open_) - 1)
        if tag not in _INLINE:
            ends = _ENDS.get(tag, ()) + ("p",)
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] in ends:
                    close(depth)
                    break
                if open_[depth][0] in _LISTS:
                    break
            for outer in reversed(open_):
                if outer[3]:
                    break
                outer[3] = True
        if tag not in _VOID and not found["attributes"].endswith("/"):
            open_.append([tag, _is_marked(tag, found["attributes"]), len(page.pieces), False])
    text(html[at:])
    close(0)
    return page


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether a box is named as something beside the article.

    Text is not: headings have ids made from their words, and so have the sections below them.
    """
    if not attributes or tag in _TEXT:
        return False
    for kind, *values in _NAMED.findall(attributes):
        if kind.lower() == "id" and tag in ("section", "article", "main"):
            continue
        for name in "".join(values).lower().split():
            parts = re.split("[-_]+", name.strip("-_"))
            if any(part in _MARKS for part in parts) and all(part in _MARKS or part in _LAYOUT for part in parts):
                return True
    return False


# What must hold for a repeated subtree to go, in the last two bits of its hash
_BOX, _PLAIN, _EDGE = range(3)


def subtree_hashes(page: Page) -> list[int]:
    """A signed 64-bit hash of each element's name and text; 0 if it is never part of a template.

    Boxes go wherever they stand.  A plain element such as a div with a sentence goes if most pages
    of the host have it.  A paragraph goes only above or below everything else, and never inside
    an article or main element.  Elements that go by their name need no hash.
    """
    article = _named_article(page)
    landmarks = _landmarks(page)
    digests = []
    for piece in page.pieces:
        digests.append(xxhash.xxh64_digest(" ".join(piece.split()).encode("utf-8", "surrogatepass")) if _has_word(piece) else b"")
    out = []
    for (name, _, first, end), box in zip(page.elements, page.boxes):
        kind = _EDGE if name in _TEXT else _BOX if box else _PLAIN
        text = b"".join(digests[first:end])
        if not text or name in _INLINE or name in ("html", "body") or not any(article[first:end]) or (kind == _EDGE and landmarks[first]):
            out.append(0)
            continue
        value = (xxhash.xxh64_intdigest(name.encode() + b"\x00" + text) & ~3 | kind) or 4
        out.append(value - (1 << 64) if value >> 63 else value)
    return out


def _has_word(text: str) -> bool:
    return any(map(str.isalnum, text))


def _core(page: Page, landmark: str | None) -> tuple[int, int]:
    """The range of pieces that no class name can take out of the article.

    Page wrappers are often named after what stands beside the article ("has-sidebar").  The
    core is the longest ``landmark`` element, of those with a main heading if there are any;
    on a page without landmarks it is everything.
    """
    headings = [first for name, _, first, end in page.elements if name == "h1" and first < end]
    found = [(any(first <= h < end for h in headings), sum(map(len, page.pieces[first:end])), first, end)
             for name, _, first, end in page.elements if name == landmark]
    return max(found)[2:] if found else (0, len(page.pieces))


def _landmarks(page: Page) -> list[bool]:
    """Per piece, whether it stands in an article element, or in main on a page without any."""
    inside = [False] * len(page.pieces)
    landmark = next((kind for kind in ("article", "main") if any(e[0] == kind for e in page.elements)), None)
    for name, _, first, end in page.elements:
        if name == landmark:
            inside[first:end] = [True] * (end - first)
    return inside


def _named_article(page: Page) -> list[bool]:
    """Per piece, whether no element around it is named as something other than the article."""
    inside = _landmarks(page)
    landmark = next((kind for kind in ("article", "main") if any(e[0] == kind for e in page.elements)), None)
    article = [True] * len(page.pieces)
    core = _core(page, landmark)
    for name, marked, first, end in page.elements:
        if name in _ASIDE or (marked and name not in ("body", "html") and not (first <= core[0] and core[1] <= end)) \
                or (name == "header" and not (first < len(inside) and inside[first])):
            article[first:end] = [False] * (end - first)
    return article


def main_text(page: Page, hashes: list[int], template: set[int]) -> str:
    """The article's blocks: white space inside a block as one space, blocks joined by \\n.

    Subtrees in ``template`` are deleted, paragraphs among them only where they begin or end the page.
    """
    article = _named_article(page)
    if template:
        loose = [False] * len(page.pieces)
        for (_, _, first, end), value in zip(page.elements, hashes):
            if value in template:
                (loose if value & 3 == _EDGE else article)[first:end] = [value & 3 == _EDGE] * (end - first)
        for order in (range(len(loose)), reversed(range(len(loose)))):
            for i in order:
                if article[i] and not loose[i] and _has_word(page.pieces[i]):
                    break
                article[i] = False
    blocks: dict[int, list[str]] = {}
    for piece, block, keep in zip(page.pieces, page.blocks, article):
        if keep:
            blocks.setdefault(block, []).append(piece)
    return "\n".join(line for pieces in blocks.values() if (line := " ".join("".join(pieces).split())))


def site_templates(spark: SparkSession, pages: DataFrame, where: str, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per page (``page``) the hashes of its subtrees that belong to its host's template.

    At least ``min_pages`` pages of the host have such a subtree, and either most of its pages do or its
    share of them is HOST_FACTOR times its share of all others.  Only pages with different texts count, so copies
    of one page count once and keep their article.
    """

    def hash_elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in slices(batches, "html"):
            found, contents = [], []
            for html in rows.column("html").to_pylist():
                page = parse(html or "")
                found.append(sorted({*subtree_hashes(page)} - {0}))
                text = main_text(page, [], set()).encode("utf-8", "surrogatepass")
                contents.append(xxhash.xxh64_intdigest(text) >> 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("page"), rows.column("host"), pa.array(contents, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["page", "host", "content", "subtrees"])

    pages.select(_page().alias("page"), F.xxhash64(host()).alias("host"), "html") \
        .mapInArrow(hash_elements, "page long, host long, content long, subtrees array<long>").write.parquet(f"{where}/hashed")
    hashed = spark.read.parquet(f"{where}/hashed")
    sizes = hashed.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    total = sizes.agg(F.sum("pages")).first()[0] or 0
    subtrees = hashed.select("page", "host", "content", F.explode("subtrees").alias("subtree"))
    subtrees.groupBy("host", "subtree").agg(F.count_distinct("content").alias("count")).write.parquet(f"{where}/counts")
    counts = spark.read.parquet(f"{where}/counts")
    often = counts.filter(F.col("count") >= min_pages)
    everywhere = counts.join(often.select("subtree").distinct(), "subtree", "left_semi").groupBy("subtree").agg(F.sum("count").alias("all"))
    count, size, others = F.col("count"), F.col("pages"), F.col("all") - F.col("count")
    common = often.join(everywhere, "subtree").join(sizes, "host") \
        .filter((2 * count >= size) | (F.col("subtree").bitwiseAND(3) != _PLAIN)
                & ((others == 0) | (count * (total - size) >= HOST_FACTOR * others * size))).select("host", "subtree")
    return subtrees.join(common, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))


def host() -> Column:
    """The host of ``url`` in lower case; '' without one."""
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _page() -> Column:
    """Tells rows apart by all that matters here, so repeated keys cannot mix pages."""
    return F.xxhash64("page_id", "url", "html")


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A NULL or empty page, or one without an article, has the text ''.  Repeated rows are answered
    each; other columns are ignored.
    """
    where = new_run_dir(spark, "page-templates")
    site_templates(spark, pages, where).write.parquet(f"{where}/templates")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in slices(batches, "html"):
            texts = []
            for html, template in zip(rows.column("html").to_pylist(), rows.column("template").to_pylist()):
                page = parse(html or "")
                texts.append(main_text(page, subtree_hashes(page) if template else [0] * len(page.elements), set(template or ())))
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html", _page().alias("page")) \
        .join(spark.read.parquet(f"{where}/templates"), "page", "left") \
        .select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "template") \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
