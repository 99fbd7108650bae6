"""Main text of web pages through wrappers inferred from pages of the same host.

Pages of a host share a template.  A wrapper is a regular expression without
unions over their tags: it starts as the first page, and every further page is
aligned with it.  Where the two differ, an element that some pages lack becomes
optional, one that comes again after later ones marks a repeated group, and
content that varies becomes a slot.  Blocks that the wrapper shows to be the same
on all pages are text of the site; what else stands outside menus, adverts and the
like is the page's own text.

A host's pages are dealt into groups of bounded size that infer a wrapper each,
so a host with a third of all pages is spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import slices
from lakecurate.llm.tables import broadcast_if_small, saved
from lakecurate.llm.url_filter import url_host
from lakecurate.session import Tables

GROUP_PAGES = 100
FIXED_PAGES = 5  # different pages that a block must stand on unchanged to be text of the site
DEEPEST = 100  # elements nested deeper count as children of the one at this depth

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[/!?a-z][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
             "h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())  # often the same in the texts of many pages
# An open element of the second kind ends where one of the first kind starts.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SIDE_ELEMENTS = set("head nav header footer aside form button select dialog menu".split())
SIDE_NAMES = set("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                 "consent cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter "
                 "notice notices notification pagination popup promo promotion related replies search share sharing sidebar "
                 "signup social sponsor sponsored subscribe subscription toolbar widget".split())
COMMENTS = set("comment comments disqus replies".split())
# In a compound name these say where or how something stands, or that something else has or lacks it.
PLACES = set("area bar block bottom box container inner left list main outer right section top wrap wrapper".split())
ABOUT_OTHERS = set("has no not with without".split())
# The header of a site is an aside, that of an article holds its headline.
SITE_WORDS = set("global main masthead site top".split())


class Element:
    """A tag with its class names, or a text, and what it holds."""

    __slots__ = ("key", "tag", "names", "text", "children", "aside")

    def __init__(self, tag: str, names: str = "", text: str = ""):
        self.key, self.tag, self.names, self.text = (tag, names), tag, names, text
        self.children: list[Element] = []
        self.aside = False

    def content(self) -> int:
        """A hash of the element and all it holds."""
        return hash((self.key, self.text, *[child.content() for child in self.children]))


def parse(html: str) -> Element:
    """The element tree of a page, however badly closed; scripts, styles and comments are left out."""
    root = Element("#page")
    open_elements = [root]
    for token in _TOKEN.finditer(html):
        raw, closing, tag, attributes, text = token.groups()
        if text:
            children = open_elements[-1].children
            if children and children[-1].tag == "#text":
                children[-1].text += text
            else:
                children.append(Element("#text", text=text))
        elif tag and not raw:
            tag = tag.lower()
            if closing:
                depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), 0)
                if depth:
                    del open_elements[depth:]
                continue
            if tag in BLOCKS:
                # A paragraph can't hold a block, nor a list item the next one.
                ended = CLOSES.get(tag, set()) | {"p"}
                for depth in range(len(open_elements) - 1, 0, -1):
                    if open_elements[depth].tag in ended:
                        del open_elements[depth:]
                        break
                    if open_elements[depth].tag in BLOCKS:
                        break
            names = " ".join(sorted({name.lower() for found in _NAMES.findall(attributes) for name in
                                     re.findall(r"[A-Za-z]+(?:[-_]+[A-Za-z]+)*", " ".join(found))})) if attributes.strip() else ""
            element = Element(tag, names)
            open_elements[-1].children.append(element)
            if tag not in VOID and len(open_elements) < DEEPEST:
                open_elements.append(element)
    mark_asides(root)
    return root


def side_word(name: str) -> str:
    """The main word of a class name if it names a menu, header, footer, sidebar, notice, advert, form or comments."""
    words = re.split("[-_]+", name)
    if words[0] in ABOUT_OTHERS:
        return ""
    main = next((word for word in reversed(words) if word not in PLACES), "")
    if main in ("header", "footer") and not SITE_WORDS.issuperset(set(words) - {main} - PLACES):
        return ""
    return main if main in SIDE_NAMES else ""


def mark_asides(page: Element) -> None:
    """Mark the elements that are asides by tag or class name.

    A class name doesn't count on an element that holds most of the page's text,
    unless it names comments or the page has its article elsewhere.
    """
    sizes: dict[int, tuple[int, int]] = {}  # letters by element, and those of them in articles

    def measure(element: Element, article: bool) -> tuple[int, int]:
        if element.tag == "#text":
            letters = len("".join(element.text.split()))
            return letters, letters * article
        element.aside = element.tag in SIDE_ELEMENTS and not (article and element.tag == "header")
        if element.aside:
            return 0, 0
        article = article or element.tag in ("article", "main")
        letters = in_articles = 0
        for child in element.children:
            more, more_in_articles = measure(child, article)
            letters, in_articles = letters + more, in_articles + more_in_articles
        sizes[id(element)] = letters, in_articles
        return letters, in_articles

    def mark(element: Element) -> None:
        for child in element.children:
            if child.tag == "#text" or child.aside:
                continue
            if child.names and child.tag not in ("html", "body"):
                sides = {side_word(name) for name in child.names.split()} - {""}
                if child.tag in ("article", "main"):
                    sides &= COMMENTS
                letters, in_articles = sizes[id(child)]
                most = 2 * letters > total and (in_articles or not total_in_articles)
                child.aside = bool(sides & COMMENTS or sides and not most)
            if not child.aside:
                mark(child)

    total, total_in_articles = measure(page, False)
    mark(page)


class Wrapper:
    """One element of the expression: its parts in order, and how pages differ in it."""

    __slots__ = ("tag", "names", "seen", "met", "optional", "repeated", "text", "content", "slot", "parts")

    def __init__(self, tag: str, names: str):
        self.tag, self.names = tag, names
        self.seen = self.met = 0
        self.optional = self.repeated = self.slot = False
        self.text = ""
        self.content: int | None = None
        self.parts: dict[tuple[str, str], Wrapper] = {}

    def align(self, element: Element) -> int:
        """Widen the expression until it fits ``element`` too; returns a hash of what the element holds."""
        if element.tag == "#text":
            self.text = " ".join(element.text.split())
            return hash(self.text)
        order = {key: place for place, key in enumerate(self.parts)}
        contents: dict[tuple[str, str], list[int]] = {}
        last = -1
        for child in element.children:
            part = self.parts.get(child.key)
            if part is None:
                part = self.parts[child.key] = Wrapper(*child.key)
                part.optional = self.seen > 0  # earlier pages lack it
                order[child.key] = len(order)
            if order[child.key] <= last:
                part.repeated = True  # another round of the group from here on
            last = order[child.key]
            contents.setdefault(child.key, []).append(part.align(child))
        for key, part in self.parts.items():
            if key in contents:
                content = hash(tuple(contents[key]))
                part.slot |= part.content is not None and part.content != content
                part.content = content
                part.met += 1
            else:
                part.optional = True
        self.seen += 1
        return hash(tuple((key, *found) for key, found in contents.items()))

    def is_fixed(self) -> bool:
        """Whether this is a block of the site: the same on all pages that have it, headings aside."""
        return not self.slot and self.met >= FIXED_PAGES and self.tag in BLOCKS and self.tag not in HEADINGS

    def pattern(self) -> str:
        """The expression as text, with ``?`` for optional parts, ``+`` for repeated ones and ``*`` for slots."""
        if self.tag == "#text":
            own = "*" if self.slot else self.text
        else:
            own = f"<{self.tag}>" + "".join(part.pattern() for part in self.parts.values()) + f"</{self.tag}>"
        mark = "+" * self.repeated + "?" * self.optional
        return f"({own}){mark}" if mark else own


def infer(pages: list[Element]) -> Wrapper:
    """The wrapper that fits all pages; copies of a page count once."""
    wrapper, known = Wrapper("#page", ""), set()
    for page in pages:
        content = page.content()
        if content not in known:
            known.add(content)
            wrapper.align(page)
    return wrapper


def extract(page: Element, wrapper: Wrapper) -> str:
    """Text blocks of a page, one on a line, with single blanks inside.

    Blocks of the site are left out, unless they are nearly all of the page.
    """
    blocks, site, words = [], set(), []

    def end_block(fixed: bool) -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            if fixed:
                site.add(len(blocks))
            blocks.append(text)
        words.clear()

    def walk(element: Element, part: Wrapper, fixed: bool) -> None:
        if element.tag == "#text":
            words.append(element.text)
            return
        around, fixed = fixed, fixed or part.is_fixed()
        if element.aside:
            end_block(around)
            return
        if element.tag == "br":
            words.append(" ")
        if element.tag in BLOCKS:
            end_block(around)
        for child in element.children:
            walk(child, part.parts[child.key], fixed)
        if element.tag in BLOCKS:
            end_block(fixed)

    walk(page, wrapper, False)
    end_block(False)
    own = [text for place, text in enumerate(blocks) if place not in site]
    if 10 * sum(map(len, own)) < sum(map(len, blocks)):
        own = blocks
    return "\n".join(own)


def main_text(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    Pages without a host share wrappers with each other.  Null and empty pages,
    and those without main text, have an empty text.  Repeated rows are
    extracted separately.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         url_host(F.col("url")).alias("host"))
    hosts = saved(keyed.groupBy("host").agg(F.ceil(F.count("*") / group_pages).alias("groups")), "host-groups")
    grouped = keyed.join(broadcast_if_small(hosts, hosts.count()), "host").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.col("groups")))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches, "html") for row in batch.to_pylist())
        for _, group in groupby(rows, key=lambda row: (row["host"], row["part"])):
            found = [(row["page_id"], row["url"], parse(row["html"])) for row in group]
            wrapper = infer([page for _, _, page in found])
            texts = [extract(page, wrapper) for _, _, page in found]
            yield pa.RecordBatch.from_pydict({
                "page_id": pa.array([page_id for page_id, _, _ in found], pa.int64()),
                "url": pa.array([url for _, url, _ in found], pa.string()),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return grouped.select(F.col("page_id").cast("long"), "url", "html", "host", "part").repartition("host", "part") \
        .sortWithinPartitions("host", "part").mapInArrow(
            extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(Tables(spark, tables_dir).read("pages"))
