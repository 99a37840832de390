"""Main text of web pages, with the templates of their sites removed.

A subtree that recurs on pages of one host with different articles belongs to
the site, not to the page.  Each task hashes the element subtrees of its pages,
Spark counts them per host, and the frequent ones are cut from every page.  In a
marked article only what always opens or closes it can be a template: a heading
or sentence between others is the author's, however often it recurs.  What marks
itself as a menu, form, advert or comment goes by its tag or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import pages, stored
from tidysignal.llm.urls import url_host

# A subtree is a template when it stands beside so many different articles of a host, however large the host is.
LEAST_ARTICLES = 5
LONG_BLOCK = 80  # characters; pages are different articles when blocks of this length differ

MAIN = {"article", "main"}
WHOLE = MAIN | {"html", "body"}  # what their classes say is about the page
# Blocks that can be a template.  Items and cells count with their list or table: "Salt" recurs in many recipes.
BOXES = {"div", "section", "ul", "ol", "dl", "table", "figure", "fieldset", "details", "center", "p", "h1", "h2", "h3", "h4", "h5", "h6",
         "pre", "blockquote", "address", "header", "hgroup"}
NEVER_TEXT = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "noscript"}
# Elements whose content is no markup and no text of the page.
RAW = ("script", "style", "template", "svg", "iframe", "textarea", "object", "canvas", "math")
SEPARATORS = {"li", "dt", "dd", "tr", "td", "th", "hr", "figcaption", "caption", "summary", "body", "html", "title", "legend"}
INLINE = {"span", "a", "label", "button", "select", "noscript"}  # these can stand in a paragraph, others end it
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies",
               "consent", "gdpr", "notice", "newsletter", "subscribe", "signup", "sidebar", "menu", "nav", "navbar", "navigation",
               "breadcrumb", "breadcrumbs", "comment", "comments", "disqus", "related", "share", "social", "footer", "popup", "modal",
               "toolbar", "widget", "complementary", "contentinfo", "search", "login", "pagination"}
HEADER_WORDS = {"header", "masthead", "topbar"}
# Words that may stand beside those in a name: "cookie-bar" is one, "has-sidebar" or "post-comments-open" says something else.
PART_WORDS = {"area", "bar", "box", "buttons", "form", "icons", "links", "list", "posts", "section", "site"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW)})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)",
    re.S | re.I,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+")


def never_text(tag: str, attrs: str, in_main: bool) -> bool:
    """Whether an element holds no article text by its tag, or is hidden."""
    if tag in NEVER_TEXT or (tag == "header" and not in_main):
        return True
    return bool(attrs) and tag not in WHOLE and HIDDEN.search(attrs) is not None


def named_aside(tag: str, attrs: str, in_main: bool) -> bool:
    """Whether a whole class, id or role of an element names something beside the article."""
    if not attrs or tag in WHOLE:
        return False
    names = ASIDE_WORDS if in_main else ASIDE_WORDS | HEADER_WORDS
    for marks in MARKS.finditer(attrs):
        for name in (marks[1] or marks[2] or marks[3] or "").split():
            words = {w.lower() for w in WORDS.findall(name)}
            if words & names and words <= names | PART_WORDS:
                return True
    return False


def says_aside(tag: str, attrs: str) -> bool:
    return bool(attrs) and (never_text(tag, attrs, True) or named_aside(tag, attrs, True))


class Page:
    """Text blocks of a page in order, each with the subtrees that hold it; only the article's if one is marked."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, tuple[int, ...], bool]] = []
        self.boxes: list[tuple[int, int]] = []  # where the subtree of each box starts and ends
        self.articles: set[int] = set()  # boxes that are an article or main element
        self.named: set[int] = set()  # boxes named as something beside the article
        self.html = html
        stack: list[tuple[str, int, bool, bool]] = []  # tag, its box or -1, set aside, inside the article
        held: list[str] = []
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at and not (stack and stack[-1][2]):
                held.append(html[at : token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
            tracked = tag in BOXES or tag in MAIN or tag in NEVER_TEXT
            if not tracked and tag not in SEPARATORS:
                if tag == "br":
                    held.append(" ")
                elif tag and not token["end"] and says_aside(tag, token["attrs"]) and not token["attrs"].endswith("/"):
                    tracked = tag in ("span", "a", "label")
                if not tracked and not (token["end"] and any(s[0] == tag for s in stack)):
                    continue
            self._close_block(held, stack)
            if token["end"]:
                self._end(stack, tag, at)
                continue
            if tag not in INLINE:
                self._end(stack, "p", token.start(), INLINE)
            if tracked or tag in SEPARATORS and says_aside(tag, token["attrs"]):
                _, _, aside, in_main = stack[-1] if stack else ("", -1, False, False)
                named = named_aside(tag, token["attrs"], in_main)
                box = -1
                if tag in BOXES or tag in MAIN or named:
                    box = len(self.boxes)
                    self.boxes.append((token.start(), len(html)))
                    if named:
                        self.named.add(box)
                    if tag in MAIN:
                        self.articles.add(box)
                stack.append((tag, box, aside or never_text(tag, token["attrs"], in_main), in_main or tag in MAIN))
        if not (stack and stack[-1][2]):
            held.append(html[at:])
        self._close_block(held, stack)
        if self.named:
            self._set_named_aside()
        if any(in_main for _, _, in_main in self.blocks):
            self.blocks = [b for b in self.blocks if b[2]]

    def _end(self, stack: list, tag: str, at: int, within: set[str] | None = None) -> None:
        """End the innermost open ``tag`` and all in it, if only elements of ``within`` are open in it."""
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == tag:
                for _, box, _, _ in stack[depth:]:
                    if box >= 0:
                        self.boxes[box] = (self.boxes[box][0], at)
                del stack[depth:]
                break
            if within is not None and stack[depth][0] not in within:
                break

    def _close_block(self, held: list[str], stack: list) -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            self.blocks.append((text, tuple(s[1] for s in stack if s[1] >= 0), bool(stack) and stack[-1][3]))

    def _set_named_aside(self) -> None:
        """Drop the named boxes, but not one with most of the page's text unless an article stands beside it."""
        size = dict.fromkeys(self.named, 0)
        for text, boxes, _ in self.blocks:
            for box in self.named.intersection(boxes):
                size[box] += len(text)
        total = sum(len(text) for text, _, _ in self.blocks)
        gone = {box for box, own in size.items() if 2 * own <= total or self._article_beside(box)}
        self.blocks = [b for b in self.blocks if gone.isdisjoint(b[1])]

    def _article_beside(self, named: int) -> bool:
        around = next(set(boxes[: boxes.index(named)]) for _, boxes, _ in self.blocks if named in boxes)
        others = (set(boxes) - around for _, boxes, _ in self.blocks if named not in boxes)
        return any(own & self.articles and not own & self.named for own in others)

    def subtrees(self) -> dict[int, int]:
        """Hash of each box that holds text."""
        held = {box for _, boxes, _ in self.blocks for box in boxes}
        return {box: xxhash.xxh64_intdigest(self.html[slice(*self.boxes[box])]) - (1 << 63) for box in held}

    def within_article(self) -> set[int]:
        """Boxes of a marked article that hold neither its first nor its last block."""
        if not self.blocks or not self.blocks[0][2]:
            return set()
        return {box for _, boxes, _ in self.blocks for box in boxes}.difference(self.blocks[0][1], self.blocks[-1][1])

    def article(self) -> int:
        """Hash of the page's long blocks: equal for copies of an article that differ in a date, a counter or a list of links."""
        least = min(LONG_BLOCK, max((len(text) for text, _, _ in self.blocks), default=0) / 2)
        return xxhash.xxh64_intdigest("\n".join(text for text, _, _ in self.blocks if len(text) >= least)) - (1 << 63)

    def text(self, templates: set[int] = frozenset()) -> str:
        """The blocks outside the given subtrees, joined by line ends."""
        gone = {box for box, own in self.subtrees().items() if own in templates} if templates else ()
        return "\n".join(text for text, boxes, _ in self.blocks if not gone or gone.isdisjoint(boxes))


def site_templates(table: DataFrame, html: str, url: str, key: str) -> DataFrame:
    """(key, templates): for pages with site templates, the hashes of these subtrees.  Pages without a host share none."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, trees, within = [], [], []
            for body in batch.column(2):
                page = Page(body.as_py() or "")
                found, inner = page.subtrees(), page.within_article()
                articles.append(page.article())
                trees.append(list(set(found.values())))
                within.append(list({found[box] for box in inner}))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (trees, within)]
            columns = [batch.column(0), batch.column(1), pa.array(articles, pa.int64()), *lists]
            yield pa.record_batch(columns, names=["key", "host", "article", "trees", "within"])

    source = table.select(F.col(key).alias("key"), url_host(url).alias("host"), F.col(html).alias("html")).where("host <> ''")
    kind = source.schema["key"].dataType.simpleString()
    found = stored(source.mapInArrow(hashed, f"key {kind}, host string, article long, trees array<long>, within array<long>"), "subtrees")
    trees = found.select("host", "article", "within", F.explode("trees").alias("tree"))
    trees = trees.groupBy("host", "tree", "article").agg(F.max(F.array_contains("within", F.col("tree"))).alias("within"))
    common = trees.groupBy("host", "tree").agg(F.count("*").alias("n"), F.max("within").alias("within"))
    common = common.where((F.col("n") >= LEAST_ARTICLES) & ~F.col("within")).select("host", "tree")
    held = found.select("key", "host", F.explode("trees").alias("tree")).join(common, ["host", "tree"])
    return stored(held.groupBy("key").agg(F.collect_set("tree").alias("templates")), "site-templates")


def extract_text(table: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per row of ``table``: key, url and the page's main ``text``.

    Null or empty html gives an empty text.  Templates are looked up by key;
    rows without one keep theirs, rows that repeat one share them.
    """
    templates = site_templates(table, html, url, key).withColumnRenamed("key", "__key")
    source = table.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    source = source.join(templates, F.col("key") == F.col("__key"), "left").select("key", "url", "html", "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            texts = [Page(body).text(set(trees or ())) if body else "" for body, trees in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(extract, f"key {kind}, url string, text string").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract_text(pages(spark, tables_dir))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
