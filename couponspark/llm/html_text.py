"""Main text of web pages, without the template their site repeats.

Every element subtree that could be a widget of the site is hashed; Spark
counts per host on how many pages of different text each hash occurs, and
subtrees found on many of them are deleted. Elements that never hold article
text (menus, footers, adverts, forms, comments) are left out while parsing,
but never an article or main part, nor a form around the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from couponspark.llm.storage import corpus_table, slices, stored

MIN_PAGES = 5
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
NEVER_TEXT = {
    "head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "menu", "dialog", "button", "select",
    "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "map",
}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "td", "th", "br", "wbr", "img",
}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "tr", "caption", "figcaption"}
CLOSED_BY_BLOCK = {"p"}
SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LIST_LIMITS = {"ul", "ol", "dl", "table"}
# Classes, ids and roles of parts of a page other than its article, also joined: cookie-banner or site-footer, but not has-sidebar.
_PART = (
    r"(?:ad|ads|advert|adverts|advertisement|advertising|banner|sponsor|sponsored|promo|cookie|cookies|consent|gdpr|"
    r"notice|notices|alert|popup|modal|newsletter|subscribe|signup|nav|navbar|navigation|menu|breadcrumb|breadcrumbs|sidebar|footer|"
    r"masthead|disqus|share|sharing|social|related|recommended|pagination|search|login|contentinfo|complementary)"
)
_PLACE = r"(?:site|page|post|article|entry|top|bottom|left|right|primary|secondary)"
_KIND = r"(?:area|bar|block|box|buttons|container|form|icons|item|items|links|list|message|posts|section|slot|text|widget|widgets|wrap|wrapper)"
# Anything called after comments belongs to readers: comment-list, comments-area.
BOILERPLATE = re.compile(rf"(?<!\S)(?:comments?(?:[_-]\S*)?|(?:{_PLACE}[_-]+)*{_PART}(?:[_-]+(?:{_PART}|{_KIND}))*)(?!\S)")
COMMENTS = re.compile(r"(?<!\S)comments?(?:[_-]\S*)?(?!\S)")
# The article itself is often called so, beside names for what it also holds: post share.
ARTICLE = re.compile(r"(?<!\S)(?:post|article|entry|hentry|story)(?!\S)")
# An element with such a heading can be the article, whatever its name; so can a form around the page.
HEADINGS = {"h1", "h2"}
# Why an element's text is left out: only for its name, which an article inside it overrules, or for good.
BY_NAME, FOR_GOOD = 1, 2
# An article inside an element that is left out by name may be a reader's comment; others come first.
DOUBTFUL, CERTAIN = 1, 2


class _Page(HTMLParser):
    """Collects text blocks, and the containers that hold them, from one page."""

    def __init__(self, by_name: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.stack: list[tuple[str, int, int, int, int]] = []  # tag, container, skipped, inside an article, form
        self.blocks: list[tuple[str, int, int, int]] = []
        self.forms: list[bool] = []  # whether each is only the frame of an article
        self.has_heading = False
        self.parents: list[int] = []
        self.text: list[str] = []

    def _top(self) -> tuple[str, int, int, int, int]:
        return self.stack[-1] if self.stack else ("", -1, 0, 0, -1)

    def end_block(self) -> None:
        if self.text:
            words = "".join(self.text).split()
            self.text = []
            if words:
                _, container, _, article, form = self._top()
                self.blocks.append((" ".join(words), container, article, form))

    def _close_open(self, tag: str) -> None:
        """Closes elements whose end tag may be left out before `tag`."""
        if tag not in INLINE:
            for k in range(len(self.stack) - 1, -1, -1):
                if self.stack[k][0] in CLOSED_BY_BLOCK:
                    del self.stack[k:]
                    break
                if self.stack[k][0] not in INLINE:
                    break
        same = SAME_LEVEL.get(tag)
        for k in range(len(self.stack) - 1, -1, -1) if same else ():
            if self.stack[k][0] in same:
                del self.stack[k:]
                if tag != "tr":
                    break
            elif self.stack[k][0] in LIST_LIMITS:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                self.text.append(" ")
        else:
            self.end_block()
        self._close_open(tag)
        if tag in VOID:
            return
        _, container, skipped, article, form = self._top()
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower()
        hidden = "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        is_main = tag in ("article", "main") or "main" == (named.get("role") or "").lower()
        off = FOR_GOOD if tag in NEVER_TEXT or hidden or (tag == "header" and not article) else 0
        if is_main:
            if not article:
                article = DOUBTFUL if skipped else CERTAIN
                skipped = 0 if skipped == BY_NAME else skipped
            if form >= 0 and not skipped:
                self.forms[form] = True
        elif not off and self.by_name and tag not in ("html", "body") and names.strip() and BOILERPLATE.search(names):
            off = 0 if ARTICLE.search(names) and not COMMENTS.search(names) else BY_NAME
        if tag == "form" and (form < 0 or article):
            self.forms.append(False)
            form = len(self.forms) - 1
        if tag in HEADINGS and not skipped:
            self.has_heading = True
            if form >= 0 and not article:
                self.forms[form] = True
        if off and not skipped and tag in INLINE:
            self.text.append(" ")
        if not off and not skipped and not is_main and tag not in INLINE and tag not in ("html", "body"):
            if not (article and tag in PARAGRAPHS):
                self.parents.append(container)
                container = len(self.parents) - 1
        self.stack.append((tag, container, max(skipped, off), article, form))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash of <div/>

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                if any(t not in INLINE for t, *_ in self.stack[k:]):
                    self.end_block()
                del self.stack[k:]
                return

    def handle_data(self, data: str) -> None:
        if not self._top()[2]:
            self.text.append(data)


def _read_page(html: str, by_name: bool) -> tuple[_Page, list[tuple[str, int, int, int]]]:
    """The parsed page and its text blocks, without those of forms that do not frame an article."""
    page = _Page(by_name)
    page.feed(html)
    page.close()
    page.end_block()
    return page, [b for b in page.blocks if b[3] < 0 or page.forms[b[3]]]


def parse_page(html: str | None) -> dict:
    """Text blocks of a page in order, the container of each, and every container's parent and content hash.

    Where the page marks an article or main part, only the blocks inside it are taken. Where the names of
    its elements would leave nothing, they are ignored if the page has a heading; one that holds only a
    notice has no text.
    """
    page, blocks = _read_page(html or "", True)
    if not blocks:
        page, blocks = _read_page(html or "", False)
        blocks = blocks if page.has_heading else []
    blocks = [b for b in blocks if b[2] == CERTAIN] or blocks
    sums = [0] * len(page.parents)
    for text, container, *_ in blocks:
        if container >= 0:
            sums[container] = crc32(text.encode("utf-8", "replace"), sums[container] + 1)
    for k in range(len(sums) - 1, -1, -1):  # a parent comes before its children
        if sums[k] and page.parents[k] >= 0:
            sums[page.parents[k]] = crc32(sums[k].to_bytes(8, "little"), sums[page.parents[k]] + 1)
    return {
        "blocks": [b[0] for b in blocks], "containers": [b[1] for b in blocks], "parents": page.parents, "subtrees": sums,
        "content": crc32("\n".join(b[0] for b in blocks).encode("utf-8", "replace")),
    }


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in slices(batches):
        parsed = pd.DataFrame([parse_page(h) for h in pages["html"]], columns=["blocks", "containers", "parents", "subtrees", "content"])
        yield pd.concat([pages[["page_id", "url"]].reset_index(drop=True), parsed], axis=1)


def join_blocks(blocks: list[str], containers: list[int], parents: list[int], subtrees: list[int], template: set[int]) -> str:
    """The blocks outside every subtree of the template, one to a line."""
    gone = [False] * len(parents)
    for k, parent in enumerate(parents):
        gone[k] = subtrees[k] in template or (parent >= 0 and gone[parent])
    return "\n".join(b for b, c in zip(blocks, containers, strict=True) if c < 0 or not gone[c])


@F.pandas_udf(StringType())
def _remaining_text(blocks: pd.Series, containers: pd.Series, parents: pd.Series, subtrees: pd.Series, template: pd.Series) -> pd.Series:
    rows = zip(blocks, containers, parents, subtrees, template, strict=True)
    return pd.Series([join_blocks(b, c, p, s, set(t) if t is not None else set()) for b, c, p, s, t in rows], dtype="object")


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    A subtree is template where at least `min_pages` pages of its host with different texts hold it;
    copies of one page count once and so do not make its text a template. Paragraphs inside an
    article are never taken for template. Null or empty html gives an empty text; a null url is a
    host of its own. Every input row gives one row, repeated rows included.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/]*://([^/?#]*)", 1))
    schema = (
        f"page_id {dict(pages.dtypes)['page_id']}, url string, blocks array<string>, containers array<int>, parents array<int>, "
        "subtrees array<bigint>, content bigint"
    )
    parsed = pages.select("page_id", "url", "html").mapInPandas(_parse_batches, schema)
    parsed = stored(parsed.select("*", host.alias("host"), F.monotonically_increasing_id().alias("row_id")), "parsed-pages")

    held = parsed.select("row_id", "host", "content", F.explode(F.array_distinct("subtrees")).alias("subtree")).where("subtree != 0")
    template = held.groupBy("host", "subtree").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= min_pages)
    per_page = held.join(template, ["host", "subtree"], "left_semi").groupBy("row_id").agg(F.collect_list("subtree").alias("template"))
    # With its size known, Spark moves the page texts only where many pages hold template.
    per_page = stored(per_page, "page-templates")
    text = _remaining_text("blocks", "containers", "parents", "subtrees", "template")
    texts = parsed.join(per_page, "row_id", "left").select("page_id", "url", text.alias("text"))
    return texts.select("*", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(corpus_table(spark, tables_dir, "pages"))
