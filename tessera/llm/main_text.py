"""Main text of web pages by composite text density.

A page is read as a tree of block elements. Each has a density: its characters per tag, lowered when much of them is link
text. The subtree whose children's densities add up highest lies in the article, which is all of the article or main element around it
or, on pages without one, everything but lists of links. The lowest density on the way from there to the body is a threshold,
and every other branch that reaches it adds its own densest subtree. Elements that are never article text (menus, forms, scripts
and the like, by tag, role or class) are left out first.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_NEVER_TEXT = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_BOILERPLATE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "promoted", "related", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_ARTICLE = {"article", "main"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
# An opening tag ends an open element of these kinds, as browsers do when the end tag is missing.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
         "th": {"td", "th", "p"}, "option": {"option"}}


@dataclass
class Block:
    """A block element: sums over its subtree, and its own text pieces by their place in the page."""

    tag: str
    parent: int
    skipped: bool
    named: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    link_tags: int = 0
    own_chars: int = 0
    own_link_chars: int = 0
    texts: list[tuple[int, str]] = field(default_factory=list)


def page_blocks(page: str) -> list[Block]:
    """The page's block elements, parents before children."""
    blocks, at, place, in_link = [Block("body", -1, False)], 0, 0, False
    here = 0
    # The open elements of each kind, outermost first. Blocks are numbered in page order, so inner ones have higher numbers.
    opened: dict[str, list[int]] = defaultdict(list)

    def add(text: str) -> None:
        nonlocal place
        place += 1
        if text and not blocks[here].skipped:
            text = html.unescape(text) if "&" in text else text
            size = len(text) - text.count(" ")
            blocks[here].texts.append((place, text))
            blocks[here].own_chars += size
            blocks[here].own_link_chars += size * in_link

    def close(tags: set[str], past: set[str]) -> None:
        """Close the innermost open element of these kinds, unless one of ``past`` lies between."""
        nonlocal here
        node, barrier = (max((opened[t][-1] for t in kinds if opened[t]), default=0) for kinds in (tags, past))
        if node > barrier:
            while here != blocks[node].parent:
                opened[blocks[here].tag].pop()
                here = blocks[here].parent

    end = 0
    while token := _TOKEN.search(page, at):
        add(page[end : token.start()])
        at = end = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not token["end"]
                blocks[here].link_tags += in_link
                blocks[here].tags += in_link
            continue
        add(" ")
        in_link = False
        if token["end"]:
            close({tag}, set())
        elif tag in _RAW:
            closing = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
            at = end = closing.end() if closing else len(page)
        elif tag not in _EMPTY:
            close({"p"}, {"table", "td", "li"}) if tag not in _ENDS else close(_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
            blocks.append(Block(tag, here, blocks[here].skipped or _never_text(tag, opened), _boilerplate_name(token["attributes"])))
            here = len(blocks) - 1
            opened[tag].append(here)
    add(page[end:])
    _skip_by_name(blocks)
    for block in reversed(blocks):
        block.chars += block.own_chars
        block.link_chars += block.own_link_chars
        if block.parent >= 0 and not block.skipped:
            up = blocks[block.parent]
            up.chars, up.link_chars, up.tags, up.link_tags = (
                up.chars + block.chars, up.link_chars + block.link_chars, up.tags + block.tags, up.link_tags + block.link_tags
            )
    return blocks


def _never_text(tag: str, opened: dict[str, list[int]]) -> bool:
    if tag == "header":  # the header of an article holds its headline
        return not any(opened[t] for t in _ARTICLE)
    return tag in _NEVER_TEXT


def _boilerplate_name(attributes: str) -> bool:
    if not attributes:
        return False
    names = " ".join(n for found in _NAMES.findall(attributes) for n in found).lower()
    return any(part in _BOILERPLATE for part in re.split(r"[^a-z]+", names))


def _skip_by_name(blocks: list[Block]) -> None:
    """Skip what is named like boilerplate, but nothing that the page's article lies in.

    Wrappers of whole pages have names like "has-sidebar" too. The page's articles are those inside the fewest blocks with such names, so
    related articles and comments stay out. Without any, a block with most of the text that is not links is taken for one.
    """
    if not any(b.named for b in blocks):
        return
    around, plain = [0] * len(blocks), [b.own_chars - b.own_link_chars for b in blocks]
    for i, b in enumerate(blocks[1:], 1):
        around[i] = around[b.parent] + (b.named and b.tag not in _ARTICLE)
    for i in range(len(blocks) - 1, 0, -1):
        plain[blocks[i].parent] += plain[i]
    articles = [i for i, b in enumerate(blocks) if plain[i] and (b.tag == "main" or b.tag == "article" and not b.named)]
    fewest = min((around[i] for i in articles), default=0)
    needed = set() if articles else {i for i, n in enumerate(plain) if 2 * n > plain[0]}
    for i in articles:
        while around[i] and around[i] <= fewest and i not in needed:
            needed.add(i)
            i = blocks[i].parent
    for i, b in enumerate(blocks[1:], 1):
        b.skipped = b.skipped or blocks[b.parent].skipped or (b.named and b.tag not in _ARTICLE and i not in needed)


def densities(blocks: list[Block]) -> list[float]:
    """Characters per tag of each block, adjusted by the share of link text in it and in the page."""
    page_links = blocks[0].link_chars / max(1, blocks[0].chars)
    found = []
    for b in blocks:
        if b.skipped or not b.chars:
            found.append(0.0)
            continue
        base = math.log(b.chars / max(1, b.chars - b.link_chars) * b.link_chars + page_links * b.chars + math.e)
        adjusted = b.chars / max(1, b.link_chars) * b.tags / max(1, b.link_tags)
        found.append(b.chars / b.tags * math.log(max(1.0, adjusted) + 1) / math.log(base + 1))
    return found


def main_text(page: str | None) -> str:
    """The article's text: white space as single blanks, blocks in page order; empty when there is none."""
    blocks = page_blocks(page or "")
    density = densities(blocks)
    # A block's own text counts like one more child.
    sums = [float(b.own_chars) for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        sums[blocks[i].parent] += density[i]
    best = list(range(len(blocks)))
    for i in range(len(blocks) - 1, 0, -1):
        up = blocks[i].parent
        if not blocks[i].skipped and sums[best[i]] > sums[best[up]]:
            best[up] = best[i]
    path = [best[0]]
    while path[-1] > 0:
        path.append(blocks[path[-1]].parent)
    threshold = min(density[i] for i in path)
    marked = {best[i] for i, b in enumerate(blocks) if density[i] >= threshold and not b.skipped}
    article = next((i for i in reversed(path) if blocks[i].tag in _ARTICLE), None)
    above = set() if article is not None else set(path[1:])
    kept, texts = [], []
    for i, b in enumerate(blocks):
        # The article's other parts stand beside it; where no tag tells it apart, all but lists of links belongs to it.
        beside = b.parent in above or (article is not None and b.tag in _ARTICLE and b.parent == blocks[article].parent)
        part = i == article or (beside and i not in above and 2 * b.link_chars <= b.chars)
        kept.append(not b.skipped and (i in marked or part or (b.parent >= 0 and kept[b.parent])))
        texts += b.texts if kept[i] or (i in above and 2 * b.own_link_chars <= b.own_chars) else []
    return " ".join("".join(t for _, t in sorted(texts)).split())


@F.pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; a null or empty page has an empty text. Repeated rows are treated one by one. Other columns are not read."""
    return pages.select("page_id", "url", main_text_of(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages", "page_id", "url", "html"))
