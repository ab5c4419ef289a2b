"""Main text of web pages by tag-path ratios.

A page is a row of blocks, each under a path of tags. Articles put long, punctuated blocks under few
paths; menus and footers put short ones under others. For each path, text length and punctuation per
block are taken together, smoothed over the page, fused and held against a threshold. The innermost
element around all blocks so chosen is the article, or the one around it if that is only a part, such as
a list; its other blocks belong to it unless they are marked as something else.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txsieve.sources.tables import table_path

RESULT = "page_id long, url string, text string, n_chars long"

#: A comment, an element whose content isn't text of the page, or a tag with its name and attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|object|svg|math|select|textarea|button|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr"}
#: Open elements that end where another begins, if no element of HOLDERS is in between. All others end a paragraph.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = BLOCKS - set(ENDS)
#: Elements that are parts of an article, never all of it, and those that hold it whole.
PARTS = set("blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section summary table tbody tfoot thead tr ul".split())
WHOLE = {"article", "main"}
#: Elements that aren't part of an article, and words in class, id or role of others that aren't.
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
OTHER_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header"
    r"|masthead|menu|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-]|\d)",
    re.IGNORECASE,
)
#: Elements around a whole page or article: such words in their names tell of what is inside or beside it.
PAGE_TAGS = {"html", "body", *WHOLE}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Names of what readers add below an article. It is left out however long it is.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-]|\d)", re.IGNORECASE)
QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=/])", re.IGNORECASE)
NOT_SHOWN = re.compile(r"""\bstyle\s*=\s*["'][^"']*\bdisplay\s*:\s*none\b""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")

#: Share of a block's own score in its smoothed one; its neighbours have the rest.
OWN_WEIGHT = 0.6
#: Paths are chosen from this share of the page's mean score on.
LEAST_SCORE = 0.5


class Block(NamedTuple):
    text: str
    element: int
    linked: int


@dataclass
class Page:
    """Texts between tags of block elements, and these elements in the order in which they begin.

    Element 0 is the page. Each has its ``parent``, tag ``name``, the number of its tag ``path``, and whether
    it is marked as ``other`` than the article.
    """

    blocks: list[Block] = field(default_factory=list)
    parent: list[int] = field(default_factory=lambda: [0])
    name: list[str] = field(default_factory=lambda: [""])
    path: list[int] = field(default_factory=lambda: [0])
    other: list[bool] = field(default_factory=lambda: [False])

    def within(self, own: list[int]) -> list[int]:
        """For each element, the sum of ``own`` over it and all elements in it."""
        total = list(own)
        for element in range(len(total) - 1, 0, -1):
            total[self.parent[element]] += total[element]
        return total

    def around(self, own: list[bool]) -> list[bool]:
        """For each element, whether ``own`` holds for it or an element around it."""
        found = list(own)
        for element in range(1, len(found)):
            found[element] = found[element] or found[self.parent[element]]
        return found


def hidden(attributes: str) -> bool:
    return bool(attributes) and bool(HIDDEN.search(QUOTED.sub("", attributes)) or NOT_SHOWN.search(attributes))


def read_page(html_text: str) -> Page:
    """The blocks of a page, with all white space in one as single spaces."""
    page, pending, linked = Page(), [], 0
    stack, still_open, paths = [0], Counter(), {}
    in_link, unseen = False, ""
    named: dict[int, bool] = {}

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pending)).split())
        if text:
            page.blocks.append(Block(text, stack[-1], min(linked, len(text))))
        pending.clear()
        linked = 0

    def close(names: set[str], until: set[str] = frozenset()) -> None:
        if not any(still_open[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            name = page.name[stack[i]]
            if name in names:
                still_open.subtract(page.name[element] for element in stack[i:])
                del stack[i:]
                return
            if name in until:
                return

    at = 0
    for tag in MARKUP.finditer(html_text):
        text = "" if unseen else html_text[at : tag.start()]
        pending.append(text)
        linked += len(text) * in_link
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in BLOCKS:
            unseen = ""
            finish()
            if tag["close"]:
                close({name})
            elif name not in VOID:
                close(ENDS.get(name, {"p"}), until=HOLDERS)
                marks = " ".join("".join(x) for x in NAMED.findall(tag["attributes"]))
                if name not in PAGE_TAGS and OTHER_WORDS.search(marks):
                    named[len(page.name)] = bool(READERS.search(marks))
                page.parent.append(stack[-1])
                page.name.append(name)
                page.path.append(paths.setdefault((page.path[stack[-1]], name), len(paths) + 1))
                page.other.append(name in OTHER_TAGS or hidden(tag["attributes"]))
                stack.append(len(page.name) - 1)
                still_open[name] += 1
        elif unseen:
            unseen = "" if tag["close"] and name == unseen else unseen
        elif name == "a":
            in_link = not tag["close"]
        elif name == "br":
            pending.append(" ")
        elif name and not tag["close"] and hidden(tag["attributes"]):
            unseen = name  # up to its end, or the next block
    pending.append("" if unseen else html_text[at:])
    finish()
    page.other = page.around(page.other)
    if named:
        for element in set(named) - wrappers(page, named):
            page.other[element] = True
        page.other = page.around(page.other)
    return page


def wrappers(page: Page, named: dict[int, bool]) -> set[int]:
    """Those of the ``named`` elements that hold most of the page's punctuated text, in more than one block.

    An element beside an article or main element is never one, nor one for readers' comments.
    """
    size, count = ([0] * len(page.name) for _ in range(2))
    for b in page.blocks:
        if not page.other[b.element] and PUNCTUATION.search(b.text):
            size[b.element] += len(b.text) - b.linked
            count[b.element] += 1
    size, count = page.within(size), page.within(count)
    whole = [name in WHOLE for name in page.name]
    holds, inside = page.within([int(x) for x in whole]), page.around(whole)
    large = {e for e in named if 2 * size[e] > size[0] and count[e] > 1}
    return {e for e in large if holds[e] or not named[e] and (inside[e] or not holds[0])}


def scores(page: Page) -> list[float]:
    """Smoothed score of each block's path: text per block, more with punctuation, less with links."""
    sums = defaultdict(Counter)
    for b in page.blocks:
        sums[page.path[b.element]].update(blocks=1, text=len(b.text) - b.linked, marks=len(PUNCTUATION.findall(b.text)))
    of_path = {path: x["text"] / x["blocks"] * (1 + x["marks"] / x["blocks"]) for path, x in sums.items()}
    raw = [0.0 if page.other[b.element] else of_path[page.path[b.element]] for b in page.blocks]
    sides = [(before + after) / 2 for before, after in zip([0.0, *raw], [*raw[1:], 0.0])]
    return [OWN_WEIGHT * own + (1 - OWN_WEIGHT) * side for own, side in zip(raw, sides)]


def article_element(page: Page, chosen: list[Block]) -> int:
    """The innermost element that holds the ``chosen`` blocks and isn't a mere part of an article; 0 is the page."""
    own = [0] * len(page.name)
    for b in chosen:
        own[b.element] += 1
    common = max(e for e, n in enumerate(page.within(own)) if n == len(chosen))
    whole = common
    while whole and page.name[whole] not in WHOLE:
        whole = page.parent[whole]
    if whole:
        return whole
    article = page.parent[common] if len(chosen) == 1 else common  # a single block stands for the element around it
    while page.name[article] in PARTS:
        article = page.parent[article]
    return article


def main_text(html_text: str) -> str:
    """The article of an HTML page: its blocks in order, one a line. Empty if there is none."""
    page = read_page(html_text)
    score = scores(page)
    if not any(score):
        return ""
    least = LEAST_SCORE * sum(score) / len(score)
    shown = [b for b in page.blocks if not page.other[b.element]]
    chosen = {page.path[b.element] for b, x in zip(page.blocks, score) if x >= least and not page.other[b.element]}
    article = article_element(page, [b for b in shown if page.path[b.element] in chosen])
    inside = page.around([e == article for e in range(len(page.name))])
    return "\n".join(b.text for b in shown if inside[b.element] and (b.linked < len(b.text) / 2 or page.path[b.element] in chosen))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py() or "") for x in batch.column("html")]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (page_id, url, html).

    ``text`` holds the article's blocks, joined by line ends; it is empty for NULL, empty and textless pages.
    Repeated rows are read one by one. Other columns are ignored.
    """
    rows = pages.select(pages.page_id.cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(_extract, RESULT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
