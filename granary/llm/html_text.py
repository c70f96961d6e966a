"""Extract the main text of web pages by composite text density.

An article has many characters for each tag and few of them in links; menus
and lists of links are the opposite.  Every element gets a density from these
counts.  The element whose children's densities sum up highest lies in the
article, and the page's overall density tells how far around it the article reaches.

Parts named as adverts, sidebars and the like are left out first, as are forms, unless the article stands in them.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import batches
from granary.sources.tables import read_table

#: Elements whose content is never part of an article.
DROPPED = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object script select style svg
                    template textarea title""".split())
#: Words in ``class`` or ``id`` that mark other parts of a page, or an element around the article and such a part.
MARKS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
                  footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing
                  sidebar social sponsor sponsored subscribe widget""".split())
#: Those of them whose parts may well be longer than the article.
LONG_MARKS = frozenset("comment comments consent cookie cookies disqus modal popup".split())
ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
                   footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot
                   th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: An element of these kinds ends open ones of the given kinds, with all that is open in them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"caption", "colgroup", "td", "th", "tr"}}
CLOSES |= dict.fromkeys(("tbody", "tfoot", "thead"), CLOSES["tr"] | {"tbody", "tfoot", "thead"})
TABLE_PARTS = frozenset("tbody td tfoot th thead tr".split())
#: Elements beyond which nothing is ended: by parts of tables, and by items of lists.
AROUND_TABLE_PARTS = frozenset(("table", "template"))
AROUND_ITEMS = (BLOCKS | DROPPED) - {"address", "div", "p"}


class _Page(HTMLParser):
    """Counts characters and tags of each element and collects the blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.chars, self.link_chars = ["html"], [-1], [0], [0]
        self.stack, self.open = [0], {"html": 1}
        self.skipped = 0  # depth on the stack below which everything is left out; 0: nothing
        self.links = 0
        self.marked: list[tuple[int, bool, bool]] = []  # element, whether it may be long, whether it may be a chapter
        self.mains: list[int] = []
        self.articles: list[int] = []  # outermost ones
        self.title = 0  # the first main heading
        self.blocks: list[list[tuple[int, str]]] = []
        self.pieces: list[tuple[int, str]] = []

    def end_block(self) -> None:
        if self.pieces:
            self.blocks.append(self.pieces)
            self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_before(tag)
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br" and not self.skipped:
            self.pieces.append((self.stack[-1], "\n"))
        if tag in VOID:
            return
        if tag in ("html", "body") and self.open.get(tag):
            return
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.chars.append(0)
        self.link_chars.append(0)
        self.stack.append(node)
        self.open[tag] = self.open.get(tag, 0) + 1
        self.links += tag == "a"
        if not self.skipped:
            self._classify(node, tag, dict(attrs))

    def _close_before(self, tag: str) -> None:
        """End the elements whose end tags may be missing before this one."""
        if self.open.get("head") and (tag == "body" or tag not in IN_HEAD and self.tags[self.stack[-1]] == "head"):
            self.handle_endtag("head")
        if tag in BLOCKS and self.open.get("p"):
            for n in reversed(self.stack):
                if self.tags[n] == "p":
                    self.handle_endtag("p")
                    break
                if self.tags[n] in BLOCKS or self.tags[n] in DROPPED:
                    break
        if tag in CLOSES and any(map(self.open.get, CLOSES[tag])):
            ended, around = None, AROUND_TABLE_PARTS if tag in TABLE_PARTS else AROUND_ITEMS
            for n in reversed(self.stack):
                if self.tags[n] in CLOSES[tag]:
                    ended = self.tags[n]
                    if tag not in TABLE_PARTS:
                        break
                elif self.tags[n] in around:
                    break
            if ended:
                self.handle_endtag(ended)

    def _classify(self, node: int, tag: str, attrs: dict[str, str | None]) -> None:
        """Leave an element out, or note what tells later whether it or those around it stay."""
        names, ids = (set(re.split("[^a-z0-9]+", (attrs.get(k) or "").lower())) for k in ("class", "id"))
        long = not LONG_MARKS.isdisjoint(names | ids)
        if tag == "main":
            self.mains.append(node)
        elif tag == "article":
            if self.open[tag] == 1 and not long:
                self.articles.append(node)
        elif tag in DROPPED or tag == "header" and not self.open.get("article"):
            self.skipped = len(self.stack)
        elif tag in ("html", "body"):
            return
        elif "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES:
            self.skipped = len(self.stack)
        elif tag == "form" or not MARKS.isdisjoint(names | ids):
            # The id of a chapter is made of the words of its heading.
            self.marked.append((node, long, tag == "section" and len(ids) > 1 and MARKS.isdisjoint(names)))
        elif tag == "h1":
            self.title = self.title or node

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID or not self.open.get(tag) or tag in ("html", "body"):
            return
        while True:
            kind = self.tags[self.stack.pop()]
            self.open[kind] -= 1
            self.links -= kind == "a"
            if len(self.stack) < self.skipped:
                self.skipped = 0
            if kind in BLOCKS:
                self.end_block()
            if kind == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.skipped and self.tags[self.stack[-1]] == "head" and data.strip():
            self.handle_endtag("head")
        if self.skipped:
            return
        self.pieces.append((self.stack[-1], data))
        size = len(data.strip())
        self.chars[self.stack[-1]] += size
        if self.links:
            self.link_chars[self.stack[-1]] += size


def _leave_out_marked(page: _Page, last: list[int]) -> bytearray:
    """Take the text from the marked elements that aren't around the article; 1 for each element in them.

    An element is around the article if it holds the main element or the only article element, or most of the
    text outside links that is in these, or in the page if it has neither.  Long parts such as comments must
    hold the main heading as well for the last.
    A chapter stays if it reads like the page, with at least half as much text for each element.
    """
    gone = bytearray(len(last))
    for long in (True, False):  # the text of long parts doesn't count for the others
        text = list(accumulate((a - b for a, b in zip(page.chars, page.link_chars)), initial=0))
        filled = list(accumulate(map(bool, page.chars), initial=0))
        cores = [n for n in page.mains + page.articles * (len(page.articles) == 1) if text[last[n] + 1] > text[n]]
        core = cores[0] if cores else 0
        most = (text[last[core] + 1] - text[core]) / 2
        end = 0
        for node, may_be_long, chapter in page.marked:
            if node <= end or gone[node] or may_be_long != long:
                continue
            stop = last[node] + 1
            holds = lambda n: node < n < stop
            size = text[stop] - text[node]
            if (any(map(holds, cores)) or core <= node <= last[core] and size > most and (not long or holds(page.title))
                    or chapter and not long and 2 * size * filled[-1] >= text[-1] * (filled[stop] - filled[node]) > 0):
                continue
            end = last[node]
            gone[node:stop] = b"\1" * (stop - node)
            page.chars[node:stop] = page.link_chars[node:stop] = [0] * (stop - node)
    return gone


def _density(chars: int, tags: int, link_chars: int, link_tags: int, page: float) -> float:
    """Characters for each tag, adjusted for the share of links in the element and in the page."""
    tags, links, link_tags = max(tags, 1), max(link_chars, 1), max(link_tags, 1)
    base = math.log(chars * link_chars / max(chars - link_chars, 1) + page * chars + math.e)
    return chars / tags * math.log(max(math.e, chars * tags / (links * link_tags))) / base


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by an empty line; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    count = len(page.tags)
    last = list(range(count))
    for n in range(count - 1, 0, -1):  # children have higher numbers than their parents
        last[page.parents[n]] = max(last[page.parents[n]], last[n])
    gone = _leave_out_marked(page, last) if page.marked else bytearray(count)
    chars, links = page.chars, page.link_chars
    tags, link_tags = [0] * count, [0] * count
    for n in range(count - 1, 0, -1):
        up = page.parents[n]
        chars[up] += chars[n]
        links[up] += links[n]
        if chars[n]:  # what was left out counts for nothing
            tags[up] += tags[n] + 1
            link_tags[up] += link_tags[n] + (page.tags[n] == "a")
    share = links[0] / max(chars[0], 1)
    density = [_density(*x, share) for x in zip(chars, tags, links, link_tags)]
    sums = [0.0] * count
    for n in range(1, count):
        sums[page.parents[n]] += density[n]
    body = page.tags.index("body") if "body" in page.tags else 0
    node = best = max(range(count), key=lambda n: (sums[n], -n))
    while node > body:  # the outermost element around the best one that is as dense as the page
        if density[node] >= density[body] or page.tags[best] not in BLOCKS:
            best = node
        node = page.parents[node]
    blocks = ([(n, text) for n, text in block if not gone[n]] for block in page.blocks)
    texts = (" ".join("".join(text for _, text in block).split()) for block in blocks
             if block and best <= block[0][0] <= last[best])
    return "\n\n".join(filter(None, texts))


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments, but not elements named so that are around the article.  White space within a block becomes one blank.  Null
    and empty pages have an empty text; repeated rows get equal texts.
    Existing columns with the new names are replaced.
    """
    def run(rows: pa.RecordBatch) -> list:
        found = [main_text(h) for h in batches.texts(rows, html)]
        return [found, [len(t) for t in found]]

    return batches.append(pages, html, "text string, n_chars long", run, keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"]).select(
        "page_id", "url", "text", F.col("n_chars"))
