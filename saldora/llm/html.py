"""Extract the main text of web pages by the container that a host's pages agree on."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.llm.shared import stored
from saldora.llm.urls import split_url

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never main text.
SKIPPED = frozenset(
    "head title nav header footer aside script style noscript template iframe button select textarea svg canvas object audio video dialog menu".split()
)
#: Names in class, id or role for the frame of a page: menus, sidebars, page heads and feet.
FRAME = frozenset(
    "banner popup modal overlay login sidebar widget breadcrumb breadcrumbs menu nav navbar navigation footer header masthead toolbar pagination "
    "pager complementary contentinfo search skip".split()
)
#: Names for text that is not the page's own and can be longer than it: reader comments, notices, adverts, teasers.
FOREIGN = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion cookie cookies consent gdpr notice alert newsletter subscribe "
    "subscription signup related recommended recommendations share sharing social comment comments disqus replies reply reviews".split()
)
#: Words that leave the sense of such a name as it is, as in site-footer or comment-list.
FILLING = frozenset(
    "site page main global top bottom left right primary secondary area bar box block section panel container wrapper wrap inner outer list item "
    "items link links body form button buttons icons media posts articles stories slot unit policy law info message text thread".split()
)
#: First characters of the names of marked containers, with the share of its text that one counts for beside unmarked ones.
MARKS = {"!": 0.5, "?": 0.02}
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hr html li main ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of the same group.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
NAMES = re.compile(r"[a-z]+")


@lru_cache(65536)
def mark_of(value: str) -> str:
    """The mark of a class, id or role: some whole name in it must consist of words for a page's frame or foreign text."""
    marks = set()
    for name in value.lower().split():
        words = {w for w in NAMES.findall(name) if len(w) > 1}
        if words <= FRAME | FOREIGN | FILLING:
            marks.add("?" if words & FOREIGN else "!" if words & FRAME else "")
    return max(marks, default="")


@dataclass(slots=True)
class Open:
    """An open element, with what its place among the open ones says, so that none of them is looked through again."""

    tag: str
    skipped: bool
    container: int  # innermost container
    block: int  # place of the innermost block element, -1 if none
    frame: int  # the same of block or skipped elements
    marked: bool  # inline within marked elements


class Blocks(HTMLParser):
    """The text blocks of a page, each with the container around it.

    Containers form a tree: ``parents`` and ``names`` (generalised, after a mark) by number, the page itself first.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names = [-1], ["page"]
        self.numbers: dict[tuple[int, str], int] = {}
        self.open: list[Open] = [Open("", False, 0, -1, -1, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.open[-1].container, text, self.linked))
            self.parts, self.linked = [], 0

    def container(self, parent: int, name: str) -> int:
        number = self.numbers.setdefault((parent, name), len(self.names))
        if number == len(self.names):
            self.parents.append(parent)
            self.names.append(name)
        return number

    def leave(self, at: int) -> None:
        """Close all elements from a place on."""
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            while tag in ENDS.get(self.open[-1].tag, ()):
                self.leave(len(self.open) - 1)
            at = self.open[-1].block
            if at > 0 and tag in ENDS.get(self.open[at].tag, ()):
                self.leave(at)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names = sorted({w for key, value in attrs if key in ("class", "id", "role") and value for w in NAMES.findall(value.lower())})
        mark = "" if tag in ("html", "body", "article", "main") else max([mark_of(value) for key, value in attrs if key in ("class", "id", "role") and value], default="")
        mark = mark or "!" * (tag == "form")
        around, here, block = self.open[-1], len(self.open), tag in BLOCKS
        inner = self.container(around.container, mark + ".".join([tag, *names[:3]])) if block and tag != "p" or mark else around.container
        self.places[tag].append(here)
        self.open.append(Open(tag, around.skipped or tag in SKIPPED, inner, here if block else around.block,
                              here if block or tag in SKIPPED else around.frame, not block and (around.marked or bool(mark))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.places[tag]:
            return
        at = self.places[tag][-1]
        if self.open[-1].frame >= at:
            self.end_block()
            if tag not in BLOCKS and tag not in SKIPPED:  # a stray inline end tag doesn't close containers
                return
        self.leave(at)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped and not self.open[-1].marked:
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data)

    def path(self, container: int) -> str:
        """Names of a container and all around it, from the page on."""
        names = []
        while container >= 0:
            names.append(self.names[container])
            container = self.parents[container]
        return ">".join(reversed(names))


def best_path(page: Blocks) -> str | None:
    """Path of the container with the most text outside links; text held further down counts less, article-like elements more.

    Text in a marked container counts for that one and those in it, not for those around it. A marked one counts for
    a share of its text, unless an article or main element stands between.
    """
    scores, held, shares = [0.0] * len(page.names), [False] * len(page.names), [1.0] * len(page.names)
    for container, text, linked in page.blocks:
        scores[container] += max(0, len(text) - 2 * linked)
        held[container] = True
    for inner in range(len(scores) - 1, 0, -1):  # containers have greater numbers than those around them
        if held[inner] and page.names[inner][0] not in MARKS:
            scores[page.parents[inner]] += 0.9 * scores[inner]
            held[page.parents[inner]] = True
    for container, name in enumerate(page.names[1:], 1):
        tag, least = name.split(".")[0], shares[page.parents[container]]
        if tag == "main" or tag == "article" and least > MARKS["?"]:
            least = 1.0
        shares[container] = min(least, MARKS.get(name[0], 1.0))
        scores[container] *= shares[container] * (1.5 if tag in ("article", "main") else 1.0)
    lengths = [len(page.names[0])]
    for parent, name in zip(page.parents[1:], page.names[1:]):
        lengths.append(lengths[parent] + 1 + len(name))
    best = max(((scores[k], lengths[k]) for k, some in enumerate(held) if some), default=None)
    return max((page.path(k) for k, some in enumerate(held) if some and (scores[k], lengths[k]) == best), default=None)


def main_blocks(page: Blocks, path: str) -> list[str]:
    """Blocks of the container and of those around it, as long as each adds text outside links and marks.

    Article and main elements are never left. A parent that adds nothing is passed only below one that adds the headline (h1).
    """
    core = path.split(">")
    # For each container: how many names of the path it shares, whether it lies on the path, whether a mark stands off it.
    shared, on, off = [1], [core[0] == page.names[0]], [False]
    for parent, name in zip(page.parents[1:], page.names[1:]):
        same = on[parent] and shared[parent] < len(core) and core[shared[parent]] == name
        shared.append(shared[parent] + same)
        on.append(same)
        off.append(off[parent] or not same and name[0] in MARKS)
    kept = [(shared[inner], inner, text, linked) for inner, text, linked in page.blocks if on[0] and not off[inner]]
    if all(at < len(core) for at, *_ in kept):
        return []
    adding = {at for at, _, text, linked in kept if len(text) > 2 * linked}
    headed = {at for at, inner, _, _ in kept if page.names[inner].split(".")[0] == "h1"}
    top = len(core)
    while top > 1 and core[top - 1].split(".")[0] not in ("article", "main"):
        above = next((at for at in range(top - 1, 0, -1) if at in adding or core[at - 1].split(".")[0] in ("article", "main")), 0)
        if above not in adding or above < top - 1 and above not in headed:
            break
        top = above
    return [text for at, _, text, _ in kept if at >= top]


def text_below(page: Blocks, path: str | None) -> str:
    """Main blocks around the container in page order; around the page's own best one if it has none of that path."""
    found = main_blocks(page, path) if path else []
    if not found and (own := best_path(page)):
        found = main_blocks(page, own)
    return " ".join(found)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Every page names its best container, written as a path of tags with their class words
    and without digits. The pages of a host vote, and the path with most votes is used for
    all of them; a page without that container uses its own best one. Headlines and other text
    beside the container belong to it: see ``main_blocks``.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``url``, ``text`` and
    ``n_chars``, one row per input row. Forms and
    containers named like menus, adverts or comments are left out, unless the chosen container is one or stands in one.
    Text is empty for null or empty html and for pages with no text outside elements such as ``nav`` and ``footer``. Character references are decoded; white space inside a
    block becomes one blank; blocks are joined by one blank. Null URLs count as one host.
    """
    @F.pandas_udf("string")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([best_path(Blocks(one)) if one else None for one in html], dtype=object)

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, path in batches:
            yield pd.Series([text_below(Blocks(one), way) if one else "" for one, way in zip(html, path)], dtype=object)

    host = split_url(F.col("url"))[0]
    votes = pages.select(host.alias("host"), vote("html").alias("path")).groupBy("host", "path").agg(F.count("*").alias("n"))
    # A filter on the path would run the parser a second time below the count.
    winners = votes.groupBy("host").agg(F.max(F.when(F.col("path").isNotNull(), F.struct("n", "path")))["path"].alias("path"))
    rows = pages.select("page_id", "url", "html", host.alias("host")).join(stored(winners, "paths"), "host", "left")
    return rows.select("page_id", "url", read("html", "path").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
