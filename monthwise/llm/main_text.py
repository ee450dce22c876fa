"""Main text of web pages from parser events and smoothed text-to-tag ratios."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
UNREAD = set(
    "head script style noscript template svg math iframe object canvas audio video nav footer aside button select"
    " textarea dialog menu".split()
)
CONTAINERS = set("article body div main section table td".split())
CHROME = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related reply"
    " replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: These words also name parts of an article; with other words beside them, the text decides.
DOUBTFUL = set("banner menu notice promotion social toolbar".split())
#: Elements whose end tag may be left out: what they end, and what they never reach beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})),
}
MENU_LINES = 3
PARAGRAPH = 150
GAP = 2.0
SIGMA = 1.0


@dataclass
class Line:
    """One block of text: its characters, the tags in it, the characters in links and the container around it."""

    text: str
    tags: int
    linked: int
    inside: int


class Blocks(HTMLParser):
    """Collects the lines of a page outside menus, scripts and the like, while it is parsed.

    Containers are numbered in page order and know their parent. ``aside`` holds the forms and the elements named like notices,
    comments or sidebars, and says of each whether its name is doubtful. Their lines are collected too, as such a name may also
    stand on an element around or in the article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.names, self.parents = ["page"], [0]
        self.aside: dict[int, bool] = {}
        self.open: list[tuple[str, bool, int]] = []
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.tags = self.linked = self.unread = self.inside = 0

    def read(self, html: str) -> None:
        """Parse a whole page. A tag that the page's end cuts off is no text."""
        unfinished = re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
        self.feed(html[: unfinished.start()] if unfinished else html)
        self.close()
        self.end_line()

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections such as ``<![CDATA[`` are comments in HTML."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.linked, self.inside))
        self.parts, self.tags, self.linked = [], 0, 0

    def end_unclosed(self, tag: str) -> None:
        """Close what a start tag ends without an end tag: paragraphs before blocks, and the last cell, row or item."""
        if tag in BLOCKS and self.open and self.open[-1][0] == "p":
            self.pop()
        ended, within = ENDS.get(tag, ((), ()))
        if any(self.count[name] for name in ended):
            place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in ended or self.open[i][0] in within), -1)
            if place >= 0 and self.open[place][0] in ended:
                while len(self.open) > place:
                    self.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.end_unclosed(tag)
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        own = tag in UNREAD or tag == "header" and not self.count["article"] + self.count["main"]
        aside, doubtful = tag == "form", False
        if not own and not aside and tag not in ("html", "body", "article", "main"):
            named = {x for name, value in attrs if name in ("class", "id", "role") for x in re.split(r"[^a-z0-9]+", (value or "").lower()) if x}
            found = named & CHROME
            own, aside = bool(found) and tag not in BLOCKS, bool(found) and tag in BLOCKS
            doubtful = aside and found <= DOUBTFUL and found < named
        container = 0
        if tag in CONTAINERS or aside:
            container = len(self.names)
            self.names.append(tag)
            self.parents.append(self.inside)
            if aside:
                self.aside[container] = doubtful
            self.inside = container
        self.open.append((tag, own, container))
        self.count[tag] += 1
        self.unread += own

    def pop(self) -> None:
        tag, own, container = self.open.pop()
        self.count[tag] -= 1
        self.unread -= own
        if container:
            self.inside = self.parents[container]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)

    def sums(self, lines: Sequence[Line], values: Sequence[int]) -> list[int]:
        """The total of ``values`` over the lines in every container."""
        total = [0] * len(self.names)
        for line, value in zip(lines, values, strict=True):
            total[line.inside] += value
        for c in range(len(total) - 1, 0, -1):
            total[self.parents[c]] += total[c]
        return total

    def within(self, containers: set[int]) -> list[bool]:
        """Whether each container is, or lies in, one of ``containers``."""
        found = [0 in containers] * len(self.names)
        for c in range(1, len(found)):
            found[c] = c in containers or found[self.parents[c]]
        return found


def smoothed(values: list[float], sigma: float = SIGMA) -> list[float]:
    """Gaussian average over the neighbouring lines."""
    reach = math.ceil(3 * sigma)
    kernel = [math.exp(-(d**2) / (2 * sigma**2)) for d in range(-reach, reach + 1)]
    result = []
    for i in range(len(values)):
        near = [(k, values[i + d]) for d, k in zip(range(-reach, reach + 1), kernel, strict=True) if 0 <= i + d < len(values)]
        result.append(sum(k * v for k, v in near) / sum(k for k, _ in near))
    return result


def threshold(values: list[float]) -> float:
    """Border between two clusters of values: repeatedly the middle of the two means.

    Values that lie close together, with means less than ``GAP`` times apart, are one cluster above the border.
    """
    border = sum(values) / len(values)
    for _ in range(20):
        low, high = [v for v in values if v < border], [v for v in values if v >= border]
        if not low or not high:
            return min(values)
        means = sum(low) / len(low), sum(high) / len(high)
        moved = sum(means) / 2
        if moved == border:
            break
        border = moved
    return border if means[1] >= GAP * means[0] else min(values)


def beside_article(page: Blocks) -> set[int]:
    """The elements of ``page.aside`` that stand beside an article instead of holding one or being part of it.

    One holds an article if half of its text lies in one ``article`` or ``main`` element, or if it has nine tenths of the page's text.
    One with a doubtful name is part of an article if it lies in such an element and consists of paragraphs.
    """
    size = page.sums(page.lines, [len(line.text) for line in page.lines])
    linked, count = page.sums(page.lines, [line.linked for line in page.lines]), page.sums(page.lines, [1] * len(page.lines))
    marked = [c for c, name in enumerate(page.names) if name in ("article", "main")]
    largest = [0] * len(size)
    for c in range(len(size) - 1, 0, -1):
        largest[page.parents[c]] = max(largest[page.parents[c]], largest[c], size[c] if page.names[c] in ("article", "main") else 0)
    in_article = page.within(set(marked))
    paragraphs = lambda c: in_article[c] and size[c] >= PARAGRAPH * count[c] and 4 * linked[c] <= size[c]
    return {
        c for c, doubtful in page.aside.items()
        if not (10 * size[c] >= 9 * size[0] or largest[c] and 2 * largest[c] >= size[c] or doubtful and paragraphs(c))
    }


def without_menus(page: Blocks, lines: list[Line], content: list[bool], region: int) -> list[Line]:
    """The lines of ``region`` without runs of links that lie beside the content.

    Links stay where their own container has content too, and single ones also between two lines of content.
    """
    filled = page.sums(lines, content)
    places = [i for i, good in enumerate(content) if good]
    kept, run = [], []
    for i, line in enumerate([*lines, None]):
        if line and 2 * line.linked > len(line.text) and (line.inside == region or not filled[line.inside]):
            run.append(line)
            continue
        if run and len(run) < MENU_LINES and places and places[0] < i - len(run) and i <= places[-1]:
            kept += run
        run = []
        if line:
            kept.append(line)
    return kept


def articles(page: Blocks, votes: list[int], size: list[int]) -> set[int]:
    """The ``article`` and ``main`` elements that hold the page's main text, none inside another; empty if most text lies elsewhere.

    These are the one with most votes and others like it: half of their text has voted, and it is no less than a quarter of
    the first one's.
    """
    marked = [c for c, name in enumerate(page.names) if name in ("article", "main") and votes[c]]
    if not marked:
        return set()
    best = max(marked, key=lambda c: (votes[c], -c))
    good = {c for c in marked if 2 * votes[c] >= size[c] and 4 * votes[c] >= votes[best]} | {best}
    around = best
    while around:
        around = page.parents[around]
        good.discard(around)
    chosen, covered = set(), [False] * len(size)
    for c in range(1, len(size)):
        if c in good and not covered[page.parents[c]]:
            chosen.add(c)
        covered[c] = covered[page.parents[c]] or c in good
    return chosen if 2 * sum(votes[c] for c in chosen) >= votes[0] else set()


def main_text(html: str | None) -> str:
    """Article text of a page: one line per block, white space inside a block turned into one space.

    Lines with much text per tag, after smoothing, vote for the elements that hold the article; ``article`` and ``main``
    elements win over others that hold the same text. All their lines are kept, short ones too. Without such
    elements, it is the smallest one around all lines with much text, and menus in it are left out.
    """
    page = Blocks()
    page.read(html or "")
    hidden = page.within(beside_article(page)) if page.aside else [False] * len(page.names)
    lines = [line for line in page.lines if not hidden[line.inside]]
    if not lines:
        return ""
    ratios = smoothed([len(line.text) / max(1, line.tags) for line in lines])
    border = threshold(ratios)
    size = page.sums(lines, [len(line.text) for line in lines])
    votes = page.sums(lines, [len(line.text) * (ratio >= border) for line, ratio in zip(lines, ratios, strict=True)])
    chosen = articles(page, votes, size)
    if chosen:
        inside = page.within(chosen)
        return "\n".join(line.text for line in lines if inside[line.inside])
    content = [ratio >= border and 2 * line.linked <= len(line.text) for line, ratio in zip(lines, ratios, strict=True)]
    good = page.sums(lines, content)
    region = max(c for c, n in enumerate(good) if n == good[0]) if good[0] else 0
    inside = page.within({region})
    found = [(line, x) for line, x in zip(lines, content, strict=True) if inside[line.inside]]
    return "\n".join(line.text for line in without_menus(page, [x[0] for x in found], [x[1] for x in found], region))


def extracted(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points). Pages without an article, empty and NULL
    pages give an empty text; repeated rows and NULL ids stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
