"""Main text of web pages by text-to-tag ratio.

A streaming parser turns a page into lines, one for each block of text.  Lines
of running text have many characters for each tag, menus and link lists have
few.  The ratios are smoothed with a Gaussian, so that a short line among long
ones counts as text, and a threshold splits them into two clusters.  The
article around most of the upper cluster is the content region, or else the
smallest page element that holds all of that cluster.  An article is kept whole,
headings and one-word paragraphs included; from any other region the lines
before and after the upper cluster go.

Elements and names that usually mark menus, adverts or comments are hints.
They never remove an article or most of a page's text, and a name that only
contains such a word removes nothing that reads like running text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
# Elements that can hold a content region.
REGIONS = frozenset("article aside body div footer form header html main nav section table td".split())
# Regions that tell by themselves where the content is, the most telling first.
LANDMARKS = ("article", "main")
# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in an element's class, id or role that tell the same.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that add nothing to those: "comment-list" is as clear as "comment", "share-price" isn't.
PLAIN_NAMES = frozenset(
    "area bar block body bottom box button buttons container content footer global group has header inner item items left "
    "link links list main outer page panel post posts primary right row secondary section site text top user wrap wrapper".split()
)

# Elements that may lack an end tag: the start of any of the first tags ends an open one of the second, but
# not across one of the third.
IMPLIED_ENDS = (
    (BLOCKS - frozenset("body caption head html legend option tbody td tfoot th thead title tr".split()), {"p"}, {"button", "object", "td", "th"}),
    ({"li"}, {"li"}, {"menu", "ol", "ul"}),
    ({"dd", "dt"}, {"dd", "dt"}, {"dl"}),
)

SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
SMOOTHING /= SMOOTHING.sum()
# Part of the highest ratio that the first and the last line of a region without an article have at least.
EDGE_SHARE = 0.15


@dataclass
class Line:
    text: str
    tags: int
    regions: tuple[int, ...]
    heading: bool


class LineParser(HTMLParser):
    """Collects the lines of a page outside skipped elements, each with the regions around it.

    Whether an element is skipped for its name depends on the whole page, so
    its text is collected too, and ``lines`` leaves it out at the end.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, tuple[int, ...]]], int, tuple[int, ...]]] = []
        self.headings: set[int] = set()
        self.open: list[str] = []
        # What held outside each open element: regions, elements with a skipped name, skipped elements.
        self.outside: list[tuple[tuple[int, ...], tuple[int, ...], int]] = []
        self.regions: tuple[int, ...] = (0,)
        self.named: tuple[int, ...] = ()
        self.skipping = 0
        self.n_elements = 0
        self.landmarks: dict[int, str] = {}
        # The regions around each element with a skipped name, and those of them that hold an article.
        self.around_named: dict[int, tuple[int, ...]] = {}
        self.with_article: set[int] = set()
        # Those among them that stay if they read like running text.
        self.doubtful: set[int] = set()
        self.text: list[tuple[str, tuple[int, ...]]] = []
        self.tags = 0

    def updatepos(self, i, j):
        return j  # positions in the page aren't needed

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as browsers do; the inherited method raises on unknown sections

    def end_line(self) -> None:
        if self.text:
            self.blocks.append((self.text, self.tags, self.regions))
            self.text, self.tags = [], 0

    def end_element(self) -> str:
        self.regions, self.named, self.skipping = self.outside.pop()
        return self.open.pop()

    def end_implied(self, tag: str) -> None:
        for starts, ended, limits in IMPLIED_ENDS:
            if tag in starts:
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i] in limits:
                        break
                    if self.open[i] in ended:
                        while len(self.open) > i:
                            self.end_element()
                        break

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if self.named or self.skipping:
                self.end_implied(tag)
        elif tag == "br":
            self.text.append((" ", ()))
        if tag in VOID:
            return
        # A header within an article or the main part has its title.
        skipped = tag in SKIPPED or tag == "header" and not any(t in LANDMARKS for t in self.open)
        # Some pages are one form.
        hint = 2 if tag == "form" else self.name_hint(tag, attrs) if attrs and not skipped else 0
        # After other words of its line, an inline element is part of a sentence.
        if tag not in BLOCKS and any(text.strip() for text, _ in self.text):
            hint = 0
        named = hint > 0
        # In a skipped element every end tag must find its own start.
        if not (tag in REGIONS or skipped or named or self.named or self.skipping or tag in ("ol", "ul", "dl")):
            return
        self.open.append(tag)
        self.outside.append((self.regions, self.named, self.skipping))
        self.n_elements += 1
        self.skipping += skipped
        if tag in LANDMARKS:
            self.landmarks[self.n_elements] = tag
            if not named and not self.skipping:  # a comment can be an article too
                self.with_article.update(self.named)
        elif named:
            self.around_named[self.n_elements] = self.regions
            if hint == 1:
                self.doubtful.add(self.n_elements)
            self.named += (self.n_elements,)
        if tag in REGIONS:
            self.regions += (self.n_elements,)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in HEADINGS and self.text:
            self.headings.add(len(self.blocks))
        if tag in BLOCKS:
            self.end_line()
        if tag in self.open:
            while self.end_element() != tag:
                pass

    def handle_data(self, data):
        if not self.skipping:
            self.text.append((data, self.named))

    @staticmethod
    def name_hint(tag, attrs) -> int:
        """2 for an element whose name marks something beside the article, 1 if it only may, else 0."""
        if tag in ("html", "body"):
            return 0
        told = ("class", "role") if tag in HEADINGS else ("class", "id", "role")  # a heading's id names its subject
        hint = 0
        for name in " ".join(value for attribute, value in attrs if attribute in told and value).lower().split():
            words = {word for word in re.split(r"[^a-z]+", name) if word}
            if words & SKIPPED_NAMES:
                hint = max(hint, 2 if words <= SKIPPED_NAMES | PLAIN_NAMES else 1)
        return hint

    def skipped_by_name(self) -> set[int]:
        """Elements with a skipped name, but for those that hold an article or most of the text around them.

        That is the text of the article they are in, on a page without articles
        that of the main element, and else the whole page's.
        """
        if not self.around_named:
            return set()
        held: Counter[int] = Counter()
        tags: Counter[int] = Counter()
        for pieces, n_tags, regions in self.blocks:
            for text, named in pieces:
                if size := len(text.strip()):
                    held.update(dict.fromkeys(regions + named, size))
            tags.update(dict.fromkeys((0, *{n for _, named in pieces for n in named}), n_tags))
        present = {tag for region, tag in self.landmarks.items() if held[region]}
        scope = next((tag for tag in LANDMARKS if tag in present), None)
        skipped = set()
        usual = held[0] / max(tags[0], 1)
        for element, regions in self.around_named.items():
            if element in self.doubtful and held[element] / max(tags[element], 1) >= usual / 2:
                continue
            whole = next((r for r in regions if self.landmarks.get(r) == scope), None) if scope else 0
            if element not in self.with_article and (whole is None or 2 * held[element] <= held[whole]):
                skipped.add(element)
        return skipped

    @property
    def lines(self) -> list[Line]:
        skipped, lines, tags = self.skipped_by_name(), [], 0
        for i, (pieces, more_tags, regions) in enumerate(self.blocks):
            tags += more_tags
            text = " ".join("".join(text for text, named in pieces if skipped.isdisjoint(named)).split())
            if text:
                lines.append(Line(text, tags, regions, i in self.headings))
                tags = 0
        return lines


def text_clusters(ratios: np.ndarray) -> np.ndarray:
    """Which of the smoothed ratios lie in the upper of two clusters; all of them if they don't differ."""
    padded = np.pad(ratios, len(SMOOTHING) // 2, mode="edge")
    smooth = np.log1p(np.convolve(padded, SMOOTHING, mode="valid"))
    threshold = smooth.mean()
    if np.ptp(smooth) < 1e-9:
        return np.ones(len(smooth), bool)
    for _ in range(20):
        upper = smooth >= threshold
        if upper.all() or not upper.any():
            return np.ones_like(upper)
        moved = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if abs(moved - threshold) < 1e-9:
            break
        threshold = moved
    return upper


def content_region(lines: list[Line], sizes: np.ndarray, upper: np.ndarray, landmarks: dict[int, str]) -> int:
    """The outermost article around most of the upper cluster's text, else its main element, else what holds all of it."""
    held: Counter[int] = Counter()
    around: dict[int, tuple[int, ...]] = {}
    for line, size, chosen in zip(lines, sizes, upper):
        if chosen:
            held.update(dict.fromkeys(line.regions, size))
            around.update(dict.fromkeys(line.regions, line.regions))
    # Regions are numbered from outside in.
    densest = max(region for region, size in held.items() if size >= 0.6 * held[0])
    for landmark in LANDMARKS:
        for region in around[densest]:
            if region <= densest and landmarks.get(region) == landmark:
                return region
    return max(region for region, size in held.items() if size == held[0])


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them.

    Character references are decoded and white space in a block becomes one
    space.  A page without text outside skipped elements, an empty or a null
    page gives an empty string.
    """
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], float)
    ratios = sizes / np.array([max(line.tags, 1) for line in lines])
    upper = text_clusters(ratios)
    region = content_region(lines, sizes, upper, parser.landmarks)
    kept = [i for i, line in enumerate(lines) if region in line.regions]
    if region not in parser.landmarks:
        # Smoothing lifts a line next to running text, so the outermost ones must look like the upper cluster by themselves.
        least = ratios[upper].max() * EDGE_SHARE
        text = [i for i in kept if ratios[i] >= least]
        kept = [i for i in kept if text[0] <= i <= text[-1] or i < text[0] and lines[i].heading]
    return "\n\n".join(lines[i].text for i in kept)


@F.pandas_udf(StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """Column function: the main text of each whole page."""
    return pages.map(main_text)
