"""The main text of web pages.

A page is read once by the standard library's event parser. Its text is cut into lines at
block elements, and each line gets a text-to-tag ratio: prose has many characters per tag, and
text in links doesn't count, so link lists have none. The ratios are smoothed with a Gaussian along the page and split into a low
and a high cluster. A region, such as an article or a division, is kept whole if its smoothed
ratio reaches the high cluster anywhere, so short lines amid prose stay. Regions of links alone go.

What elements say about themselves comes first: menus, headers, footers, sidebars, notices,
adverts, forms, scripts and readers' comments never count, and on a page with an article
or a main element only text inside it does.

Defined cases: a null, empty or text-free page has the empty text. Character references are
decoded. White space inside a line becomes one space; lines are joined by an empty line.
Elements that are never closed end with the element around them. Repeated rows, null ids and
other columns of the table are kept as they are.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from centrum.llm.common import spare

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
# Elements whose text is never part of an article.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object option script search select "
    "style svg template textarea title video".split())
# Words in class names and ids that mark such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer "
    "disqus footer menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted promotion "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
# Names of page headers; inside an article they hold its title.
HEADER_NAMES = frozenset("header masthead".split())
# Names that only say what a page has, such as "has-sidebar".
ABOUT_PAGE = frozenset("has with no without".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that a new one of their kind ends, as in lists without end tags.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}, "tr": {"tr"}}
REGIONS = frozenset("article main section div td body".split())

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines


@dataclass
class Element:
    tag: str
    aside: bool  # its text is never part of an article
    link: bool
    place: int  # 2 inside an article, 1 inside a main element, else 0
    region: int


@dataclass
class Line:
    text: str
    ratio: float
    place: int
    region: int


class LineReader(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, 0, 0)]
        self.regions = 0
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = self.unlinked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed, so nothing is counted."""
        return j

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        inside = self.open[-1]
        if text:
            self.lines.append(Line(text, self.unlinked / max(1, self.tags), inside.place, inside.region))
            self.tags = self.unlinked = 0
        self.text = []

    def is_aside(self, tag: str, attributes: list[tuple[str, str | None]], inside: Element) -> bool:
        if tag in ASIDE or tag == "header" and inside.place < 2:
            return True
        if tag in ("html", "body"):
            return False
        for name, value in attributes:
            if name in ("class", "id", "role") and value:
                for label in value.split():
                    parts = [label.lower(), *(part.lower() for part in NAME_PART.findall(label))]
                    named = not ASIDE_NAMES.isdisjoint(parts) or inside.place < 2 and not HEADER_NAMES.isdisjoint(parts)
                    if named and ABOUT_PAGE.isdisjoint(parts):
                        return True
        return False

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if self.open[-1].tag in ENDS_ITSELF.get(tag, ()):
            self.open.pop()
        inside = self.open[-1]
        place, region = max(inside.place, {"article": 2, "main": 1}.get(tag, 0)), inside.region
        # Inside an article everything belongs to one region, and so it does in a main element.
        if tag in REGIONS and (place == 0 or place > inside.place):
            self.regions += 1
            region = self.regions
        self.open.append(Element(tag, inside.aside or self.is_aside(tag, attributes, inside), inside.link or tag == "a", place, region))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # HTML reads <div/> as an open element.
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        inside = self.open[-1]
        if not inside.aside:
            self.text.append(data)
            if not inside.link:
                self.unlinked += len(data.strip())


def smooth(ratios: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Gaussian mean over neighbouring lines; past either end of the page there are none."""
    reach = int(3 * deviation) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    around = lambda values: np.convolve(values, kernel)[reach:-reach]
    return around(ratios) / around(np.ones(len(ratios)))


def split_level(values: np.ndarray) -> float:
    """The least value of the upper of two clusters with the least spread within them."""
    ordered = np.sort(values)
    n = len(ordered)
    if n < 2 or ordered[0] == ordered[-1]:
        return float(ordered[0])
    lower = np.cumsum(ordered)[:-1]
    counts = np.arange(1, n)
    # The spread within is least where that between the clusters is greatest.
    between = lower**2 / counts + (ordered.sum() - lower) ** 2 / (n - counts)
    return float(ordered[int(np.argmax(between)) + 1])


def main_text(html: str | None) -> str:
    """The main text of one page."""
    html = html or ""
    # A page cut off within a tag ends before it.
    last = html.rfind("<")
    if last > html.rfind(">") and (html[last + 1:last + 2].isalpha() or html[last + 1:last + 2] == "/"):
        html = html[:last]
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    place = max((line.place for line in reader.lines), default=0)
    lines = [line for line in reader.lines if line.place == place]
    if not lines:
        return ""
    ratios = smooth(np.array([line.ratio for line in lines]))
    level = split_level(ratios)
    kept = {line.region for line, ratio in zip(lines, ratios) if ratio >= level}
    kept = kept & {line.region for line in lines if line.ratio > 0} or kept
    return "\n\n".join(line.text for line in lines if line.region in kept)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in the column ``out`` (renamed if taken)."""
    out = spare(pages, out)
    at = pages.columns.index(html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py()) for page in batch.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, out])

    schema = StructType([*pages.schema, StructField(out, StringType())])
    return pages.mapInArrow(extract, schema)
