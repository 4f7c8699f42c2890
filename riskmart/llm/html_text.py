"""Visible text of web pages, laid out as a browser would show it.

A tree builder closes what authors leave open (paragraphs, list items, table cells) and skips
what is not shown. The tree is then written out as plain text: blocks on lines of their own,
paragraphs and headings with blank lines around them, list items with bullets or numbers, and
table cells padded to line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.sources.tables import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never shown.
UNSEEN = frozenset("head script style template noscript title iframe noframes object canvas audio video datalist".split())
#: Elements that start on a new line; those in SPACED also have blank lines around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
#: Start tags that end an open element of the given kinds, unless one of the limits lies between.
CLOSES = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "td": ("td th caption", "tr table"), "th": ("td th caption", "tr table"), "tr": ("tr td th caption", "table"),
    "tbody": ("tbody thead tfoot tr td th caption", "table"), "thead": ("tbody tfoot tr td th caption", "table"),
    "tfoot": ("tbody thead tr td th caption", "table"), "col": ("caption", "table"), "colgroup": ("caption", "table"), "body": ("head", "html"),
}
CLOSES = {tag: (frozenset(ended.split()), frozenset(limits.split())) for tag, (ended, limits) in CLOSES.items()}
PARAGRAPH, PARAGRAPH_LIMITS = frozenset(["p"]), frozenset("table button td th li".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = BLOCKS - frozenset("body html td th tr tbody thead tfoot dd dt li option legend summary figcaption".split())
#: Start tags that may stand in a head; any other one ends it.
IN_HEAD = frozenset("html base basefont bgsound link meta noframes noscript script style template title".split())
#: Parts of a drawing that are never shown as they stand.
UNDRAWN = frozenset("clippath defs desc marker mask metadata pattern symbol".split())
#: Start tags that cannot stand in a drawing and end it.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta nobr ol p pre ruby s small "
    "span strike strong sub sup table tt u ul var".split()
)

#: Elements whose attributes decide how they are written.
MARKED = frozenset("li ol td th".split())
#: Cells with longer lines than this do not widen their column for the other rows.
WIDEST = 200

_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: Starts of tags and comments, as opposed to a plain "<".
_MARKUP = re.compile(r"<(?:[a-zA-Z!?]|/.)", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_HEAD, _SVG = frozenset(["head"]), frozenset(["svg"])


class Element:
    """``drawing`` is "shapes" within an svg element, "text" within a text of it, and else empty.

    Nothing in an ``unseen`` element is shown. A ``faded`` one hides its own texts, but elements
    in it can be visible again.
    """

    __slots__ = ("attrs", "children", "drawing", "faded", "tag", "unseen")

    def __init__(self, tag: str, unseen: bool = False, drawing: str = "", faded: bool = False, attrs: dict | None = None):
        self.tag, self.unseen, self.drawing, self.faded, self.attrs, self.children = tag, unseen, drawing, faded, attrs or {}, []

    def number(self, name: str, default: int, least: int, most: int) -> int:
        """A whole-number attribute within limits, or ``default`` if it is none."""
        found = re.match(r"\s*([+-]?[0-9]{1,9})", self.attrs.get(name) or "")
        return min(most, max(least, int(found[1]))) if found else default


class TreeBuilder(HTMLParser):
    """Builds a tree of elements and strings, without what is not shown."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self._open = [self.root]
        #: Where in ``_open`` the elements of each tag are, so that no tag needs a walk over it.
        self._places = defaultdict(list)

    def finish(self) -> None:
        """End the page. A tag or comment that is still open then is not shown."""
        if _MARKUP.match(self.rawdata):
            self.rawdata = ""
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _close(self, names: frozenset[str], stops: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``names``, and what is in it, or up to ``stops`` the outermost."""
        limit = max((self._places[tag][-1] for tag in stops if self._places[tag]), default=0)
        inside = [places for tag in names if (places := self._places[tag]) and places[-1] > limit]
        if not inside:
            return
        last = min(places[bisect_right(places, limit)] for places in inside) if stops else max(places[-1] for places in inside)
        for element in self._open[last:]:
            self._places[element.tag].pop()
        del self._open[last:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(_HEAD)
        while self._open[-1].drawing and tag in ENDS_DRAWING:
            self._close(_SVG)
        if tag in ENDS_PARAGRAPH:
            self._close(PARAGRAPH, PARAGRAPH_LIMITS)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in ("html", "body"):
            return
        known = dict(attrs)
        style = known.get("style") or ""
        unseen = tag in UNSEEN or "hidden" in known or bool(_HIDDEN.search(style))
        visibility = _VISIBILITY.findall(style)
        faded = visibility[-1].lower() != "visible" if visibility else self._open[-1].faded
        drawing = self._open[-1].drawing
        unseen = unseen or (drawing != "" and tag in UNDRAWN)
        if tag == "svg":
            drawing = "shapes"
        elif drawing and tag in ("text", "foreignobject"):
            drawing = "text" if tag == "text" else ""
        element = Element(tag, unseen or self._open[-1].unseen, drawing, faded, known if tag in MARKED else None)
        if not element.unseen:
            self._open[-1].children.append(element)
        if tag not in VOID:
            self._places[tag].append(len(self._open))
            self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        # Only in a drawing does the slash end an element.
        if self._open[-1].tag == tag and (self._open[-1].drawing or tag == "foreignobject"):
            self._close(frozenset([tag]))

    def handle_endtag(self, tag: str) -> None:
        self._close(frozenset([tag]))

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close(_HEAD)
        inner = self._open[-1]
        if not inner.unseen and not inner.faded and inner.drawing != "shapes":
            inner.children.append(data)


class _Lines:
    """Collects text: white space collapses within a line, and blank lines do not pile up."""

    def __init__(self):
        self.lines, self._parts = [], []

    def add(self, text: str, kept: bool = False) -> None:
        if kept:
            for i, line in enumerate(text.split("\n")):
                if i:
                    self.end(force=True)
                if line:
                    self._parts.append(line)
            return
        text = _SPACE.sub(" ", text)
        if not self._parts or self._parts[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def end(self, blank: bool = False, force: bool = False) -> None:
        line = "".join(self._parts).rstrip()
        if line or force:
            self.lines.append(line)
        self._parts = []
        if blank and self.lines and self.lines[-1]:
            self.lines.append("")


def _finished(task: Generator):
    """The result of a task that yields the tasks it needs done, however deeply they are nested."""
    tasks, result = [task], None
    while tasks:
        try:
            tasks.append(tasks[-1].send(result))
            result = None
        except StopIteration as end:
            tasks.pop()
            result = end.value
    return result


def _render(element: Element, out: _Lines, kept: bool = False) -> Generator:
    step = -1 if "reversed" in element.attrs else 1
    first = 1 if step > 0 else sum(not isinstance(c, str) and c.tag == "li" for c in element.children)
    number = element.number("start", first, -(10**9), 10**9) - step
    for child in element.children:
        if isinstance(child, str):
            out.add(child, kept)
            continue
        tag = child.tag
        if tag == "br":
            out.end(force=True)
            continue
        block = tag in BLOCKS or (tag == "text" and child.drawing == "text")
        if block:
            out.end(blank=tag in SPACED)
        if tag == "table":
            rows = yield _table(child)
            out.lines += rows
        elif tag == "li":
            number = child.number("value", number + step, -(10**9), 10**9)
            mark = f"{number}. " if element.tag == "ol" else "- "
            inner = yield _block(child)
            out.lines += [(mark if i == 0 else " " * len(mark) if line else "") + line for i, line in enumerate(inner)]
        else:
            yield _render(child, out, kept or tag in ("pre", "textarea"))
        if block:
            out.end(blank=tag in SPACED)


def _block(element: Element) -> Generator:
    out = _Lines()
    yield _render(element, out)
    out.end()
    lines = out.lines
    while lines and not lines[-1]:
        lines.pop()
    while lines and not lines[0]:
        lines.pop(0)
    return lines


def _table(table: Element) -> Generator:
    """Rows of cells that line up in columns; other contents of the table come first."""
    rows, rest = [], Element("div")

    todo = table.children[::-1]
    while todo:
        child = todo.pop()
        if child is None:
            rows.append(None)
        elif isinstance(child, str):
            rest.children.append(child)
        elif child.tag == "tr":
            cells = []
            for c in child.children:
                if isinstance(c, str) or c.tag not in ("td", "th"):
                    rest.children.append(c)
                else:
                    lines = yield _block(c)
                    cells.append((lines, c.number("colspan", 1, 1, 1000), c.number("rowspan", 1, 0, 65534) or 65534))
            rows.append(cells)
        elif child.tag in ("thead", "tbody", "tfoot"):
            todo += [None, *child.children[::-1], None]
        else:
            rest.children.append(child)

    lines = yield _block(rest)
    return lines + _aligned(_placed(rows))


def _placed(rows: list[list[tuple[list[str], int, int]] | None]) -> list[list[tuple[int, int, list[str]]]]:
    """First column, end column and lines of every cell, beside the cells that reach down from rows above.

    Takes lines, columns and rows of each cell. None parts groups of rows, where such cells end.
    """
    placed, above = [], []
    for number, row in enumerate(rows):
        if not row:
            above = above if row is not None else []
            continue
        above = [span for span in above if span[2] > number]
        column = passed = 0
        cells, reaching = [], []
        for lines, across, down in row:
            while passed < len(above) and above[passed][0] <= column:
                column = max(column, above[passed][1])
                passed += 1
            cells.append((column, column + across, lines))
            if down > 1:
                reaching.append((column, column + across, number + down))
            column += across
        above = sorted(above + reaching)
        placed.append(cells)
    return placed


def _aligned(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """The lines of all rows, with each cell at its column's place."""
    starts = sorted({start for row in rows for start, _, _ in row})
    widths, spanning = [0] * len(starts), []
    for row in rows:
        for start, end, lines in row:
            first, last = bisect_left(starts, start), bisect_left(starts, end) - 1
            width = max((len(line) for line in lines if len(line) <= WIDEST), default=0)
            if first == last:
                widths[first] = max(widths[first], width)
            else:
                spanning.append((first, last, width))
    for first, last, width in spanning:
        widths[last] = max(widths[last], width - sum(widths[first:last]) - 2 * (last - first))
    places = dict(zip(starts, accumulate((w + 2 for w in widths), initial=0), strict=False))

    out = []
    for row in rows:
        for i in range(max(len(lines) for _, _, lines in row)):
            parts, length = [], 0
            for start, _, lines in row:
                if i < len(lines) and lines[i]:
                    gap = max(places[start] - length, 2 if length else 0)
                    parts += [" " * gap, lines[i]]
                    length += gap + len(lines[i])
            out.append("".join(parts))
    return out


def visible_text(html: str | None) -> str:
    """All text that a page shows; an empty string for null or empty pages."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.finish()
    return "\n".join(_finished(_block(builder.root)))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every page, row by row.

    Null pages have an empty text. Rows that repeat an id are all returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return columns.mapInArrow(run, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of all pages."""
    return page_texts(read_table(spark, data_dir, "pages"))
