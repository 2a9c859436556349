"""Text of web pages as a browser lays it out.

The parser builds a tree, closing tags that authors leave open (paragraphs,
list items, table rows and cells), and leaves out what is never shown. The
renderer walks the tree: blocks start new lines, paragraphs and headings stand
apart by an empty line, lists are indented with bullets or numbers, and table
cells are padded so that columns line up. All other visible text is kept,
menus and footers included.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object audio video canvas svg datalist".split())
# Elements that may stand in a head; anything else ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
BLOCKS = SPACED | frozenset("""html body address article aside center dd details dialog div dt figcaption footer form header
    legend li main menu nav option optgroup search section select summary textarea tr thead tbody tfoot caption""".split())
# Elements that an opening tag ends, and the ancestors at which the search for them stops.
CELLS = frozenset(["td", "th"])
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (CELLS, {"table"}),
    "th": (CELLS, {"table"}),
    "tr": (CELLS | {"tr", "caption"}, {"table"}),
} | dict.fromkeys(["thead", "tbody", "tfoot"], (CELLS | {"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}))
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "option", "optgroup", "select", "textarea", "tr", "thead", "tbody", "tfoot", "caption"}
# Visible elements below this depth are laid out as a sequence, as browsers do from the same depth on.
# Items, rows and cells go with their list or table.
MAX_DEPTH = 512
FRAMES = 20 * MAX_DEPTH  # calls that the layout of so many levels may nest
# Form fields that don't show their value as text.
NO_VALUE = frozenset("hidden password checkbox radio file image range color".split())
PARTS = CELLS | {"li", "tr", "thead", "tbody", "tfoot"}
UNSEEN = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b")
SPACE = re.compile(r"[ \t\r\n\f]+")


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs = tag, attrs
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the tree of one page; hidden elements are parsed but not attached."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands in ``open``

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._leave_head()
        if tag == "body":
            return
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"table", "td", "th", "li", "div", "blockquote", "section", "article", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        values = dict(attrs)
        node = Node(tag, values)
        hidden = tag in HIDDEN or "hidden" in values or UNSEEN.search(values.get("style") or "") or (
            tag == "input" and (values.get("type") or "").lower() == "hidden")
        if not hidden and tag not in VOID and (self._in_sequence() or len(self.open) >= MAX_DEPTH and tag not in PARTS):
            node.children = self.open[-1].children  # its content follows that of the parent
            self._mark_edge(node)
        elif not hidden:
            self.open[-1].children.append(node)
            if tag == "input" and (values.get("type") or "").lower() not in NO_VALUE:
                node.children.append(f" {values.get('value') or ''} ")
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._leave_head()
            self.open[-1].children.append(Node("br", {}))
        elif tag not in ("html", "body"):
            inside_table = CELLS | {"tr", "thead", "tbody", "tfoot"}
            self._end({tag}, set() if tag == "table" else {"table"} if tag in inside_table else CELLS | {"table"}, nearest=True)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag in ("table", "tr", "thead", "tbody", "tfoot") and data.isspace():
            return
        if data.strip(" \t\r\n\f"):
            self._leave_head()
        self.open[-1].children.append(data)

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def _in_sequence(self) -> bool:
        """Whether the innermost open element shares its content with its parent."""
        return len(self.open) > MAX_DEPTH and self.open[-1].children is self.open[-2].children

    def _mark_edge(self, node: Node) -> None:
        """Keeps the content of a block or cell apart from what stands beside it."""
        if node.tag in BLOCKS or node.tag in CELLS:
            node.children.append(Node("p" if node.tag in SPACED else "div", {}))

    def _close(self, first: int) -> None:
        """Closes all open elements from place ``first`` on."""
        while len(self.open) > first:
            shared = self._in_sequence()
            node = self.open.pop()
            self.places[node.tag].pop()
            if shared:
                self._mark_edge(node)

    def _end(self, tags: set[str] | frozenset[str], stop: set[str] | frozenset[str], nearest: bool = False) -> None:
        """Closes the outermost (or the nearest) open element of ``tags`` inside the closest one of ``stop``."""
        last = max((self.places[t][-1] for t in stop if t not in tags and self.places[t]), default=0)
        inside = [p[-1] if nearest else p[bisect_right(p, last)] for t in tags if (p := self.places[t]) and p[-1] > last]
        if inside:
            self._close(max(inside) if nearest else min(inside))


class Lines:
    """Lines of output: inline text is joined, and blank lines are only kept between blocks."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, data: str) -> None:
        data = SPACE.sub(" ", data)
        if data[:1] == " " and (not self.line or self.line[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.line.append(data)

    def end_line(self, always: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        self.line = []
        if line or always:
            self.add([line])

    def blank(self) -> None:
        self.end_line()
        self.gap = True

    def add(self, lines: list[str]) -> None:
        if self.gap and self.done and self.done[-1]:
            self.done.append("")
        self.gap = False
        self.done += lines


def render(html: str | None) -> str:
    """The visible text of a page; empty for a null or blank page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    sys.setrecursionlimit(max(sys.getrecursionlimit(), FRAMES))
    return "\n".join(_block(builder.root)).strip("\n")


def _block(node: Node) -> list[str]:
    out = Lines()
    _render(node, out)
    out.end_line()
    return out.done


def _render(node: Node, out: Lines) -> None:
    for child in node.children:
        if isinstance(child, str):
            out.text(child)
            continue
        tag = child.tag
        if tag == "br":
            out.end_line(always=True)
        elif tag not in BLOCKS:
            if tag in CELLS and out.line:
                out.text(" ")  # a cell outside any table
            _render(child, out)
        else:
            spaced = tag in SPACED and not (tag in ("ul", "ol") and node.tag == "li")
            out.blank() if spaced else out.end_line()
            if tag == "hr":
                continue
            if lines := _lay_out(child):
                out.add(lines)
            if spaced:
                out.gap = True


def _lay_out(node: Node) -> list[str]:
    if node.tag in ("ul", "ol", "menu"):
        return _list(node)
    if node.tag == "table":
        return _table(node)
    if node.tag in ("pre", "textarea"):
        return _plain(node).strip("\n").expandtabs(8).split("\n")
    lines = _block(node)
    return ["    " + x if x else x for x in lines] if node.tag in ("dd", "blockquote") else lines


def _plain(node: Node) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else _plain(c) for c in node.children)


def _list(node: Node) -> list[str]:
    back = "reversed" in node.attrs
    items = sum(isinstance(c, Node) and c.tag == "li" for c in node.children)
    number, lines = _number(node.attrs.get("start"), items if back else 1), []
    for child in node.children:
        wrapper = Node("div", {})
        wrapper.children = [child]
        if isinstance(child, str) or child.tag != "li":
            lines += _block(wrapper)
            continue
        number = _number(child.attrs.get("value"), number)
        mark = f"{number}. " if node.tag == "ol" else "- "
        item = _block(child)
        lines += [(mark if i == 0 else " " * len(mark)) + x if x else x for i, x in enumerate(item)]
        number += -1 if back else 1
    return lines


def _number(value: str | None, default: int) -> int:
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,9}", value.strip()) else default


def _table(node: Node) -> list[str]:
    """Rows of cells padded to the width of their column; a cell over several columns widens none.

    A cell over several rows stands in the first of them and keeps its columns free in the others.
    """
    rows: list[list[tuple[list[str], int, int]]] = []  # lines of a cell, its first column and the one after its last
    before: list[str] = []
    taken: dict[int, float] = {}  # how many rows end before a column is free of a cell from above

    def collect(part: Node) -> None:
        loose = []
        for child in part.children:
            if isinstance(child, Node) and child.tag in ("thead", "tbody", "tfoot"):
                taken.clear()
                collect(child)
                taken.clear()
            elif isinstance(child, Node) and child.tag == "tr":
                rows.append([])
                collect(child)
            elif isinstance(child, Node) and child.tag in CELLS:
                if not rows or part.tag != "tr":
                    rows.append([])
                column = rows[-1][-1][2] if rows[-1] else 0
                while taken.get(column, -1) >= len(rows):
                    column += 1
                end = column + min(max(_number(child.attrs.get("colspan"), 1), 1), 1000)
                height = _number(child.attrs.get("rowspan"), 1)
                if height > 1 or height == 0:  # 0 reaches to the end of the section
                    taken.update(dict.fromkeys(range(column, end), len(rows) + height - 1 if height else math.inf))
                rows[-1].append((_block(child), column, end))
            else:
                loose.append(child)
        if loose:  # captions, and text that stands between cells
            outside = Node("div", {})
            outside.children = loose
            before.extend(_block(outside))

    collect(node)
    widths: dict[int, int] = {}
    for row in rows:
        for lines, column, end in row:
            if end == column + 1:
                widths[column] = max(widths.get(column, 0), *map(_width, lines or [""]))
    columns = max((row[-1][2] for row in rows if row), default=0)
    edges = list(accumulate((widths.get(c, 0) + 2 for c in range(columns)), initial=0))
    return before + [line for row in rows for line in _row(row, edges)]


def _row(row: list[tuple[list[str], int, int]], edges: list[int]) -> Iterator[str]:
    for i in range(max((len(lines) for lines, _, _ in row), default=0)):
        line = ""
        for lines, column, _ in row:
            text = lines[i] if i < len(lines) else ""
            if text:
                line += " " * max(edges[column] - _width(line), 2 if line else 0) + text
        yield line


def _width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Adds the visible text of every page as ``out_col``, replacing a column of that name.

    A null, empty or wholly hidden page gives an empty text; rows are neither dropped nor merged.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(render)

    return pages.withColumn(out_col, text_of(F.col(html_col)))
