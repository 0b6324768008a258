"""The visible text of web pages, laid out as a reader sees it: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object datalist audio video canvas".split())

# Parts of formulas and drawings that are not shown where they stand.
HIDDEN_IN_DRAWINGS = frozenset("""annotation annotation-xml clippath defs desc filter marker mask metadata pattern
                                  symbol""".split())

# Tags that do not end an open head; anything else starts the body.
HEAD_PARTS = frozenset("html head base basefont bgsound link meta title noscript noframes script style template".split())

# Blocks stand on lines of their own; spaced ones also have an empty line before and after.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure article section hr".split())
BLOCKS = SPACED | frozenset("""address aside body caption center dd details dialog div dt fieldset figcaption footer form
                               header html legend li main menu nav optgroup option search summary tr""".split())
LISTS = frozenset(("ul", "ol", "menu"))
CELLS = frozenset(("td", "th"))
ROW_PARTS = CELLS | {"tr"}
GROUPS = frozenset(("thead", "tbody", "tfoot"))

# A start tag ends the open elements named first, unless one of the second kind lies between.
IMPLIED_ENDS = {
    "li": (frozenset(("li",)), LISTS | CELLS), "dt": (frozenset(("dt", "dd")), frozenset(("dl",)) | CELLS),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",)) | CELLS), "option": (frozenset(("option",)), frozenset(("select",))),
    "td": (CELLS, frozenset(("table",))), "th": (CELLS, frozenset(("table",))),
    "tr": (ROW_PARTS | {"caption"}, frozenset(("table",))), "body": (frozenset(("head",)), frozenset()),
    **{group: (GROUPS | ROW_PARTS | {"caption"}, frozenset(("table",))) for group in GROUPS},
}
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "tr", "caption", "option", "optgroup", "legend"}
PARAGRAPH_BOUNDS = CELLS | {"table", "caption", "button"}

# A row with a longer cell gives its cells one below the other, as one with a cell of several lines does.
LONGEST_CELL = 200
# Tables with more padding than this for each character only occur in pages made to exhaust their reader.
MOST_PADDING = 100
# Limits that HTML itself sets.
MOST_COLUMNS_SPANNED = 1000
MOST_ROWS_SPANNED = 65534
# Items nested deeper keep their markers but move no further to the right.
DEEPEST_INDENT = 100

_BLANKS = re.compile(r"[ \t\n\r\f]+")
_DIGITS = re.compile(r"[ \t\n\r\f]*\+?0*([1-9][0-9]*)")
# Character references with more digits than any character has.
_LONG_REFERENCES = re.compile(r"&#(?=[0-9]{21})0*([0-9]{1,20})[0-9]*")
_CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)


class Layout:
    """Lines of text with collapsed white space, block spacing and indented list items."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank_before = self.space_before = False
        self.indents: list[str] = []
        self.marker = ""

    def write(self, text: str, as_is: bool = False) -> None:
        if as_is:
            for i, part in enumerate(text.split("\n")):
                if i:
                    self.end_line(keep_empty=True)
                if part:
                    self._put(part)
            return
        words = _BLANKS.sub(" ", text)
        if words.strip(" "):
            if self.line and (self.space_before or words[0] == " "):
                self.line.append(" ")
            self._put(words.strip(" "))
            self.space_before = words[-1] == " "
        elif words:
            self.space_before = True

    def _put(self, text: str) -> None:
        if not self.line:
            if self.blank_before and self.lines:
                self.lines.append("")
            self.blank_before = False
            if self.marker:
                self.line += [*self.indents[:-1][:DEEPEST_INDENT], self.marker]
                self.marker = ""
            else:
                self.line += self.indents[:DEEPEST_INDENT]
        self.line.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        if self.line or keep_empty:
            self.lines.append("".join(self.line).rstrip(" "))
        self.line, self.space_before = [], False

    def end_block(self, spaced: bool) -> None:
        self.end_line()
        self.blank_before |= spaced

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


@dataclass
class Table:
    """Cells of a table as (first column, text), row by row."""

    rows: list[list[tuple[int, str]]] = field(default_factory=list)
    taken: dict[int, int] = field(default_factory=dict)
    column: int = 0

    def start_row(self) -> None:
        self.rows.append([])
        self.column = 0
        self.taken = {c: n - 1 for c, n in self.taken.items() if n > 1}

    def add(self, text: str, columns: int, rows: int) -> None:
        while self.column in self.taken:
            self.column += 1
        self.rows[-1].append((self.column, text))
        if rows > 1:
            self.taken.update(dict.fromkeys(range(self.column, self.column + columns), rows))
        self.column += columns

    def lines(self) -> Iterator[str]:
        """Aligned rows; a row with a cell of several lines or a long one gives its cells one below the other."""
        widths = Counter()
        stacked = [any("\n" in text or len(text) > LONGEST_CELL for _, text in row) for row in self.rows]
        for row, apart in zip(self.rows, stacked):
            for column, text in () if apart else row:
                widths[column] = max(widths[column], len(text))
        columns = sorted(c for c in widths if widths[c])
        place, starts = 0, {}
        for column in columns:
            starts[column] = place
            place += widths[column] + 2
        ends = sum(starts.get(row[-1][0], 0) for row in self.rows if row)
        if ends > MOST_PADDING * sum(len(text) + 1 for row in self.rows for _, text in row):
            starts = {}
        for row, apart in zip(self.rows, stacked):
            cells = [(c, t) for c, t in row if t]
            if apart:
                yield from (line for _, text in cells for line in text.split("\n"))
                continue
            parts, length = [], 0
            for column, text in cells:
                gap = max(starts.get(column, 0) - length, 2 if parts else 0)
                parts += [" " * gap, text]
                length += gap + len(text)
            if parts:
                yield "".join(parts)


def _span(value: str | None, most: int) -> int:
    """A span as browsers read it: the digits in front, however many, within HTML's limit."""
    digits = _DIGITS.match(value or "")
    return min(int(digits[1][:9]), most) if digits else 1


@dataclass
class Element:
    tag: str
    hidden: bool
    indented: bool = False
    items: int = 0
    table: Table | None = None
    span: tuple[int, int] = (1, 1)


class PageReader(HTMLParser):
    """Builds the path of open elements, with implied tags, and lays text out as elements open and close."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path: list[Element] = []
        self.open = Counter()
        self.layouts = [Layout()]
        self.tables: list[Element] = []
        self.lists: list[Element] = []
        self.title: list[str] = []
        self.in_body = False

    def _start_body(self) -> None:
        """End the head before what cannot stand in it, unless that lies inside an element of the head."""
        while self.path and self.path[-1].tag == "head":
            self._pop()
        self.in_body |= not self.path or self.path[-1].tag == "html" or not self.open["head"]

    def _close(self, tags: frozenset, bounds: frozenset) -> None:
        """End the outermost open element of the given tags that no boundary shields."""
        if not any(self.open[tag] for tag in tags):
            return
        depth = None
        for i in range(len(self.path) - 1, -1, -1):
            if self.path[i].tag in tags:
                depth = i
            elif self.path[i].tag in bounds:
                break
            if depth is not None and not any(self.open[t] > (self.path[depth].tag == t) for t in tags):
                break
        while depth is not None and len(self.path) > depth:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        if tag in ENDS_PARAGRAPH:
            self._close(frozenset(("p",)), PARAGRAPH_BOUNDS)
        if tag not in HEAD_PARTS:
            self._start_body()
        elif tag == "title" and not self.in_body and not self.open["head"]:
            self.handle_starttag("head", [])
        values = dict(attrs)
        hidden = (bool(self.path) and self.path[-1].hidden or tag in HIDDEN or "hidden" in values
                  or tag in HIDDEN_IN_DRAWINGS and bool(self.open["svg"] or self.open["math"])
                  or bool(_CONCEALED.search(values.get("style") or "")))
        element = Element(tag, hidden)
        if not hidden:
            self._start(element, values)
        if tag not in VOID:
            self.path.append(element)
            self.open[tag] += 1

    def _start(self, element: Element, values: dict) -> None:
        tag, layout = element.tag, self.layouts[-1]
        if tag == "text" and self.open["svg"]:
            # Labels of a drawing stand apart.
            layout.space_before = True
        if tag == "br":
            layout.end_line(keep_empty=not layout.line)
        elif tag in CELLS and self.tables:
            table = self.tables[-1].table
            if not table.rows:
                table.start_row()
            element.table = table
            element.span = (_span(values.get("colspan"), MOST_COLUMNS_SPANNED),
                            _span(values.get("rowspan"), MOST_ROWS_SPANNED))
            self.layouts.append(Layout())
        elif tag == "tr" and self.tables:
            self.tables[-1].table.start_row()
        elif tag in BLOCKS:
            nested = tag in LISTS and bool(self.lists)
            layout.end_block(tag in SPACED and not nested)
        if tag == "table":
            element.table = Table()
            self.tables.append(element)
        elif tag in LISTS:
            self.lists.append(element)
        elif tag == "li":
            marker = "- "
            if self.lists and self.lists[-1].tag == "ol":
                self.lists[-1].items += 1
                marker = f"{self.lists[-1].items}. "
            element.indented = True
            layout.indents.append(" " * len(marker))
            layout.marker = marker

    def _pop(self) -> None:
        element = self.path.pop()
        self.open[element.tag] -= 1
        if element.hidden:
            return
        tag = element.tag
        if tag in CELLS and element.table:
            text = self.layouts.pop().text()
            element.table.add(text, *element.span)
            return
        layout = self.layouts[-1]
        if element.indented:
            layout.end_line()
            layout.indents.pop()
            layout.marker = ""
        elif tag == "table":
            self.tables.pop()
            layout.end_block(True)
            for line in element.table.lines():
                layout.write(line, as_is=True)
                layout.end_line()
        elif tag in LISTS:
            self.lists.pop()
        elif tag == "text" and self.open["svg"]:
            layout.space_before = True
        if tag in BLOCKS:
            layout.end_block(tag in SPACED and not (tag in LISTS and self.lists))

    def handle_endtag(self, tag: str) -> None:
        bounds = frozenset(("table",)) if tag in ROW_PARTS | GROUPS else CELLS if tag != "table" else frozenset()
        for i in range(len(self.path) - 1, -1, -1) if self.open[tag] else ():
            if self.path[i].tag == tag:
                while len(self.path) > i:
                    self._pop()
                break
            if self.path[i].tag in bounds:
                break

    def handle_data(self, data: str) -> None:
        if not self.path or self.path[-1].tag in ("html", "head"):
            if _BLANKS.sub("", data):
                self._start_body()
        if self.path and self.path[-1].hidden:
            if self.path[-1].tag == "title" and self.open["head"]:
                self.title.append(data)
        else:
            self.layouts[-1].write(data, as_is=bool(self.open["pre"] or self.open["textarea"]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as <![if ...]> are comments up to the next >, whatever they hold."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> tuple[str, str]:
        self.close()
        while self.path:
            self._pop()
        return _BLANKS.sub(" ", "".join(self.title)).strip(), self.layouts[0].text()


def page_text(html) -> tuple[str, str]:
    """Title and visible text of a page; both empty for an empty or missing one."""
    reader = PageReader()
    reader.feed(_LONG_REFERENCES.sub(r"&#\1", html) if isinstance(html, str) else "")
    return reader.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, title and text of every page, one row per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "title": [t for t, _ in found],
                                "text": [t for _, t in found]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        run, f"page_id {kind}, url string, title string, text string") \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_text(read_table(spark, data_dir, "pages"))
