"""Text of web pages as a reader sees it.

A page is read into a tree, with the end tags that authors may leave out, and the tree is rendered:
hidden parts are skipped, blocks stand apart, list items keep their marks and depth, and the cells of a
table line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.sources.tables import read_table

# A comment, a declaration or a tag. A quote counts only behind ``=``; what is left open goes on to the end of the page.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s/>"'=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
MAY_HIDE = re.compile(r"hidden|style", re.IGNORECASE)
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.IGNORECASE)
NUMBER = re.compile(r"\s*(\d{1,9})")
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title"}  # their content has no tags
INVISIBLE = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "svg", "canvas"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}  # a blank line around them
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "form", "fieldset", "address",
                   "li", "dt", "dd", "figcaption", "details", "summary", "tr", "caption", "legend", "option", "textarea"}
IN_HEAD = {"html", "head", "title", "meta", "link", "base", "style", "script", "noscript", "template", "bgsound", "basefont", "noframes"}
# An opening tag ends these open elements, up to the nearest of the second set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tr", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tr"}, {"table"}), "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist"}),
}
CLOSES_P = (BLOCKS - {"html", "body", "tr", "caption", "li", "dt", "dd"}, {"td", "th", "li", "dd", "div", "blockquote", "table"})
# End tags of a table's parts reach up to the nearest table, all others up to the nearest cell.
TABLE_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
CELLS = {"td", "th", "caption", "table"}
SHORT_CELL, LINE = 60, 240  # characters of a cell that is aligned, and of the columns that a cell may span


def attributes_of(text: str) -> dict[str, str]:
    """Names (in lower case) and values of a tag's attributes; the first of a name counts."""
    found: dict[str, str] = {}
    for match in ATTRIBUTE.finditer(text):
        found.setdefault(match[1].lower(), unescape(match[2] or match[3] or match[4] or ""))
    return found


def visibility(attributes: str, inherited: bool) -> bool | None:
    """Whether an element's own text shows; None if nothing in it can show."""
    if not MAY_HIDE.search(attributes):
        return inherited
    found = attributes_of(attributes)
    style = found.get("style", "")
    if "hidden" in found or NO_DISPLAY.search(style):
        return None
    own = VISIBILITY.search(style)
    return own[1].lower() == "visible" if own else inherited


@dataclass
class Node:
    tag: str
    attributes: str = ""
    children: list[Node | str] = field(default_factory=list)


def parse(html: str) -> Node:
    """The tree of a page. Stray end tags are ignored; open elements end with their parent, and the head
    ends at the first text or tag that may not stand in it."""
    root = Node("#root")
    open_, at, end = [root], 0, len(html)
    depths: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each tag

    def close_from(depth: int) -> None:
        for node in open_[depth:]:
            depths[node.tag].pop()
        del open_[depth:]

    def innermost(tags: set[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close(tags: set[str], within: set[str]) -> None:
        """End the innermost of these elements, unless it lies outside the innermost of the second set."""
        depth = innermost(tags)
        if depth and depth >= innermost(within):
            close_from(depth)

    while at < end:
        token = TOKEN.search(html, at)
        text = html[at:token.start() if token else end]
        if text:
            if open_[-1].tag == "head" and text.strip(" \t\n\r\f"):
                close_from(len(open_) - 1)
            open_[-1].children.append(unescape(text))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            close({tag}, {"table"} if tag in TABLE_PARTS else set() if tag == "table" else CELLS)
            continue
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            close_from(len(open_) - 1)
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if tag in CLOSES_P[0]:
            close({"p"}, CLOSES_P[1])
        node = Node(tag, token[3])
        open_[-1].children.append(node)
        if tag in RAW:
            last = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            if tag == "textarea":
                node.children.append(unescape(html[at:last.start() if last else end]))
            at = last.end() if last else end
        elif tag not in VOID and not token[3].endswith("/"):
            depths[tag].append(len(open_))
            open_.append(node)
    return root


class Lines:
    """Text under construction: white space collapses, and breaks count only between texts."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.mark = 0, False, 0, ""

    def add(self, text: str, kept: bool = False) -> None:
        words = text if kept else SPACES.sub(" ", text)
        if not words.strip() and not kept:
            self.space = self.space or bool(words)
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        fresh = self.breaks > 0 or not self.parts
        if fresh:
            self.parts.append("  " * max(0, self.indent - 1) + self.mark)
            self.mark = ""
        elif self.space or (words[0] == " " and not kept):
            self.parts.append(" ")
        self.parts.append(words if kept else words.strip(" "))
        self.breaks, self.space = 0, not kept and words[-1] == " "

    def end_line(self, breaks: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


def add_table(out: Lines, rows: list[list[tuple[str, int]]]) -> None:
    """Write rows of (text, columns spanned) with short cells aligned.

    A row with a long cell has a line for each cell instead, so the text never grows far beyond the page.
    """
    widths: defaultdict[int, int] = defaultdict(int)
    for row in rows:
        column = 0
        for text, span in row:
            if span == 1 and len(text) <= SHORT_CELL:
                widths[column] = max(widths[column], len(text))
            column += span
    columns = sorted(widths)
    ends = [0, *accumulate(widths[c] + 2 for c in columns)]
    for row in rows:
        column, padded = 0, []
        for text, span in row:
            a, b = bisect_left(columns, column), bisect_left(columns, column + span)
            padded.append((text, ends[b] - ends[a]))
            column += span
        out.end_line()
        if all(len(text) <= SHORT_CELL and width <= LINE for text, width in padded):
            line = "".join(text.ljust(max(width, len(text) + 2)) for text, width in padded)
            if line.strip():
                out.add(line.rstrip(), kept=True)
            continue
        for text, _ in padded:
            if text:
                out.add(text, kept=True)
                out.end_line()


def render(root: Node) -> str:
    """Visible text of a tree, without recursion, so that depth does not matter."""
    outputs, tables, lists, pre = [Lines()], [], [], 0
    stack: list[tuple[Node | str, bool, bool]] = [(root, False, True)]
    while stack:
        node, leaving, shown = stack.pop()
        out = outputs[-1]
        if isinstance(node, str):
            if shown:
                out.add(node, kept=pre > 0)
            continue
        tag = node.tag
        if not leaving:
            own = visibility(node.attributes, shown) if node.attributes else shown
            if tag in INVISIBLE or own is None:
                continue
            if tag == "br":
                out.end_line(min(out.breaks + 1, 2))
                continue
            if tag in BLOCKS:
                out.end_line(2 if tag in SPACED and not (lists and tag in ("ul", "ol", "p")) else 1)
            if tag in ("ul", "ol"):
                first = NUMBER.match(attributes_of(node.attributes).get("start", ""))
                lists.append(int(first[1]) if first else 1 if tag == "ol" else None)
                out.indent += 1
            elif tag == "li":
                number = lists[-1] if lists else None
                if own:
                    out.mark = "- " if number is None else f"{number}. "
                if number is not None:
                    lists[-1] += 1
            elif tag in ("pre", "textarea"):
                pre += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                outputs.append(Lines())
            stack.append((node, True, own))
            stack.extend((child, False, own) for child in reversed(node.children))
            continue
        if tag in ("td", "th") and tables:
            cell = outputs.pop().text()
            span = NUMBER.match(attributes_of(node.attributes).get("colspan", "")) if node.attributes else None
            tables[-1] = tables[-1] or [[]]
            tables[-1][-1].append((SPACES.sub(" ", cell) if len(cell) <= SHORT_CELL else cell, min(max(int(span[1]), 1), 1000) if span else 1))
        elif tag == "table":
            add_table(out, tables.pop())
        elif tag in ("ul", "ol"):
            lists.pop()
            out.indent -= 1
        elif tag in ("pre", "textarea"):
            pre -= 1
        elif tag == "li":
            out.mark = ""
        if tag in BLOCKS:
            outputs[-1].end_line(2 if tag in SPACED and not (lists and tag in ("ul", "ol", "p")) else 1)
    return outputs[0].text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; the text of a null or empty page is empty.

    Pages are rendered whole and independently, so there is no shuffle. Other columns are not read.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(parse(html.as_py() or "")) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], schema=schema)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, base, "pages"))
