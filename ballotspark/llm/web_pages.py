"""The visible text of web pages, laid out as a reader sees it.

Tags open and close elements on a stack, with the end tags that HTML lets authors leave out.
Elements that no browser shows are skipped.  Blocks stand on their own lines, paragraphs and
headings apart, list items behind a mark and indented, and table cells in columns as wide as their
longest line, up to a limit.  A cell keeps its own lines, and takes the columns and rows that it spans.
"""

from __future__ import annotations

import bisect
import html
import itertools
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# A quote opens a value right behind an equals sign only; elsewhere it is a stray character.
PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)"
                   r"((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# What ends the elements whose content holds no tags.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
SCRIPT = re.compile(r"<!--|-->|<(/?)script(?=[\s/>])", re.I)
UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "title", "audio", "video", "canvas",
          "datalist"}
# Within drawings and formulas.  Definitions stay, since a drawing may show them elsewhere.
UNSEEN_FOREIGN = {"desc", "metadata", "annotation", "annotation-xml"}
APART = {"text", "mtr", "mtd", "select", "textarea"}      # stand in the line, with room around them
PLACED = re.compile(r"\s(?:x|y|dy)\s*=", re.I)            # a part of a label with a place of its own
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}     # anything else ends an open head
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption",
                   "footer", "form", "header", "html", "legend", "li", "main", "nav", "section", "summary", "tr",
                   "tbody", "thead", "tfoot", "td", "th", "option"}
# What a start tag closes, if open, and the elements that such closing stops at.
IMPLIED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th"}, {"table"}),
           "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           **{t: ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}) for t in ("tbody", "thead", "tfoot")},
           "body": ({"head"}, {"html"})}
CLOSES_P = BLOCKS - {"td", "th", "tr", "li", "body", "html", "option"}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
LABELLED = {"submit", "button", "reset"}       # inputs that show their value
WIDEST = 100                # columns that longer lines don't widen any more
DEEPEST = 30                # open lists and tables, beyond which further ones are plain blocks
MOST_SPANNED = {"colspan": 1000, "rowspan": 65534}
LINE, GAP, KEPT = "\x01", "\x02", "\x03"       # a line end, a blank line, a space that stays
MARKS = re.compile(rf"[ {LINE}{GAP}]*[{LINE}{GAP}][ {LINE}{GAP}]*")


def _attributes(text: str) -> dict[str, str]:
    return {} if not text or text.isspace() else {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(text)}


def _hidden(tag: str, found: dict[str, str]) -> bool:
    return tag in UNSEEN or "hidden" in found or HIDDEN.search(found.get("style", "")) is not None


def _laid_out(parts: list[str]) -> str:
    """One blank between words and one line end or blank line between blocks."""
    text = re.sub(" +", " ", "".join(parts))
    return MARKS.sub(lambda m: GAP if GAP in m[0] else LINE * max(1, m[0].count(LINE + LINE)), text).strip(f" {LINE}{GAP}")


def _width(text: str) -> int:
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else not unicodedata.combining(c) for c in text)


class _Element:
    __slots__ = ("tag", "hidden", "foreign", "start", "edge", "spans", "rows", "items")

    def __init__(self, tag: str, hidden: bool, foreign: bool = False):
        self.tag, self.hidden, self.foreign = tag, hidden, foreign      # foreign: of a drawing or formula
        self.start, self.edge = 0, ""       # where its text begins, and what stands around it
        self.spans = (1, 1)                 # columns and rows of a cell
        self.rows: list[list[tuple[str, tuple[int, int]]]] = []         # of a table
        self.items = 0                      # of a list


def _table(rows: list[list[tuple[str, tuple[int, int]]]]) -> str:
    """Cells side by side, padded to the width of their columns."""
    placed, taken = [], {}                  # taken: for how many more rows a cell from above fills a column
    for row in rows:
        column, cells, below = 0, [], {}
        for text, (wide, high) in row:
            while taken.get(column):
                column += 1
            cells.append((column, column + wide, text.replace(GAP, LINE * 2).split(LINE)))
            if high > 1:
                below |= dict.fromkeys(range(column, column + wide), high)
            column += wide
        taken = {c: n - 1 for c, n in (taken | below).items() if n > 1}
        placed.append(cells)
    # Only columns in which a cell begins have a width.
    begins = sorted({c for cells in placed for c, _, _ in cells})
    widths = dict.fromkeys(begins, 0)
    for column, end, lines in sorted(itertools.chain(*placed), key=lambda cell: cell[1] - cell[0]):
        own = begins[bisect.bisect_left(begins, column):bisect.bisect_left(begins, end)]
        # A cell over several columns widens the last of them if they have too little room.
        room = sum(widths[c] + 2 for c in own[:-1])
        widths[own[-1]] = max(widths[own[-1]], *(w - room for w in map(_width, lines) if w <= WIDEST), 0)
    at = dict(zip(begins, itertools.accumulate((widths[c] + 2 for c in begins), initial=0), strict=False))
    out = []
    for cells in placed:
        for i in range(max((len(lines) for *_, lines in cells), default=0)):
            line, reached = "", 0
            for column, _, lines in cells:
                if i < len(lines) and lines[i]:
                    room = max(at[column] - reached, 2 if line else 0)
                    line += KEPT * room + lines[i].replace(" ", KEPT)
                    reached += room + _width(lines[i])
            out.append(line)
    return re.sub(f"{LINE}{{2,}}", GAP, LINE.join(out))


class _Page:
    """The open elements and the text so far.  ``places`` has the positions of open elements by tag,
    so nothing is searched and any number of unclosed tags takes time in proportion."""

    def __init__(self):
        self.parts: list[str] = []
        self.stack = [_Element("", False)]
        self.places: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags) -> int:
        """The position of the innermost open element with one of the tags, 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def open(self, own: _Element) -> None:
        tag = own.tag
        if not own.hidden:
            if tag in APART:
                own.edge = " "
            elif tag in BLOCKS and tag not in ("li", "table") and not (tag in ("td", "th") and self.places["table"]):
                own.edge = GAP if tag in SPACED and not self.places["li"] else LINE
            if own.edge:
                self.parts.append(own.edge)
        own.start = len(self.parts)
        self.places[tag].append(len(self.stack))
        self.stack.append(own)

    def close_to(self, size: int) -> None:
        """Close the innermost elements until ``size`` are left."""
        while len(self.stack) > size:
            own = self.stack.pop()
            self.places[own.tag].pop()
            if own.edge:
                self.parts.append(own.edge)
            elif not own.hidden and own.tag in ("li", "table", "td", "th"):
                text = _laid_out(self.parts[own.start:])
                del self.parts[own.start:]
                self.parts += self._arranged(own, text)

    def _arranged(self, own: _Element, text: str) -> list[str]:
        """The text of a closed list item, table or cell, as it stands in the element around it."""
        if own.tag == "table":
            return [GAP, text, LINE, _table([r for r in own.rows if r]), GAP]
        if own.tag == "li":
            mark, around = "-", self.stack[self.innermost(("ul", "ol"))]
            around.items += 1
            if around.tag == "ol":
                mark = f"{around.items}."
            return [LINE, mark, " ", text.replace(GAP, LINE).replace(LINE, LINE + KEPT * (len(mark) + 1)), LINE]
        table = self.stack[self.innermost(("table",))]
        if not table.rows or self.stack[-1].tag != "tr":
            table.rows = table.rows or [[]]
        table.rows[-1].append((text, own.spans))
        return []


def _shown(text: str, kept: bool) -> str:
    """Text without entities; its blanks and line ends stay if ``kept``."""
    text = html.unescape(text).translate({1: None, 2: None, 3: None})
    if kept:
        text = text.replace("\t", "    ").replace(" ", KEPT).replace("\r\n", "\n").replace("\n", LINE)
    return re.sub(r"[ \t\n\r\f]+", " ", text)


def _raw_end(page: str, tag: str, at: int) -> int:
    """Where the end tag of a raw element stands whose content begins at ``at``.  A script that opens inside
    a comment of a script has an end tag of its own, which doesn't end the outer one."""
    if tag != "script":
        end = RAW[tag].search(page, at)
        return end.start() if end else len(page)
    comment = inner = False
    while found := SCRIPT.search(page, at):
        at = found.end()
        if found[0] == "<!--":
            comment, at = True, at - 2      # its dashes may end it as well
        elif found[0] == "-->":
            comment = inner = False
        elif not found[1]:
            inner = comment
        elif inner:
            inner = False
        else:
            return found.start()
    return len(page)


def _span(found: dict[str, str], name: str) -> int:
    value = found.get(name, "").strip()
    return min(max(int(value), 1), MOST_SPANNED[name]) if value.isdecimal() and len(value) < 10 else 1


def visible_text(text: str | None) -> str:
    """All text of a page that a reader sees; empty for null."""
    page, source, at_piece = _Page(), text or "", 0
    stack, parts = page.stack, page.parts
    while piece := PIECE.match(source, at_piece):
        at_piece = piece.end()
        text, tag = piece[0], (piece[2] or "").lower()
        if not tag and text.startswith(("<!", "<?")):
            continue
        if stack[-1].tag == "head" and not piece[1] and (tag not in IN_HEAD if tag else text.strip(" \t\n\r\f")):
            page.close_to(len(stack) - 1)
        if not tag:
            if not stack[-1].hidden:
                parts.append(_shown(text, bool(page.places["pre"])))
            continue
        if piece[1]:
            at = page.innermost((tag,))
            if at and (tag in ("table", "body", "html") or page.innermost(("table",)) <= at):
                page.close_to(at)
            continue
        if tag in CLOSES_P and stack[-1].tag == "p":
            page.close_to(len(stack) - 1)
        closes, stops = IMPLIED.get(tag, ((), ()))
        while (at := page.innermost(closes)) > page.innermost(stops):
            page.close_to(at)
        found, outer = _attributes(piece[3]), stack[-1]
        if tag in VOID:
            if tag in ("br", "hr") and not outer.hidden:
                parts.append(LINE)
            elif tag == "input" and found.get("type", "").lower() in LABELLED and not outer.hidden and not _hidden(tag, found):
                parts.append(f" {_shown(found.get('value', ''), False)} ")
            continue
        if tag in ("table", "ul", "ol", "li") and len(page.places["table"]) + len(page.places["li"]) > DEEPEST:
            tag = "div"
        if tag == "tr" and (at := page.innermost(("table",))):
            stack[at].rows.append([])
        inside = outer.foreign and outer.tag != "foreignobject"
        foreign = inside or tag in ("svg", "math")
        if foreign and piece[3].endswith("/"):
            continue
        if inside and tag == "tspan" and PLACED.search(piece[3]):
            parts.append(" ")
        own = _Element(tag, outer.hidden or inside and tag in UNSEEN_FOREIGN or _hidden(tag, found), foreign)
        if tag in ("td", "th") and found:
            own.spans = _span(found, "colspan"), _span(found, "rowspan")
        page.open(own)
        if tag in RAW:
            start, at_piece = at_piece, _raw_end(source, tag, at_piece)
            if tag == "textarea" and not own.hidden:
                parts.append(_shown(source[start:at_piece].removeprefix("\n"), True))
    page.close_to(1)
    return _laid_out(parts).replace(GAP, "\n\n").replace(LINE, "\n").replace(KEPT, " ")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` per page.  ``pages`` needs ``page_id``, ``url`` and ``html``; other
    columns are ignored.  A null page has an empty text; repeated rows are kept."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"page_id": rows.page_id, "url": rows.url, "text": [visible_text(h) for h in rows.html]})
    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string")
