"""Extract visible text from web pages, formatted as in a text-mode browser."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from softrec.llm.arrays import chunked_arrow_udf
from softrec.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

_PARAGRAPH_BREAK_TAGS = (
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED = ("listing", "pre", "textarea", "xmp")
_INDENTED = ("blockquote", "dd")
_INDENT = "  "
_COLUMN_GAP = 2
# The HTML standard clamps colspan to this value.
_MAX_COLSPAN = 1000
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]+")
_NON_LATIN_CHAR = re.compile(r"[^\x00-\u02ff]")


def extract_visible_text(html: Column | str) -> Column:
    """Extract the visible text from an HTML column.

    Block elements start new lines, and blank lines separate paragraphs, headings, lists and tables. List items get
    a bullet or number and are indented by depth, table cells are padded into columns, and ``pre`` preserves
    whitespace. The head, scripts, styles, comments, templates and closed dialogs and details are omitted, as is content
    hidden by the ``hidden`` attribute or a ``display`` or ``visibility`` style, inline or in the page's ``StyleSheet``.

    Each row is rendered independently and in full, even if malformed. Null input returns null, and a page with no
    visible text returns an empty string. Tables are aligned regardless of column count or cell width, so a table's
    output can be as large as its line count times its width.
    """
    return chunked_arrow_udf(_render_batch, "string")(F.make_valid_utf8(html))


def render(html: str) -> str:
    """Render a single in-memory page as text. See ``extract_visible_text``."""
    body = parse(
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    return "\n".join(_render_lines(body))


def _render_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [None if html is None else render(html) for html in pages.to_pylist()],
        pa.string(),
    )


def _render_lines(element: Element) -> list[str]:
    builder = _LineBuilder()
    builder.add_children(element)
    builder.separate(1)
    return builder.lines


class _LineBuilder:
    """Accumulates output lines, deferring line breaks, spaces and list markers until text follows them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._breaks = 0
        self._space = False
        self._indent = ""
        self._marked_indent = ""
        self._preformatted = 0
        self._numbers: list[int | None] = []

    def add_children(self, element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child)
            elif child.tag == "br":
                self.separate(min(self._breaks + 1, 2))
            elif child.tag in _LINE_BREAK_TAGS:
                self._add_block(child)
            else:
                self.add_children(child)

    def separate(self, min_breaks: int) -> None:
        """Flush the current line and ensure at least ``min_breaks`` line breaks are pending."""
        if self._line:
            self.lines.append("".join(self._line).rstrip(" "))
            self._line = []
        self._breaks, self._space = max(self._breaks, min_breaks), False

    def _add_block(self, block: Element) -> None:
        tag, indent = block.tag, self._indent
        min_breaks = (
            2
            if tag in _PARAGRAPH_BREAK_TAGS and not (tag in LISTS and self._numbers)
            else 1
        )
        self.separate(min_breaks)
        if tag in LISTS:
            self._numbers.append(
                _get_int_attribute(block, "start", 1) if tag == "ol" else None
            )
        elif tag == "li":
            marker = self._next_marker(block)
            self._marked_indent = self._marked_indent.ljust(len(indent)) + marker
            self._indent += " " * len(marker)
        elif tag in _INDENTED:
            self._indent += _INDENT
        self._preformatted += tag in _PREFORMATTED
        if tag == "table":
            self._add_lines(_render_table(block))
        else:
            self.add_children(block)
        self._preformatted -= tag in _PREFORMATTED
        if tag in LISTS:
            self._numbers.pop()
        self._indent, self._marked_indent = indent, self._marked_indent[: len(indent)]
        self._breaks = min(self._breaks, 2)
        self.separate(min_breaks)

    def _next_marker(self, item: Element) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return "- "
        number = _get_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _add_text(self, text: str) -> None:
        if self._preformatted:
            self._add_lines(
                (text.lstrip("\n") if self._breaks > 1 else text).split("\n")
            )
            return
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _add_lines(self, lines: list[str]) -> None:
        for line_index, line in enumerate(lines):
            if line_index:
                self.separate(self._breaks + 1)
            self._write(line)

    def _write(self, text: str) -> None:
        if not text or not self._line and not self._preformatted and text.isspace():
            return
        if not self._line:
            self.lines += [""] * (self._breaks - 1 if self.lines else 0)
            self._line.append(self._marked_indent.ljust(len(self._indent)))
        elif self._space:
            self._line.append(" ")
        self._line.append(text.replace("\xa0", " "))
        self._breaks, self._space, self._marked_indent = 0, False, ""


def _render_table(table: Element) -> list[str]:
    """Render a table's captions, followed by its rows with cells aligned into columns."""
    sections = [section for section in table.children if isinstance(section, Element)]
    lines = [
        line
        for section in sections
        if section.tag not in ROW_GROUPS
        for line in _render_lines(section)
    ]
    rows = [
        row
        for section in sections
        if section.tag in ROW_GROUPS
        for row in _layout_cells(section)
    ]
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    for row in rows:
        texts_by_line = defaultdict(list)
        for column, _, cell_lines in row:
            for line_index, text in enumerate(cell_lines):
                texts_by_line[line_index].append((offsets[column], text))
        lines += map(_align_to_offsets, texts_by_line.values())
    return lines


def _compute_column_offsets(cells: list[tuple[int, int, list[str]]]) -> dict[int, int]:
    """Map each column where a cell starts or ends to the smallest offset that fits all preceding cells."""
    cells_by_end = {column: [] for column, _, _ in cells}
    for column, colspan, lines in cells:
        cells_by_end.setdefault(column + colspan, []).append(
            (column, max(map(_width, lines)) + _COLUMN_GAP)
        )
    offsets, offset = {}, 0
    for boundary in sorted(cells_by_end):
        offset = offsets[boundary] = max(
            [
                offset,
                *(offsets[column] + width for column, width in cells_by_end[boundary]),
            ]
        )
    return offsets


def _align_to_offsets(texts: list[tuple[int, str]]) -> str:
    """Build a line with each text padded to its offset, shifting it right if the previous text overflows."""
    parts, width = [], 0
    for offset, text in texts:
        parts.append(" " * max(offset - width, _COLUMN_GAP if width else 0) + text)
        width += _width(parts[-1])
    return "".join(parts).rstrip(" ")


def _width(text: str) -> int:
    """Return the monospace display width: wide characters count as two, combining and format characters as zero."""
    width = len(text)
    for character in _NON_LATIN_CHAR.findall(text):
        if unicodedata.category(character) in ("Mn", "Me", "Cf"):
            width -= 1
        elif unicodedata.east_asian_width(character) in ("W", "F"):
            width += 1
    return width


def _layout_cells(row_group: Element) -> list[list[tuple[int, int, list[str]]]]:
    """Return the start column, colspan and rendered lines of every non-empty cell, grouped by row."""
    # Track rowspans from earlier rows as a stack of (start column, end column, end row), with the leftmost on top.
    rows, active_spans = [], []
    for row_index, row in enumerate(row_group.children):
        cells, column, visited_spans = [], 0, []
        for cell in row.children:
            while active_spans and active_spans[-1][0] <= column:
                start, end, end_row = active_spans.pop()
                if end_row > row_index:
                    column = max(column, end)
                    visited_spans.append((start, end, end_row))
            colspan = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN)
            visited_spans.append(
                (
                    column,
                    column + colspan,
                    row_index
                    + (
                        _get_int_attribute(cell, "rowspan", 1)
                        or len(row_group.children)
                    ),
                )
            )
            if lines := _render_lines(cell):
                cells.append((column, colspan, lines))
            column += colspan
        active_spans += reversed(visited_spans)
        rows.append(cells)
    return rows


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
