"""Extract visible text from HTML, preserving layout as a text browser would."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame

from reqsift.llm.frames import add_text_batch_columns, whole_text
from reqsift.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    parse_visible_tree,
)
from reqsift.validation import require_columns

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "table",
    "figure",
    "hr",
    "dl",
}
_LINE_BREAK_TAGS = BLOCK_TAGS | {*CELL_TAGS, "tr", "caption", "option"}
_LIST_TAGS = ("ul", "ol", "menu")
_PREFORMATTED_TAGS = ("pre", "textarea", "xmp")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_COLUMN_GAP = 2

# Limit padding to keep the output size proportional to the input. Text is never truncated:
# an oversized cell shifts the rest of its row to the right.
_MAX_INDENT = 80
_MAX_COLUMN_WIDTH = 80
_MAX_SPAN = 64
_MAX_NESTED_TABLES = 8


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of ``html``, without a shuffle.

    Block elements start a new line, and blank lines separate paragraphs, headings, lists and
    tables. List items are prefixed with ``*`` or their number, nested lists are indented, and
    table cells are padded into columns. Whitespace is collapsed except in ``pre``.

    Scripts, styles, the title, comments and templates are excluded, as is content hidden by the
    ``hidden`` attribute, an inline style, or a simple tag, class or ID selector in the page's
    stylesheets. Malformed HTML is repaired, never rejected. Null or empty input yields ``""``.
    """
    require_columns(pages, ["html"], "the pages")

    def render_batch(html_batch) -> dict[str, list[str]]:
        return {"text": [render(markup) for markup in html_batch.to_pylist()]}

    return add_text_batch_columns(
        pages, whole_text("html"), "text string", lambda: render_batch
    )


def render(markup: str) -> str:
    """Render an HTML page as plain text, using an explicit stack to support any nesting depth."""
    layout = _TextLayout(nested_tables=0)
    stack = [
        layout.lay_out(
            parse_visible_tree(markup.removeprefix("\ufeff").replace("\r\n", "\n"))
        )
    ]
    while stack:
        if child_iter := next(stack[-1], None):
            stack.append(child_iter)
        else:
            stack.pop()
    return "\n".join(layout.lines())


class _TextLayout:
    """Layout state and output buffer for a page or a single table cell."""

    def __init__(self, nested_tables: int) -> None:
        self._nested_tables = nested_tables
        self._pieces: list[str] = []
        self._breaks, self._blank = 1, False
        self._indent = 0
        self._marker = ""
        self._preformatted = 0
        self._numbers: list[int | None] = []
        self._tables: list[list[list[tuple[Element, list[str]]]]] = []

    def lines(self) -> list[str]:
        text = "\n".join(line.rstrip(" ") for line in "".join(self._pieces).split("\n"))
        return text.strip("\n").split("\n")

    def lay_out(self, element: Element) -> Iterator[Iterator]:
        """Lay out an element, yielding a generator per child element for the caller to exhaust."""
        tag, outer_indent = element.tag, self._indent
        needs_blank_line = tag in _PARAGRAPH_TAGS or (
            tag in _LIST_TAGS and not self._numbers
        )
        spacing = 2 if needs_blank_line else int(tag in _LINE_BREAK_TAGS)
        rows = self._tables[-1] if self._tables else None
        if tag in CELL_TAGS and rows and self._nested_tables < _MAX_NESTED_TABLES:
            cell = _TextLayout(self._nested_tables + 1)
            yield cell.lay_out(element)
            rows[-1].append((element, cell.lines()))
            return

        self._breaks = max(self._breaks, spacing)
        self._preformatted += tag in _PREFORMATTED_TAGS
        if tag == "br":
            self._breaks += 1
        elif tag in _LIST_TAGS:
            self._numbers.append(
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
        elif tag == "li":
            self._begin_item(element)
        elif tag in ("blockquote", "dd"):
            self._indent += 2
        elif tag == "table":
            self._tables.append([])
        elif tag == "tr" and rows is not None:
            rows.append([])

        for child in element.children:
            if isinstance(child, Element):
                yield self.lay_out(child)
            elif self._preformatted:
                self._write_lines(
                    (child.removeprefix("\n") if self._breaks else child).split("\n")
                )
            else:
                self._write_words(_COLLAPSIBLE_WHITESPACE.sub(" ", child))

        if tag in _LIST_TAGS:
            self._numbers.pop()
        elif tag == "li":
            self._marker = ""
        elif tag == "table" and (table_lines := _format_table(self._tables.pop())):
            self._breaks = max(self._breaks, 1)
            self._write_lines(table_lines)
        self._preformatted -= tag in _PREFORMATTED_TAGS
        self._breaks, self._indent = max(self._breaks, spacing), outer_indent

    def _begin_item(self, item: Element) -> None:
        marker = "* "
        if self._numbers and self._numbers[-1] is not None:
            number = _parse_int_attribute(item, "value", self._numbers[-1])
            marker, self._numbers[-1] = f"{number}. ", number + 1
        self._marker += marker
        self._indent += len(marker)

    def _write_words(self, text: str) -> None:
        self._blank |= text.startswith(" ")
        if words := text.strip(" "):
            self._write_lines([words])
            self._blank = text.endswith(" ")

    def _write_lines(self, lines: list[str]) -> None:
        margin = " " * min(self._indent, _MAX_INDENT)
        if self._breaks:
            self._pieces.append("\n" * self._breaks + self._marker.rjust(len(margin)))
        elif self._blank:
            self._pieces.append(" ")
        self._pieces.append(f"\n{margin}".join(lines))
        self._breaks, self._blank, self._marker = 0, False, ""


def _format_table(rows: list[list[tuple[Element, list[str]]]]) -> list[str]:
    """Format a table as lines of text, left-aligning cells that start in the same column."""
    grid = []
    occupied_until = {}
    width_constraints = []
    for row_idx, row in enumerate(rows):
        column, cells = 0, []
        for cell, lines in row:
            while occupied_until.get(column, 0) > row_idx:
                column += 1
            end = column + min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN
            )
            end_row = row_idx + min(_parse_int_attribute(cell, "rowspan", 1), _MAX_SPAN)
            occupied_until.update(dict.fromkeys(range(column, end), end_row))
            width_constraints.append(
                (end, column, min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH))
            )
            if any(lines):
                cells.append((column, lines))
            column = end
        grid.append(cells)
    offsets = [0]
    for end, column, width in sorted(width_constraints):
        offsets += offsets[-1:] * (end + 1 - len(offsets))
        offsets[end] = max(
            offsets[end], offsets[column] + (width and width + _COLUMN_GAP)
        )
    return [
        _pad_to_offsets([offsets[column] for column, _ in cells], texts)
        for cells in grid
        for texts in zip_longest(*(lines for _, lines in cells))
    ]


def _pad_to_offsets(offsets: list[int], texts: tuple[str | None, ...]) -> str:
    parts, line_width = [], 0
    for offset, text in zip(offsets, texts):
        if text:
            gap = max(offset - line_width, _COLUMN_GAP if parts else 0)
            parts.append(" " * gap + text)
            line_width += gap + _display_width(text)
    return "".join(parts)


def _display_width(text: str) -> int:
    """Return the display width, counting wide East Asian characters as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(1 + (unicodedata.east_asian_width(c) in ("W", "F")) for c in base_chars)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
