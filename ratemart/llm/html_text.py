"""Extract plain text from HTML while preserving layout: block spacing, list markers and table alignment."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import count, repeat

import pyarrow as pa
from pyspark.sql import DataFrame

from ratemart.llm.corpus import map_texts, with_struct_fields
from ratemart.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, parse

_SPACED_TAGS = HEADINGS | {
    "p",
    "blockquote",
    "dl",
    "figure",
    "hr",
    "pre",
    "table",
    "xmp",
}
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table"}

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_NBSP = "\N{NO-BREAK SPACE}"
# Longer cells overflow instead of widening the whole column. Column spans are capped at the same value.
_MAX_PADDING = 60


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add each page's visible `text` and its `title` (null if missing).

    Scripts, styles, comments, closed dialogs and details, and elements hidden by the `hidden` attribute or an inline
    style are excluded; stylesheets aren't applied. Paragraphs and headings are separated by blank lines, list items
    get markers and indentation, preformatted text keeps its whitespace, and cells are padded and delimited by ` | `.

    Malformed HTML is repaired rather than rejected, and null or empty pages produce empty text. All rows are kept,
    including duplicates. Both output columns are overwritten if they exist; other columns pass through. No shuffle
    is required.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        rendered = [render(html) for html in batch.to_numpy(zero_copy_only=False)]
        return pa.array(
            rendered, pa.struct({"title": pa.string(), "text": pa.string()})
        )

    return with_struct_fields(
        pages,
        map_texts(
            pages.sparkSession, render_batch, "title string, text string", column
        ),
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and plain text of an HTML page."""
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    root, title = parse(html.replace("\r\n", "\n").replace("\r", "\n"))
    return title, "\n".join(_TextFlow().lay_out(root))


class _TextFlow:
    """Render an element tree as lines of text."""

    def __init__(self, in_item: bool = False):
        self._lines: list[str] = []
        self._inline: list[str] = []
        self._wants_gap = False
        self._in_item = in_item
        self._markers: Iterator[str] = repeat("- ")

    def lay_out(self, element: Element, verbatim: bool = False) -> list[str]:
        self._add_children(element, verbatim)
        self._end_line()
        nonempty_indices = [i for i, line in enumerate(self._lines) if line]
        return (
            self._lines[nonempty_indices[0] : nonempty_indices[-1] + 1]
            if nonempty_indices
            else []
        )

    def _add_children(self, element: Element, verbatim: bool) -> None:
        for child in element.children:
            if not isinstance(child, str):
                self._add(child, verbatim)
            elif not verbatim:
                self._inline.append(child)
            else:
                *complete_lines, remainder = (
                    child.expandtabs().replace(" ", _NBSP).split("\n")
                )
                for line in complete_lines:
                    self._inline.append(line)
                    self._end_line(even_if_empty=True)
                self._inline.append(remainder)

    def _add(self, element: Element, verbatim: bool) -> None:
        tag = element.tag
        display = element.style.get("display")
        verbatim = (
            verbatim
            or tag in _PREFORMATTED_TAGS
            or element.style.get("white-space") in ("pre", "pre-wrap")
        )
        if tag == "br":
            return self._end_line(even_if_empty=True)
        if (
            display == "inline"
            or tag not in _LINE_BREAK_TAGS
            and display not in _BLOCK_DISPLAYS
        ):
            return self._add_children(element, verbatim)

        needs_spacing = tag in _SPACED_TAGS or tag in LISTS and not self._in_item
        self._end_block(needs_spacing)
        if tag == "table":
            self._add_table(element)
        elif tag in LISTS:
            outer_markers, self._markers = self._markers, (
                _markers(element, "start") if tag == "ol" else repeat("- ")
            )
            self._add_children(element, verbatim)
            self._markers = outer_markers
        elif tag == "li":
            if "value" in element.attributes and not isinstance(self._markers, repeat):
                self._markers = _markers(element, "value")
            marker = next(self._markers)
            self._add_indented(
                _TextFlow(in_item=True).lay_out(element, verbatim),
                marker,
                " " * len(marker),
            )
        elif tag in ("blockquote", "dd"):
            prefix = "> " if tag == "blockquote" else "  "
            self._add_indented(_TextFlow().lay_out(element, verbatim), prefix, prefix)
        else:
            self._add_children(element, verbatim)
        self._end_block(needs_spacing)

    def _add_table(self, table: Element) -> None:
        """Render a table, preceded by its caption and any text outside the cells.

        Cells are stacked vertically if any contains a nested table or a blank line.
        """
        caption = Element("caption")
        rows = [
            list(_find_outermost(row, CELLS, caption))
            for row in _find_outermost(table, {"tr"}, caption)
        ]
        self._add(caption, verbatim=False)
        contents = [[_TextFlow().lay_out(cell) for cell in row] for row in rows]
        has_nested_table = any(
            next(_find_outermost(cell, {"table"}, Element("")), None)
            for row in rows
            for cell in row
        )
        if has_nested_table or any("" in lines for row in contents for lines in row):
            for lines in (lines for row in contents for lines in row):
                self._add_lines(lines)
                self._wants_gap = True
        else:
            cells = (
                zip(columns, map(" ".join, row))
                for columns, row in zip(_cell_start_columns(rows), contents)
            )
            self._add_lines(
                _align_rows(
                    [{column: text for column, text in row if text} for row in cells]
                )
            )

    def _add_indented(
        self, lines: list[str], initial_indent: str, subsequent_indent: str
    ) -> None:
        self._add_lines(
            [
                ((subsequent_indent if i else initial_indent) + line).rstrip(" ")
                for i, line in enumerate(lines)
            ]
        )

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._wants_gap and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._wants_gap = False

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self._inline or even_if_empty:
            line = (
                _COLLAPSIBLE_WHITESPACE.sub(" ", "".join(self._inline))
                .lstrip(" ")
                .replace(_NBSP, " ")
                .rstrip(" ")
            )
            self._inline.clear()
            if line or even_if_empty:
                self._add_lines([line])

    def _end_block(self, needs_spacing: bool) -> None:
        self._end_line()
        self._wants_gap |= needs_spacing


def _find_outermost(
    element: Element, tags: set[str], unmatched: Element
) -> Iterator[Element]:
    """Yield the outermost descendants matching `tags`. Captions and text outside them are appended to `unmatched`."""
    for child in element.children:
        if isinstance(child, str) or child.tag == "caption":
            unmatched.children.append(child)
        elif child.tag in tags:
            unmatched.children.append(" ")
            yield child
        else:
            unmatched.children.append(
                " " if child.tag in _LINE_BREAK_TAGS or child.tag == "br" else ""
            )
            yield from _find_outermost(child, tags, unmatched)


def _cell_start_columns(rows: list[list[Element]]) -> Iterator[list[int]]:
    """Yield the starting column indices of each row's cells, accounting for `colspan` and `rowspan`."""
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        starts, column = [], 0
        for cell in row:
            while column < _MAX_PADDING and next_free_row.get(column, 0) > row_index:
                column += 1
            starts.append(column)
            colspan = min(max(_parse_int_attribute(cell, "colspan"), 1), _MAX_PADDING)
            rowspan = _parse_int_attribute(cell, "rowspan") or len(rows)
            next_free_row |= dict.fromkeys(
                range(column, column := column + colspan), row_index + rowspan
            )
        yield starts


def _align_rows(rows: list[dict[int, str]]) -> list[str]:
    """Format rows of `{column index: text}` as aligned lines.

    Empty rows and columns are dropped. Columns from index `_MAX_PADDING` onward are appended without padding.
    """
    widths: dict[int, int] = {}
    for column, text in (
        cell for row in rows for cell in row.items() if cell[0] < _MAX_PADDING
    ):
        widths[column] = max(
            widths.get(column, 0), min(_display_width(text), _MAX_PADDING)
        )
    lines = []
    for row in filter(None, rows):
        last_column = max(row)
        cells_to_pad = [
            (row.get(column, ""), widths[column])
            for column in sorted(widths)
            if column <= last_column
        ]
        padded = [
            text + " " * (width - _display_width(text)) for text, width in cells_to_pad
        ]
        lines.append(
            " | ".join(
                padded + [text for column, text in row.items() if column not in widths]
            ).rstrip(" ")
        )
    return lines


def _display_width(text: str) -> int:
    """Return the terminal display width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _markers(element: Element, attribute: str) -> Iterator[str]:
    return (f"{number}. " for number in count(_parse_int_attribute(element, attribute)))


def _parse_int_attribute(element: Element, attribute: str) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else 1
