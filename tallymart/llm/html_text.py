"""Render HTML as plain text, preserving the layout of paragraphs, lists and tables."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallymart.llm.arrays import iter_text_chunks
from tallymart.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)
from tallymart.llm.tokenizing import sanitize_utf8

# Block elements with a default browser margin, which is rendered as one blank line.
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_NEW_LINE_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}
_INDENTED_TAGS = {"blockquote", "dd"}
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")

# Limits on table padding. Cells that exceed them are rendered in full but not aligned.
_MAX_ALIGNED_COLUMNS = 64
_MAX_ALIGNED_CELL_WIDTH = 80
_MAX_ALIGNED_TABLE_WIDTH = 400
_CELL_GAP = 2


def extract_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add ``text_col`` containing all the text that a browser would display for each page.

    Block elements start new lines, and blank lines separate paragraphs and headings. List items get a dash or
    a number, table cells are padded into columns, and preformatted text keeps its whitespace. Scripts, the
    head, and content hidden by attributes or inline styles are dropped. Menus and footers are visible and kept.

    Null HTML returns null, and a page without visible text returns ''. Malformed markup is repaired as in browsers,
    and pages of any length or depth are rendered in full in linear time. Rendering is row-wise with no shuffle,
    so duplicate rows are preserved and empty input gives empty output. An existing ``text_col`` is overwritten.
    """

    @arrow_udf("string")
    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                yield pa.array(
                    [html and render(html) for html in batch[chunk].to_pylist()],
                    pa.string(),
                )

    return pages.withColumn(text_col, render_batches(sanitize_utf8(html_col)))


def render(html: str) -> str:
    """Return the visible text of one HTML page."""
    return "\n".join(_BlockLayout().lines_of(build_tree(html).children))


class _BlockLayout:
    """Renders a block's inline text and nested blocks into lines, in document order."""

    def __init__(
        self,
        preformatted: bool = False,
        in_item: bool = False,
        start: int | None = None,
        step: int = 1,
    ):
        self._preformatted = preformatted
        self._in_item = in_item
        self._number, self._step = start, step
        self._lines: list[str] = []
        self._inline: list[str] = []
        self._margin = False

    def lines_of(self, nodes: list[Element | str]) -> list[str]:
        self._lay(nodes)
        self._end_line()
        non_empty_indices = [i for i, line in enumerate(self._lines) if line]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _lay(self, nodes: list[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag == "br":
                self._end_line(even_if_empty=True)
            elif node.tag in _NEW_LINE_TAGS:
                has_margin = node.tag in _BLANK_LINE_TAGS and not (
                    self._in_item and node.tag in LIST_TAGS
                )
                self._block_edge(has_margin)
                self._lay_block(node)
                self._block_edge(has_margin)
            else:
                self._lay(node.children)

    def _lay_block(self, block: Element) -> None:
        if block.tag == "table":
            rows, other_nodes = _split_table_content(block)
            self._add([*_BlockLayout().lines_of(other_nodes), *_render_table(rows)])
        elif block.tag == "li":
            marker = self._next_marker(block)
            self._add(
                _indent_lines(
                    _BlockLayout(self._preformatted, in_item=True).lines_of(
                        block.children
                    ),
                    marker,
                )
            )
        elif block.tag in LIST_TAGS:
            self._add(
                _BlockLayout(
                    self._preformatted, True, *_get_list_numbering(block)
                ).lines_of(block.children)
            )
        elif block.tag in _INDENTED_TAGS:
            self._add(
                _indent_lines(
                    _BlockLayout(self._preformatted).lines_of(block.children), "  "
                )
            )
        elif block.tag in _PREFORMATTED_TAGS:
            self._add(_BlockLayout(preformatted=True).lines_of(block.children))
        else:
            self._lay(block.children)

    def _next_marker(self, item: Element) -> str:
        if self._number is None:
            return "- "
        number = _get_int_attribute(item, "value", self._number)
        self._number = number + self._step
        return f"{number}. "

    def _block_edge(self, has_margin: bool) -> None:
        self._end_line()
        self._margin |= has_margin

    def _end_line(self, even_if_empty: bool = False) -> None:
        text, self._inline = "".join(self._inline), []
        if not self._preformatted:
            text = _WHITESPACE_PATTERN.sub(" ", text).strip(" ")
        if text or even_if_empty:
            self._add([line.rstrip() for line in text.replace("\xa0", " ").split("\n")])

    def _add(self, lines: list[str]) -> None:
        if lines:
            if self._margin and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._margin = False


def _get_list_numbering(list_element: Element) -> tuple[int | None, int]:
    """Return a list's start number (None for an unordered list) and step."""
    if list_element.tag != "ol":
        return None, 1
    if "reversed" in list_element.attributes:
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in list_element.children
        )
        return _get_int_attribute(list_element, "start", n_items), -1
    return _get_int_attribute(list_element, "start", 1), 1


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        line and (" " * len(marker) if i else marker) + line
        for i, line in enumerate(lines)
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([+-]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


def _split_table_content(
    element: Element,
) -> tuple[list[list[Element]], list[Element | str]]:
    """Split a table into rows of cells and the caption and misplaced nodes, which browsers render above it."""
    rows, cells, other_nodes = [], [], []
    for child in element.children:
        if isinstance(child, Element) and child.tag in CELL_TAGS:
            cells.append(child)
        elif isinstance(child, Element) and child.tag in ROW_GROUP_TAGS | {
            "tr",
            "form",
        }:
            nested_rows, nested_other_nodes = _split_table_content(child)
            rows += nested_rows
            other_nodes += nested_other_nodes
        else:
            other_nodes.append(child)
    return [cells, *rows] if cells or element.tag == "tr" else rows, other_nodes


def _render_table(rows: list[list[Element]]) -> Iterator[str]:
    grid = _place_cells(rows)
    offsets = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    for cell in sorted(
        (cell for cells in grid for cell in cells), key=lambda cell: cell.end_column
    ):
        width = min(max(map(_width, cell.lines)), _MAX_ALIGNED_CELL_WIDTH)
        end = min(
            offsets[cell.first_column] + width + _CELL_GAP, _MAX_ALIGNED_TABLE_WIDTH
        )
        if cell.end_column > cell.first_column and end > offsets[cell.end_column]:
            offsets[cell.end_column :] = [end] * (len(offsets) - cell.end_column)
    for cells in filter(None, grid):
        height = max(len(cell.lines) for cell in cells)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in cells:
            for i, line in enumerate(cell.lines):
                padding = max(
                    offsets[cell.first_column] - line_widths[i],
                    _CELL_GAP if line_widths[i] else 0,
                )
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + _width(line)
        yield from ("".join(line).rstrip() for line in line_parts)


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign cells to the first columns not occupied by a rowspan, and return the non-empty cells of each row."""
    next_free_row = [0] * _MAX_ALIGNED_COLUMNS
    grid = []
    for row_idx, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while column < _MAX_ALIGNED_COLUMNS and next_free_row[column] > row_idx:
                column += 1
            end = min(
                column + max(_get_int_attribute(cell, "colspan", 1), 1),
                _MAX_ALIGNED_COLUMNS,
            )
            next_free_row[column:end] = [
                row_idx + (_get_int_attribute(cell, "rowspan", 1) or len(rows))
            ] * (end - column)
            if lines := _BlockLayout().lines_of(cell.children):
                cells.append(_Cell(column, end, lines))
            column = end
        grid.append(cells)
    return grid


def _width(line: str) -> int:
    """Return the display width of ``line`` in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
