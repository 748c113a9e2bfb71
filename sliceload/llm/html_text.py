"""Extract the visible text of HTML pages as plain text, preserving the layout."""

from __future__ import annotations

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sliceload.llm.batches import select_id_and_text, map_rows, iter_rows
from sliceload.llm.html_styles import apply_style_sheets, parse_declarations
from sliceload.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Wider cells overflow within their own row instead of widening the column for every row.
MAX_COLUMN_WIDTH = 60

_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | _PREFORMATTED_TAGS | {"caption", "option", "tr"}
)
_INDENTS = {"blockquote": "> ", "dd": "    "}
_SPACES = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

# Roman numeral patterns for digits 0-9, as indices into a decade's letters for one, five and ten.
_ROMAN_DIGITS = ("", "0", "00", "000", "01", "1", "10", "100", "1000", "02")
_ROMAN_DECADES = ("m", "cdm", "xlc", "ivx")

# Fraction of a cell's unused width that becomes left padding, by alignment.
_LEFT_PADDING = {"center": 0.5, "right": 1.0}


class _InheritedStyle(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    """A table cell spanning from ``column`` (inclusive) to ``end`` (exclusive)."""

    column: int
    end: int
    lines: list[str]
    left_padding: float


class _LineBuffer:
    """Output buffer tracking completed lines, the current line and any pending blank line."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._blank_due = False

    def write(self, text: str, style: _InheritedStyle) -> None:
        if not style.visible:
            return
        if style.preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            if "  " in text or not text.isprintable():
                text = _SPACES.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces), []
        self.add([line.replace("\xa0", " ").rstrip(" ")])

    def separate(self, blank: bool) -> None:
        if self._pieces:
            self.break_line()
        self._blank_due |= blank

    def add(self, lines: list[str]) -> None:
        if lines:
            if self._blank_due and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._blank_due = False

    def finish(self) -> list[str]:
        self.separate(blank=False)
        non_empty_idx = [i for i, line in enumerate(self._lines) if line]
        return (
            self._lines[non_empty_idx[0] : non_empty_idx[-1] + 1]
            if non_empty_idx
            else []
        )


def render_html(html: str) -> tuple[str | None, str]:
    """Return the page's title (``None`` if absent) and its visible text.

    A hidden ``html`` or ``body`` is still rendered, since such pages are only hidden until their
    scripts have run.
    """
    root = parse_html(html)
    apply_style_sheets(root)
    (body,) = root.children
    _, style = _resolve_display(body, _resolve_display(root, _InheritedStyle())[1])
    titles = (child for child in body.children if getattr(child, "tag", "") == "title")
    title = next(
        (" ".join("".join(element.children).split()) for element in titles), None
    )
    return title, "\n".join(_render_lines(body, style._replace(visible=True)))


def extract_text(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Return ``page_id``, ``title`` and the visible ``text`` for each input row.

    Block elements start a new line. Paragraphs, headings, lists and tables are separated by a
    blank line. List items are indented and prefixed with a bullet, number or letter. Table cells
    are padded into columns and left-aligned by default. Content that a browser would hide by tag,
    attribute, inline style or embedded style sheet is omitted. External sheets are not fetched.

    Null and empty pages produce empty text and a null title. Malformed markup is repaired, and
    pages are never truncated, regardless of length or nesting depth. Null ids and duplicate rows
    pass through, other columns are ignored, and empty input gives an empty result. No shuffle is
    required.
    """

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((page_id, *render_html(html)) for page_id, html in iter_rows(batches))

    schema = "page_id long, title string, text string"
    return map_rows(
        select_id_and_text(pages, id_col, html_col), render_partition, schema
    )


def _resolve_display(
    element: Element, style: _InheritedStyle
) -> tuple[str, _InheritedStyle]:
    """Return the display type (``block``, ``inline`` or ``none``) and the style children inherit."""
    tag, attributes = element.tag, element.attributes
    if tag in _NON_RENDERED_TAGS:
        return "none", style
    display = "block" if tag in _LINE_BREAK_TAGS else "inline"
    if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
        display = "none"
    if tag in _PREFORMATTED_TAGS:
        style = style._replace(preformatted=True)
    for name, value in _parse_inline_style(element).items():
        if name == "display":
            is_inline = value.startswith(("inline", "contents"))
            display = "none" if value == "none" else "inline" if is_inline else "block"
        elif name == "visibility" and value != "inherit":
            style = style._replace(visible=value not in ("hidden", "collapse"))
        elif name == "white-space":
            style = style._replace(preformatted=value.startswith("pre"))
    return display, style


def _parse_inline_style(element: Element) -> dict[str, str]:
    return (
        parse_declarations(element.attributes["style"])
        if "style" in element.attributes
        else {}
    )


def _render_lines(element: Element, style: _InheritedStyle) -> list[str]:
    buffer = _LineBuffer()
    _render_children(element, buffer, style)
    return buffer.finish()


def _render_children(
    parent: Element, buffer: _LineBuffer, inherited: _InheritedStyle
) -> None:
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    if parent.tag in _LIST_TAGS:
        inherited = inherited._replace(in_list=True)
    number, step = (
        _get_list_numbering(parent, inherited) if parent.tag == "ol" else (1, 1)
    )
    for child in children:
        if isinstance(child, str):
            buffer.write(child, inherited)
            continue
        display, style = _resolve_display(child, inherited)
        if display == "none":
            continue
        if child.tag == "br":
            buffer.break_line()
        elif display == "inline":
            _render_children(child, buffer, style)
        elif child.tag == "li":
            number = _get_int_attribute(child, "value", number)
            _render_block(child, buffer, style, _format_list_marker(parent, number))
            number += step
        else:
            is_sublist = child.tag in _LIST_TAGS and parent.tag in _LIST_TAGS
            _render_block(
                child,
                buffer,
                style,
                "  " if is_sublist else _INDENTS.get(child.tag, ""),
            )


def _get_list_numbering(
    ordered_list: Element, style: _InheritedStyle
) -> tuple[int, int]:
    """Return the start number and step of an ordered list."""
    if "reversed" not in ordered_list.attributes:
        return _get_int_attribute(ordered_list, "start", 1), 1
    items = (
        child for child in ordered_list.children if getattr(child, "tag", "") == "li"
    )
    return (
        _get_int_attribute(
            ordered_list,
            "start",
            sum(_resolve_display(item, style)[0] != "none" for item in items),
        ),
        -1,
    )


def _format_list_marker(parent: Element, number: int) -> str:
    """Format a list item marker, using decimal if the list's ``type`` cannot represent the number."""
    if parent.tag != "ol":
        return "- "
    list_type = parent.attributes.get("type", "1")
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_idx = divmod(number - 1, 26)
            label = string.ascii_lowercase[letter_idx] + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for letters, digit in zip(_ROMAN_DECADES, f"{number:04d}", strict=True):
            label += "".join(letters[int(idx)] for idx in _ROMAN_DIGITS[int(digit)])
    return f"{(label.upper() if list_type.isupper() else label) or number}. "


def _render_block(
    element: Element, buffer: _LineBuffer, style: _InheritedStyle, marker: str
) -> None:
    needs_blank_line = element.tag in _BLANK_LINE_TAGS and not (
        style.in_list and element.tag in _LIST_TAGS
    )
    buffer.separate(needs_blank_line)
    if element.tag == "table":
        buffer.add(_aligned(list(_iter_table_rows(element, buffer, style))))
    elif marker:
        indent = " " * len(marker) if element.tag == "li" else marker
        inner_lines = enumerate(_render_lines(element, style))
        buffer.add(
            [((indent if i else marker) + line).rstrip(" ") for i, line in inner_lines]
        )
    else:
        _render_children(element, buffer, style)
    buffer.separate(needs_blank_line)


def _iter_table_rows(
    parent: Element, buffer: _LineBuffer, inherited: _InheritedStyle
) -> Iterator[list[tuple]]:
    """Yield each row's cells as ``(element, lines)`` pairs.

    Captions and other content outside cells are written to ``buffer``, so they precede the table.
    """
    cells, non_cell_content = [], Element("div", {})
    for child in parent.children:
        if getattr(child, "tag", "") not in ROW_GROUP_TAGS | CELL_TAGS | {"tr", "form"}:
            non_cell_content.children.append(child)
            continue
        display, style = _resolve_display(child, inherited)
        if display != "none" and child.tag in CELL_TAGS:
            cells.append(
                (child, [line for line in _render_lines(child, style) if line])
            )
        elif display != "none":
            yield from _iter_table_rows(child, buffer, style)
    _render_block(non_cell_content, buffer, inherited, "")
    if cells:
        yield cells


def _aligned(rows: list[list[tuple]]) -> list[str]:
    """Lay out table rows as lines of text, aligning each cell to its column boundaries."""
    grid, occupied_spans = [], []
    min_widths: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for row_idx, cells in enumerate(rows):
        occupied_spans = sorted(span for span in occupied_spans if span[2] > row_idx)
        pending_spans, column, row_cells = occupied_spans[::-1], 0, []
        for element, lines in cells:
            while pending_spans and pending_spans[-1][0] <= column:
                column = max(column, pending_spans.pop()[1])
            end = column + max(_get_int_attribute(element, "colspan", 1), 1)
            occupied_spans.append(
                (
                    column,
                    end,
                    row_idx + (_get_int_attribute(element, "rowspan", 1) or len(rows)),
                )
            )
            width = max(map(_display_width, lines), default=0)
            min_widths[end].append(
                (column, min(width, MAX_COLUMN_WIDTH) + 2 if width else 0)
            )
            alignment = _parse_inline_style(element).get(
                "text-align", element.attributes.get("align", "")
            )
            row_cells.append(
                _Cell(column, end, lines, _LEFT_PADDING.get(alignment.lower(), 0.0))
            )
            column = end
        grid.append(row_cells)
    column_offsets, offset = {0: 0}, 0
    for end in sorted(min_widths):
        column_offsets[end] = offset = max(
            offset, *(column_offsets[start] + width for start, width in min_widths[end])
        )
    return [
        line
        for row_cells in grid
        for line in _format_row_lines(row_cells, column_offsets)
    ]


def _format_row_lines(cells: list[_Cell], column_offsets: dict[int, int]) -> list[str]:
    height = max(len(cell.lines) for cell in cells)
    line_parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for column, end, lines, left_padding in cells:
        for i, line in enumerate(lines):
            free_width = max(
                column_offsets[end] - column_offsets[column] - 2 - _display_width(line),
                0,
            )
            padding = max(
                column_offsets[column]
                + int(free_width * left_padding)
                - line_widths[i],
                2 if line_widths[i] else 0,
            )
            line_parts[i] += [" " * padding, line]
            line_widths[i] += padding + _display_width(line)
    return ["".join(parts) for parts in line_parts]


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in base_chars)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _INTEGER_PATTERN.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default
