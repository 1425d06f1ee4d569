"""Render an element tree as plain text: spaced blocks, indented lists with markers, and tables with aligned columns."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from cartwheel.llm.html_selectors import ActiveRules
from cartwheel.llm.html_styles import is_font_visible, build_page_rules, compute_style
from cartwheel.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Tree,
    tag_set,
)

_LIST_TAGS = tag_set("dir menu ol ul")
# Block elements with a default browser margin, which is rendered as a blank line.
_SPACED_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | tag_set("blockquote dl figure hr listing p plaintext pre table xmp")
)
_INDENTED_TAGS = tag_set("blockquote dd")
_BLOCK_DISPLAYS = tag_set(
    "block flex flow-root grid list-item table table-cell table-row"
)
_INHERITED_PROPERTIES = frozenset({"font-size", "visibility", "white-space"})
_LINE_BREAK, _EMPTY_LINE = 1, 2
_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER = re.compile(r"\s*+(-?[0-9]{1,9})")

_COLUMN_GAP = 2
# Cap column width and padding so that one long cell does not pad every row to its length. Wider cells overflow.
_MAX_COLUMN_WIDTH = 120
_MAX_PADDING = 1000
_MAX_COLSPAN = 100


def render(tree: Tree) -> str:
    """Return a page's visible text. A fully hidden page is still rendered, assuming that a script would reveal it."""
    context = _Context(build_page_rules(tree.style_sheets))
    for element in (tree.html, tree.body):
        _, context = _resolve_display_context(element, context)
    return "\n".join(_render_lines(tree.body, context._replace(visible=True)))


class _LineBuffer:
    """Accumulates lines. Spaces and line breaks are deferred until text follows, so they collapse and never trail."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def add_words(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if words := text.strip(" "):
            self.add_verbatim(words)
            self._space = text.endswith(" ")

    def add_verbatim(self, text: str) -> None:
        if text:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(text)
            self._breaks, self._space = 0, False

    def break_line(self) -> None:
        self._breaks += 1

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def finish(self) -> list[str]:
        text = "".join(self._parts).replace("\xa0", " ").replace("\xad", "")
        lines = "\n".join(line.rstrip(" \t") for line in text.split("\n")).strip("\n")
        return lines.split("\n") if lines else []


@dataclass
class _ListNumbering:
    """Generates the item markers for one list. A step of 0 produces bullets."""

    number: int = 1
    step: int = 0
    alphabet: str = ""

    def marker(self, item: Element) -> str:
        if not self.step:
            return "- "
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{chr(ord(self.alphabet) + number - 1) if self.alphabet and 1 <= number <= 26 else number}. "


class _Context(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    rules: ActiveRules
    visible: bool = True
    legible: bool = True
    white_space: str = "normal"
    numbering: _ListNumbering | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_element(
    element: Element, buffer: _LineBuffer, parent_context: _Context
) -> None:
    tag = element.tag
    display, context = _resolve_display_context(element, parent_context)
    if display == "none":
        return
    if tag == "br":
        buffer.break_line()
        return
    has_margin = tag in _SPACED_TAGS and not (
        tag in _LIST_TAGS and parent_context.numbering
    )
    num_breaks = (
        0
        if display not in _BLOCK_DISPLAYS
        else _EMPTY_LINE if has_margin else _LINE_BREAK
    )
    if tag in _LIST_TAGS:
        context = context._replace(numbering=_build_list_numbering(element))

    buffer.separate(num_breaks)
    if tag == "table":
        _render_table(element, buffer, context)
    elif num_breaks and tag == "li":
        marker = (parent_context.numbering or _ListNumbering()).marker(element)
        buffer.add_verbatim(
            _format_hanging_indent(marker, _render_lines(element, context))
        )
    elif num_breaks and tag in _INDENTED_TAGS:
        buffer.add_verbatim(
            _format_hanging_indent("  ", _render_lines(element, context))
        )
    else:
        _render_children(element, buffer, context)
    buffer.separate(num_breaks)


def _render_children(element: Element, buffer: _LineBuffer, context: _Context) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = _filter_by_tag(children, {"summary"})[:1]
    elif (
        element.tag in ("listing", "pre", "textarea")
        and children
        and isinstance(children[0], str)
    ):
        children = [children[0].removeprefix("\n"), *children[1:]]
    for child in children:
        if isinstance(child, Element):
            _render_element(child, buffer, context)
        else:
            _add_text(child, buffer, context)


def _render_lines(element: Element, context: _Context) -> list[str]:
    buffer = _LineBuffer()
    _render_children(element, buffer, context)
    return buffer.finish()


def _iter_visible_elements(
    elements: Iterable[Element], parent_context: _Context
) -> Iterator[tuple[Element, _Context]]:
    for element in elements:
        display, context = _resolve_display_context(element, parent_context)
        if display != "none":
            yield element, context


def _render_table(table: Element, buffer: _LineBuffer, context: _Context) -> None:
    for caption in _filter_by_tag(table.children, {"caption"}):
        _render_element(caption, buffer, context)
    rows = []
    groups = sorted(
        _filter_by_tag(table.children, ROW_GROUP_TAGS),
        key=lambda g: (g.tag != "thead", g.tag == "tfoot"),
    )
    for group, group_context in _iter_visible_elements(groups, context):
        # For each column, the first row not covered by an earlier cell's rowspan.
        next_free_row: dict[int, int] = {}
        for row_index, (row, row_context) in enumerate(
            _iter_visible_elements(
                _filter_by_tag(group.children, {"tr"}), group_context
            )
        ):
            cells, column = [], 0
            for cell, cell_context in _iter_visible_elements(
                _filter_by_tag(row.children, CELL_TAGS), row_context
            ):
                while next_free_row.get(column, 0) > row_index:
                    column += 1
                colspan = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
                )
                end_row = row_index + (
                    _parse_int_attribute(cell, "rowspan", 1) or len(group.children)
                )
                next_free_row |= dict.fromkeys(
                    range(column, min(column + colspan, _MAX_COLSPAN)), end_row
                )
                cells.append(
                    _Cell(
                        column,
                        colspan,
                        _render_lines(cell, cell_context._replace(numbering=None)),
                    )
                )
                column += colspan
            rows.append([cell for cell in cells if cell.lines])
    buffer.add_verbatim("\n".join(_align_columns(rows)))


def _resolve_display_context(
    element: Element, parent_context: _Context
) -> tuple[str | None, _Context]:
    """Return an element's CSS `display` value and the context that its children inherit."""
    style, rules = compute_style(element, parent_context.rules)
    if rules is parent_context.rules and _INHERITED_PROPERTIES.isdisjoint(style):
        return style.get("display"), parent_context
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent_context.visible
    )
    legible = is_font_visible(style.get("font-size", "inherit"), parent_context.legible)
    white_space = style.get("white-space", parent_context.white_space)
    return style.get("display"), _Context(
        rules, visible, legible, white_space, parent_context.numbering
    )


def _add_text(text: str, buffer: _LineBuffer, context: _Context) -> None:
    if not (context.visible and context.legible):
        buffer.add_words(" ")
    elif context.white_space in ("pre", "pre-wrap", "pre-line", "break-spaces"):
        append_text = (
            buffer.add_words
            if context.white_space == "pre-line"
            else buffer.add_verbatim
        )
        *complete_lines, remainder = text.split("\n")
        for line in complete_lines:
            append_text(line)
            buffer.break_line()
        append_text(remainder)
    else:
        buffer.add_words(text)


def _align_columns(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, with each column sized to fit its cells."""
    widths: dict[int, int] = defaultdict(int)
    for cell in sorted(
        (cell for cells in rows for cell in cells), key=lambda cell: cell.span
    ):
        columns = range(cell.column, cell.column + cell.span)
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[columns[-1]] += max(
            0, required_width - sum(widths[column] for column in columns)
        )
    column_offsets = dict(
        zip(
            sorted(widths),
            accumulate(map(widths.get, sorted(widths)), initial=0),
            strict=False,
        )
    )

    for cells in rows:
        line_index = 0
        while cells := [cell for cell in cells if line_index < len(cell.lines)]:
            parts, line_width = [], 0
            for cell in cells:
                padding = min(
                    max(
                        column_offsets[cell.column] - line_width,
                        _COLUMN_GAP if line_width else 0,
                    ),
                    _MAX_PADDING,
                )
                parts += [" " * padding, cell.lines[line_index]]
                line_width += padding + _display_width(cell.lines[line_index])
            yield "".join(parts)
            line_index += 1


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )


def _format_hanging_indent(marker: str, lines: list[str]) -> str:
    return marker + ("\n" + " " * len(marker)).join(lines) if lines else ""


def _build_list_numbering(element: Element) -> _ListNumbering:
    if element.tag != "ol":
        return _ListNumbering()
    is_reversed = "reversed" in element.attributes
    marker_type = element.attributes.get("type")
    start = _parse_int_attribute(
        element,
        "start",
        len(_filter_by_tag(element.children, {"li"})) if is_reversed else 1,
    )
    return _ListNumbering(
        start,
        -1 if is_reversed else 1,
        marker_type if marker_type in ("a", "A") else "",
    )


def _filter_by_tag(
    nodes: Iterable[Element | str], tags: frozenset[str] | set[str]
) -> list[Element]:
    return [node for node in nodes if isinstance(node, Element) and node.tag in tags]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
