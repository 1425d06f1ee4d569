"""Parse real-world HTML into an element tree, inferring omitted tags.

The parser follows the HTML standard wherever it affects text visibility and layout. It accepts any input and runs in
linear time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Each alternative consumes the rest of the input if unterminated, so nothing is scanned twice.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)


def tag_set(names: str) -> frozenset[str]:
    """Split whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories based on the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp"
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_ENDS = {
    tag: re.compile(
        r"\Z" if tag == "plaintext" else rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII
    )
    for tag in tag_set(
        "iframe noembed noframes noscript plaintext script style textarea title xmp"
    )
}
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_FOREIGN_TAGS = tag_set("math svg")
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
# Scope boundaries: a search of the open element stack stops at these tags.
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("applet caption marquee object")
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - tag_set("address div p")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_PARAGRAPH = tag_set("p")
_PARAGRAPH_SCOPE = _SCOPE | {"button"}
# Maps a start tag to the elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _INLINE_SCOPE),
    "button": (tag_set("button"), _SCOPE),
    "li": (tag_set("li"), _ITEM_SCOPE),
    "option": (tag_set("option"), _INLINE_SCOPE),
    "optgroup": (tag_set("optgroup option"), _INLINE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _INLINE_SCOPE)),
}
# As in browsers, elements nested beyond this depth become siblings. No text is lost.
_MAX_DEPTH = 150


@dataclass(slots=True, eq=False)
class Element:
    """A tree node whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    depth: int = 0


class Tree:
    """A parsed page with its `html` and `body` elements, `title` and `style_sheets`."""

    def __init__(self, html: str) -> None:
        self.html = Element("html")
        self.body = Element("body")
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.body]

        html = (
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            slash, name, attr_text = markup.groups()
            if slash:
                self._end(name.lower())
            elif name:
                element = Element(name.lower(), _parse_attributes(attr_text))
                self._start(element, closes_itself=attr_text.endswith("/"))
                if element.tag in _RAW_TEXT_ENDS and self._open[-1] is element:
                    position = (
                        _RAW_TEXT_ENDS[element.tag].search(html, position).start()
                    )
                    self._add_raw_text(element, html[markup.end() : position])
        self._add_text(html[position:])

    def _start(self, element: Element, closes_itself: bool = False) -> None:
        tag = element.tag
        if tag in ("html", "body"):
            existing = self.html if tag == "html" else self.body
            existing.attributes = element.attributes | existing.attributes
        elif tag in _TABLE_PART_TAGS:
            self._start_table_part(element)
        # <head> needs no node: valid head content is already hidden, and anything else implicitly starts the body.
        elif tag not in ("head", "colgroup"):
            while self._open[-1].depth >= _MAX_DEPTH:
                self._open.pop()
            self._end_implied_by(tag)
            self._insert(element)
            if tag not in _VOID_TAGS:
                self._push(element)
                if closes_itself and self._find(_FOREIGN_TAGS, BLOCK_TAGS):
                    self._open.pop()

    def _end_implied_by(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(_PARAGRAPH, _PARAGRAPH_SCOPE)
        current_tag = self._open[-1].tag
        if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
            self._open.pop()
        elif tag == "table" and current_tag in _TABLE_STRUCTURE_TAGS:
            self._end("table")

    def _start_table_part(self, element: Element) -> None:
        """Add a table part if a table is open, closing invalid ancestors and creating any missing row group or row."""
        depth = self._find({"table"}, _TABLE_SCOPE)
        if not depth:
            return
        ancestors = (
            [ROW_GROUP_TAGS, {"tr"}]
            if element.tag in CELL_TAGS
            else [ROW_GROUP_TAGS] if element.tag == "tr" else []
        )
        for allowed_tags in ancestors:
            depth += 1
            if depth == len(self._open) or self._open[depth].tag not in allowed_tags:
                self._open_at(depth, Element(min(allowed_tags)))
        self._open_at(depth + 1, element)

    def _open_at(self, depth: int, element: Element) -> None:
        del self._open[depth:]
        self._open[-1].children.append(element)
        self._push(element)

    def _push(self, element: Element) -> None:
        element.depth = self._open[-1].depth + 1
        self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(Element("br"))
        elif tag == "p":
            if not self._close(_PARAGRAPH, _PARAGRAPH_SCOPE):
                self._insert(Element("p"))
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close({tag}, frozenset() if tag == "template" else _TABLE_SCOPE)
        elif tag in _INLINE_SCOPE or tag in ("button", "select"):
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE | {"ol", "ul"} if tag == "li" else _SCOPE,
            )
        elif (
            not self._close({tag}, _INLINE_SCOPE)
            and tag in _FORMATTING_TAGS
            and (depth := self._find({tag}, _SCOPE))
        ):
            # Close only the formatting element; blocks opened inside it stay open.
            del self._open[depth]

    def _find(
        self, tags: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> int:
        """Return the stack depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(
        self, tags: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self._open[depth:]
        return depth > 0

    def _add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._insert(_decode_entities(text))

    def _add_raw_text(self, element: Element, text: str) -> None:
        element.children.append(
            _decode_entities(text) if element.tag in ("textarea", "title") else text
        )
        if (
            element.tag == "title"
            and self.title is None
            and not self._find(_FOREIGN_TAGS, frozenset())
        ):
            self.title = " ".join(element.children[0].split())
        elif element.tag == "style" and element.attributes.get(
            "media", "all"
        ).lower() in ("", "all", "screen"):
            self.style_sheets.append(text)

    def _insert(self, node: Element | str) -> None:
        """Append a node to the current element. Content between cells is moved before the table (foster parenting)."""
        if self._open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            depth := self._find({"table"}, _TABLE_SCOPE)
        ):
            self._open[depth - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): _decode_entities("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Python rejects very long integers, so decimal references are cut to eight digits, already outside the Unicode range.
    """
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
