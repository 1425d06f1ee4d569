"""Compute the CSS properties that affect text visibility and line breaks.

The page's style sheets override browser defaults, and the `style` attribute overrides both; `!important` declarations
take precedence over normal ones. Selector matching is handled by `html_selectors`. External style sheets and
device-dependent rules are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

from cartwheel.llm.html_selectors import ActiveRules, Declaration, split_selectors
from cartwheel.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    ROW_GROUP_TAGS,
    Element,
    tag_set,
)

# Default styles from the HTML standard, assuming scripting and media playback are enabled.
_HIDDEN_TAGS = tag_set(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template "
    "title video"
)
_DEFAULT_STYLES = {
    **dict.fromkeys(
        BLOCK_TAGS
        | CELL_TAGS
        | ROW_GROUP_TAGS
        | tag_set("caption legend optgroup option tr"),
        {"display": "block"},
    ),
    **dict.fromkeys(
        tag_set("listing plaintext pre textarea xmp"),
        {"display": "block", "white-space": "pre"},
    ),
    **dict.fromkeys(_HIDDEN_TAGS, {"display": "none"}),
}
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|font-size|height|left|max-height|opacity|overflow|padding(?:-bottom|-top)?|position|top"
    r"|visibility|white-space)\s*+:\s*+([\w.%-]++)[^;!]*+(!\s*+important)?"
)
_ZERO = re.compile(r"(?:0++\.?|\.0)0*+(?:%|[a-z]*+)")
_RELATIVE_SIZE = re.compile(r"[\d.]++(?:%|ch|em|ex)|inherit|larger|smaller|unset")
_OFF_SCREEN = re.compile(r"-(?:[1-9]\d{3,}px|[1-9]\d{2,}r?em)")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile("([{}])")
_SCREEN_MEDIA_QUERY = re.compile(
    r"@media\s++(?:[^,]*+,\s*+)*?(?:only\s++)?(?:all|screen)\s*+(?:,|\Z)", re.IGNORECASE
)


def build_page_rules(sheets: Iterable[str]) -> ActiveRules:
    """Compile a page's style sheets into the active rules for its root element."""
    rules = (
        rule for sheet in sheets for rule in _iter_screen_rules(_COMMENT.sub("", sheet))
    )
    parsed = (
        (selectors, _parse_declarations(body, order))
        for order, (selectors, body) in enumerate(rules)
    )
    return ActiveRules.of(
        [
            (selector, decls)
            for selectors, decls in parsed
            if decls
            for selector in split_selectors(selectors)
        ]
    )


def compute_style(
    element: Element, rules: ActiveRules
) -> tuple[dict[str, str], ActiveRules]:
    """Return the element's own properties and its children's rules. `display` is `none` if its subtree is hidden."""
    tag, attributes = element.tag, element.attributes
    style = dict(_DEFAULT_STYLES.get(tag, ()))
    if tag in _HIDDEN_TAGS:
        return style, rules
    if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
        style["display"] = "none"
    declarations, child_rules = rules.enter(element)
    if "style" in attributes:
        declarations += _parse_declarations(attributes["style"], 0).items()
    if declarations:
        style |= {name: declaration.value for name, declaration in sorted(declarations)}
        if _is_visually_hidden(style):
            style["display"] = "none"
    return style, child_rules


def is_font_visible(font_size: str, parent_font_visible: bool) -> bool:
    """Return whether a font size is nonzero. Under a zero-size parent, only absolute sizes are visible."""
    return not _ZERO.fullmatch(font_size) and (
        parent_font_visible or not _RELATIVE_SIZE.fullmatch(font_size)
    )


def _is_visually_hidden(style: dict[str, str]) -> bool:
    """Return whether a box is transparent, clipped to zero height, or positioned far off-screen."""

    def any_matches(pattern: re.Pattern, *names: str) -> bool:
        return any(name in style and pattern.fullmatch(style[name]) for name in names)

    is_zero_height = any_matches(_ZERO, "height", "max-height") and not any(
        name.startswith("padding") for name in style
    )
    return (
        any_matches(_ZERO, "opacity")
        or (is_zero_height and style.get("overflow") in ("clip", "hidden"))
        or (
            any_matches(_OFF_SCREEN, "left", "top")
            and style.get("position") in ("absolute", "fixed", "relative")
        )
    )


def _parse_declarations(declarations: str, source_order: int) -> dict[str, Declaration]:
    """Parse declarations with inline-style specificity, which is higher than that of any selector."""
    matches = sorted(
        _DECLARATION.findall(declarations.lower()),
        key=lambda declaration: bool(declaration[2]),
    )
    return {
        name: Declaration(bool(important), (math.inf,), source_order, value)
        for name, value, important in matches
    }


def _iter_screen_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, body) for top-level rules and rules in `@media` blocks that match every screen."""
    # Stack with one entry per open brace, tracking whether the rules in that block apply.
    applies = [True]
    selectors = ""
    parts = _BRACE.split(sheet)
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            selectors = text.rpartition(";")[2].strip() if applies[-1] else ""
            applies.append(bool(_SCREEN_MEDIA_QUERY.match(selectors)))
        elif len(applies) > 1:
            if not applies.pop() and selectors:
                yield selectors, text
            selectors = ""
