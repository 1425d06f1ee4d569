"""Match CSS selectors during a top-down traversal of an element tree.

Each element is represented as a set of features in selector syntax: `p`, `.note`, `#top`, `[lang]` and `[lang=en]`.
Compound selectors, `:not()` on a single feature, and the child (`>`) and descendant combinators are supported. Any
other selector matches nothing. All selectors of a page share one trie, and an element is only tested against nodes that
its ancestors activated and that are indexed by one of its features, so matching never backtracks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from cartwheel.llm.html_tree import Element

_FEATURE = r"""\*|[.#]?[\w-]++|\[[\w-]++(?:=(?:"[^"]*+"|'[^']*+'|[\w-]++))?\]"""
_CONDITION = re.compile(rf":not\(({_FEATURE})\)|({_FEATURE})")
_STEP = re.compile(rf"\s*+(>?)\s*+((?::not\((?:{_FEATURE})\)|{_FEATURE})++)")
_SELECTOR = re.compile(rf"(?!>)(?:{_STEP.pattern})+")


class Declaration(NamedTuple):
    """A CSS property value. Declarations compare by cascade precedence, so the greater one wins."""

    important: bool
    specificity: tuple[float, ...]
    place: int
    value: str


@dataclass(eq=False)
class _SelectorNode:
    """Trie node for a compound selector, with the declarations of selectors ending here and children by combinator."""

    needed: frozenset[str]
    forbidden: frozenset[str]
    settings: dict[str, Declaration] = field(default_factory=dict)
    onward: dict[str, _SelectorIndex] = field(default_factory=dict)


class _SelectorIndex:
    """The children of a trie node, each indexed by its most specific required feature."""

    def __init__(self) -> None:
        self._steps: dict[str, dict[tuple, _SelectorNode]] = defaultdict(dict)

    def step(
        self, required: frozenset[str], forbidden: frozenset[str]
    ) -> _SelectorNode:
        key = max(
            required, key=lambda feature: (_specificity(feature), feature), default="*"
        )
        return self._steps[key].setdefault(
            (required, forbidden), _SelectorNode(required, forbidden)
        )

    def matches(self, features: set[str]) -> list[_SelectorNode]:
        candidates = (
            node
            for key in self._steps.keys() & features
            for node in self._steps[key].values()
        )
        return [
            node
            for node in candidates
            if node.needed <= features and node.forbidden.isdisjoint(features)
        ]


class ActiveRules(NamedTuple):
    """Selector indexes active at a tree position: `below` for all descendants, `children` for direct children only."""

    below: tuple[_SelectorIndex, ...] = ()
    children: tuple[_SelectorIndex, ...] = ()

    @classmethod
    def of(cls, rules: list[tuple[str, dict[str, Declaration]]]) -> ActiveRules:
        """Compile (selector, declarations) pairs, assigning each declaration its selector's specificity."""
        root = _SelectorNode(frozenset(), frozenset())
        for selector, declarations in rules:
            if _SELECTOR.fullmatch(selector):
                _add_rule(root, selector, declarations)
        return cls(tuple(root.onward.values()))

    def enter(
        self, element: Element
    ) -> tuple[list[tuple[str, Declaration]], ActiveRules]:
        """Return the declarations that apply to an element at this position, and the active rules for its children."""
        if not self.below:
            return [], self
        features = _extract_features(element)
        nodes = [
            node
            for index in self.below + self.children
            for node in index.matches(features)
        ]
        if not nodes and not self.children:
            return [], self
        descendants, children = (
            tuple(node.onward[comb] for node in nodes if comb in node.onward)
            for comb in ("", ">")
        )
        child_rules = ActiveRules(
            tuple(dict.fromkeys(self.below + descendants)), children
        )
        return [
            declaration for node in nodes for declaration in node.settings.items()
        ], child_rules


def split_selectors(selectors: str) -> Iterator[str]:
    """Split a selector list on commas, ignoring those inside brackets or parentheses."""
    depth, parts = 0, []
    for part in selectors.split(","):
        parts.append(part)
        depth += sum(map(part.count, "([")) - sum(map(part.count, ")]"))
        if not depth:
            yield ",".join(parts).strip()
            parts = []


def _add_rule(
    node: _SelectorNode, selector: str, declarations: dict[str, Declaration]
) -> None:
    features = []
    for combinator, compound in _STEP.findall(selector):
        conditions = _CONDITION.findall(compound)
        forbidden, required = (
            [_normalize_feature(text) for text in texts if text]
            for texts in zip(*conditions, strict=True)
        )
        node = node.onward.setdefault(combinator, _SelectorIndex()).step(
            frozenset(required), frozenset(forbidden)
        )
        features += required + forbidden
    specificity = tuple(map(sum, zip(*map(_specificity, features), strict=True)))
    for name, declaration in declarations.items():
        candidate = declaration._replace(specificity=specificity)
        node.settings[name] = max(candidate, node.settings.get(name, candidate))


def _normalize_feature(feature: str) -> str:
    """Lowercase tag and attribute names, and strip quotes from attribute values."""
    if feature[0] == "[":
        name, equals, value = feature[1:-1].partition("=")
        unquoted = value[1:-1] if value.startswith(("'", '"')) else value
        return f"[{name.lower()}{equals}{unquoted}]"
    return feature if feature[0] in ".#" else feature.lower()


def _specificity(feature: str) -> tuple[bool, bool, bool]:
    return feature[0] == "#", feature[0] in ".[", feature[0] not in "#.[*"


def _extract_features(element: Element) -> set[str]:
    features = {"*", element.tag}
    for name, value in element.attributes.items():
        features.update((f"[{name}]", f"[{name}={value}]"))
        if name == "class":
            features.update(f".{class_name}" for class_name in value.split())
        elif name == "id":
            features.add(f"#{value}")
    return features
