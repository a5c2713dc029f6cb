"""Resolve a page's embedded and inline CSS to determine which elements are hidden."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_HIDDEN_VALUES = ("none", "hidden", "collapse")
_SCREEN_MEDIA_QUERY = re.compile(r"@media\s+(?:only\s+)?(?:all|screen)", re.IGNORECASE)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]?)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!\s*important)?"
)
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+)([.#][\w-]++)?")
_COMBINATOR = re.compile(r"[\s>+~]")

# Specificity weights for selector parts. Uncertain rules and inline styles outrank every simple selector.
_TAG = 1
_CLASS = 2
_ID = 4
_DOUBTFUL = 8
_INLINE = 16


class _CascadeValue(NamedTuple):
    """A CSS property value, ordered by cascade precedence (highest wins)."""

    important: bool
    specificity: int
    order: int
    value: str


class StyleSheet:
    """The ``display`` and ``visibility`` rules parsed from style sheets. Falsy if there are none.

    Tag, class, ID, ``tag.class`` and ``tag#id`` selectors are matched exactly. A rule with any other selector, or
    under a condition such as screen width, is uncertain: it can show elements matching its rightmost selector but
    never hides them, so potentially visible text is kept.
    """

    def __init__(self, sheets: Iterable[str] = ()) -> None:
        self._rules: dict[tuple[str, str], dict[str, _CascadeValue]] = {}
        for order, (selectors, body, unconditional) in enumerate(
            rule for sheet in sheets for rule in _rules(sheet)
        ):
            for name, declaration in _parse_declarations(body, order).items():
                for selector in selectors.split(","):
                    self._add(selector.strip(), unconditional, name, declaration)

    def __bool__(self) -> bool:
        return bool(self._rules)

    def of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded values from the style sheets and its ``style`` attribute."""
        matched_rules = (
            [_parse_declarations(attributes["style"])] if "style" in attributes else []
        )
        if self._rules:
            qualifiers = [
                "",
                f"#{attributes.get('id', '')}",
                *(f".{name}" for name in attributes.get("class", "").split()),
            ]
            matched_rules += [
                self._rules.get((rule_tag, qualifier), {})
                for rule_tag in ("", tag)
                for qualifier in qualifiers
            ]
        ranked = sorted(
            (declaration, name)
            for declarations in matched_rules
            for name, declaration in declarations.items()
        )
        return {name: declaration.value for declaration, name in ranked}

    def _add(
        self, selector: str, unconditional: bool, name: str, declaration: _CascadeValue
    ) -> None:
        subject = _SIMPLE_SELECTOR.match(_COMBINATOR.split(selector)[-1])
        tag = subject[1].lower()
        qualifier = subject[2] or ""
        is_exact = unconditional and subject[0] == selector
        if subject[0] and (is_exact or declaration.value not in _HIDDEN_VALUES):
            specificity = (
                _TAG * bool(tag) + {".": _CLASS, "#": _ID}.get(qualifier[:1], 0)
                if is_exact
                else _DOUBTFUL
            )
            declaration = declaration._replace(specificity=specificity)
            declarations = self._rules.setdefault((tag, qualifier), {})
            declarations[name] = max(declaration, declarations.get(name, declaration))


def _rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its body, and whether all enclosing blocks apply to every screen."""
    open_blocks: list[tuple[str, bool]] = []
    unconditional = True
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub(" ", sheet)):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            open_blocks.append((prelude, unconditional))
            unconditional = (
                unconditional and _SCREEN_MEDIA_QUERY.fullmatch(prelude) is not None
            )
        elif open_blocks:
            prelude, unconditional = open_blocks.pop()
            yield prelude, text, unconditional


def _parse_declarations(body: str, order: int = 0) -> dict[str, _CascadeValue]:
    """Return each property's last value, preferring ``!important`` ones, with inline specificity."""
    declarations = sorted(
        _DECLARATION.findall(body.lower()), key=lambda declaration: bool(declaration[2])
    )
    return {
        name: _CascadeValue(bool(important), _INLINE, order, value)
        for name, value, important in declarations
    }
