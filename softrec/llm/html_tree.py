"""Parse possibly malformed HTML into a tree of visible elements in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from softrec.llm.html_styles import StyleSheet

# Element categories of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header"
        " hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = _RAW_TEXT - {"textarea", "xmp"} | frozenset(
    "audio canvas datalist defs desc rp template video".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_TABLE_CONTAINER_TAGS = ROW_GROUPS | {"table", "tr", "colgroup"}
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = ("table", "template")

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), _SCOPE | BLOCKS),
    "li": (("li",), _SCOPE | LISTS),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS - HEADINGS)),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select",))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
}

# As in browsers, elements nested beyond this limit are attached to their ancestor at the maximum depth.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Element:
    """A tree node whose children are elements and text. Its own text is omitted when ``visible`` is false."""

    tag: str
    attributes: dict[str, str]
    visible: bool = True
    depth: int = 0
    displayed: bool = True
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse a page and return its body, dropping comments and markup truncated by the end of the input.

    Style sheets also apply to the elements before them, so a page with relevant CSS rules needs a second pass.
    """
    first_pass = _build_tree(html, StyleSheet())
    styles = StyleSheet(first_pass.sheets)
    return (_build_tree(html, styles) if styles else first_pass).body


def _build_tree(html: str, styles: StyleSheet) -> _TreeBuilder:
    builder, pos = _TreeBuilder(styles), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing, name, attributes = markup.groups()
        if closing:
            builder.end(name.lower())
        elif name:
            builder.start(tag := name.lower(), attributes)
            if tag in _RAW_TEXT and builder.is_inside(tag):
                end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
                start = pos
                pos = end_match.start() if end_match else len(html)
                builder.add_text(html[start:pos])
    builder.add_text(html[pos:])
    return builder


class _TreeBuilder:
    """Builds the tree using a stack of open elements, inferring omitted optional tags.

    ``html``, ``head`` and ``body`` are always implied, since valid head content is never rendered anyway.
    """

    def __init__(self, styles: StyleSheet) -> None:
        self.body = Element("body", {})
        self.sheets: list[str] = []
        self._styles = styles
        self._open = [self.body]
        self._places: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        """Open an element from its tag name and unparsed attribute string."""
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PARTS
            and not self._enter_table(tag)
        ):
            return
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        style = self._styles.of(tag, attributes)
        parent = self._open[-1]
        hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
        hidden = (
            style.get("display", "none" if hidden else "") == "none"
            or tag in _NON_RENDERED_TAGS
        )
        visible = (
            style["visibility"] not in ("hidden", "collapse")
            if "visibility" in style
            else parent.visible
        )
        displayed = not hidden and (
            _shows_content(parent) or tag == "summary" and parent.displayed
        )
        element = Element(tag, attributes, visible, len(self._open), displayed)
        if displayed:
            self._attach(element, fits_table=tag in _TABLE_PARTS)
        is_foreign = tag in ("svg", "math") or self._innermost(("svg", "math"))
        if tag not in _VOID and not (is_foreign and raw_attributes.endswith("/")):
            self._places[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        """Close an element and its descendants. Unmatched end tags are ignored, but ``p`` and ``br`` add a break."""
        if tag in _TABLE_PARTS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in BLOCKS:
            closed = self._close(
                HEADINGS if tag in HEADINGS else (tag,),
                _SCOPE | LISTS if tag == "li" else _SCOPE,
            )
            if tag == "p" and not closed:
                self.start("p")
                self.end("p")
        elif tag == "br":
            self.start("br")
        else:
            self._end_inline(tag)

    def is_inside(self, tag: str) -> bool:
        """Return whether the innermost open element has the given tag."""
        return self._open[-1].tag == tag

    def add_text(self, text: str) -> None:
        """Append visible text with character references decoded. Style sheets are collected in ``sheets``."""
        parent = self._open[-1]
        if parent.tag == "style" and "template" not in self._places:
            self.sheets.append(
                f"@media {parent.attributes.get('media') or 'all'} {{{text}}}"
            )
        elif text and parent.visible and _shows_content(parent):
            self._attach(
                (
                    unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                    if "&" in text
                    else text
                ),
                fits_table=False,
            )

    def _attach(self, node: Element | str, fits_table: bool) -> None:
        """Attach a node to its parent. Table content outside any cell moves before the table (foster parenting)."""
        parent = self._open[min(len(self._open) - 1, _MAX_DEPTH)]
        if parent.tag in _TABLE_CONTAINER_TAGS and (
            not fits_table or parent.depth == _MAX_DEPTH
        ):
            table = next(
                element
                for element in self._open[parent.depth :: -1]
                if element.tag == "table"
            )
            self._open[table.depth - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _enter_table(self, tag: str) -> bool:
        """Close elements and open implied ones to give a table part a valid parent. Return False outside a table."""
        table_index = self._innermost(_TABLE_SCOPE)
        if not table_index or self._open[table_index].tag != "table":
            return False
        parent_tags = (
            ("tr", *ROW_GROUPS) if tag in CELLS else ROW_GROUPS if tag == "tr" else ()
        )
        self._pop_to(max(self._innermost(parent_tags), table_index) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self.start("tr")
        elif tag == "tr" and self._open[-1].tag == "table":
            self.start("tbody")
        return True

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. If it contains open blocks, it stays open unless that would hide later content."""
        element = self._open[self._innermost((tag,))]
        if (
            element.displayed
            and element.visible
            and tag not in _SCOPE
            and self._innermost(BLOCKS) > element.depth
        ):
            return
        self._close((tag,), () if tag == "template" else _SCOPE)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        index = self._innermost(tags)
        in_scope = index > 0 and (
            index == len(self._open) - 1 or index >= self._innermost(scope_tags)
        )
        if in_scope:
            self._pop_to(index)
        return in_scope

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._places[tag][-1] for tag in tags if tag in self._places], default=0
        )

    def _pop_to(self, size: int) -> None:
        while len(self._open) > size:
            tag = self._open.pop().tag
            self._places[tag].pop()
            if not self._places[tag]:
                del self._places[tag]


def _shows_content(element: Element) -> bool:
    return element.displayed and (
        element.tag != "details" or "open" in element.attributes
    )
