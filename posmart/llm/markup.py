"""Parse an HTML page into a sequence of tokens, each with a role: a hash of its element path from the root."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level elements, which break the flow of text when rendered.
PARAGRAPH_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "pre",
    "blockquote",
    "figcaption",
    "caption",
    "summary",
}
CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "header",
    "footer",
    "aside",
    "nav",
    "form",
    "td",
    "center",
}
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | {
        "ul",
        "ol",
        "li",
        "dl",
        "dt",
        "dd",
        "menu",
        "table",
        "thead",
        "tbody",
        "tfoot",
        "tr",
        "th",
    }
    | {"address", "details", "dialog", "fieldset", "figure", "hgroup"}
)
# Void elements, which have no content, and document structure tags, which pages may omit.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
DOCUMENT_TAGS = {"html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, ID or ARIA role, that identify boilerplate around the main content.
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
    "select",
}
HIDDEN_TAGS = {"audio", "canvas", "object", "svg", "template", "video"}
BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|pagination|popup|promo|recommended|related|replies|reply|share|sharing|sidebar|signup|social"
    r"|sponsor|sponsored|subscribe|widget)(?![a-z])"
)
# Class names that describe the page or its topic rather than the element, such as has-sidebar.
STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")

# Every alternative can also terminate at the end of the input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?
    |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?:0+(?=\d)|\d{9,};?)")
_KEY_MASK = (1 << 63) - 1


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``label`` is its tag name plus its first class; ``start`` and ``end`` are token indices."""

    name: str
    label: str
    role: int
    parent: Element | None
    start: int
    end: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False
    block: Element | None = None
    container: Element | None = None
    unnamed_children: dict[str, int] = field(default_factory=dict)

    def holds(self, token_index: int) -> bool:
        return self.start <= token_index <= self.end


class Token(NamedTuple):
    """A start tag, an end tag or, if ``text`` is set, a text node in ``element``. Inline tags have key 0."""

    key: int
    element: Element
    text: str = ""


class Page:
    """The tokens and elements of a parsed page. Malformed HTML is repaired roughly as a browser would."""

    def __init__(self, source: str):
        self.root = Element("body", "body", 1, None, 0)
        self.root.block = self.root.container = self._current = self.root
        self.tokens, self.elements = [Token(self.root.role, self.root)], [self.root]
        self._open: Counter[str] = Counter()
        parts = iter(_MARKUP_PATTERN.split(source.removeprefix("\ufeff")))
        self._add_text(next(parts))
        for _, slash, name, attributes, text in zip(
            parts, parts, parts, parts, parts, strict=True
        ):
            if name and slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        element = self._current
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub(_normalize_char_ref, text)
            )
        if text and not element.is_unseen:
            key = (
                0
                if text.isspace()
                else xxh3_64_intdigest(text.strip().encode(), element.role) & _KEY_MASK
            )
            self.tokens.append(Token(key, element, text))

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID_TAGS or name in DOCUMENT_TAGS:
            self._add_text(" " if name in ("br", "hr") else "")
            return
        label, is_boilerplate, is_hidden = _parse_tag(name, attributes)
        is_block = name in BLOCK_TAGS
        while is_block and self._current.block.name in (
            "p",
            *IMPLIED_END_TAGS.get(name, ()),
        ):
            self._end(self._current.block.name)
        parent, path_segment = self._current, label
        if name in CONTAINER_TAGS and label == name:
            # Containers without a class or ID can only be distinguished by their position among siblings.
            parent.unnamed_children[name] = sibling_index = (
                parent.unnamed_children.get(name, 0) + 1
            )
            path_segment = f"{name}[{sibling_index}]"
        role = (
            xxh3_64_intdigest(f"<{path_segment}".encode(), parent.role) & _KEY_MASK
            if is_block
            else parent.role
        )
        element = Element(
            name, label, role, parent, len(self.tokens), is_furniture=is_boilerplate
        )
        element.is_unseen, element.is_link = (
            parent.is_unseen or is_hidden,
            parent.is_link or name == "a",
        )
        element.block = element if is_block else parent.block
        element.container = element if name in CONTAINER_TAGS else parent.container
        self._current = element
        self._open[name] += 1
        self.elements.append(element)
        self.tokens.append(Token(role if is_block else 0, element))
        if attributes.endswith("/") and name in HIDDEN_TAGS:
            self._close()

    def _end(self, name: str) -> None:
        if self._open[name]:
            # An inline end tag does not close a block element unless that block is inside a link.
            while (
                name in BLOCK_TAGS
                or self._current.name not in BLOCK_TAGS
                or self._current.is_link
            ):
                if self._close() == name:
                    break
        elif name in ("p", "br"):
            self._add_text(" ")

    def _close(self) -> str:
        element = self._current
        element.end = len(self.tokens)
        self.tokens.append(
            Token(-element.role if element.block is element else 0, element)
        )
        self._open[element.name] -= 1
        self._current = element.parent
        return element.name


@lru_cache(maxsize=4096)
def _parse_tag(name: str, source: str) -> tuple[str, bool, bool]:
    """Return an element's path label, whether it is boilerplate, and whether it is hidden."""
    attributes = {
        key: "".join(values)
        for key, *values in _ATTRIBUTE_PATTERN.findall(source.lower())
    }
    identifiers = STATE_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    # Prefer identifiers without digits, since ones like post-17 may differ from page to page.
    label = " ".join(
        [
            name,
            *sorted(identifiers.split(), key=lambda word: any(map(str.isdigit, word)))[
                :1
            ],
        ]
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return (
        label,
        name in BOILERPLATE_TAGS or bool(BOILERPLATE_PATTERN.search(identifiers)),
        name in HIDDEN_TAGS or is_hidden,
    )


def _normalize_char_ref(reference: re.Match) -> str:
    """Strip leading zeros from a numeric character reference, or replace an out-of-range one with U+FFFD.

    This is needed because Python refuses to parse very long integers.
    """
    return "&#" if reference[0].strip("0") == "&#" else "\ufffd"
