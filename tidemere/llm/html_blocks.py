"""Parse possibly malformed HTML into text blocks, each with its chain of ancestor elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# End-tag patterns for elements whose content isn't rendered as page text.
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^<>]*>?|\Z", re.IGNORECASE)
    for tag in "audio canvas iframe noscript object script select style svg template textarea title video".split()
}
# Inline elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Words in a class or id that mark an advert.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for one).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_MAX_LOOKBACK = 8
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

_MARKUP_PATTERN = re.compile(
    r"<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HIDDEN_OR_AD_PATTERN = re.compile("hidden|none|ad|sponsor", re.IGNORECASE)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with its class and id tokenised into `words`. The page's root element has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = field(repr=False)
    words: frozenset[str] = frozenset()

    @classmethod
    def of(cls, tag: str, attributes: str, parent: Element) -> Element:
        """Build an element from a raw attribute string. A name like `sideBar` yields `sidebar`, `side` and `bar`."""
        if not attributes:
            return cls(tag, {}, parent)
        parsed = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = f"{parsed.get('class', '')} {parsed.get('id', '')}"
        words = frozenset(
            word.lower()
            for word in (
                *re.findall("[A-Za-z]+", names),
                *_NAME_TOKEN_PATTERN.findall(names),
            )
        )
        return cls(
            tag, {name: value.lower() for name, value in parsed.items()}, parent, words
        )

    @property
    def is_hidden(self) -> bool:
        attrs = self.attributes
        return (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )


@dataclass(slots=True)
class TextBlock:
    """Text between two block-level tags, with HTML entities decoded and whitespace collapsed."""

    element: Element
    text: str
    n_link_characters: int


@dataclass
class Page:
    """A parsed page: block-level elements (parents before children) and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[TextBlock]


def parse_page(source: str) -> Page:
    """Parse an HTML page in linear time. Unmatched end tags are ignored, and missing ones are inferred.

    Inline elements that are hidden, or marked as adverts by their class or id, are excluded from their block.
    """
    parser, position = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(source, position):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _NON_TEXT_END_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _NON_TEXT_END_PATTERNS[tag].search(source, position).end()
    parser.add_text(source[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self._open = [Element("body", {}, None)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._n_link_characters = 0
        self._left_out: list[Element] = []
        self.page = Page(list(self._open), [])

    def add_text(self, raw: str) -> None:
        if self._left_out:
            return
        text = _decode_entities(raw)
        self._parts.append(text)
        if self._in_link:
            self._n_link_characters += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append(
                    TextBlock(
                        self._open[-1], text, min(self._n_link_characters, len(text))
                    )
                )
            self._parts, self._n_link_characters = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag == "br":
            self._parts.append(" ")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
            if tag != "hr":
                self._open.append(Element.of(tag, attributes, self._open[-1]))
                self._n_open[tag] += 1
                self.page.elements.append(self._open[-1])
        elif self._left_out:
            if tag == self._left_out[0].tag:
                self._left_out.append(self._left_out[0])
        elif _HIDDEN_OR_AD_PATTERN.search(attributes) and _has_inline_content(
            tag, attributes
        ):
            element = Element.of(tag, attributes, self._open[-1])
            if element.is_hidden or element.words & ADVERT_WORDS:
                self._left_out.append(element)

    def close(self, tag: str) -> None:
        if self._left_out and tag == self._left_out[0].tag:
            self._left_out.pop()
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link &= tag in HEADING_TAGS
            if self._n_open[tag]:
                self._end_through(tag)

    def _end_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._left_out and self._left_out[0].parent is self._open[-1]:
                self._left_out.clear()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def _end_implied(self, tag: str) -> None:
        innermost = self._open[-1].tag
        if tag != "button" and (innermost == "p" or innermost in HEADING_TAGS):
            self._end_through(innermost)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            for element in reversed(self._open[-_MAX_LOOKBACK:]):
                if element.tag in tags_to_close:
                    self._end_through(element.tag)
                if element.tag in tags_to_close or element.tag in boundary_tags:
                    break


def _has_inline_content(tag: str, attributes: str) -> bool:
    """Return whether a non-block tag encloses inline content.

    Excludes `html`, `body` and custom elements, which may wrap a whole page that is hidden until its scripts run.
    """
    return not (
        tag in _VOID_TAGS
        or tag in ("html", "body")
        or "-" in tag
        or attributes.endswith("/")
    )


def _decode_entities(raw: str) -> str:
    """Decode HTML entities, truncating numeric references that could be too long for Python to parse.

    A truncated number is still outside the Unicode range, so it decodes to U+FFFD like any such number.
    """
    if "&" not in raw:
        return raw
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw) if "&#" in raw else raw
    )
