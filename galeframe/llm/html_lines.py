"""Parse HTML into lines of text, one per block, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

FEED_CHUNK_CHARS = 2**16

# Void elements have no end tag; block elements start and end a line.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search for them.
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
IMPLIED_END_DEPTH = 16
# Elements whose content is not page text.
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Tags, ARIA roles, and class or ID tokens that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot adunit alert banner byline consent copyright disclaimer discussion gdpr header "
    "masthead menu modal nav navigation notice pager pagination popup promo recommended related replies reply share "
    "sharing signup social subscribe teaser toolbar topbar widget".split()
)
# Boilerplate keywords that also match as substrings, as in ``commentlist``.
BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|disqus|footer|navbar|newsletter|sidebar|sponsor"
)
# Class name tokens that describe an element's state or topic, as in ``has-sidebar`` or ``tag-ads``.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Element:
    """An HTML element spanning lines ``[start, stop)``. ``parent`` is an index into ``Page.elements``."""

    tag: str
    parent: int
    classes: str = ""
    is_unseen: bool = False
    is_furniture: bool = False
    start: int = 0
    stop: int = 0


class Line(NamedTuple):
    """A block's text, tag count since the previous line, link count, link character count and element index."""

    text: str
    tags: int
    links: int
    link_chars: int
    element: int


class Page(NamedTuple):
    """Lines and elements in document order. Element 0 is a synthetic root spanning the whole page."""

    lines: list[Line]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any text as HTML. Missing end tags are inferred and unmatched ones are ignored."""
    parser = _LineParser()
    for start in range(0, len(html), FEED_CHUNK_CHARS):
        parser.feed(html[start : start + FEED_CHUNK_CHARS])
    parser.close()
    return parser.page


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([], [Element("html", 0)])
        self._open, self._open_tags = [0], Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = self._line_element = 0
        self._is_bookmark = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if self._open_tags["p"] and tag != "br" and not self._innermost.is_unseen:
                self._end_element("p")
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        self._tags += 1
        if tag == "a":
            # A heading's permalink anchor is not navigation, so its text does not count as link text.
            self._is_bookmark = self._innermost.tag in HEADING_TAGS and (
                dict(attrs).get("href") or "#"
            ).startswith("#")
            self._links += 1
        if tag not in VOID_TAGS:
            element = Element(tag, self._open[-1], start=len(self.page.lines))
            _classify_element(element, dict(attrs))
            element.is_unseen |= self._innermost.is_unseen
            self._open.append(len(self.page.elements))
            self._open_tags[tag] += 1
            self.page.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag] and tag not in ("body", "html"):
            self._end_element(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._innermost.is_unseen or not (self._parts or data.strip()):
            return
        if not self._parts:
            self._line_element = self._open[-1]
        self._parts.append(data)
        if self._open_tags["a"] and not self._is_bookmark:
            self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for idx in self._open:
            self.page.elements[idx].stop = len(self.page.lines)

    @property
    def _innermost(self) -> Element:
        return self.page.elements[self._open[-1]]

    def _end_line(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            self.page.lines.append(
                Line(
                    text, self._tags, self._links, self._link_chars, self._line_element
                )
            )
            self._parts, self._tags, self._link_chars = [], 0, 0
        self._links = 0

    def _end_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any elements still open inside it."""
        while True:
            element = self.page.elements[self._open.pop()]
            if element.tag in BLOCK_TAGS:
                self._end_line()
            element.stop = len(self.page.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        for idx in reversed(self._open[-IMPLIED_END_DEPTH:]):
            tag = self.page.elements[idx].tag
            if tag in tags_to_close:
                self._end_element(tag)
            if tag in tags_to_close or tag in scope_tags:
                return


def _classify_element(element: Element, attributes: dict[str, str | None]) -> None:
    element.is_unseen, element.is_furniture = (
        element.tag in HIDDEN_TAGS,
        element.tag in BOILERPLATE_TAGS,
    )
    if not attributes or element.tag in ("html", "body", "main"):
        return
    element.classes = attributes.get("class") or ""
    names = [
        *element.classes.split(),
        "" if element.tag in HEADING_TAGS else attributes.get("id") or "",
    ]
    names += [
        name
        for key in ("aria-label", "itemprop")
        if (name := attributes.get(key)) and " " not in name
    ]
    element.is_furniture |= attributes.get("role") in BOILERPLATE_ROLES or any(
        map(_is_boilerplate_name, names)
    )
    element.is_unseen |= (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        or (element.is_furniture and element.tag in ("a", "ins", "small", "span"))
    )


def _is_boilerplate_name(name: str) -> bool:
    tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
    has_keyword = (
        not BOILERPLATE_WORDS.isdisjoint(tokens)
        or BOILERPLATE_STEMS.search(name.lower()) is not None
    )
    return has_keyword and MODIFIER_WORDS.isdisjoint(tokens[:-1])
