"""Structural analysis of an HTML page: flag boilerplate and comment lines, and find candidate article headlines."""

import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from galeframe.llm.arrays import sizes_to_offsets
from galeframe.llm.html_lines import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
)

# Minimum fraction of link text in a navigation line. Paragraphs and headings also need MIN_MENU_LINKS links.
LINK_DENSITY_THRESHOLD = 0.7
MIN_MENU_LINKS = 3
MAX_BYLINE_CHARS = 80
# Upper bound on the number of non-link characters in a site banner.
MAX_BANNER_CHARS = 200
WRAPPER_TAGS = frozenset("article div form section".split())
POST_TAGS = frozenset("article blockquote div li section".split())
# Comment section headings in English, German, French and Spanish.
COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |leave a )?(comments|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|(\d+|leave a) (comment|responses?|reply|replies)",
    re.IGNORECASE,
)


class PageLayout:
    """A parsed page with per-line features and classifications.

    Per element, ``kinds`` holds a path ID shared by elements with the same tags and classes from the root down.
    Per line, ``boxes`` holds the index of the nearest container, ``blocks`` the nearest block element, and ``prose``
    the non-link character count; ``eligible`` is false for boilerplate and comments. ``headlines`` maps the line
    index of each candidate ``h1`` headline to the smallest enclosing container that has body text.
    """

    def __init__(self, page: Page):
        self.lines, self.elements = page
        self.kinds, container_indices, block_indices = _resolve_ancestry(self.elements)
        self.boxes = [container_indices[line.element] for line in self.lines]
        self.blocks = [
            self.elements[block_indices[line.element]] for line in self.lines
        ]
        self.prose = np.array(
            [max(len(line.text) - line.link_chars, 0) for line in self.lines], int
        )
        self.is_heading = np.array(
            [block.tag in HEADING_TAGS for block in self.blocks], bool
        )
        self.is_navigation = np.array(
            [self._is_navigation(line_idx) for line_idx in range(len(self.lines))], bool
        )
        self.eligible = self._outside_furniture()
        self.headlines = self._headlines()
        self.eligible &= ~self._in_comments()

    def inside(self, spans: Iterable[Element | range]) -> np.ndarray:
        """Return a mask of the lines covered by any of the spans."""
        depth_deltas = np.zeros(len(self.lines) + 1, int)
        for span in spans:
            depth_deltas[span.start] += 1
            depth_deltas[span.stop] -= 1
        return depth_deltas[:-1].cumsum() > 0

    def _is_link(self, line_idx: int) -> bool:
        return self.lines[line_idx].link_chars >= LINK_DENSITY_THRESHOLD * len(
            self.lines[line_idx].text
        )

    def _is_navigation(self, line_idx: int) -> bool:
        needs_multiple_links = (
            self.blocks[line_idx].tag == "p" or self.is_heading[line_idx]
        )
        return self._is_link(line_idx) and (
            self.lines[line_idx].links >= MIN_MENU_LINKS or not needs_multiple_links
        )

    def _running_text(self) -> np.ndarray:
        """Return prefix counts of body text lines: eligible lines that are neither headings nor navigation."""
        return sizes_to_offsets(self.eligible & ~self.is_heading & ~self.is_navigation)

    def _outside_furniture(self) -> np.ndarray:
        """Return a mask of the lines outside all elements marked up as boilerplate, such as menus and ads.

        The header of an article, or of a container further down the page, is boilerplate except for its headings.
        """
        wrappers = self._wrappers()
        in_boilerplate, in_article, in_header = (
            [False] * len(self.elements) for _ in range(3)
        )
        for idx, element in enumerate(self.elements):
            parent = element.parent
            in_article[idx] = in_article[parent] or element.tag in ("article", "main")
            in_boilerplate[idx], in_header[idx] = (
                in_boilerplate[parent],
                in_header[parent] and element.tag not in HEADING_TAGS,
            )
            if element.is_furniture and idx not in wrappers:
                is_header = element.tag == "header" or "header" in element.classes
                if is_header and (
                    in_article[parent] or self.elements[parent].start > 0
                ):
                    in_header[idx] = element.tag not in HEADING_TAGS
                else:
                    in_boilerplate[idx] = True
        return np.array(
            [
                not (in_boilerplate[line.element] or in_header[line.element])
                for line in self.lines
            ],
            bool,
        )

    def _wrappers(self) -> set[int]:
        """Find boilerplate elements that wrap the article, such as a page-wide form or a ``content-sidebar`` grid.

        Any that contains ``main`` qualifies. Others must span a whole page that has a heading, contain the first
        ``h1`` and most of the non-link text, or, if no ``h1`` is outside boilerplate, contain an ``h1`` and have more
        non-link text of their own than both ``MAX_BANNER_CHARS`` and the total outside boilerplate.
        """
        boilerplate = {
            idx: element
            for idx, element in enumerate(self.elements)
            if element.is_furniture
        }
        nearest_boilerplate = [0] * len(self.elements)
        for idx, element in enumerate(self.elements):
            nearest_boilerplate[idx] = (
                idx if element.is_furniture else nearest_boilerplate[element.parent]
            )
        line_owners = np.array(
            [nearest_boilerplate[line.element] for line in self.lines], int
        )
        chars_by_owner = np.bincount(line_owners, self.prose, len(self.elements))
        is_h1 = np.array([block.tag == "h1" for block in self.blocks], bool)
        cum_h1, cum_headings, cum_chars = (
            sizes_to_offsets(values) for values in (is_h1, self.is_heading, self.prose)
        )
        has_content_h1 = is_h1[line_owners == 0].any()
        main = next(
            (element for element in self.elements if element.tag == "main"), None
        )

        def wraps_article(idx: int, start: int, stop: int) -> bool:
            if cum_h1[stop] == cum_h1[start]:
                return stop - start == len(self.lines) and cum_headings[-1] > 0
            if (
                not cum_h1[start]
                and 2 * (cum_chars[stop] - cum_chars[start]) > cum_chars[-1]
            ):
                return True
            return not has_content_h1 and chars_by_owner[idx] > max(
                chars_by_owner[0], MAX_BANNER_CHARS
            )

        return {
            idx
            for idx, element in boilerplate.items()
            if contains_element(element, main)
            or (
                element.tag in WRAPPER_TAGS
                and wraps_article(idx, element.start, element.stop)
            )
        }

    def _headlines(self) -> dict[int, Element]:
        """Find headlines, skipping the site name: an ``h1`` above all navigation that is a link or adjoins a menu."""
        cum_body_lines = self._running_text().tolist()
        text_containers = [0] * len(self.elements)
        for idx, element in enumerate(self.elements):
            has_text = (
                element.tag in CONTAINER_TAGS
                and cum_body_lines[element.stop] > cum_body_lines[element.start]
            )
            text_containers[idx] = idx if has_text else text_containers[element.parent]
        first_nav_idx = self.is_navigation.argmax() if self.is_navigation.any() else -1
        return {
            line_idx: self.elements[text_containers[block.parent]]
            for line_idx, block in enumerate(self.blocks)
            if block.tag == "h1" and self.eligible[line_idx]
            if not (
                line_idx + 1 == first_nav_idx
                or (line_idx < first_nav_idx and self._is_link(line_idx))
            )
        }

    def _in_comments(self) -> np.ndarray:
        """Return a mask of the lines in comments or teasers that no class or ID identifies as such.

        A match must follow body text and contain no headline, so an entire article is never masked.
        """
        cum_body_lines = self._running_text()
        starts = np.array([0, *self.headlines])
        headlines, comment_spans = starts[1:], []
        for group in [
            *self._posts(),
            *([span] for span in self._under_comment_headings()),
        ]:
            untitled = [
                span
                for span in group
                if headlines.searchsorted(span.start)
                == headlines.searchsorted(span.stop)
            ]
            if (
                untitled
                and cum_body_lines[untitled[0].start]
                > cum_body_lines[starts[headlines.searchsorted(untitled[0].start)]]
            ):
                comment_spans += untitled
        return self.inside(comment_spans)

    def _posts(self) -> list[list[Element]]:
        """Group candidate posts: nested articles, and siblings that start or end with identically marked-up bylines."""
        nested_articles = defaultdict(list)
        byline_groups = defaultdict(list)
        nearest_article = [0] * len(self.elements)
        for idx, element in enumerate(self.elements):
            nearest_article[idx] = (
                idx if element.tag == "article" else nearest_article[element.parent]
            )
            if element.tag == "article" and nearest_article[element.parent]:
                nested_articles[nearest_article[element.parent]].append(element)
            elif element.tag in POST_TAGS and element.stop - element.start > 1:
                for side, line_idx in enumerate((element.start, element.stop - 1)):
                    if self._is_byline(
                        line_idx, needs_link=element.tag == "li" or side == 1
                    ):
                        byline_groups[
                            element.parent,
                            side,
                            self.kinds[self.lines[line_idx].element],
                        ].append(element)
                        break
                    if self.is_heading[line_idx]:
                        break
        nested_groups = [
            posts
            for idx, posts in nested_articles.items()
            if posts[0].start > self.elements[idx].start
        ]
        return [
            *nested_groups,
            *(posts for posts in byline_groups.values() if len(posts) > 1),
        ]

    def _is_byline(self, line_idx: int, needs_link: bool) -> bool:
        """Return whether a line is a linked heading, or a short non-sentence with a link, time or other markup."""
        line = self.lines[line_idx]
        if self.is_heading[line_idx]:
            return self._is_link(line_idx)
        element = self.elements[line.element]
        is_styled = not needs_link and (
            element.tag not in BLOCK_TAGS - CONTAINER_TAGS or element.classes != ""
        )
        has_markup = line.link_chars > 0 or element.tag == "time" or is_styled
        return (
            has_markup
            and len(line.text) <= MAX_BYLINE_CHARS
            and not line.text.endswith((".", "?", "!"))
        )

    def _under_comment_headings(self) -> list[range]:
        """Return the range from each comments heading to its parent's end, if it is the last sibling of its level."""
        last_headings = {
            (block.parent, block.tag): idx
            for idx, block in enumerate(self.blocks)
            if block.tag in HEADING_TAGS
        }
        return [
            range(line_idx, self.elements[parent].stop)
            for (parent, _), line_idx in last_headings.items()
            if COMMENTS_HEADING.fullmatch(self.lines[line_idx].text)
        ]


def contains_element(outer: Element | range, inner: Element | None) -> bool:
    """Return whether ``inner`` has a non-empty line range that lies entirely within ``outer``."""
    return inner is not None and outer.start <= inner.start < inner.stop <= outer.stop


def _resolve_ancestry(
    elements: list[Element],
) -> tuple[list[int], list[int], list[int]]:
    """Return each element's path ID and the indices of its nearest container and block, which may be itself."""
    id_by_path, (path_ids, container_indices, block_indices) = {}, (
        [0] * len(elements) for _ in range(3)
    )
    for idx, element in enumerate(elements[1:], 1):
        parent = element.parent
        path_ids[idx] = id_by_path.setdefault(
            (path_ids[parent], element.tag, element.classes), len(id_by_path) + 1
        )
        container_indices[idx] = (
            idx if element.tag in CONTAINER_TAGS else container_indices[parent]
        )
        block_indices[idx] = idx if element.tag in BLOCK_TAGS else block_indices[parent]
    return path_ids, container_indices, block_indices
