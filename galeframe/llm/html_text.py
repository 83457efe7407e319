"""Extract the main content of web pages using text-to-tag ratios (based on Weninger et al., WWW 2010).

Each line is scored by its ratio of non-link characters to tags. The ratios are smoothed with a Gaussian kernel
and split into two clusters by a threshold. The upper cluster locates the content; that region is then expanded
to its enclosing element to retain headings and short paragraphs. Boilerplate and comments (see ``html_layout``)
get a ratio of 0.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.arrays import sizes_to_offsets
from galeframe.llm.html_layout import MIN_MENU_LINKS, PageLayout, contains_element
from galeframe.llm.html_lines import Element, parse_page
from galeframe.llm.text import map_texts

# A region expands to cover containers with the same tag/class path and at least this fraction of its content.
SIBLING_CONTENT_RATIO = 0.1
# Weight multipliers for text in an article or main element, and in a headline's container.
ARTICLE_EMPHASIS, HEADLINE_EMPHASIS = 4, 16
ROOT_TAGS = ("html", "body")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the ``html`` column with the article's ``text``, one block per line. ``sigma`` is measured in lines.

    Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block.
    Null, empty and boilerplate-only pages yield an empty string, and text without markup is a single block.
    Each page is parsed in full and independently, without a shuffle, so duplicate rows give identical text and an
    empty DataFrame stays empty. Ties between regions go to the first. An existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [
                extract_article_text(page.decode(errors="replace"), sigma)
                for page in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(extract_batch, "string", F.col("html"))
    ).drop("html")


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    page = PageLayout(parse_page(html.removeprefix("\ufeff")))
    text_scores = page.prose * page.eligible
    if not text_scores.any():
        return ""
    text_scores *= _compute_line_weights(page)
    ratios = text_scores / np.array([max(line.tags, 1) for line in page.lines])
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = min(find_cluster_threshold(smoothed), smoothed[text_scores > 0].max())
    container = _find_densest_container(page, text_scores * (smoothed >= threshold))
    region = _extend_to_headline(page, container)
    keep_mask = (
        page.inside([region])
        & page.eligible
        & ~page.is_navigation
        & ~_compute_teaser_mask(page, container, ratios >= threshold)
    )
    return "\n".join(
        page.lines[line_idx].text for line_idx in _drop_orphan_headings(page, keep_mask)
    )


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve the ratios with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal 2-means clustering with the lower centroid fixed at 0."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = descending.cumsum() ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


def _compute_line_weights(page: PageLayout) -> np.ndarray:
    """Weight each line so that a short article outscores a long comment or notice not flagged as boilerplate."""
    in_article = page.inside(
        element for element in page.elements if element.tag in ("article", "main")
    )
    in_headline_container = page.inside(page.headlines.values())
    return np.where(in_article, ARTICLE_EMPHASIS, 1) * np.where(
        in_headline_container, HEADLINE_EMPHASIS, 1
    )


def _find_densest_container(page: PageLayout, line_scores: np.ndarray) -> Element:
    """Return the element with the most content. ``line_scores`` are weighted lengths, 0 outside the content cluster."""
    container_scores = Counter()
    for container_idx, score in zip(page.boxes, line_scores.tolist()):
        container_scores[container_idx] += score

    ((best_idx, best_score),) = container_scores.most_common(1)
    ancestors = [page.elements[best_idx]]
    while ancestors[-1] is not page.elements[0]:
        ancestors.append(page.elements[ancestors[-1].parent])
    if article := next(
        (element for element in ancestors if element.tag == "article"), None
    ):
        return article
    # Merge an article split across sections or wrappers. Other classless containers and cells are too ambiguous.
    can_merge = ancestors[0].classes or ancestors[0].tag == "section"
    candidates = [
        idx
        for idx, score in container_scores.items()
        if score >= SIBLING_CONTENT_RATIO * best_score
    ]
    parts = [
        page.elements[idx]
        for idx in candidates
        if can_merge and page.kinds[idx] == page.kinds[best_idx]
    ]
    return next(
        element
        for element in ancestors
        if all(contains_element(element, part) for part in parts)
    )


def _extend_to_headline(page: PageLayout, container: Element) -> range:
    """Return the article's line range: its densest ``container``, its headline, and any lead text between them."""
    headline_idx = max(
        (idx for idx in page.headlines if idx < container.stop), default=None
    )
    if headline_idx is not None and headline_idx >= container.start:
        starts = (
            i
            for i in range(container.start, container.stop)
            if i in page.headlines or _is_direct_content(page, i, container)
        )
        return range(
            next(starts) if container.tag in ROOT_TAGS else container.start,
            container.stop,
        )
    if headline_idx is not None and container.tag != "article":
        wrapper = page.headlines[headline_idx]
        starts_wrapper = (
            wrapper.tag not in ROOT_TAGS
            and not page.eligible[wrapper.start : headline_idx].any()
        )
        if (
            starts_wrapper
            and contains_element(wrapper, container)
            and page.is_navigation[headline_idx : container.start].sum()
            < MIN_MENU_LINKS
        ):
            # A section or single-line container holds only part of the text below the headline.
            is_partial = (
                container.tag == "section" or container.stop - container.start == 1
            )
            return range(headline_idx, wrapper.stop if is_partial else container.stop)
    for prev_idx in np.flatnonzero(page.eligible[: container.start])[-1:].tolist():
        is_sibling = page.blocks[prev_idx].parent == container.parent
        if prev_idx == headline_idx or (
            page.is_heading[prev_idx]
            and is_sibling
            and not page.is_heading[container.start]
        ):
            return range(prev_idx, container.stop)
    return range(container.start, container.stop)


def _is_direct_content(page: PageLayout, line_idx: int, container: Element) -> bool:
    return (
        page.elements[page.boxes[line_idx]] is container
        and not page.is_navigation[line_idx]
    )


def _compute_teaser_mask(
    page: PageLayout, densest: Element, is_dense: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in secondary divs that contain links and whose tag/class path has no dense line."""
    dense_path_ids = {
        page.kinds[idx] for idx, dense in zip(page.boxes, is_dense) if dense
    }
    link_containers = {
        idx: page.elements[idx]
        for idx, line in zip(page.boxes, page.lines)
        if line.link_chars
    }
    candidates = {
        idx
        for idx, element in link_containers.items()
        if element.tag == "div" and not contains_element(element, densest)
    }
    candidates -= {page.boxes[line_idx] for line_idx in page.headlines}
    return np.array(
        [
            idx in candidates and page.kinds[idx] not in dense_path_ids
            for idx in page.boxes
        ],
        bool,
    )


def _drop_orphan_headings(page: PageLayout, keep_mask: np.ndarray) -> list[int]:
    """Return the line indices in ``keep_mask``, excluding non-leading headings whose content was all dropped."""
    line_indices = np.flatnonzero(keep_mask).tolist()
    cum_body_lines = sizes_to_offsets(keep_mask & ~page.is_heading)

    def is_orphan(line_idx: int) -> bool:
        stop = page.elements[page.blocks[line_idx].parent].stop
        return (
            cum_body_lines[stop] == cum_body_lines[line_idx] > 0
            and not keep_mask[line_idx:stop].all()
        )

    in_header = page.inside(
        element for element in page.elements if element.tag == "header"
    )
    return [
        idx
        for idx in line_indices
        if not page.is_heading[idx] or in_header[idx] or not is_orphan(idx)
    ]
