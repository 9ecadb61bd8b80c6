"""Extract the main text of web pages using text-to-tag ratios, based on Weninger, Hsu and Han, "CETR" (2010).

Each line is scored by its text-to-tag ratio, excluding link text and anything marked up as boilerplate, such as menus,
ads and comments. The ratios are smoothed with a Gaussian kernel and split into two clusters at the optimal threshold.
Lines in the upper cluster locate the content. The region is then expanded to their enclosing element, which recovers
headings, lists and short paragraphs. Unless the markup explicitly delimits the article, the region also extends into
neighboring elements, which may contain a lead paragraph or further sections.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.html_lines import (
    TEXT_FLOW_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from tillflow.llm.tasks import map_texts

# The core element is the innermost one that contains at least this fraction of the text in the upper cluster.
MIN_ENCLOSED_RATIO = 0.8

# The element enclosing the title and the text after it needs only this fraction to be selected as the core.
MIN_UNDER_TITLE_RATIO = 0.25

# Lines above this link density are treated as menus, except for paragraphs and headings inside the content.
MAX_LINK_DENSITY = 0.6

# A line of at most this many characters may be the author or date of a comment.
MAX_LABEL_CHARS = 60


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add a `text` column with the blocks of each page's article in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. `sigma` is the smoothing width, in
    lines. Pages of any length or depth are parsed in full, and malformed markup is tolerated. Null or empty pages, and
    pages without content, produce an empty string. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through, but an existing `text` column is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, sigma) for page in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, html_col, "string"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines, elements = parse_lines(html)
    link_density = np.array([line.link_share for line in lines])
    non_link_chars = np.where(link_density <= MAX_LINK_DENSITY, 1 - link_density, 0) * [
        len(line.text) for line in lines
    ]
    is_eligible = _eligible_lines(lines, elements, non_link_chars)
    non_link_chars *= is_eligible
    if not non_link_chars.any():
        return ""

    # Use a log scale so that one very long paragraph does not push all the others into the lower cluster.
    ratios = np.log1p(non_link_chars / [max(1, line.n_tags) for line in lines])
    smoothed = gaussian_smooth(ratios, sigma) * (non_link_chars > 0)
    threshold = cluster_threshold(np.append(smoothed, 0))
    dense_chars = non_link_chars * (smoothed >= threshold)
    title_idx = next(
        (i for i in np.flatnonzero(non_link_chars) if lines[i].block.tag == "h1"),
        len(lines),
    )
    content_chars = _select_content_under_title(lines, elements, title_idx, dense_chars)
    core = _find_enclosing_element(elements, content_chars)
    region = _expand_content_region(lines, core, content_chars)

    if not core.is_article:
        content_chars = content_chars * _coverage_mask([core], len(lines))
        is_comment = _detect_unmarked_comments(lines, elements, core, title_idx)
        # Smoothing lowers the score of a lone paragraph among short lines, and inflates that of a label next to one.
        is_dense = (np.maximum(ratios, smoothed) >= threshold) & [
            line.block.tag in PROSE_TAGS for line in lines
        ]
        is_dense |= dense_chars > MAX_LABEL_CHARS
        if continuation := _find_continuation_lines(
            lines, elements, core, title_idx, is_dense, is_eligible, is_comment
        ):
            content_chars[continuation] = non_link_chars[continuation]
            expanded = _expand_content_region(
                lines,
                _find_enclosing_element(elements, content_chars > 0, share=1),
                content_chars,
            )
            region = sorted({*region, *(i for i in expanded if not is_comment[i])})
    return "\n".join(lines[i].text for i in region if is_eligible[i])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel truncated at three standard deviations and renormalized at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the smallest value in the upper cluster of the optimal 2-means split. Requires at least two values."""
    sorted_values = np.sort(values)
    n_low = np.arange(1, len(sorted_values))
    n_high = n_low[::-1]
    low_sums = np.cumsum(sorted_values)[:-1]
    mean_diff = (sorted_values.sum() - low_sums) / n_high - low_sums / n_low
    return sorted_values[np.argmax(n_low * n_high * mean_diff**2) + 1]


def _coverage_mask(elements: list[Element], n_lines: int) -> np.ndarray:
    """Return a mask of the lines enclosed by any of the elements."""
    deltas = np.zeros(n_lines + 1, np.int64)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _eligible_lines(
    lines: list[Line], elements: list[Element], non_link_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to article elements if any of them contain text."""
    boilerplate = [element for element in elements if element.is_furniture]
    in_article = _coverage_mask(
        [element for element in elements if element.is_article], len(lines)
    )
    is_eligible = ~_coverage_mask(boilerplate, len(lines))
    if not non_link_chars[is_eligible].any():
        # A form or an unclosed header may wrap the whole page.
        wrappers = _find_wrappers(elements)
        boilerplate = [element for element in boilerplate if element not in wrappers]
        is_eligible = ~_coverage_mask(boilerplate, len(lines))

    if non_link_chars[is_eligible & in_article].any():
        is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines])
        is_title = is_heading & ~_coverage_mask(
            [element for element in boilerplate if element.tag != "header"], len(lines)
        )
        return (is_eligible | is_title) & in_article
    return is_eligible


def _find_wrappers(elements: list[Element]) -> set[Element]:
    """Return the non-`aside` ancestors of article elements, and forms with paragraphs inside a child div or table."""
    article_ancestors = set()
    paragraph_ancestors = set()
    for element in reversed(elements):
        if element.is_article or element in article_ancestors:
            article_ancestors.add(element.parent)
        if element.tag == "p" or element in paragraph_ancestors:
            paragraph_ancestors.add(element.parent)
    layout_parents = (
        element.parent
        for element in paragraph_ancestors
        if element and element.tag in ("div", "table")
    )
    forms = {element for element in layout_parents if element.tag == "form"}
    return forms | {
        element for element in article_ancestors if element and element.tag != "aside"
    }


def _select_content_under_title(
    lines: list[Line],
    elements: list[Element],
    title_idx: int,
    content_chars: np.ndarray,
) -> np.ndarray:
    """Restrict the content to the element enclosing the title and the first lines after it that share a container path.

    This excludes comments and teasers that are as dense as the article and cannot be identified from the markup.
    """
    lines_by_path = defaultdict(list)
    for i in np.flatnonzero(content_chars):
        if i > title_idx and lines[i].block.tag not in HEADING_TAGS:
            lines_by_path[_find_layout_container(lines[i]).path].append(i)
    body_indices = next(
        (indices for indices in lines_by_path.values() if len(indices) > 1), None
    )
    if body_indices is None:
        return content_chars
    enclosing = [
        element
        for element in elements
        if element.first <= title_idx and body_indices[-1] < element.end
    ]
    enclosed_chars = content_chars * _coverage_mask(enclosing[-1:], len(lines))
    return (
        enclosed_chars
        if enclosed_chars.sum() >= MIN_UNDER_TITLE_RATIO * content_chars.sum()
        else content_chars
    )


def _detect_unmarked_comments(
    lines: list[Line], elements: list[Element], core: Element, title_idx: int
) -> np.ndarray:
    """Return a mask of lines in repeated sibling elements outside the core that each start with a name, date or link."""

    def is_label(line: Line) -> bool:
        is_short = len(line.text) <= MAX_LABEL_CHARS and line.block.tag not in (
            "h1",
            "h2",
            "h3",
            "li",
        )
        return is_short or line.link_share > MAX_LINK_DENSITY

    sibling_groups = defaultdict(list)
    for element in elements:
        is_outside = (
            element.end <= core.first or core.end <= element.first
        ) and not element.first <= title_idx < element.end
        if (
            is_outside
            and (element.tag == "li" or element.tag not in TEXT_FLOW_TAGS)
            and element.end - element.first > 1
        ):
            if is_label(lines[element.first]):
                sibling_groups[element.parent, element.path].append(element)
    return _coverage_mask(
        [
            element
            for group in sibling_groups.values()
            if len(group) > 1
            for element in group
        ],
        len(lines),
    )


def _find_continuation_lines(
    lines: list[Line],
    elements: list[Element],
    core: Element,
    title_idx: int,
    is_dense: np.ndarray,
    is_eligible: np.ndarray,
    is_comment: np.ndarray,
) -> list[int]:
    """Return the indices of the title and the dense lines outside the core that belong to the same article.

    An article starts at its title and ends at a menu, footer or comment thread. Past such a boundary, it resumes only
    at a lead paragraph in the title's container, or at a paragraph in a sibling of the core with the same path.
    """
    is_link = (
        np.array([line.link_share > MAX_LINK_DENSITY for line in lines]) & is_eligible
    )
    is_menu = is_link & (np.append(is_link[1:], False) | np.append(False, is_link[:-1]))
    is_boundary = (
        is_comment
        | is_menu
        | _coverage_mask(
            [element for element in elements if element.tag in ("nav", "footer")],
            len(lines),
        )
    )
    is_prose = (
        is_dense
        & ~is_comment
        & np.array([line.block.tag not in HEADING_TAGS for line in lines])
    )

    # Top-level elements without a class share a path regardless of content, so only match siblings of a nested core.
    is_nested = core.parent is not None and core.parent.tag not in ("", "html", "body")
    content_containers = {
        element
        for element in elements
        if is_nested and element.parent is core.parent and element.path == core.path
    }
    if title_idx < core.first:
        content_containers.add(_find_layout_container(lines[title_idx]))

    continuation = []
    for indices in (
        range(title_idx if title_idx < core.end else 0, core.first)[::-1],
        range(core.end, len(lines)),
    ):
        in_article = True
        for i in indices:
            if is_boundary[i]:
                in_article = False
            elif (
                is_prose[i]
                and lines[i].block.tag == "p"
                and _find_layout_container(lines[i]) in content_containers
            ):
                in_article = True
            if in_article and (is_prose[i] or i == title_idx < core.first):
                continuation.append(i)
    return continuation


def _find_enclosing_element(
    elements: list[Element], line_weights: np.ndarray, share: float = MIN_ENCLOSED_RATIO
) -> Element:
    """Return the innermost article element with at least `share` of the content, falling back to a layout element."""
    prefix_sums = np.concatenate([[0], np.cumsum(line_weights)]).tolist()
    enclosing = [
        element
        for element in elements
        if prefix_sums[element.end] - prefix_sums[element.first]
        >= share * prefix_sums[-1]
    ]
    articles = [element for element in enclosing if element.is_article]
    containers = [element for element in enclosing if element.tag not in TEXT_FLOW_TAGS]
    return (
        articles
        or [element for element in containers if element.end - element.first > 1]
        or containers
    )[-1]


def _expand_content_region(
    lines: list[Line], element: Element, content_chars: np.ndarray
) -> list[int]:
    """Return the non-menu line indices of an entire article element, or else of the content and its adjacent prose."""
    dense_indices = element.first + np.flatnonzero(
        content_chars[element.first : element.end]
    )
    first, last = (
        (element.first, element.end - 1)
        if element.is_article
        else (dense_indices[0], dense_indices[-1])
    )
    containers = {element, *(_find_layout_container(lines[i]) for i in dense_indices)}

    def extends_region(line: Line) -> bool:
        return _find_layout_container(line) in containers and (
            line.link_share <= MAX_LINK_DENSITY or line.block.tag in HEADING_TAGS
        )

    while first > element.first and extends_region(lines[first - 1]):
        first -= 1
    while last < element.end - 1 and extends_region(lines[last + 1]):
        last += 1

    def is_menu(line_idx: int) -> bool:
        line = lines[line_idx]
        is_inner_paragraph = (
            line.block.tag == "p" and dense_indices[0] < line_idx < dense_indices[-1]
        )
        return (
            line.link_share > MAX_LINK_DENSITY
            and line.block.tag not in HEADING_TAGS
            and not is_inner_paragraph
        )

    return [i for i in range(first, last + 1) if not is_menu(i)]


def _find_layout_container(line: Line) -> Element:
    """Return the layout element that contains a line. A single-line table cell uses its table's container."""
    element = line.block
    if element.tag in ("td", "th") and element.end - element.first == 1:
        element = element.parent
    return element.container if element.tag in TEXT_FLOW_TAGS else element
