"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", WWW 2010).

Each line is scored by its ratio of characters to tags, excluding link text and anything marked up as boilerplate.
The ratios are smoothed with a Gaussian kernel and split into two clusters at the optimal threshold. Lines in the
high-density cluster identify the content regions. Each region is then expanded to the boundaries of its container
element, which retains an article's short paragraphs without including text from neighbouring elements.
"""

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import sliced_udf, sanitize_text
from tallyhouse.llm.html_lines import HEADING_TAGS, Element, Line, extract_lines

# Standard deviation of the smoothing kernel, in lines.
SIGMA = 1.0

# Minimum text size of a candidate region relative to the largest region, which may be a long comment thread.
_MIN_CANDIDATE_SHARE = 0.2
# This many consecutive link-only lines count as a menu, even inside the article.
_MENU_LINES = 3
# Maximum number of lines by which a title may precede its article, allowing for a lead or byline.
_TITLE_LINES = 3
# Boilerplate needs one of these tags and at least this much text to be reclassified as an article wrapper.
_WRAPPER_TAGS = ("article", "div", "form", "section")
_WRAPPER_CHARS = 200

_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(comments?|replies|responses)( ?\(\d+\))?|leave a (comment|reply)"
)


def extract_main_text(
    pages: DataFrame,
    *,
    html_column: str = "html",
    text_column: str = "text",
    sigma: float = SIGMA
) -> DataFrame:
    """Add each page's article text, with blocks in document order and joined by single spaces.

    The text is empty if the HTML is null, empty or only boilerplate. Malformed markup is parsed on a best-effort
    basis. Pages are processed independently and without a shuffle, so duplicate rows are preserved.
    """

    def extract_texts(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        text_column,
        sliced_udf(pages.sparkSession, extract_texts, "string")(
            sanitize_text(html_column)
        ),
    )


def main_text(html: str, sigma: float = SIGMA) -> str:
    lines = extract_lines(html)
    eligible = _non_boilerplate_mask(lines)
    char_counts = (
        np.array([len(line.text) - line.link_chars for line in lines]) * eligible
    )
    if not char_counts.any():
        return ""
    # Use a log scale so that one huge paragraph does not push ordinary ones into the low-density cluster.
    smoothed = smooth(
        np.log1p(char_counts / [max(line.tags, 1) for line in lines]), sigma
    )
    dense_chars = char_counts * (
        smoothed >= min(two_means_threshold(smoothed), smoothed[char_counts > 0].max())
    )
    content_mask = _article_mask(lines, dense_chars, eligible & ~_menu_mask(lines))
    return " ".join(
        line.text for line, is_content in zip(lines, content_mask) if is_content
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing to ``values``, with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * np.square(np.arange(-radius, radius + 1) / sigma))
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in a 2-means split with the lower centroid fixed at zero.

    Fixing that centroid avoids splitting a page that is all content. The search is exhaustive, so the split is optimal.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.square(np.cumsum(descending)) / np.arange(1, len(descending) + 1))
    ]


def _non_boilerplate_mask(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of the lines that may be content.

    A boilerplate element containing the title or article and most of the text is treated as a wrapper and retained.
    """
    sizes = Counter[Element | None]()
    for line in lines:
        sizes[line.block.furniture] += len(line.text) - line.link_chars
    allowed = {None}
    if not any(line.block.article and not line.block.furniture for line in lines):
        min_size = max(4 * sizes.pop(None, 0), _WRAPPER_CHARS)
        allowed |= {
            e
            for e, size in sizes.items()
            if e.tag in _WRAPPER_TAGS and e.holds_article and size >= min_size
        }
    return np.array([line.block.furniture in allowed for line in lines], bool)


def _article_mask(
    lines: Sequence[Line], dense_chars: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``eligible`` lines in the article, given the character counts of high-density lines."""
    title_indices = [i for i in np.flatnonzero(eligible) if lines[i].block.tag == "h1"]
    content_mask = _content_region_mask(lines, dense_chars, title_indices) & eligible
    if not content_mask[title_indices].any():
        start = content_mask.argmax()
        for i in title_indices:
            if start - _TITLE_LINES <= i < start and eligible[i:start].all():
                content_mask[i:start] = True
    for i in np.flatnonzero(content_mask)[1:]:
        if lines[i].block.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(
            lines[i].text
        ):
            content_mask[i:] &= ~_within_elements_mask(
                lines[i:], {lines[i].block.group}
            )
            break
    return content_mask


def _content_region_mask(
    lines: Sequence[Line], dense_chars: np.ndarray, title_indices: Sequence[int]
) -> np.ndarray:
    """Return a mask of the lines in the main content region or its continuations."""
    containers = _region_containers(lines)
    sizes = Counter[Element]()
    end_indices = {}
    for i in np.flatnonzero(dense_chars):
        sizes[containers[i]] += dense_chars[i]
        end_indices[containers[i]] = i
    titled = dict.fromkeys(containers[i] for i in title_indices)
    min_size = _MIN_CANDIDATE_SHARE * max(sizes.values())

    # Prefer an explicitly marked article, then the first region containing or following the title, then the largest.
    def sort_key(container: Element) -> tuple:
        position = (
            end_indices[container]
            if title_indices and end_indices.get(container, -1) > title_indices[0]
            else len(lines)
        )
        return (
            not container.article,
            container not in titled or position == len(lines),
            position,
            -sizes[container],
        )

    candidates = [container for container, size in sizes.items() if size >= min_size]
    main = min(
        candidates + [container for container in titled if container.article],
        key=sort_key,
    )
    if main.tag in ("", "body"):
        return np.array([container is main for container in containers])
    selected = {
        main,
        *(
            other
            for other in containers
            if main.kind and _is_similar_element(main, other)
        ),
    }
    if (
        not main.article
        and main not in titled
        and main.outer_group.tag not in ("", "body")
    ):
        # Nothing marks this region as the complete article, so include dense sibling and parent regions too.
        selected.update(
            other
            for other in candidates
            if main.outer_group in (other, other.outer_group)
        )
    if main.tag == "article" and main in candidates:
        # By HTML convention, articles nested in an article with its own text are comments, so exclude them.
        allowed_articles = selected | {main.article}
        return _within_elements_mask(lines, selected) & [
            line.block.article in allowed_articles for line in lines
        ]
    return _within_elements_mask(lines, selected)


def _is_similar_element(left: Element, right: Element) -> bool:
    return (left.outer_group, left.tag, left.kind) == (
        right.outer_group,
        right.tag,
        right.kind,
    )


def _region_containers(lines: Sequence[Line]) -> list[Element]:
    """Return the container element that bounds each line's region."""
    groups = [line.block.group for line in lines]
    line_counts, containers = Counter(groups), []
    for i, (line, group) in enumerate(zip(lines, groups)):
        # Merge sections without a class, and runs of similar single-line elements, into their parent container.
        neighbours = groups[max(i - 1, 0) : i + 2]
        similar = [
            other
            for other in neighbours
            if line_counts[other] == 1 and _is_similar_element(group, other)
        ]
        merge_into_parent = (
            group.tag == "section"
            and not group.kind
            or group in similar
            and len(similar) > 1
        )
        containers.append(
            line.block.article or (group.outer_group if merge_into_parent else group)
        )
    return containers


def _within_elements_mask(lines: Sequence[Line], elements: set[Element]) -> np.ndarray:
    is_within: dict[Element | None, bool] = {
        None: False,
        **dict.fromkeys(elements, True),
    }
    for line in lines:
        path, group = [], line.block.group
        while group not in is_within:
            path.append(group)
            group = group.outer_group
        is_within.update(dict.fromkeys(path, is_within[group]))
    return np.array(
        [
            is_within[line.block.group] or line.block.article in elements
            for line in lines
        ]
    )


def _menu_mask(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of menu lines: runs of link-heavy lines, or single lines of many links and little other text."""
    link_heavy = np.array(
        [
            line.link_chars > 0.6 * len(line.text)
            and line.block.tag not in HEADING_TAGS
            for line in lines
        ]
    )
    run_ids = np.cumsum(~link_heavy)
    has_many_tags = np.array([line.tags >= 2 * _MENU_LINES + 2 for line in lines])
    return link_heavy & (
        has_many_tags | (np.bincount(run_ids, link_heavy)[run_ids] >= _MENU_LINES)
    )
