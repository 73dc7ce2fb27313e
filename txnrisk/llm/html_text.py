"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into a list of lines, with blank lines at container boundaries.
The sliding-window sum of line lengths rises sharply where the article starts and drops to zero
where it ends. Elements marked up as boilerplate are removed first, because a long comment or
advert is as dense as an article.
"""

import re
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.html_lines import HEADING_TAGS, Element, Line, strip_markup
from txnrisk.llm.workers import make_text_udf

# Lines with a lower ratio of non-link text are treated as navigation, unless in a prose tag.
_MIN_NON_LINK_RATIO = 0.4
_PROSE_TAGS = {"p", "blockquote", "pre", *HEADING_TAGS}

# Minimum size of a segment, relative to the largest one, to count as part of the article.
_MIN_SEGMENT_RATIO = 1 / 3

# Minimum length for text to be treated as an article when the markup is ambiguous.
_MIN_ARTICLE_CHARS = 240

# A headline is included if the article starts within this many lines of it.
_MAX_HEADLINE_DISTANCE = 3

# Common headings for comment sections.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)",
    re.IGNORECASE,
)


class _TextSegment(NamedTuple):
    """A run of lines between zero-density gaps, with its peak density and character count."""

    first: int
    last: int
    peak: int
    chars: int


def extract_main_text(
    pages: DataFrame, window: int = 2, min_density: int = 80
) -> DataFrame:
    """Extract each page's article from `html` into `text`, joining its blocks in order with spaces.

    The text starts where `window` lines contain at least `min_density` characters (or the page's
    maximum, if lower) and ends where they contain none. Character references are decoded, and
    whitespace is collapsed to a single space.

    Null pages and pages without an article yield an empty string. Malformed HTML is parsed
    leniently in linear time. Rows are processed independently without a shuffle, so null ids and
    duplicates do not matter. Other columns pass through, but an existing `text` is overwritten.
    """

    def extract(sources: pa.Array) -> pa.Array:
        texts = [
            _extract_page_text(page, window, min_density)
            for page in sources.to_pylist()
        ]
        return pa.array(texts, pa.string())

    source = F.make_valid_utf8(F.coalesce("html", F.lit("")))
    return pages.withColumn("text", make_text_udf(extract, "string")(source))


def _extract_page_text(page: str, window: int, min_density: int) -> str:
    lines, elements = strip_markup(page)
    lines = _truncate_at_comments(_remove_boilerplate(lines, elements))
    lines, _ = _filter_by_role("main", lines, elements)
    lines, article_roots = _filter_by_role("article", lines, elements)
    if not any(line.chars for line in lines):
        return ""

    # Line indices, with None for the blank lines inserted at container boundaries.
    layout = [0]
    for index, (previous, current) in enumerate(pairwise(lines), 1):
        if (
            not article_roots
            or article_roots[previous.block] is not article_roots[current.block]
        ):
            layout += [None] * _count_container_boundaries(
                previous.block, current.block, window
            )
        layout.append(index)

    segments = _segment_by_density(lines, layout, window)
    threshold = min(min_density, max(seg.peak for seg in segments))
    dense_segments = [seg for seg in segments if seg.peak >= threshold]
    largest = max(dense_segments, key=lambda seg: seg.chars)
    selected = [
        seg for seg in dense_segments if seg.chars >= _MIN_SEGMENT_RATIO * largest.chars
    ]
    headline_span = range(
        max(0, selected[0].first - _MAX_HEADLINE_DISTANCE), largest.first + 1
    )
    start = max(
        (i for i in headline_span if lines[i].block.tag == "h1"),
        default=selected[0].first,
    )
    return " ".join(line.text for line in lines[start : selected[-1].last + 1])


def _segment_by_density(
    lines: list[Line], layout: list[int | None], window: int
) -> list[_TextSegment]:
    """Sum line lengths over a sliding window and split into segments where the sum is zero."""
    lengths = [0 if index is None else max(1, lines[index].chars) for index in layout]
    sums = [sum(lengths[start : start + window]) for start in range(len(lengths))]
    segments = []
    for has_text, group in groupby(
        zip(sums, lengths, layout, strict=True), lambda x: x[0] > 0
    ):
        if has_text:
            densities, chars, indices = zip(*group, strict=True)
            indices = [index for index in indices if index is not None]
            segments.append(
                _TextSegment(indices[0], indices[-1], max(densities), sum(chars))
            )
    return segments


def _truncate_at_comments(lines: list[Line]) -> list[Line]:
    """Truncate at the first container that has a comments heading and follows enough text."""
    chars = 0
    for index, (previous, line) in enumerate(pairwise(lines), 1):
        chars += previous.chars
        starts_section = (
            line.block.tag in HEADING_TAGS
            and line.block.container is not previous.block.container
        )
        if (
            starts_section
            and chars >= _MIN_ARTICLE_CHARS
            and _COMMENTS_HEADING.fullmatch(line.text)
        ):
            return lines[:index]
    return lines


def _remove_boilerplate(lines: list[Line], elements: list[Element]) -> list[Line]:
    """Drop navigation and boilerplate lines, keeping the headings in an article's own header."""
    root = elements[0]
    comments = _find_comment_elements(elements)
    effective_roles = {root: ""}
    for element in elements[1:]:
        parent_role = effective_roles[element.parent]
        role = "clutter" if element in comments else element.role
        if parent_role in ("clutter", "header") or role in ("", "main", "unread"):
            role = parent_role
        elif role != "article" and _is_article_wrapper(element, root):
            role = parent_role
        elif role == "header" and parent_role:
            role = "title"
        effective_roles[element] = role

    def is_content(line: Line) -> bool:
        if effective_roles[line.block] == "title":
            return line.block.tag in HEADING_TAGS
        is_prose = (
            line.block.tag in _PROSE_TAGS
            or line.chars >= _MIN_NON_LINK_RATIO * len(line.text)
        )
        return is_prose and effective_roles[line.block] in ("", "article")

    return list(filter(is_content, lines))


def _is_article_wrapper(element: Element, root: Element) -> bool:
    """Return whether a form or ambiguously named container wraps the article."""
    wraps_all_landmarks = element.may_frame and element.landmarks == root.landmarks > 0
    has_most_text = element.chars > max(root.chars / 2, _MIN_ARTICLE_CHARS)
    return element.holds_main or (
        has_most_text and (element.holds_headline or wraps_all_landmarks)
    )


def _find_comment_elements(elements: list[Element]) -> set[Element]:
    """Find comments, marked up as articles nested in an article with enough text of its own."""
    in_article, comments = set(), set()
    for element in elements:
        is_article = element.tag == "article"
        if element.parent in in_article:
            in_article.add(element)
            if is_article and not element.holds_headline:
                comments.add(element)
        elif (
            is_article
            and element.chars - element.inner_article_chars >= _MIN_ARTICLE_CHARS
        ):
            in_article.add(element)
    return comments


def _filter_by_role(
    role: str, lines: list[Line], elements: list[Element]
) -> tuple[list[Line], dict[Element, Element]]:
    """Keep lines inside elements with `role`, and map each element to its outermost such ancestor.

    No filtering is applied if those elements have little text and no headline (e.g. teasers).
    """
    outermost = {}
    for element in elements:
        if element.parent in outermost or element.role == role:
            outermost[element] = outermost.get(element.parent, element)
    matching_lines = [line for line in lines if line.block in outermost]
    min_chars = _MIN_SEGMENT_RATIO * sum(line.chars for line in lines)
    has_headline = any(line.block.tag == "h1" for line in matching_lines)
    if has_headline or sum(line.chars for line in matching_lines) > min_chars:
        return matching_lines, outermost
    return lines, {}


def _count_container_boundaries(previous: Element, current: Element, limit: int) -> int:
    """Count the container boundaries between two blocks, up to `limit`.

    Returns 0 for sibling containers with the same tag and class if they have one line each (cells
    or paragraphs) or are sections under a subheading.
    """
    source = previous.container
    target = current.container
    are_similar_siblings = (source.tag, source.style) == (
        target.tag,
        target.style,
    ) and (source is target or source.parent.container is target.parent.container)
    if are_similar_siblings and (
        source.lines == target.lines == 1 or current.tag == "h2"
    ):
        return 0
    num_boundaries = 0
    while source is not target and num_boundaries < limit:
        if source.depth < target.depth:
            source, target = target, source
        source = source.parent.container
        num_boundaries += 1
    return num_boundaries
