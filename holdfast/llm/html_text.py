"""Extract the main text of web pages using line-block text density."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from holdfast.llm.html_lines import Line, ElementContext, extract_lines
from holdfast.llm.per_text import map_text

# Weight multiplier for text in an article element (<article> or <main>) or a region with a title.
_ARTICLE_WEIGHT = 5
# Outside article elements, lines above this fraction of link characters are treated as menus.
_MAX_LINK_DENSITY = 2 / 3
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Fraction of the main region's weight needed to keep a non-adjacent container with no attributes.
_MIN_SHARE = 0.5


class _TextRegion(NamedTuple):
    """A contiguous run of dense text, with the element context of its highest-weight line."""

    weight: int
    place: ElementContext
    lines: list[Line]


def extract_main_text(
    pages: DataFrame, window: int = 3, surge_chars: int = 80
) -> DataFrame:
    """Add a `text` column by applying `main_text` to the `html` column.

    Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently
    with no shuffle, so duplicate rows get the same text and empty input gives empty output. Long
    pages are not truncated, and ties between articles go to the first. An existing `text` column is
    overwritten; all other columns pass through unchanged, including nulls.
    """
    extract = partial(main_text, window=window, surge_chars=surge_chars)
    return pages.withColumn("text", map_text("html", lambda: extract, "string"))


def main_text(page: str, window: int = 3, surge_chars: int = 80) -> str:
    """Return a page's article, one block per line, with whitespace collapsed and entities decoded.

    The page text is split into lines, with blank lines at container boundaries. Non-link characters
    are summed over a sliding window of lines. A candidate region is a run of nonzero sums that
    reaches `surge_chars`, or the page's maximum if that is lower. The highest-weight region (the
    first on ties) is kept, along with any regions that continue it.
    """
    regions = list(
        _find_text_regions(
            _build_layout(extract_lines(page), window), window, surge_chars
        )
    )
    return "\n".join(
        line.text
        for region in _select_article_regions(regions)
        for line in region.lines
    )


def _build_layout(lines: list[Line], window: int) -> list[Line | None]:
    """Lay out lines with blanks for menus and container boundaries, regardless of minification."""
    layout = []
    for previous, line in zip(lines[:1] + lines, lines):
        layout += [None] * _count_blank_lines(previous.place, line.place, window)
        if not _is_menu(line):
            layout.append(line)
        elif not line.place.article:
            layout.append(None)
    return layout


def _is_menu(line: Line) -> bool:
    """Detect menus by link density. Headings never qualify; in articles, only link bars can."""
    if line.place.block in _HEADINGS or line.place.article and not line.is_link_bar:
        return False
    return line.linked > _MAX_LINK_DENSITY * len(line.text)


def _count_blank_lines(
    previous: ElementContext, current: ElementContext, window: int
) -> int:
    """Count the blanks to insert. One article boundary or two container boundaries end a region."""
    if previous.article or current.article:
        return 0 if previous.article == current.article else window
    are_paragraphs = previous.block == current.block == previous.boxes[-1].name
    if are_paragraphs and (
        previous.block == "td" or _in_matching_containers(previous, current)
    ):
        return 0
    min_position = max(previous.boxes[0].number, current.boxes[0].number)
    boundaries = sum(
        container.number >= min_position
        for container in set(previous.boxes) ^ set(current.boxes)
    )
    return min(boundaries * (window + 1) // 2, window)


def _in_matching_containers(left: ElementContext, right: ElementContext) -> bool:
    """Check if both are in the same container, or in siblings with the same tag and attributes."""
    return (
        left.boxes[:-1] == right.boxes[:-1]
        and left.boxes[-1][:2] == right.boxes[-1][:2]
    )


def _in_sibling_containers(left: ElementContext, right: ElementContext) -> bool:
    """Check if both are within one level of a common container, or anywhere in its sections."""
    min_position = max(left.boxes[0].number, right.boxes[0].number)
    unshared_paths = (
        [
            container
            for container in context.boxes
            if container.number >= min_position and container not in other.boxes
        ]
        for context, other in ((left, right), (right, left))
    )
    return all(len(path) <= 1 or path[0].name == "section" for path in unshared_paths)


def _find_text_regions(
    layout: list[Line | None], window: int, surge_chars: int
) -> Iterator[_TextRegion]:
    weights = [_line_weight(line) if line else 0 for line in layout]
    if not any(weights):
        return
    window_sums = np.convolve(weights, np.ones(window, int)).tolist()
    threshold = min(surge_chars, max(window_sums))
    for has_text, positions in groupby(
        range(len(window_sums)), key=lambda i: window_sums[i] > 0
    ):
        start, *rest = positions
        end = start + len(rest) + 1
        if has_text and max(window_sums[start:end]) >= threshold:
            # The window is trailing, so its sum reaches zero `window` lines after the text ends.
            lines = [line for line in layout[start : end + 1 - window] if line]
            title_boost = _ARTICLE_WEIGHT if _has_title(lines) else 1
            weight = title_boost * sum(map(_line_weight, lines))
            yield _TextRegion(weight, max(lines, key=_line_weight).place, lines)


def _line_weight(line: Line) -> int:
    return max(len(line.text) - line.linked, 1) * (
        _ARTICLE_WEIGHT if line.place.article else 1
    )


def _has_title(lines: list[Line]) -> bool:
    return any(line.place.block == "h1" for line in lines)


def _select_article_regions(regions: list[_TextRegion]) -> list[_TextRegion]:
    """Select the highest-weight region, its continuations and its contiguous neighbours.

    Neighbours must be in sibling containers (of any id or class) and must not precede the title.
    """
    if not regions:
        return []
    main_index = max(range(len(regions)), key=lambda i: regions[i].weight)
    main_region = regions[main_index]
    selected = {
        i for i, region in enumerate(regions) if _is_continuation(region, main_region)
    }

    def is_sibling(i: int) -> bool:
        return _in_sibling_containers(regions[i].place, main_region.place)

    if not main_region.place.article:
        title_index = next(
            (i for i in range(main_index + 1) if _has_title(regions[i].lines)), 0
        )
        selected.update(takewhile(is_sibling, reversed(range(title_index, main_index))))
        selected.update(takewhile(is_sibling, range(main_index + 1, len(regions))))
    return [regions[i] for i in sorted(selected)]


def _is_continuation(region: _TextRegion, main_region: _TextRegion) -> bool:
    """Check if a region is in the main region's article, its container or a matching sibling."""
    context = region.place
    main_container = main_region.place.boxes[-1]
    if main_region.place.article:
        return context.article == main_region.place.article
    is_generic = (
        not main_container.attributes
        and main_container.name != "section"
        and context.boxes[-1] != main_container
    )
    is_weak_match = is_generic and region.weight < _MIN_SHARE * main_region.weight
    return _in_matching_containers(context, main_region.place) and not is_weak_match
