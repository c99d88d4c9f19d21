"""Main content extraction for web pages, based on the line-block distribution of text (Chen 2010).

Stripping the markup turns a page into lines: text for its blocks, and blank lines for its containers and links.
Text density is the sum of weighted line lengths over a sliding window. The main content starts where the density
rises sharply and ends where it drops to zero.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from semblance.llm.html_lines import FURNITURE, Line, strip_markup

# Score multiplier for a region with the page title, so it can outrank longer text such as a comment thread.
_TITLE_WEIGHT = 4


def extract_main_text(html: Column | str, window: int = 3, surge: int = 120) -> Column:
    """Extract a page's main text in document order, with HTML entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML never raises an error. Rows are
    processed independently, so ids, duplicate rows and other columns have no effect, and an empty table yields no rows.
    Time and memory are linear in the page length. See ``select_main_content`` for the parameters.
    """
    if window < 1 or surge < 1:
        raise ValueError("the window and the surge must be positive")

    @F.arrow_udf("string")
    def main_text_udf(pages: pa.Array) -> pa.Array:
        parsed_pages = (strip_markup(page.as_py() or "") for page in pages)
        return pa.array(
            (select_main_content(lines, window, surge) for lines in parsed_pages),
            pa.string(),
        )

    return main_text_udf(html)


def select_main_content(lines: list[Line], window: int, surge: int) -> str:
    """Return the joined text from the first main content region through the last.

    Density is summed over ``window`` lines, and each run of non-zero density forms a region. A region is a candidate
    if its peak reaches the ``surge`` threshold or, unless it is boilerplate, half of the page's highest non-boilerplate
    peak. The candidate with the most weighted text is the main region, with ties going to the first.

    The layout may split the content, so regions in the same container, or in one of the same kind, are also included.
    If that kind has no class to distinguish it from boilerplate, regions matched by kind must reach ``surge``. Regions
    weighted lower than the main region are kept only if they are candidates. A title directly before the content is
    included.
    """
    # densities[i] covers the window that ends at line i.
    densities = np.convolve(
        [len(line.text) * line.weight for line in lines] + [0], np.ones(window)
    )
    bounds, densities = (
        np.flatnonzero(np.diff(densities > 0, prepend=False)).reshape(-1, 2).tolist(),
        densities.tolist(),
    )
    regions = [
        _DensityRegion(
            [line for line in lines[start:end] if line.text], densities[start:end]
        )
        for start, end in bounds
    ]
    threshold = min(
        surge,
        max(
            (max(region.sums) / 2 for region in regions if region.weight() > FURNITURE),
            default=surge,
        ),
    )

    def is_candidate(region: _DensityRegion) -> bool:
        return max(region.sums) >= (threshold if region.weight() > FURNITURE else surge)

    if not any(map(is_candidate, regions)):
        return ""
    main_region = max(
        filter(is_candidate, regions),
        key=lambda region: sum(region.sums)
        * (_TITLE_WEIGHT if region.has_title() else 1),
    )
    main_container = max(main_region.lines, key=lambda line: len(line.text)).container

    def matches_main_container(region: _DensityRegion) -> bool:
        match_by_kind = main_container.has_class or max(region.sums) >= surge
        return any(
            line.container == main_container
            or (match_by_kind and line.container.kind == main_container.kind)
            for line in region.lines
        )

    main_weight = main_region.weight()
    regions = [
        region
        for region in regions
        if is_candidate(region) or region.weight() >= main_weight
    ]
    matches = [i for i, region in enumerate(regions) if matches_main_container(region)]
    first = matches[0]
    content_lines = [
        line
        for region in regions[matches[0] : matches[-1] + 1]
        for line in region.lines
    ]
    if (
        first
        and not regions[first].has_title()
        and regions[first - 1].lines[-1].is_title
    ):
        content_lines.insert(0, regions[first - 1].lines[-1])
    return " ".join(line.text for line in content_lines)


class _DensityRegion(NamedTuple):
    """A run of non-zero text density, with its non-blank lines and sliding-window sums."""

    lines: list[Line]
    sums: list[float]

    def weight(self) -> float:
        return max(line.weight for line in self.lines)

    def has_title(self) -> bool:
        return any(line.is_title for line in self.lines)
