"""Extract the main text of web pages using text-to-tag ratios.

Per-line ratios are smoothed with a Gaussian kernel, which raises the score of short lines within
prose and lowers that of isolated notices within markup. A threshold splits the lines into two
clusters, and the text-dense cluster votes for the page region that holds the content. That region
is extracted in full, because an article's shortest lines have ratios as low as a menu's. Text away
from the headline is down-weighted so that a long comment or notice does not outvote a short article.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from riskloom.llm.columns import text_or_empty
from riskloom.llm.html_lines import HEADING_TAGS, Line, Region, parse_page_lines

# Weight of characters outside the article, on pages that declare one.
OUTSIDE_ARTICLE_WEIGHT = 0.02
# Weight of characters outside the headline's region, on pages that declare no article.
OUTSIDE_STORY_WEIGHT = 0.1
# Weights of a line's vote for its own, parent and grandparent regions.
VOTE_SHARES = (1.0, 0.5, 0.25)
# Minimum fraction of the top region's votes that a sibling needs to be included in the article.
SIBLING_SHARE = 0.1
# Lines with at least this link density are treated as menu items, unless they are in a prose block.
MENU_LINK_SHARE = 0.7
PROSE_BLOCKS = HEADING_TAGS | {"p", "pre", "blockquote"}


class _Story(NamedTuple):
    """The headline's line index and the smallest region containing it and the next prose line."""

    headline: int
    region: Region


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add `text` (the page's article, one block per line) and `n_chars` (its code point count).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded and whitespace within a block is collapsed.
    `sigma` is the width of the smoothing kernel, in lines. No shuffle is required.

    Null, empty and content-free pages give an empty string. Malformed HTML is parsed on a
    best-effort basis, and pages are never truncated. Rows are processed independently, so ids and
    duplicate rows have no effect. Empty input gives an empty result.
    """

    @arrow_udf("string")
    def extract_page_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), sigma) for html in html_batch], pa.string()
        )

    extracted_df = pages.withColumn("text", extract_page_text(text_or_empty(html_col)))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = parse_page_lines(html)
    story = _find_story(lines)
    char_counts = _content_chars(lines, story)
    if not char_counts.any():
        return ""
    ratios = char_counts / np.array([max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = (smoothed >= cluster_threshold(smoothed)) & (char_counts > 0)
    is_dense[ratios.argmax()] = True
    selected = (
        lines[index]
        for index in _select_content_lines(lines, char_counts * is_dense, story)
    )
    return "\n".join(line.text for line in selected if _is_content_candidate(line))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalising the weights at the boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    sums = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (sums / weights)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Find the two-cluster split with the least squared error; return the upper cluster's minimum."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(deviation**2 / (n_lower * (len(sorted_values) - n_lower)))
    ]


def _find_story(lines: Sequence[Line]) -> _Story | None:
    headline = next(
        (index for index, line in enumerate(lines) if _is_headline(line)), None
    )
    if headline is None:
        return None
    search_range = range(headline, len(lines))
    prose_indices = (
        i
        for i in search_range
        if lines[i].block not in HEADING_TAGS and _is_content_candidate(lines[i])
    )
    first_prose = next(prose_indices, headline)
    region = lines[headline].region
    while region.stop is not None and region.stop <= first_prose:
        region = region.parent
    return _Story(headline, region)


def _content_chars(lines: Sequence[Line], story: _Story | None) -> np.ndarray:
    """Return each line's weighted character count, excluding links and marked boilerplate."""
    char_counts = np.array(
        [0 if line.furniture else len(line.text) - line.link_chars for line in lines]
    )
    headline_articles = {
        line.region.article for line in lines if _is_headline(line)
    } - {None}
    articles = headline_articles or {line.region.article for line in lines} - {None}
    in_article = np.array([line.region.article in articles for line in lines], bool)
    in_story = np.full(len(lines), story is None)
    if story:
        in_story[story.headline : story.region.stop] = True
    if not char_counts[in_article].any():
        return np.where(in_story, char_counts, char_counts * OUTSIDE_STORY_WEIGHT)
    # If the headline's region contains no article, the page's articles may only be teasers.
    is_preferred = (
        in_article
        if headline_articles or char_counts[in_article & in_story].any()
        else in_article | in_story
    )
    return np.where(is_preferred, char_counts, char_counts * OUTSIDE_ARTICLE_WEIGHT)


def _select_content_lines(
    lines: Sequence[Line], votes: np.ndarray, story: _Story | None
) -> list[int]:
    """Return the line indices of the top-voted region and its text-dense siblings of the same kind.

    If they share a parent element with the headline, the selection starts at the headline.
    """
    region_votes = _sum_votes_by_region(lines, votes)
    ((best, max_votes),) = region_votes.most_common(1)
    best = best.article or best
    candidates = {
        region.article or region
        for region, total in region_votes.items()
        if total >= SIBLING_SHARE * max_votes
    }
    parent_is_story = (
        story
        and story.region is best.parent
        and story.region.kind[0] not in ("", "body")
    )
    if parent_is_story:
        candidates.update(line.region for line in lines if _is_paragraph_div(line))
    regions = [
        region
        for region in candidates
        if (region.parent, region.kind) == (best.parent, best.kind)
    ]
    selected = sorted(
        index
        for region in regions
        for index in range(len(lines))[region.first : region.stop]
    )
    if any(_is_headline(lines[index]) for index in selected):
        return selected
    if parent_is_story and story.headline < selected[0]:
        return list(range(story.headline, selected[-1] + 1))
    return (
        [selected[0] - 1, *selected]
        if selected[0] and _is_headline(lines[selected[0] - 1])
        else selected
    )


def _sum_votes_by_region(lines: Sequence[Line], votes: np.ndarray) -> Counter[Region]:
    region_votes: Counter[Region] = Counter()
    for line, vote in zip(lines, votes.tolist()):
        region = line.region if vote else None
        for weight in VOTE_SHARES:
            if region is not None:
                region_votes[region] += weight * vote
                region = region.parent
    return region_votes


def _is_headline(line: Line) -> bool:
    return line.block == "h1" and not line.furniture


def _is_paragraph_div(line: Line) -> bool:
    return line.block == "div" and line.region.stop == line.region.first + 1


def _is_content_candidate(line: Line) -> bool:
    is_menu = (
        line.link_chars >= MENU_LINK_SHARE * len(line.text)
        and line.block not in PROSE_BLOCKS
    )
    return not line.furniture and not is_menu
