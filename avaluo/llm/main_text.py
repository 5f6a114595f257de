"""Extract the main content of a web page using per-line text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). The ratios are
smoothed with a Gaussian kernel, and 2-means clustering gives a per-page threshold between dense and
sparse lines. Density alone would drop short paragraphs and keep long comments, so the dense lines
vote for a single region, which is then aligned to the boundaries of its enclosing element.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from avaluo.llm.arrays import sizes_to_offsets
from avaluo.llm.batches import text_or_empty, with_kernel_columns
from avaluo.llm.page_lines import CONTAINER_TAGS, Element, Line, Page

# Multipliers for a dense line's vote: inside an <article>, before the headline, and for each
# container change between the headline and the line.
IN_ARTICLE = 8.0
BEFORE_HEADLINE = 0.05
PER_CHANGE = 0.5
# A line of mostly links with at least this many tags is a link bar, even inside an article.
LINK_BAR_TAGS = 6


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a zero-padded Gaussian filter with a standard deviation of ``sigma`` lines."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal 2-means centroids of the values, with a zero appended."""
    prefix_sums = np.sort(np.append(values, 0.0)).cumsum()
    sizes = np.arange(1, len(prefix_sums))
    low = prefix_sums[:-1] / sizes
    high = (prefix_sums[-1] - prefix_sums[:-1]) / sizes[::-1]
    best_split = np.argmax(sizes * sizes[::-1] * (high - low) ** 2)
    return (low[best_split] + high[best_split]) / 2


def _inside(page: Page, elements: Iterable[Element]) -> np.ndarray:
    """Count how many of the given elements contain each line."""
    deltas = np.zeros(len(page.lines) + 1, np.int64)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return deltas.cumsum()[:-1]


def _find_boilerplate(page: Page, prose_chars: np.ndarray) -> list[Element]:
    """Return the blocks flagged as boilerplate, excluding false positives that wrap the article."""
    char_offsets = sizes_to_offsets(prose_chars)
    h1_mask = [page.blocks[line.block].tag == "h1" for line in page.lines]
    h1_offsets = sizes_to_offsets(h1_mask)
    title_offsets = sizes_to_offsets(
        [h1 and _is_title(page, line) for h1, line in zip(h1_mask, page.lines)]
    )
    main = next((block for block in page.blocks if block.tag == "main"), None)
    main_ancestors = set(_iter_ancestors(page, main)) if main else set()

    def is_wrapper(block: Element) -> bool:
        has_most_text = (
            2 * (char_offsets[block.end] - char_offsets[block.start]) > char_offsets[-1]
        )
        offsets = h1_offsets if has_most_text else title_offsets
        has_headline = offsets[block.end] > offsets[block.start] and not _is_header(
            block
        )
        spans_page = block.end - block.start == len(page.lines) and block.tag in (
            "div",
            "form",
        )
        return block in main_ancestors or has_headline or spans_page

    return [block for block in page.blocks if block.furniture and not is_wrapper(block)]


def _is_title(page: Page, line: Line) -> bool:
    return 2 * len(line.text) >= len(page.title) and line.text in page.title


def _is_header(block: Element) -> bool:
    return block.tag == "header" or "header" in block.name


def _iter_ancestors(page: Page, block: Element) -> Iterator[Element]:
    """Yield the block and its ancestors, up to but excluding the body."""
    while block.tag != "body":
        yield block
        block = page.blocks[block.parent]


def _find_line_containers(page: Page) -> np.ndarray:
    """Return the block index of each line's innermost multi-line container or ``<article>``."""
    container_ids = [0]
    for block_id, block in enumerate(page.blocks[1:], 1):
        is_container = (
            block.tag in CONTAINER_TAGS
            and block.end - block.start > 1
            or block.tag == "article"
        )
        container_ids.append(block_id if is_container else container_ids[block.parent])
    return np.array([container_ids[line.block] for line in page.lines])


def _find_headline(
    page: Page, eligible: np.ndarray, in_article: np.ndarray
) -> int | None:
    """Return the headline's line index: an ``<h1>``, or a line matching most of the page title."""
    candidates = []
    for idx in np.flatnonzero(eligible).tolist():
        line = page.lines[idx]
        matches_title = _is_title(page, line)
        is_h1 = page.blocks[line.block].tag == "h1"
        if is_h1 or matches_title and not line.linked:
            candidates.append((in_article[idx], matches_title, is_h1, -idx))
    return -max(candidates)[-1] if candidates else None


def _find_continuation_containers(
    page: Page, container: Element, headline: int | None
) -> list[Element]:
    """Return sibling containers with the same tag and class, which may continue the article.

    Containers without a class, other than ``<section>``, must contain their text directly and
    share a ``<main>`` parent with the headline.
    """
    siblings = {
        block_id: block
        for block_id, block in enumerate(page.blocks)
        if (block.parent, block.tag, block.name)
        == (container.parent, container.tag, container.name)
    }
    if container.name or container.tag == "section":
        return list(siblings.values())
    if headline is None or page.blocks[container.parent].tag != "main":
        return []
    container_ids = _find_line_containers(page)
    return [
        block
        for block_id, block in siblings.items()
        if container_ids[headline] == container.parent
        and (container_ids[block.start : block.end] == block_id).all()
    ]


def _find_article_region(
    page: Page, container: Element, dense: np.ndarray, headline: int | None
) -> slice:
    """Return the article's line range, given the container with most of its content."""
    ancestors = list(_iter_ancestors(page, container))
    if articles := [block for block in ancestors if block.tag == "article"]:
        with_headline = (
            block for block in articles if headline in range(block.start, block.end)
        )
        article = articles[0] if headline is None else next(with_headline, articles[0])
        return slice(article.start, article.end)
    if not ancestors:
        first, last = np.flatnonzero(dense)[[0, -1]]
        return slice(
            first if headline is None or headline > last else headline, last + 1
        )

    start, end = container.start, container.end
    for block in _find_continuation_containers(page, container, headline):
        if dense[block.start : block.end].any():
            start = min(start, block.start)
            end = max(end, block.end)
    if headline is not None and (
        ancestors[-1].start <= headline < end or headline == start - 1
    ):
        start = headline
    return slice(start, end)


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the page's article text as newline-separated lines."""
    page = Page(html)
    if not page.lines:
        return ""
    lengths, link_chars, tag_counts = np.array(
        [(len(x.text), x.linked, x.tags) for x in page.lines]
    ).T
    boilerplate = _find_boilerplate(page, lengths - link_chars)
    in_boilerplate = _inside(page, boilerplate) > 0
    prose_chars = (lengths - link_chars) * ~in_boilerplate
    # Use a log scale so that one very long paragraph does not make all the others look sparse.
    ratios = np.log1p(prose_chars / np.maximum(tag_counts, 1))
    density = gaussian_smooth(ratios, sigma)
    in_dense_region = np.maximum(density, ratios) > cluster_threshold(density)
    dense = in_dense_region & (prose_chars > link_chars)
    if not dense.any():
        return ""

    container_ids = _find_line_containers(page)
    in_article = (
        _inside(page, (block for block in page.blocks if block.tag == "article")) > 0
    )
    ineligible = (
        _inside(page, (block for block in boilerplate if not _is_header(block))) > 0
    )
    headline = _find_headline(page, ~ineligible, in_article)
    weights = np.where(in_article, IN_ARTICLE, 1.0)
    if headline is not None:
        dense_indices = headline + np.flatnonzero(dense[headline:])
        changes = np.cumsum(
            np.diff(container_ids[dense_indices], prepend=container_ids[headline]) != 0
        )
        weights[dense_indices] *= PER_CHANGE**changes
        weights[:headline] *= BEFORE_HEADLINE
    votes = Counter()
    for container_id, vote in zip(
        container_ids[dense].tolist(), (weights * np.sqrt(prose_chars))[dense].tolist()
    ):
        votes[container_id] += vote
    best_container_id = max(votes, key=votes.get)

    keep_mask = ~in_boilerplate & (
        (prose_chars >= link_chars) | in_dense_region & (tag_counts < LINK_BAR_TAGS)
    )
    if headline is not None:
        is_article_headline = in_article[headline] or _is_title(
            page, page.lines[headline]
        )
        keep_mask[headline] = is_article_headline or not in_boilerplate[headline]
    if page.blocks[best_container_id].tag == "body":
        dense &= container_ids == best_container_id
    region = _find_article_region(page, page.blocks[best_container_id], dense, headline)
    return "\n".join(
        line.text for line, keep in zip(page.lines[region], keep_mask[region]) if keep
    )


def with_main_text(df: DataFrame, html: str = "html", sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the article extracted from each full HTML page, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. Block
    boundaries and ``<br>`` tags become a single newline. Malformed markup is parsed on a
    best-effort basis. Ties between regions go to the first. A null or empty page, or one with only
    boilerplate and links, produces an empty string.
    """

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        return [[extract_main_text(page, sigma) for page in pages.to_pylist()]]

    return with_kernel_columns(df, text_or_empty(html), extract_batch, "text string")
