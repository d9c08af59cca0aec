"""Main text extraction from web pages by removing boilerplate that recurs across a site."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress
from math import inf
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stillwatch.llm.batches import block_udf
from stillwatch.llm.html_blocks import ARTICLE, BODY, FURNITURE, ParsedPage, parse_page
from stillwatch.llm.recurring import salted_join_parts, find_recurring_parts
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize

_PAGE_SCHEMA = (
    "blocks array<string>, places array<tinyint>, titles array<int>, "
    "hashes array<bigint>, firsts array<int>, ends array<int>, encloses array<boolean>, "
    "boxes array<boolean>"
)
_DOMINANT_TEXT_RATIO = 0.6
_MIN_UNIQUE_TEXT_RATIO = 0.3
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Minimum page count (``pages``) and fraction (``share``) for a subtree to count as template.

    ``share`` is ignored once the subtree appears on at least ``enough_pages`` pages.
    """

    pages: int
    share: float
    enough_pages: float = inf


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info or port, or an empty string if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))


def extract_main_text(
    pages: DataFrame,
    around_article: RecurrenceThresholds = RecurrenceThresholds(
        pages=3, share=0.01, enough_pages=10
    ),
    within_article: RecurrenceThresholds = RecurrenceThresholds(
        pages=5, share=0.7, enough_pages=100
    ),
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and removed ``template_blocks`` count.

    Every element subtree is hashed, the hashes are counted per host, and recurring subtrees are
    removed. Thresholds are higher within an article because articles can quote each other.
    Duplicate pages are counted once. Boilerplate that recurrence cannot detect, such as comments or
    the menu of a single-page host, is then identified by its markup. If any text remains in an
    ``article`` element, or failing that in ``main``, only that text is kept. If one ``article``
    element contains the title and most of the text, the other articles are dropped.

    The absolute page count alone does not remove likely main content: paragraphs of an ``article``
    element (unless their entire container recurs) and text shared by versions of the same article.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null HTML yields empty text, pages without a host are grouped as one host, and duplicate rows
    are preserved. Each page is parsed once and in full, regardless of size or nesting depth.
    """
    page_type = to_arrow_type(StructType.fromDDL(_PAGE_SCHEMA))

    def parse_pages(html: pa.Array) -> pa.Array:
        return pa.array([parse_page(page) for page in html.to_pylist()], page_type)

    page_col = block_udf(parse_pages, _PAGE_SCHEMA)("html").alias("page")
    content_blocks = F.filter("blocks", lambda _, i: F.col("places")[i] != FURNITURE)
    parsed = materialize(
        pages.select("page_id", "url", extract_host("url").alias("host"), page_col)
        .select("page_id", "url", "host", "page.*")
        .withColumns(
            {
                "content": F.xxhash64(content_blocks),
                "tree": F.xxhash64("host", "hashes"),
            }
        ),
        compression="zstd",
    )
    count_thresholds = around_article.enough_pages, within_article.enough_pages

    def strip_templates(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        results = [
            _strip_template(ParsedPage(*fields), recurring, count_thresholds)
            for recurring, *fields in rows
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "template_blocks": pa.int32()})
        )

    strip_udf = F.arrow_udf(strip_templates, "text string, template_blocks int")
    return (
        Lookup(_find_recurring_subtrees(parsed, around_article, within_article), "tree")
        .join(parsed, "left")
        .select("page_id", "url", strip_udf("found", *ParsedPage._fields).alias("main"))
        .select("page_id", "url", "main.*")
    )


def _find_recurring_subtrees(
    parsed: DataFrame, around: RecurrenceThresholds, within: RecurrenceThresholds
) -> DataFrame:
    """Return the recurring subtrees of each ``tree`` with their page counts.

    ``likely`` and ``certain`` are the lowest counts that meet the ``around`` and ``within``
    thresholds respectively.
    """
    subtrees = parsed.selectExpr("host", "content", "hashes AS parts")
    count_threshold = min(around.enough_pages, within.enough_pages)
    recurring = find_recurring_parts(
        subtrees, around.pages, around.share, count_threshold
    )
    tree_parts = parsed.select("host", "tree", F.explode("hashes").alias("part"))

    def min_qualifying_count(thresholds: RecurrenceThresholds) -> Column:
        qualifies = (F.col("documents") >= thresholds.pages) & (
            F.col("share") >= thresholds.share
        )
        return F.min(F.when(qualifies, F.col("documents")))

    part_counts = F.collect_set(F.struct("part", "documents")).alias("counted")
    result_expr = "struct(counted.part AS parts, counted.documents AS counts, likely, certain) AS found"
    return materialize(
        salted_join_parts(tree_parts, recurring)
        .groupBy("tree")
        .agg(
            part_counts,
            min_qualifying_count(around).alias("likely"),
            min_qualifying_count(within).alias("certain"),
        )
        .selectExpr("tree", result_expr)
    )


def _strip_template(
    page: ParsedPage, recurring: dict | None, count_thresholds: tuple[float, float]
) -> tuple[str, int]:
    if recurring is None:
        return extract_page_text(page, [], [])
    counts = dict(zip(recurring["parts"], recurring["counts"]))
    likely, certain = (
        _filter_hashes_by_count(counts, recurring[key] or inf)
        for key in ("likely", "certain")
    )
    return extract_page_text(
        page, list(likely), list(certain), counts, count_thresholds
    )


def extract_page_text(
    page: ParsedPage,
    likely: list[int],
    certain: list[int],
    counts: dict[int, int] | None = None,
    count_thresholds: tuple[float, float] = (inf, inf),
) -> tuple[str, int]:
    """Return a page's text without the given template subtrees, and the number of blocks removed.

    Subtrees are also removed if their ``counts`` reach ``count_thresholds``, which holds the
    thresholds for outside and inside the article, in that order.
    """
    likely, certain = (
        list(_subtree_block_mask(page, set(hashes))) for hashes in (likely, certain)
    )
    titles = [i for i in page.titles if page.places[i] != FURNITURE and not certain[i]]
    # If the title also recurs, the page is one of several versions of the same article.
    if titles and all(likely[i] for i in titles):
        likely = certain
    share_result = _remove_template_blocks(page, titles, likely, certain)
    if not counts:
        return share_result
    # Subtrees that mostly appear on pages with this title are treated as article content.
    min_count = 2 * _count_page_versions(page, titles, counts)
    around, within = (
        _filter_hashes_by_count(counts, max(threshold, min_count))
        for threshold in count_thresholds
    )
    container_mask = _subtree_block_mask(
        page, within.intersection(compress(page.hashes, page.boxes))
    )
    block_flags = zip(
        certain, container_mask, _subtree_block_mask(page, within), page.places
    )
    certain = [
        is_certain or in_container or (is_frequent and region != ARTICLE)
        for is_certain, in_container, is_frequent, region in block_flags
    ]
    likely = list(map(or_, likely, _subtree_block_mask(page, around)))
    text, num_removed = _remove_template_blocks(page, titles, likely, certain)
    # Also treat the page as a version if only its title remains or, with no title, little text does.
    if titles:
        is_version = text == " ".join(page.blocks[i] for i in titles)
    else:
        is_version = len(text) < _MIN_UNIQUE_TEXT_RATIO * len(share_result[0])
    return share_result if is_version else (text, num_removed)


def _filter_hashes_by_count(counts: dict[int, int], min_count: float) -> set[int]:
    return {digest for digest, count in counts.items() if count >= min_count}


def _count_page_versions(
    page: ParsedPage, titles: list[int], counts: dict[int, int]
) -> int:
    """Return the number of pages that contain this page's least frequent title."""

    def has_rarer_title(min_count: int) -> bool:
        is_recurring = list(
            _subtree_block_mask(page, _filter_hashes_by_count(counts, min_count))
        )
        return not titles or not all(is_recurring[i] for i in titles)

    sorted_counts = sorted({1, *counts.values()})
    return sorted_counts[
        bisect_left(sorted_counts, True, lo=1, key=has_rarer_title) - 1
    ]


def _remove_template_blocks(
    page: ParsedPage, titles: list[int], likely: list[bool], certain: list[bool]
) -> tuple[str, int]:
    article_mask = _article_block_mask(page.places, likely)
    removed = [
        is_certain or (is_likely and not in_article)
        for is_likely, is_certain, in_article in zip(likely, certain, article_mask)
    ]
    regions = [
        FURNITURE if is_removed else region
        for region, is_removed in zip(page.places, removed)
    ]
    best_region = max([BODY, *regions])
    blocks = [
        block if region == best_region else ""
        for block, region in zip(page.blocks, regions)
    ]
    title_idx = next((i for i in titles if blocks[i]), None)
    return " ".join(filter(None, _trim_around_title(page, blocks, title_idx))), sum(
        removed
    )


def _trim_around_title(
    page: ParsedPage, blocks: list[str], title_idx: int | None
) -> list[str]:
    offsets = [0, *accumulate(map(len, blocks))]
    for start, end in compress(zip(page.firsts, page.ends), page.encloses):
        contains_title = title_idx is not None and start <= title_idx < end - 1
        if (
            contains_title
            and offsets[end] - offsets[start] >= _DOMINANT_TEXT_RATIO * offsets[-1]
        ):
            return blocks[start:end]
    return blocks


def _subtree_block_mask(page: ParsedPage, hashes: set[int]) -> Iterator[bool]:
    deltas = [0] * (len(page.blocks) + 1)
    for digest, start, end in zip(page.hashes, page.firsts, page.ends):
        if digest in hashes:
            deltas[start] += 1
            deltas[end] -= 1
    return map(bool, accumulate(deltas[:-1]))


def _article_block_mask(regions: list[int], recurring: list[bool]) -> list[bool]:
    """Flag the blocks that belong to the article.

    Without article markup, the article spans the first to the last non-recurring content block.
    """
    if ARTICLE in regions:
        return [region == ARTICLE for region in regions]
    content_idx = [
        i
        for i, region in enumerate(regions)
        if region != FURNITURE and not recurring[i]
    ]
    return [
        bool(content_idx) and content_idx[0] <= i <= content_idx[-1]
        for i in range(len(regions))
    ]
