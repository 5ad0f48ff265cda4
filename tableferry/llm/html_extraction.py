"""Extract the main text of web pages by removing each site's template.

Content repeated across many pages of a site is treated as its template, regardless of markup. The
first pass hashes every element subtree and counts the hashes per host. The second removes the
recurring subtrees, along with boilerplate that varies between pages but is identifiable from its
markup: ads, user comments and link lists. Only hashes are shuffled, and counts are partially
aggregated before the shuffle, so no task processes all pages of a host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tableferry.llm.documents import unique_column_name
from tableferry.llm.expressions import url_host
from tableferry.llm.html_outline import Element, Outline
from tableferry.llm.words import chunk_texts
from tableferry.operators.joins import lookup
from tableferry.storage import ScratchSpace

_CHUNK_BYTES = 2**21
# On a page without a title, an element longer than this that holds nearly all of the text is kept,
# even if its name suggests boilerplate.
_MAX_NOTICE_LENGTH = 300
# Sentinel hash added to every page, so the same aggregation also gives the page count per host.
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a host's distinct pages that a template subtree appears on."""

    pages: int
    share: float

    def __post_init__(self):
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError(
                "a recurrence needs at least 2 pages and a share above 0, up to 1"
            )

    def is_met(self, pages: Column, total_pages: Column) -> Column:
        return (pages >= self.pages) & (pages >= self.share * total_pages)


def extract_main_text(
    pages: DataFrame,
    around_article: TemplateThreshold = TemplateThreshold(pages=3, share=0.4),
    inside_article: TemplateThreshold = TemplateThreshold(pages=5, share=0.8),
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Subtrees inside an ``<article>`` use a stricter threshold, since articles quote
    each other. Pages are deduplicated by main text before counting, so an article that a host
    serves under many URLs is not mistaken for its template.

    Null or empty ``html`` yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages whose ``url`` has no host have no template. See the package docstring for other edge
    cases.
    """
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    markup = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    with ScratchSpace(pages.sparkSession) as scratch:
        host_pages_df = pages.select(
            url_host(F.col("url")).alias("host"), markup.alias("html")
        )
        min_pages = min(around_article.pages, inside_article.pages)
        counts = scratch.pin(
            _count_subtrees(host_pages_df).filter(F.col("pages") >= min_pages)
        )
        is_total = F.col("subtree") == _WHOLE_PAGE
        totals = scratch.pin(
            counts.frame.filter(is_total).selectExpr("host", "pages AS total")
        )
        count_cols = F.col("pages"), F.col("total")
        is_template = F.when(
            F.col("in_article"), inside_article.is_met(*count_cols)
        ).otherwise(around_article.is_met(*count_cols))
        # Each host's list is bounded by its average subtrees per page divided by the minimum share.
        templates = scratch.result(
            lookup(counts.frame.filter(~is_total), totals, "host")
            .filter(is_template)
            .groupBy(F.col("host").alias(host_col))
            .agg(F.collect_list("subtree").alias(template_col))
        )
    extract_udf = F.arrow_udf(_extract_batches, "string")
    return (
        lookup(
            pages.withColumn(host_col, url_host(F.col("url"))),
            templates,
            host_col,
            "left",
        )
        .withColumn("text", extract_udf(markup, template_col))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop(host_col, template_col)
    )


def _count_subtrees(host_pages_df: DataFrame) -> DataFrame:
    """Count the distinct ``pages`` containing each ``subtree``, per ``host``."""
    schema = "host string, page bigint, subtrees array<struct<subtree:bigint,in_article:boolean>>"
    return (
        host_pages_df.filter(F.col("host") != "")
        .mapInArrow(_hash_subtrees, schema)
        .groupBy("host", "page")
        .agg(F.min("subtrees").alias("subtrees"))
        .select("host", F.inline("subtrees"))
        .groupBy("host", "subtree", "in_article")
        .agg(F.count("*").alias("pages"))
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    subtrees_type = pa.list_(
        pa.struct({"subtree": pa.int64(), "in_article": pa.bool_()})
    )
    for batch in batches:
        for rows in chunk_texts(batch["html"], _CHUNK_BYTES):
            page_hashes, subtrees = [], []
            for outline in map(Outline, batch["html"][rows].to_pylist()):
                text = _extract_page_text(outline, template=set())
                page_hashes.append(xxh3_64_intdigest(text.encode()) >> 1)
                page_subtrees = {
                    (el.subtree_hash, el.in_article) for el in outline.elements
                }
                subtrees.append([(_WHOLE_PAGE, False), *sorted(page_subtrees)])
            yield pa.record_batch(
                [
                    batch["host"][rows],
                    pa.array(page_hashes),
                    pa.array(subtrees, subtrees_type),
                ],
                ["host", "page", "subtrees"],
            )


def _extract_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for markup, templates in batches:
        for rows in chunk_texts(markup, _CHUNK_BYTES):
            texts = (
                _extract_page_text(Outline(page.as_py()), set(template.as_py() or ()))
                for page, template in zip(markup[rows], templates[rows])
            )
            yield pa.array(texts, pa.string())


def _extract_page_text(outline: Outline, template: set[int]) -> str:
    page = _PrunedPage(outline)
    elements = outline.elements
    page.delete(el for el in elements if el.is_furniture or el.subtree_hash in template)

    # Content wrappers can have names like "sidebar-layout", and some sites wrap the page in a form.
    main_element = page.title() or page.largest_article()
    page.delete(
        el
        for el in elements
        if el.looks_like_furniture and not page.is_wrapper(el, main_element)
    )
    page.delete(filter(page.is_link_list, elements))
    return page.text_of(*_find_article_elements(page))


def _find_article_elements(page: _PrunedPage) -> list[Element]:
    """Return the tagged article, or the common ancestor of the title and largest text container.

    Untagged user comments are excluded, since each has its own small container.
    """
    title = page.title()
    article = page.largest_article()
    body = page.fullest_container()
    if not title:
        return [article or (body if page.holds_most(body) else page.whole)]
    if titled_article := page.largest_article(around=title):
        return [titled_article]
    if article and page.holds_most(article):
        return [title, article] if title.start < article.start else [article]
    return [page.smallest_around(title, body)]


class _PrunedPage:
    """A page's remaining text blocks, with prefix sums for constant-time per-element counts."""

    def __init__(self, outline: Outline):
        self._outline = outline
        self._kept = [True] * len(outline.blocks)
        self.whole = outline.whole

    def delete(self, elements: Iterator[Element]) -> None:
        deltas = [0] * (len(self._kept) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.stop] -= 1
        self._kept = [
            keep and not depth for keep, depth in zip(self._kept, accumulate(deltas))
        ]
        sizes = (
            len(block) * keep for block, keep in zip(self._outline.blocks, self._kept)
        )
        link_sizes = (
            chars * keep for chars, keep in zip(self._outline.link_chars, self._kept)
        )
        self._chars, self._links, self._blocks = (
            list(accumulate(counts, initial=0))
            for counts in (sizes, link_sizes, self._kept)
        )

    def chars(self, element: Element) -> int:
        return self._chars[element.stop] - self._chars[element.start]

    def blocks(self, element: Element) -> int:
        return self._blocks[element.stop] - self._blocks[element.start]

    def holds_most(self, element: Element) -> bool:
        return self.blocks(element) > 1 and 2 * self.chars(element) > self.chars(
            self.whole
        )

    def title(self) -> Element | None:
        """Return the first non-empty ``<h1>``, preferring one inside an article."""
        headings = (
            el for el in self._outline.elements if el.tag == "h1" and self.chars(el)
        )
        return max(headings, key=lambda el: el.in_article, default=None)

    def largest_article(self, around: Element | None = None) -> Element | None:
        articles = (
            el for el in self._outline.elements if el.is_article and self.chars(el)
        )
        candidates = (el for el in articles if around is None or _contains(el, around))
        return max(candidates, key=self.chars, default=None)

    def fullest_container(self) -> Element:
        char_counts, outline = Counter(), self._outline
        for container, block, keep in zip(
            outline.containers, outline.blocks, self._kept
        ):
            char_counts[container] += len(block) * keep
        return max(char_counts, key=char_counts.get, default=self.whole)

    def smallest_around(self, *inner: Element) -> Element:
        ancestors = (
            el
            for el in self._outline.elements
            if all(_contains(el, child) for child in inner)
        )
        return next((el for el in ancestors if self.blocks(el) > 1), self.whole)

    def is_wrapper(self, element: Element, main_element: Element | None) -> bool:
        if element.holds_comments:
            return False
        if main_element:
            return _contains(element, main_element) and (
                main_element.in_article or self.holds_most(element)
            )
        return self.chars(element) > max(
            0.8 * self.chars(self.whole), _MAX_NOTICE_LENGTH
        )

    def is_link_list(self, element: Element) -> bool:
        link_chars = self._links[element.stop] - self._links[element.start]
        is_list = not element.in_article and self.blocks(element) < self.blocks(
            self.whole
        )
        return (
            is_list
            and element.tag not in ("p", "h1")
            and 4 * link_chars > 3 * self.chars(element)
        )

    def text_of(self, *elements: Element) -> str:
        block_indices = (i for el in elements for i in range(el.start, el.stop))
        return "\n".join(
            self._outline.blocks[i] for i in block_indices if self._kept[i]
        )


def _contains(outer: Element, inner: Element) -> bool:
    return outer.start <= inner.start and inner.stop <= outer.stop
