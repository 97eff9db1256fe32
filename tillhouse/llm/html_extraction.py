"""Main text extraction from web pages by site template removal.

Each block element's subtree is hashed, Spark counts the hashes per host, and subtrees that recur on
many of a host's pages are removed. Semantic markup is also used, because a host may have only one
page and because ads and comments vary between pages.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.frames import join_lookup, unique_column_name
from tillhouse.llm.html_outline import BLOCK_TAGS, HEADING_TAGS, Element, Outline
from tillhouse.llm.tasks import per_text
from tillhouse.llm.url_filter import url_host
from tillhouse.operators.joins import Batch
from tillhouse.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
# In-memory size of the templates. They are far smaller on disk because hosts share many subtrees.
_TEMPLATE_BYTES = "coalesce(sum(96 + octet_length(host) + 17 * size(template)), 0)"
_MENU_LINK_SHARE = 0.8
_ARTICLE_TEXT_SHARE = 0.3


@dataclass(frozen=True)
class TemplateThresholds:
    """How many of a host's pages must contain a subtree for it to count as template.

    The threshold is higher inside an article, because articles quote each other.
    """

    min_pages: int = 4
    min_share: float = 0.5
    min_share_in_article: float = 0.9


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Extract the article from each page's full ``html`` into ``text``, one block per line.

    The site template, menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and
    reader comments are removed. Character references are decoded, and whitespace within a block is
    collapsed to one space. Malformed markup is parsed on a best-effort basis.

    Null or empty ``html`` yields an empty string. A page whose ``url`` is null or has no host has
    no template. Duplicate rows and copies of a page count as one page, so each keeps its full text.
    Empty input gives empty output, and an existing ``text`` column is replaced.

    Templates are broadcast if their total size is at most ``max_broadcast_bytes``. Otherwise a
    sort-merge join shuffles the pages, with hot hosts salted. Both give the same result.
    """

    def extract_batch(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(
                Outline(html.as_py()), dict(template.as_py() or ()), thresholds
            )
            for html, template in zip(htmls, templates)
        )
        return pa.array(texts, pa.string())

    templates = Batch.hold(
        detect_site_templates(pages, thresholds), n_bytes=_TEMPLATE_BYTES
    )
    temp_col = unique_column_name(pages, "template")
    host = url_host(col("url"))
    if templates.tallies["n_bytes"] <= max_broadcast_bytes:
        joined = join_lookup(pages, host, broadcast(templates.rows), temp_col)
    else:
        joined = join_lookup(
            pages, host, templates.rows.hint("merge"), temp_col, struct("url", "html")
        )
    text = per_text(
        pages.sparkSession, extract_batch, "string", "html", (col(temp_col),)
    )
    return joined.withColumn("text", text).drop(temp_col)


def detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return a ``template`` per ``host``, mapping subtree hashes to their share of its pages.

    A template holds at most ``1 / min_share`` times as many subtrees as the host's average page,
    regardless of how many pages the host has.
    """
    if thresholds.min_share <= 0 or thresholds.min_pages < 2:
        raise ValueError(f"{thresholds} would make every subtree template")
    hashes = per_text(
        pages.sparkSession, _hash_subtrees, "article long, subtrees array<long>", "html"
    )
    distinct_pages = materialize(
        pages.select(url_host(col("url")).alias("host"), "html")
        .filter("host != ''")
        .select("host", hashes.alias("page"))
        .groupBy("host", "page.article")
        .agg(F.max("page.subtrees").alias("subtrees"))
    )
    frequent_subtrees = materialize(
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .filter(col("count") >= thresholds.min_pages)
    )
    page_counts = distinct_pages.groupBy("host").count()
    return (
        join_lookup(
            frequent_subtrees, col("host"), page_counts, "n_pages", col("subtree")
        )
        .withColumn("share", col("count") / col("n_pages"))
        .filter(col("share") >= thresholds.min_share)
        .groupBy("host")
        .agg(
            map_from_entries(collect_list(struct("subtree", "share"))).alias("template")
        )
    )


def _hash_subtrees(htmls: pa.Array) -> pa.Array:
    article_hashes, subtree_hashes = [], []
    for html in htmls.to_pylist():
        page = Outline(html)
        article_hashes.append(
            xxh3_64_intdigest(
                _extract_page_text(page, {}, TemplateThresholds()).encode()
            )
            >> 1
        )
        subtree_hashes.append(
            sorted({el.digest for el in page.elements if el.tag in BLOCK_TAGS})
        )
    fields = [
        pa.array(article_hashes, pa.int64()),
        pa.array(subtree_hashes, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(fields, ["article", "subtrees"])


def _extract_page_text(
    page: Outline, template: Mapping[int, float], thresholds: TemplateThresholds
) -> str:
    classified = [element for element in page.elements if element.kind]
    in_boilerplate = page.coverage(el for el in classified if _is_boilerplate(el, page))
    explicit_articles, main_elements = (
        [el for el in classified if el.kind == kind and not in_boilerplate[el.start]]
        for kind in ("article", "main")
    )

    def build_content_mask(articles: list[Element]) -> list[bool]:
        """Flag the pieces in the page body that are neither boilerplate nor template."""
        in_article = page.coverage(articles)

        def is_template(element: Element) -> bool:
            share = template.get(element.digest, 0)
            if in_article[element.start] and (explicit_articles or element.tag == "p"):
                return share >= thresholds.min_share_in_article
            is_menu = element.n_link_chars >= _MENU_LINK_SHARE * element.n_chars
            return share > 0 or is_menu and element.tag != "p" and not element.has_title

        in_body = page.coverage(articles or main_elements or [page.root])
        in_template = page.coverage(
            el for el in page.elements if el.tag in BLOCK_TAGS and is_template(el)
        )
        return [
            a > 0 and not b and not c
            for a, b, c in zip(in_body, in_boilerplate, in_template)
        ]

    # If an article contains the page title, any other articles are teasers or comments.
    titled = [el for el in explicit_articles if el.has_title]
    articles = (
        titled
        or explicit_articles
        or _infer_article_from_title(page, build_content_mask([]))
    )
    in_header = page.coverage(el for el in classified if el.kind == "header")
    # Keep only the headings from a header inside the article.
    headings = (el for el in page.elements if el.tag in HEADING_TAGS)
    in_heading = page.coverage(headings if articles or main_elements else ())
    mask = build_content_mask(articles)
    pieces = (
        piece
        for i, piece in enumerate(page.pieces)
        if piece is None or mask[i] and (in_heading[i] or not in_header[i])
    )
    runs = groupby(pieces, lambda piece: piece is not None)
    blocks = (" ".join("".join(run).split()) for is_text, run in runs if is_text)
    return "\n".join(filter(None, blocks))


def _is_boilerplate(element: Element, page: Outline) -> bool:
    # A form or "with-sidebar" wrapper containing the title and much of the text is main content.
    is_large = element.n_chars >= _ARTICLE_TEXT_SHARE * page.root.n_chars
    wraps_article = element.has_title and (is_large or element.tag == "article")
    return element.kind == "unseen" or element.kind == "furniture" and not wraps_article


def _infer_article_from_title(page: Outline, mask: list[bool]) -> list[Element]:
    """Find the smallest container with the title and a large share of the content text.

    This is the fallback for pages with no explicit article markup.
    """
    in_title = page.coverage(el for el in page.elements if el.tag == "h1")
    sizes = [
        len(piece.strip()) if piece and keep else 0
        for piece, keep in zip(page.pieces, mask)
    ]
    cum_title = list(
        accumulate(
            (n if inside else 0 for n, inside in zip(sizes, in_title)), initial=0
        )
    )
    cum_text = list(
        accumulate(
            (0 if inside else n for n, inside in zip(sizes, in_title)), initial=0
        )
    )
    containers = [
        el
        for el in page.elements
        if el.tag in ("article", "div", "td")
        and cum_title[el.end] > cum_title[el.start]
        and cum_text[el.end] - cum_text[el.start] >= _ARTICLE_TEXT_SHARE * cum_text[-1]
    ]
    return sorted(containers, key=lambda el: el.n_chars)[:1]
