"""Extract article titles from a publisher portal whose search pages link to detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, size, transform, when

from bibliomill.functions.text import to_absolute_url
from bibliomill.operators.pages import extract_page_fields
from bibliomill.operators.skew import skew_join
from bibliomill.tasks.markup import Extractor

# Extractors for article links on search pages and titles on detail pages.
SEARCH_EXTRACTORS = {
    "heading_hrefs": Extractor("href", ("a",), inside=("h2",)),
    "hrefs": Extractor("href", ("a",)),
}
DETAIL_EXTRACTORS = {
    "heading_texts": Extractor("own_texts", ("h1",)),
    "title_block_texts": Extractor(
        "own_texts", ("span",), inside=(None, "document-title")
    ),
}


def extract_links(
    pages: DataFrame, site_url: str, href_substring: str = "document"
) -> DataFrame:
    """Extract each search page's article ``links``, with their count as ``candidates`` and the first as ``link``.

    Links are taken from the result headings. If there are none, the page is flagged as ``fallback`` and every link
    containing ``href_substring`` is used instead.
    """
    search_pages = pages.filter("page_kind = 'search'").select(
        "page_id", "keyword", "html"
    )
    fallback = size("heading_hrefs") == 0
    hrefs = when(
        fallback, F.filter("hrefs", lambda href: href.contains(href_substring))
    ).otherwise(col("heading_hrefs"))
    return extract_page_fields(search_pages, SEARCH_EXTRACTORS).select(
        "page_id",
        "keyword",
        size(hrefs).alias("candidates"),
        fallback.alias("fallback"),
        transform(hrefs, lambda href: to_absolute_url(href, site_url)).alias("links"),
        to_absolute_url(get(hrefs, 0), site_url).alias("link"),
    )


def extract_detail_title(pages: DataFrame) -> DataFrame:
    """Extract the untrimmed ``title`` of each detail page fetch from its main heading, or else its title block."""
    detail_pages = pages.filter("page_kind = 'detail'").select(
        "page_id", "url", "fetched_at", "html"
    )
    return extract_page_fields(detail_pages, DETAIL_EXTRACTORS).selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "get(heading_texts || title_block_texts, 0) AS title",
    )


def harvest_titles(pages: DataFrame, site_url: str) -> DataFrame:
    """Join each search page's first article link to the latest fetch of that article, with the outcome as ``status``."""
    articles = (
        extract_detail_title(pages)
        .groupBy(col("url").alias("link"))
        .agg(expr("max(struct(fetched_at, page_id, title)) AS latest"))
    )
    return skew_join(extract_links(pages, site_url), articles, ["link"]).selectExpr(
        "page_id",
        "keyword",
        "link",
        "latest.page_id AS detail_page_id",
        "latest.title AS title",
        """CASE WHEN link IS NULL THEN 'no_link'
                WHEN latest IS NULL THEN 'not_fetched'
                WHEN latest.title IS NULL THEN 'no_title'
                ELSE 'ok' END AS status""",
    )
