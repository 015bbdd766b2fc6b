"""Crawl pagination rules, applied to stored pages.

A search is one keyword in one crawl. Its pages are at offsets 0, 50, 100 and so on, and the collector requests the
next page only if the current one has valid results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, size

from bibliomill.operators.listing import ListingSite, build_listing_records, skip_reason
from bibliomill.operators.skew import skew_join

SEARCH_KEY_COLUMNS = ("crawl_id", "keyword")


def with_result_counts(listings: DataFrame, site: ListingSite) -> DataFrame:
    """Add each page's ``found``, ``valid`` and ``skipped`` result counts, without a shuffle."""
    valid = F.filter(
        "results",
        lambda result: isnull(skip_reason(result.title_texts, result.date_texts, site)),
    )
    counts = {
        "found": size("results").cast("bigint"),
        "valid": size(valid).cast("bigint"),
    }
    return listings.withColumns(counts).selectExpr("*", "found - valid AS skipped")


def page_yield(listings: DataFrame, site: ListingSite) -> DataFrame:
    """Replace each page's ``results`` with its result counts."""
    return with_result_counts(listings, site).drop("results")


def _get_latest_fetches(page_stats: DataFrame, *columns: str) -> DataFrame:
    latest_values = (max_by(name, "page_id").alias(name) for name in columns)
    return page_stats.groupBy(*SEARCH_KEY_COLUMNS, "page_offset").agg(
        F.max("page_id").alias("page_id"), *latest_values
    )


def pages_in_scope(page_stats: DataFrame, site: ListingSite) -> DataFrame:
    """Return the pages the collector would have read, up to the offset limit or the first page with no valid results.

    Repeated fetches are first deduplicated to the latest, so each search's window has one row per offset.
    """
    preceding = (
        Window.partitionBy(*SEARCH_KEY_COLUMNS)
        .orderBy("page_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _get_latest_fetches(
            page_stats.filter(col("page_offset") <= site.max_offset), "valid"
        )
        .withColumn("fewest_before", F.min("valid").over(preceding))
        .filter("fewest_before IS NULL OR fewest_before > 0")
        .select("page_id", *SEARCH_KEY_COLUMNS, "page_offset", "valid")
    )


def extract_publications(listings: DataFrame, site: ListingSite) -> DataFrame:
    """Extract records from the in-scope pages in the output of ``with_result_counts``.

    The counts are read before the results, so stage the input to parse the markup only once.
    """
    return build_listing_records(
        listings.join(pages_in_scope(listings, site), "page_id", "left_semi"), site
    )


def compute_crawl_frontier(page_stats: DataFrame, site: ListingSite) -> DataFrame:
    """Compute each search's state: 'exhausted', 'capped' by the offset limit, or 'resume' from ``stop_offset``.

    ``page_stats`` must include a ``fetched`` flag: a failed fetch needs a retry, whereas a fetched page with no
    valid results ends the search.
    """
    offsets = f"sequence(0, {site.max_offset:d}, {site.page_size:d})"
    pages = page_stats.withColumn(
        "page_offset",
        expr(f"if(array_contains({offsets}, page_offset), page_offset, NULL)"),
    )
    return (
        _get_latest_fetches(pages, "valid", "fetched")
        .groupBy(*SEARCH_KEY_COLUMNS)
        .agg(
            expr(
                "collect_list(struct(page_offset, valid)) FILTER (WHERE valid > 0 AND page_offset >= 0) AS passed"
            ),
            expr("collect_list(page_offset) FILTER (WHERE fetched) AS fetched_offsets"),
        )
        .selectExpr(
            "*",
            f"array_min(array_except({offsets}, passed.page_offset)) AS stop_offset",
        )
        .selectExpr(
            *SEARCH_KEY_COLUMNS,
            """CASE WHEN stop_offset IS NULL THEN 'capped'
                    WHEN array_contains(fetched_offsets, stop_offset) THEN 'exhausted'
                    ELSE 'resume' END AS state""",
            "stop_offset",
            "aggregate(passed, 0L, (sum, page) -> sum + if(page.page_offset > stop_offset, 0, page.valid)) AS records",
        )
    )


def crawl_novelty(records: DataFrame) -> DataFrame:
    """For each search, count the works not seen in an earlier crawl and those also found under another keyword."""
    url_counts = (
        records.filter("url IS NOT NULL").groupBy("url", *SEARCH_KEY_COLUMNS).count()
    )
    works = url_counts.groupBy("url").agg(
        expr("min(crawl_id) AS first_crawl"),
        expr("min(keyword) != max(keyword) AS shared"),
    )
    return (
        skew_join(url_counts, works, ["url"])
        .groupBy(*SEARCH_KEY_COLUMNS)
        .agg(
            expr("sum(count) AS records"),
            expr("count(*) AS works"),
            expr("count_if(crawl_id = first_crawl) AS new_works"),
            expr("count_if(shared) AS shared_works"),
        )
    )
