"""Queries over the stored pages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bibliomill.operators import crawl, listing, portal
from bibliomill.operators.cleaning import clean_title, fill_local_id
from bibliomill.plans import collect
from bibliomill.plans.ingest import FEED
from bibliomill.queries.inputs import PORTAL_URL, PREPRINT_SITE, create_scratch_store
from bibliomill.sources.scratch import new_scratch_folder, stage
from bibliomill.sources.tables import read_table, repartition_if_small, table_path


def _load_listings(
    spark: SparkSession, folder: str, picks: Iterable[str] = listing.RECORD_FIELDS
) -> DataFrame:
    return listing.parse_listings(
        repartition_if_small(read_table(spark, folder, "listing_pages"), "page_id"),
        PREPRINT_SITE,
        picks,
    )


def _load_search_results(
    spark: SparkSession, folder: str, picks: Iterable[str] = listing.RECORD_FIELDS
) -> DataFrame:
    return listing.extract_listing(_load_listings(spark, folder, picks))


def _load_portal_pages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "portal_pages"), "page_id")


def extract_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw text fields of each search result, for debugging markup changes."""
    return _load_search_results(spark, folder, listing.RESULT_EXTRACTORS)


def listing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search result's title, year and skip reason, if any."""
    results_df = listing.extract_year(
        _load_search_results(spark, folder, listing.CANDIDATE_FIELDS), PREPRINT_SITE
    )
    return results_df.select("page_id", "position", "title", "year", "skip_reason")


def listing_authors_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each search result's authors and abstract, using placeholders for missing values."""
    results_df = (
        _load_search_results(spark, folder)
        .transform(listing.extract_authors)
        .transform(listing.extract_abstract)
    )
    return results_df.select("page_id", "position", "authors", "abstract")


def listing_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search result's link and the DOI and URL derived from it."""
    results_df = listing.derive_identifiers(
        _load_search_results(spark, folder, listing.CANDIDATE_FIELDS), PREPRINT_SITE
    )
    return results_df.select("page_id", "position", "href", "doi", "url")


def listing_full_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract titles and years including text inside inline markup, to repair records truncated by highlighting."""
    return listing.full_titles(
        _load_search_results(spark, folder, listing.FULL_TITLE_FIELDS), PREPRINT_SITE
    )


def page_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count found, valid and skipped results per listing page, to detect blocked pages and markup changes."""
    return crawl.page_yield(
        _load_listings(spark, folder, listing.COUNT_FIELDS), PREPRINT_SITE
    ).drop("fetched_at")


def pages_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing pages reachable under the collector's pagination rule."""
    return crawl.pages_in_scope(page_yield(spark, folder), PREPRINT_SITE)


def resume_crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completion status of each search in an interrupted crawl, with its resume point if unfinished."""
    pages_path = table_path(folder, "listing_pages")
    return collect.plan_resume(
        spark, pages_path, new_scratch_folder(spark, "frontier"), PREPRINT_SITE
    ).read("searches")


def extract_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Extract publication records from in-scope listing pages to a landing folder and read them back."""
    pages_path = table_path(folder, "listing_pages")
    landing = collect.extract_to_landing(
        spark,
        pages_path,
        new_scratch_folder(spark, "landing"),
        PREPRINT_SITE,
        first_seq=1,
    )
    return landing.read(FEED).selectExpr(
        "page_id",
        "position",
        "title",
        "int(year) AS year",
        "from_json(authors, 'array<string>') AS authors",
        "abstract",
        "doi",
        "url",
        "keyword",
        "source",
        "journal",
        "quartile",
        "int(citations) AS citations",
    )


def crawl_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the listing pages into the store and return each extracted record's status."""
    pages_path = table_path(folder, "listing_pages")
    outcomes_df = collect.crawl_to_store(
        spark, pages_path, create_scratch_store(spark, folder), PREPRINT_SITE
    ).outcomes
    return fill_local_id(clean_title(outcomes_df)).selectExpr(
        "page_id", "position", "title", "doi", "int(year) AS year", "keyword", "status"
    )


def crawl_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each search's new results relative to earlier crawls and its overlap with other keywords."""
    listings_df = stage(
        crawl.with_result_counts(_load_listings(spark, folder), PREPRINT_SITE),
        "listings",
    ).df
    return crawl.crawl_novelty(crawl.extract_publications(listings_df, PREPRINT_SITE))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the article link count and first article link for each portal search page."""
    return portal.extract_links(_load_portal_pages(spark, folder), PORTAL_URL).drop(
        "keyword", "links"
    )


def extract_detail_title(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article title from each portal detail page."""
    return portal.extract_detail_title(_load_portal_pages(spark, folder)).drop(
        "fetched_at"
    )


def harvest_portal_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title of the first article linked from each portal search page."""
    pages_path = table_path(folder, "portal_pages")
    return collect.harvest_portal(
        spark, pages_path, new_scratch_folder(spark, "harvest"), PORTAL_URL
    ).read("titles")
