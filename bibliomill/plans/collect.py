"""Collection jobs that process stored pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, to_json

from bibliomill.operators.crawl import (
    with_result_counts,
    compute_crawl_frontier,
    extract_publications,
    page_yield,
)
from bibliomill.operators.listing import COUNT_FIELDS, ListingSite, parse_listings
from bibliomill.operators.numbering import add_entry_ids
from bibliomill.operators.portal import harvest_titles
from bibliomill.plans.ingest import FEED, IngestResult, ingest_records, next_ingest_seq
from bibliomill.schemas import RAW_FIELDS
from bibliomill.sources.scratch import Staged, scratch_scope, stage
from bibliomill.sources.tables import scan_table, repartition_if_small
from bibliomill.sources.versions import Draft, Version, open_version

log = logging.getLogger(__name__)


def _stage_listings(spark: SparkSession, pages: str, site: ListingSite) -> Staged:
    listings = parse_listings(
        repartition_if_small(scan_table(spark, "listing_pages", pages), "page_id"), site
    )
    return stage(
        with_result_counts(listings, site),
        "listings",
        most_results=expr("coalesce(max(size(results)), 0)"),
    )


def _to_raw_feed(listings: Staged, site: ListingSite, first_seq: int) -> DataFrame:
    """Extract records in the raw collector feed schema, assigning ``ingest_seq`` in page order."""
    records = extract_publications(listings.df, site)
    records = add_entry_ids(
        records,
        listings.df,
        "page_id",
        listings.totals["most_results"],
        "ingest_seq",
        first_seq,
    )
    feed = records.withColumns(
        {
            "collector": lit(site.collector),
            "received_at": col("fetched_at"),
            "authors": to_json("authors"),
        }
    )
    cast_exprs = (
        f"cast({name if name in feed.columns else 'NULL'} AS {dtype}) {name}"
        for name, dtype in RAW_FIELDS.items()
    )
    return feed.selectExpr(*cast_exprs, "page_id", "position")


@scratch_scope()
def extract_to_landing(
    spark: SparkSession,
    pages: str,
    landing: str,
    site: ListingSite,
    store: str | None = None,
    first_seq: int | None = None,
) -> Version:
    """Append the records from stored listing pages to a landing folder for batch or streaming ingest.

    Pass either the target ``store`` or ``first_seq``, the next unused sequence number. Numbering starts there, but
    always after any records already in the folder. Each page's result counts are appended to its ``page_yield`` table.
    """
    if store is None and first_seq is None:
        raise ValueError(
            "give the store or first_seq, or the records might get numbers that are taken"
        )
    first_seq = (
        next_ingest_seq(open_version(spark, store)) if first_seq is None else first_seq
    )
    draft = Draft(open_version(spark, landing))
    listings = _stage_listings(spark, pages, site)
    first_seq = max(first_seq, draft.version.notes.get("next_seq", first_seq))
    draft.version.notes["next_seq"] = (
        first_seq + listings.rows * listings.totals["most_results"]
    )
    draft.write_all(
        {
            FEED: _to_raw_feed(listings, site, first_seq),
            "page_yield": listings.df.drop("results"),
        },
        append=True,
    )
    log.info(
        "extracted the records of %d pages into %s, numbered from %d",
        listings.rows,
        landing,
        first_seq,
    )
    return draft.publish()


def crawl_to_store(
    spark: SparkSession, pages: str, store: str, site: ListingSite
) -> IngestResult:
    """Extract records from stored listing pages and ingest them into the store."""
    current = open_version(spark, store)
    feed = _to_raw_feed(
        _stage_listings(spark, pages, site), site, next_ingest_seq(current)
    )
    return ingest_records(stage(feed, "feed").df, current)


def plan_resume(
    spark: SparkSession, pages: str, output: str, site: ListingSite
) -> Version:
    """Publish the state of each search in an interrupted crawl (``searches``) and those to resume (``to_resume``)."""
    fetches = repartition_if_small(
        scan_table(spark, "listing_pages", pages), "page_id"
    ).withColumn("fetched", isnotnull("html"))
    draft = Draft(open_version(spark, output))
    draft.write(
        "searches",
        compute_crawl_frontier(
            page_yield(parse_listings(fetches, site, COUNT_FIELDS), site), site
        ),
    )
    unfinished = draft.version.read("searches").filter("state = 'resume'")
    draft.write(
        "to_resume",
        unfinished.selectExpr("crawl_id", "keyword", "stop_offset AS page_offset"),
    )
    return draft.publish()


def harvest_portal(
    spark: SparkSession, pages: str, output: str, site_url: str
) -> Version:
    """Publish the first article's title for each portal search page (``titles``) and unfetched links (``to_fetch``)."""
    draft = Draft(open_version(spark, output))
    draft.write(
        "titles",
        harvest_titles(
            repartition_if_small(scan_table(spark, "portal_pages", pages), "page_id"),
            site_url,
        ),
    )
    draft.write(
        "to_fetch",
        draft.version.read("titles")
        .filter("status = 'not_fetched'")
        .select("link")
        .distinct(),
    )
    return draft.publish()
