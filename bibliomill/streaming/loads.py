"""Streaming loads for tables that grow with the input.

These jobs keep their state in the target table rather than in Spark's state store. Duplicates must be detected at any
age and on either of two keys, which rules out a watermark, so the state would grow as large as the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibliomill.operators.listing import (
    ListingSite,
    build_listing_records,
    parse_listings,
)
from bibliomill.operators.reports import analysis_base
from bibliomill.operators.skew import skew_join, prefilter_by_batch
from bibliomill.plans.ingest import FEED, write_ingest
from bibliomill.plans.warehouse import refresh_metrics, write_star_increment
from bibliomill.sources.scratch import stage
from bibliomill.sources.store import PUBLICATIONS
from bibliomill.sources.versions import Draft, Version
from bibliomill.streaming.sinks import (
    get_latest_rows,
    read_current,
    upsert,
    write_batches,
)
from bibliomill.streaming.sources import read_change_stream, read_landing_stream
from bibliomill.warehouse.star import BRIDGE

WORKS = "works"
DASHBOARD_COUNTS = "dashboard_counts"


def ingest_stream(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    every: str | None = None,
    format: str = "parquet",
    batch_size: int | None = None,
) -> StreamingQuery:
    """Ingest collected records as they arrive, updating the quarantine, batch counts and progress.

    ``batch_size`` limits the number of files or committed versions per micro-batch. A backlog is read oldest first.
    """
    stream_df, get_changes = read_change_stream(
        spark, FEED, landing, format, batch_size
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        write_ingest(draft, get_changes(draft, batch_df).rows)

    return write_batches(stream_df, store, checkpoint, write_batch, every)


def stream_star_load(
    spark: SparkSession,
    store: str,
    warehouse: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally load the star schema from the store, adding new dimension members and updating changed metrics."""
    stream_df, get_changes = read_change_stream(spark, PUBLICATIONS, store)

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes = get_changes(draft, batch_df)
        if changes.complete and BRIDGE in draft.version.tables:
            refresh_metrics(draft, changes.rows)
        write_star_increment(draft, changes.rows)

    return write_batches(stream_df, warehouse, checkpoint, write_batch, every)


def _merge_aggregates(
    draft: Draft, name: str, df: DataFrame, key: list[str], agg_exprs: dict[str, str]
) -> None:
    """Merge ``df`` into the table's aggregates by key. ``agg_exprs`` maps each column to an associative aggregate."""

    def aggregate(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*key).agg(
            *(F.expr(expr).alias(column) for column, expr in agg_exprs.items())
        )

    updates_df = aggregate(df)
    if name in draft.version.tables:
        staged = stage(updates_df, name)
        existing_df = get_latest_rows(
            prefilter_by_batch(draft.version.read(name), staged.df, key, staged.rows),
            key,
        )
        updates_df = aggregate(
            staged.df.unionByName(
                skew_join(existing_df, staged.df, key, "left_semi", nulls_match=True)
            )
        )
    upsert(draft, name, updates_df, key)


def stream_dashboard_counts(
    spark: SparkSession,
    store: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate the store by year, country and topic. Read the result with ``dashboard_counts``."""
    stream_df, get_changes = read_change_stream(spark, PUBLICATIONS, store)
    key = ["year", "country", "keyword"]
    agg_exprs = {
        "count": "sum(count)",
        "cited": "sum(cited)",
        "citations": "sum(citations)",
        "latest": "max(latest)",
    }

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes = get_changes(draft, batch_df)
        if changes.complete:
            draft.version.tables.pop(DASHBOARD_COUNTS, None)
        counts_df = analysis_base(changes.rows).selectExpr(
            *key,
            "1 AS count",
            "int(citations IS NOT NULL) AS cited",
            "citations",
            "scraped_at AS latest"
        )
        _merge_aggregates(draft, DASHBOARD_COUNTS, counts_df, key, agg_exprs)

    return write_batches(stream_df, output, checkpoint, write_batch, every)


def dashboard_counts(output: Version) -> DataFrame:
    """Return the current count, mean citations and latest scrape time per year, country and topic."""
    return read_current(output, DASHBOARD_COUNTS).selectExpr(
        "year",
        "country",
        "keyword",
        "count",
        "try_divide(citations, cited) avg_citations",
        "latest AS last_scraped_at",
    )


def stream_listing_sightings(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    site: ListingSite,
    every: str | None = None,
) -> StreamingQuery:
    """Parse listing pages as they arrive and upsert one row per work. Read the result with ``works_seen``."""
    sightings_df = (
        build_listing_records(
            parse_listings(read_landing_stream(spark, "listing_pages", landing), site),
            site,
        )
        .filter("url IS NOT NULL")
        .selectExpr(
            "url",
            "1 AS sightings",
            "array(keyword) AS keywords",
            "fetched_at AS first_seen",
            "struct(fetched_at, page_id, position, title, year) AS latest",
        )
    )
    agg_exprs = {
        "sightings": "sum(sightings)",
        "keywords": "array_distinct(flatten(collect_set(keywords)))",
        "first_seen": "min(first_seen)",
        "latest": "max(latest)",
    }
    return write_batches(
        sightings_df,
        output,
        checkpoint,
        lambda draft, df: _merge_aggregates(draft, WORKS, df, ["url"], agg_exprs),
        every,
    )


def works_seen(output: Version) -> DataFrame:
    """Return each work's latest record with its sighting count, distinct keyword count and first/last seen times."""
    return read_current(output, WORKS).selectExpr(
        "url",
        "latest.title",
        "latest.year",
        "sightings",
        "bigint(size(keywords)) AS keywords",
        "first_seen",
        "latest.fetched_at AS last_seen",
    )
