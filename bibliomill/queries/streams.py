"""Queries that replay an input table through a streaming job, in several batches with a restart after each."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bibliomill.plans.ingest import PROGRESS
from bibliomill.plans.warehouse import read_star
from bibliomill.queries.inputs import (
    PREPRINT_SITE,
    read_raw_publications,
    publications,
    create_scratch_store,
)
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.store import read_appended_publications
from bibliomill.sources.tables import read_table, repartition_if_small
from bibliomill.sources.versions import Version, open_version
from bibliomill.streaming import loads, monitors
from bibliomill.streaming.replay import replay
from bibliomill.streaming.sinks import read_current
from bibliomill.warehouse.questions import denormalize_facts
from bibliomill.warehouse.star import BRIDGE


def _run_replay(
    rows: DataFrame,
    job: Callable[..., StreamingQuery],
    order_by: str = "ingest_seq",
    output: str | None = None,
) -> Version:
    output = output or new_scratch_folder(rows.sparkSession, "stream")
    replay(rows, order_by, job, output)
    return open_version(rows.sparkSession, output)


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ingest and return the rows appended to the store."""
    start_version = open_version(spark, create_scratch_store(spark, folder))
    end_version = _run_replay(
        read_raw_publications(spark, folder),
        loads.ingest_stream,
        output=start_version.root,
    )
    return read_appended_publications(
        spark, end_version.root, range(start_version.number + 1, end_version.number + 1)
    ).selectExpr(
        "ingest_seq",
        "title",
        "doi",
        "source",
        "keyword",
        "abstract",
        "authors",
        "year",
        "quartile",
        "citations",
        "country",
        "latitude",
        "longitude",
        "scraped_at",
        "spider_name",
    )


def ingest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ingest and return its daily and cumulative counts per collector."""
    return _run_replay(
        read_raw_publications(spark, folder),
        loads.ingest_stream,
        output=create_scratch_store(spark, folder),
    ).read(PROGRESS)


def stream_listing_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listing pages and return one up-to-date row per publication found."""
    pages_df = repartition_if_small(
        read_table(spark, folder, "listing_pages"), "page_id"
    )
    return loads.works_seen(
        _run_replay(
            pages_df,
            partial(loads.stream_listing_sightings, site=PREPRINT_SITE),
            "page_id",
        )
    )


def stream_dashboard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts by year, country and topic, updated incrementally as rows arrive in the store."""
    return loads.dashboard_counts(
        _run_replay(publications(spark, folder), loads.stream_dashboard_counts)
    )


def stream_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from a stream and return its facts with dimension attributes and author link counts."""
    star = read_star(_run_replay(publications(spark, folder), loads.stream_star_load))
    facts_df = denormalize_facts(star).join(
        star[BRIDGE].groupBy("pub_id").count(), "pub_id", "left"
    )
    return facts_df.selectExpr(
        "pub_id",
        "geo_id",
        "year",
        "country",
        "city",
        "latitude",
        "longitude",
        "keyword",
        "source",
        "coalesce(count, 0) AS author_links",
    )


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected, incomplete and late records per collector in hourly windows of fetch time."""
    return read_current(
        _run_replay(
            read_raw_publications(spark, folder), monitors.stream_quality_windows
        ),
        monitors.QUALITY_WINDOWS,
    )


def stream_collector_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise each collector's records into runs, splitting on gaps longer than 30 minutes."""
    return _run_replay(
        read_raw_publications(spark, folder), monitors.stream_collector_runs
    ).read(monitors.RUNS)
