"""Queries that validate, clean, deduplicate and ingest raw records."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.functions.text import empty_to_null
from bibliomill.operators import audit, cleaning, dedup, ingest, validation
from bibliomill.plans import ingest as jobs
from bibliomill.plans.refresh import refresh
from bibliomill.queries.inputs import (
    read_raw_publications,
    publications,
    create_scratch_store,
)
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.tables import repartition_if_small, table_path


def _load_cleaned_titles(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_title(
        read_raw_publications(spark, folder).select("ingest_seq", "title", "doi")
    )


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Check each raw record against the ingest rules and return its validity and reject reason."""
    validated_df = jobs.validate_feed(
        spark, table_path(folder, jobs.FEED), new_scratch_folder(spark, "quarantine")
    )
    return validated_df.select("ingest_seq", "valid", "reject_reason")


def validate_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Check each raw record against the strict profile and return its validity and error message."""
    return validation.validate_strict(read_raw_publications(spark, folder)).select(
        "ingest_seq", "valid", "message"
    )


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw records and cast their fields to the store's types."""
    return cleaning.clean_records(
        repartition_if_small(read_raw_publications(spark, folder), "ingest_seq")
    ).select(
        "ingest_seq",
        "title",
        "abstract",
        "authors",
        "year",
        "quartile",
        "citations",
        "latitude",
        "longitude",
    )


def clean_light(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the light cleaning profile to raw records."""
    return cleaning.clean_light(read_raw_publications(spark, folder)).select(
        "ingest_seq",
        "title",
        "authors",
        "authors_text",
        "year",
        "quartile",
        "citations",
    )


def add_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scrape timestamp and collector name that would be assigned to each raw record."""
    return cleaning.add_provenance(read_raw_publications(spark, folder)).select(
        "ingest_seq", "scraped_at", "spider_name"
    )


def fill_local_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw record's cleaned title and DOI, falling back to a local ID."""
    return cleaning.fill_local_id(_load_cleaned_titles(spark, folder))


def match_known_records(spark: SparkSession, folder: str) -> DataFrame:
    """Match raw records to stored publications by DOI, falling back to title."""
    return dedup.match_known_records(
        _load_cleaned_titles(spark, folder), publications(spark, folder)
    ).drop("title", "doi")


def match_known_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Match raw records to stored publications by case-insensitive title prefix."""
    titles_df = _load_cleaned_titles(spark, folder).filter("title IS NOT NULL")
    return dedup.match_known_prefix(titles_df, publications(spark, folder)).drop(
        "title", "doi"
    )


def drop_known_doi(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw records whose DOI is already in the store."""
    return dedup.drop_known_doi(
        _load_cleaned_titles(spark, folder), publications(spark, folder)
    )


def drop_known_title(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw records whose title is already in the store."""
    return dedup.drop_known_title(
        _load_cleaned_titles(spark, folder), publications(spark, folder)
    )


def drop_known_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw records that match a stored title by prefix, a looser check than matching the full title."""
    return dedup.drop_known_prefix(
        _load_cleaned_titles(spark, folder), publications(spark, folder)
    )


def deduplicate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw records in order. A record is a duplicate if an earlier retained record has its DOI or title."""
    return dedup.deduplicate(_load_cleaned_titles(spark, folder))


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of raw records connected by shared titles or DOIs. Blank titles never match."""
    records_df = _load_cleaned_titles(spark, folder).withColumn(
        "title", empty_to_null("title")
    )
    return dedup.find_duplicate_clusters(records_df).drop("title", "doi")


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the publications shared by each pair of sources."""
    return audit.source_overlap(read_raw_publications(spark, folder))


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all raw records into the store and return each record's status."""
    outcomes_df = jobs.ingest_batch(
        spark, table_path(folder, jobs.FEED), create_scratch_store(spark, folder)
    ).outcomes
    return cleaning.fill_local_id(cleaning.clean_title(outcomes_df)).selectExpr(
        "ingest_seq",
        "status",
        "if(status = 'invalid', reason, NULL) AS reject_reason",
        *(
            f"if(status = 'invalid', NULL, {name}) AS {name}"
            for name in ("title", "doi")
        ),
    )


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted, duplicate and invalid records per collector."""
    return ingest.ingest_stats(
        ingest.classify_records(
            read_raw_publications(spark, folder), publications(spark, folder)
        )
    )


def refresh_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the store, reports and star schema with the raw records and return the yearly totals of each."""
    store_path = create_scratch_store(spark, folder)
    reports_path = new_scratch_folder(spark, "reports")
    warehouse_path = new_scratch_folder(spark, "star")
    return refresh(
        spark,
        table_path(folder, jobs.FEED),
        store_path,
        reports_path,
        warehouse_path,
        run=jobs.FEED,
    )
