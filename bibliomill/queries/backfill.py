"""Queries that backfill missing values in stored publications."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.operators import backfill, geocoding
from bibliomill.plans import enrich
from bibliomill.queries.inputs import publications
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.store import PUBLICATIONS
from bibliomill.sources.tables import read_table, table_path


def fill_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publication's location, imputing and flagging a placeholder where the country is missing."""
    filled_df = backfill.fill_location(
        publications(spark, folder), read_table(spark, folder, "locations")
    )
    return filled_df.select(
        "ingest_seq", *backfill.LOCATION_COLUMNS, "location_imputed"
    )


def fill_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing quartiles separately from the report and warehouse distributions."""
    return (
        publications(spark, folder)
        .selectExpr("ingest_seq", "quartile", "quartile AS warehouse_quartile")
        .transform(backfill.fill_category, "quartile", backfill.REPORT_QUARTILE_WEIGHTS)
        .transform(
            backfill.fill_category,
            "warehouse_quartile",
            backfill.WAREHOUSE_QUARTILE_WEIGHTS,
            salt="quartile",
        )
        .selectExpr(
            "ingest_seq",
            "quartile AS report_quartile",
            "warehouse_quartile",
            "quartile_imputed",
        )
    )


def fill_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing citation counts and impact factors with placeholders and flag them as imputed."""
    filled_df = backfill.fill_metrics(publications(spark, folder))
    return filled_df.select(
        "ingest_seq",
        "citations",
        "impact_factor",
        "citations_imputed",
        "impact_imputed",
    )


def fill_journal_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill quartiles and impact factors from the journal ranking in effect in the publication year."""
    filled_df = backfill.fill_journal_ranks(
        publications(spark, folder), read_table(spark, folder, "journal_ranks")
    )
    return filled_df.select(
        "ingest_seq", "rank_year", "quartile", "impact_factor", "filled"
    )


def locate_by_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse geocode the country and city of publications that have only coordinates."""
    return geocoding.locate_by_coordinates(
        publications(spark, folder), read_table(spark, folder, "locations")
    )


def backfill_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write an enriched copy of the store and return each publication's location and metrics with their provenance."""
    input_paths = (
        table_path(folder, name)
        for name in (PUBLICATIONS, "locations", "journal_ranks")
    )
    enriched_store = enrich.backfill_store(
        spark, *input_paths, new_scratch_folder(spark, "enriched"), placeholders=True
    )
    filled_columns = (
        *backfill.LOCATION_COLUMNS,
        "quartile",
        "impact_factor",
        "citations",
    )
    return enriched_store.read(PUBLICATIONS).select(
        "ingest_seq", *filled_columns, *backfill.ORIGIN_COLUMNS
    )
