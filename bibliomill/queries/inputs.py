"""Shared constants and helpers for the named queries' input tables."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.operators.listing import ListingSite
from bibliomill.operators.reports import analysis_base
from bibliomill.plans.ingest import FEED
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.store import PUBLICATIONS, create_store
from bibliomill.sources.tables import read_table, table_path

# Source sites of the stored pages.
PREPRINT_SITE = ListingSite(
    url="https://preprints.example",
    doi_prefix="10.5555/pre.",
    source="Preprintia",
    journal="Preprintia preprint",
)
PORTAL_URL = "https://portal.example"

# The store's last month is the new data for incremental loads and the holdout set for models. Incremental loads add a
# one-week lookback to pick up rows that arrived out of order.
LAST_MONTH = "2026-06-01"
INCREMENT_FROM = "2026-05-25"


def publications(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored publications."""
    return read_table(spark, folder, PUBLICATIONS)


def read_base_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored publications that have a year and a country."""
    return analysis_base(publications(spark, folder))


def read_raw_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records from the collector feed."""
    return read_table(spark, folder, FEED)


def create_scratch_store(spark: SparkSession, folder: str) -> str:
    """Create a scratch store seeded with the folder's publications and return its path."""
    return create_store(
        spark,
        new_scratch_folder(spark, "store"),
        adopt=table_path(folder, PUBLICATIONS),
    ).root
