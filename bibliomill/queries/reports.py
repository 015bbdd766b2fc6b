"""Queries for dashboard reports and exports."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.functions.records import scraped_since
from bibliomill.operators import editions, reports
from bibliomill.plans import publish
from bibliomill.queries.inputs import LAST_MONTH, read_base_rows, publications
from bibliomill.session import run_concurrently
from bibliomill.sources import json_files
from bibliomill.sources.scratch import new_scratch_folder, stage
from bibliomill.sources.store import PUBLICATIONS
from bibliomill.sources.tables import read_table, table_path

_LEGACY_TABLE = "legacy_publications"


def analysis_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publications included in the reports."""
    return read_base_rows(spark, folder)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all stored publications and those included in the reports."""
    return reports.row_counts(publications(spark, folder))


def global_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the store: loaded and usable row counts, mean citations and year range."""
    return reports.global_stats(publications(spark, folder))


def publications_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the publication count and mean citations per year."""
    return reports.publications_by_year(read_base_rows(spark, folder))


def publications_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten countries by publication count."""
    return reports.publications_by_country(read_base_rows(spark, folder))


def publications_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Count publications per search keyword."""
    return reports.publications_by_keyword(read_base_rows(spark, folder))


def publications_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten cities by publication count."""
    return reports.publications_by_city(read_base_rows(spark, folder))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifty most frequent words in titles."""
    return reports.top_keywords(read_base_rows(spark, folder))


def country_keyword_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty country-keyword pairs by publication count."""
    return reports.country_keyword_matrix(read_base_rows(spark, folder))


def temporal_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Count publications per year and keyword."""
    return reports.temporal_evolution(read_base_rows(spark, folder))


def quartiles_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count publications per journal quartile."""
    return reports.quartiles_distribution(read_base_rows(spark, folder))


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most frequently listed authors."""
    return reports.top_authors(read_base_rows(spark, folder))


def top_laboratories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty laboratories by publication count, using city as a proxy for laboratory."""
    return reports.top_laboratories(read_base_rows(spark, folder))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eleven dashboard datasets and return the size and total of each."""
    published = publish.publish_reports(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "reports")
    )
    return publish.dataset_totals(published)


def republish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the dashboard and compare each entry with a previous edition that excludes the last month."""
    output_path = new_scratch_folder(spark, "dashboard")
    publish.write_reports(
        publications(spark, folder).filter(~scraped_since(LAST_MONTH)), output_path
    )
    previous_df = stage(editions.read_edition(spark, output_path), "edition").df
    publish.republish_dashboard(spark, table_path(folder, PUBLICATIONS), output_path)
    return editions.compare_editions(
        editions.read_edition(spark, output_path), previous_df
    )


def write_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report by year and keyword as a single JSON array for the dashboard and read it back."""
    report_df = temporal_evolution(spark, folder)
    path = f"{new_scratch_folder(spark, 'report')}/temporal_evolution.json"
    json_files.write_json_records(report_df, path)
    return json_files.read_json_records(spark, path, report_df.schema)


def export_global_data(spark: SparkSession, folder: str) -> DataFrame:
    """Export publication details for the dashboard and warehouse and read them back."""
    exported = publish.export_global_data(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "export")
    )
    return exported.read(publish.GLOBAL_DATA)


def resolve_year(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the year from the publication date of each legacy record."""
    return reports.resolve_year(read_table(spark, folder, _LEGACY_TABLE))


def export_slim_data(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard's filter columns from the store and the legacy table and union the results."""

    def export_table(table_name: str) -> DataFrame:
        exported = publish.export_slim_data(
            spark, table_path(folder, table_name), new_scratch_folder(spark, "export")
        )
        return exported.read(publish.SLIM_DATA).selectExpr(
            f"'{table_name}' AS origin", "*"
        )

    exports = run_concurrently(
        spark,
        {
            "current": lambda: export_table(PUBLICATIONS),
            "older": lambda: export_table(_LEGACY_TABLE),
        },
    )
    return exports["current"].union(exports["older"])
