"""Queries that write, back up, restore, update and audit the store."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliomill.functions.records import scraped_since
from bibliomill.operators import audit
from bibliomill.operators.skew import skew_join
from bibliomill.operators.validation import QUALITY_FLAGS
from bibliomill.plans import compact, maintenance, purge
from bibliomill.plans.ingest import FEED
from bibliomill.plans.warehouse import load_star
from bibliomill.queries.inputs import LAST_MONTH, publications, create_scratch_store
from bibliomill.sources import store
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.store import PUBLICATIONS
from bibliomill.sources.tables import table_path
from bibliomill.warehouse.star import AUTHOR, BRIDGE, FACT


def read_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored publications with the declared schema."""
    return store.read_publications(spark, table_path(folder, PUBLICATIONS))


def write_partitioned_store(
    spark: SparkSession, folder: str, format: str = "parquet"
) -> DataFrame:
    """Append historical rows and then the last month to a new store, and summarise it by year and keyword."""
    store_path = store.create_store(
        spark, new_scratch_folder(spark, "store"), format
    ).root
    for batch_filter in (~scraped_since(LAST_MONTH), scraped_since(LAST_MONTH)):
        store.append_publications(
            publications(spark, folder).filter(batch_filter), store_path
        )
    return (
        store.read_publications(spark, store_path)
        .groupBy("year", "keyword")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(ingest_seq) AS first_seq"),
            expr("max(ingest_seq) AS last_seq"),
            expr("max(scraped_at) AS last_scraped_at"),
        )
    )


def backup_store(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the whole store as JSON Lines and return the rows restored from the backup."""
    return maintenance.backup_store(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "backup")
    )


def restore_store_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each document in the schemaless store's dumps, with typed columns."""
    restored_dump = maintenance.restore_dump(
        spark, table_path(folder, "store_dump"), new_scratch_folder(spark, "dump")
    )
    return restored_dump.read("documents")


def restore_store(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the schemaless dumps to a new store and return the full publications with new ``ingest_seq`` values."""
    restored_store = maintenance.restore_store(
        spark,
        table_path(folder, "store_dump"),
        new_scratch_folder(spark, "store"),
        "parquet",
    )
    return restored_store.read(PUBLICATIONS)


def start_store_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise a store from the dumps and return each publication with its source document ID."""
    restored_store = maintenance.restore_store(
        spark,
        table_path(folder, "store_dump"),
        new_scratch_folder(spark, "store"),
        "parquet",
    )
    publications_df = restored_store.read(PUBLICATIONS)
    return publications_df.join(
        restored_store.read(maintenance.DOCUMENT_NUMBERS), "ingest_seq"
    ).select("doc_id", *publications_df.columns)


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a store built from weekly appends and return its rows with per-year file counts before and after."""
    weekly_store = store.create_weekly_store(
        publications(spark, folder), new_scratch_folder(spark, "store")
    )
    compaction = compact.compact_store(spark, weekly_store.root)
    publications_df = compaction.store.read(PUBLICATIONS)
    joined_df = skew_join(
        publications_df, compaction.report, ["year"], nulls_match=True
    )
    return joined_df.select(*publications_df.columns, "files_before", "files_after")


def purge_store_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Purge duplicates from the store and star schema and return each publication's resulting state in both."""
    store_path = create_scratch_store(spark, folder)
    initial_warehouse = load_star(
        spark, store_path, new_scratch_folder(spark, "warehouse")
    )
    purge_result = purge.purge_duplicates(spark, store_path, initial_warehouse.root)
    dropped_authors_df = initial_warehouse.read(AUTHOR.table).join(
        purge_result.warehouse.read(AUTHOR.table), AUTHOR.id, "left_anti"
    )
    dropped_links_df = skew_join(
        initial_warehouse.read(BRIDGE),
        dropped_authors_df.select(AUTHOR.id),
        [AUTHOR.id],
        "left_semi",
    )
    status_dfs = [
        purge_result.store.read(PUBLICATIONS).selectExpr(
            "ingest_seq", "true AS stored", "bigint(NULL) AS duplicate_of"
        ),
        purge_result.warehouse.read(FACT).selectExpr(
            "pub_id AS ingest_seq", "true AS fact"
        ),
        purge_result.warehouse.read(BRIDGE).selectExpr(
            "pub_id AS ingest_seq", "true AS link"
        ),
        dropped_links_df.selectExpr("pub_id AS ingest_seq", "true AS lost_link"),
    ]
    if store.PURGED in purge_result.store.tables:
        status_dfs.append(
            purge_result.store.read(store.PURGED).select("ingest_seq", "duplicate_of")
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), status_dfs)
        .groupBy("ingest_seq")
        .agg(
            expr("max(duplicate_of) AS duplicate_of"),
            expr("count(stored) > 0 AS in_store"),
            expr("count(fact) > 0 AS in_star"),
            expr("count(link) AS author_links"),
            expr("count(lost_link) AS authors_dropped"),
        )
    )


def merge_citation_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge citation counts from later scrapes into the store and return each publication's old and new count."""
    merged_store = maintenance.merge_citation_updates(
        spark, table_path(folder, FEED), create_scratch_store(spark, folder)
    )
    old_citations_df = publications(spark, folder).selectExpr(
        "ingest_seq", "citations AS old_citations"
    )
    changed_expr = "citations IS DISTINCT FROM old_citations AS changed"
    joined_df = merged_store.read(PUBLICATIONS).join(old_citations_df, "ingest_seq")
    return joined_df.selectExpr(
        "ingest_seq", "doi", "old_citations", "citations", changed_expr
    )


def profile_store_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the document count and field completeness per source."""
    return audit.profile_fields(publications(spark, folder))


def audit_store_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate titles and DOIs in the store."""
    return audit.find_stored_duplicates(publications(spark, folder))


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality flags for each publication's location, author list and abstract."""
    flagged_df = maintenance.report_quality(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "quality")
    )
    return flagged_df.select("ingest_seq", *QUALITY_FLAGS)
