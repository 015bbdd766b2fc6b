"""Store maintenance jobs: backup, restore, citation updates, compaction and data quality checks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set

from bibliomill.operators.cleaning import fill_local_id
from bibliomill.operators.ingest import find_citation_changes
from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.validation import quality_flags, quality_totals
from bibliomill.plans.ingest import FEED
from bibliomill.session import run_concurrently
from bibliomill.sources.compaction import SMALL_PART_MB, merge_small_parts
from bibliomill.sources.dumps import (
    ALL_FIELDS,
    MAIN_FIELDS,
    get_latest_documents,
    read_dump,
    unusable_lines,
)
from bibliomill.sources.json_files import export_jsonl
from bibliomill.sources.scratch import scratch_scope, stage
from bibliomill.sources.store import (
    PUBLICATIONS,
    partition_folder_column,
    read_publications,
    detach_parts_for_rewrite,
    write_publications,
)
from bibliomill.sources.tables import scan_table, repartition_if_small
from bibliomill.sources.versions import Draft, Version, open_version, replace_tables

log = logging.getLogger(__name__)

DOCUMENT_NUMBERS = "document_numbers"


class BackupError(RuntimeError):
    """Raised when the data read back from a dump does not match the source store."""


def backup_store(spark: SparkSession, store: str, backup: str) -> DataFrame:
    """Dump the store to a new folder as JSON Lines, then read it back and verify the row count and checksum."""
    store_df = read_publications(spark, store)
    export_jsonl(repartition_if_small(store_df, "ingest_seq"), backup)
    dump_df = read_publications(spark, backup, "json")
    datasets = {"store": store_df, "dump": dump_df}
    checks = {
        name: df.selectExpr("count(*) AS rows", "bit_xor(xxhash64(*))").first
        for name, df in datasets.items()
    }
    totals = run_concurrently(spark, checks)
    if totals["store"] != totals["dump"]:
        raise BackupError(f"{backup} differs from {store}: {totals}")
    log.info("dumped %d publications to %s", totals["dump"].rows, backup)
    return dump_df


@scratch_scope()
def restore_dump(
    spark: SparkSession, dump: str, output: str, format: str = "parquet"
) -> Version:
    """Publish the latest version of each dumped document as ``documents``, and invalid lines as ``unusable_lines``.

    ``dump`` is a table of lines or, with the 'jsonl' format, a dump file or a folder of dump files.
    """
    parsed = read_dump(spark, dump, format, MAIN_FIELDS)
    tables = {
        "documents": get_latest_documents(parsed).drop("first_line_id"),
        "unusable_lines": unusable_lines(parsed),
    }
    return replace_tables(spark, output, tables)


@scratch_scope()
def restore_store(
    spark: SparkSession, dumps: Sequence[str], store: str, format: str = "jsonl"
) -> Version:
    """Create a store with all fields of each document's latest version in JSON Lines dumps, passed oldest first.

    Documents are numbered from 1 in order of first appearance, and ``document_numbers`` records the mapping.
    Missing DOIs are filled with a local ID; no other cleaning is applied. Invalid lines go to ``unusable_lines``,
    and documents without a title or source go to ``incomplete_documents``. A failed run publishes nothing.
    """
    current = open_version(spark, store)
    if any(table.parts or table.adopted for table in current.tables.values()):
        raise FileExistsError(f"there already is a store at {store}")
    draft = Draft(current)
    parsed = read_dump(spark, dumps, format, ALL_FIELDS)
    documents = stage(get_latest_documents(parsed), "documents").df
    is_complete = "title IS NOT NULL AND source IS NOT NULL"
    numbered_df = add_row_numbers(
        fill_local_id(documents.filter(is_complete)),
        ["first_line_id"],
        "ingest_seq",
        start=1,
    )
    write_publications(draft, numbered_df)
    draft.write_all(
        {
            DOCUMENT_NUMBERS: numbered_df.select("doc_id", "ingest_seq"),
            "unusable_lines": unusable_lines(parsed),
            "incomplete_documents": documents.filter(f"NOT ({is_complete})"),
        }
    )
    return draft.publish()


@scratch_scope()
def merge_citation_updates(spark: SparkSession, feed: str, store: str) -> Version:
    """Update stored citation counts from newer feed records, leaving all other columns unchanged.

    Change detection reads three narrow columns, and only the store parts containing a changed row are rewritten.
    Nothing is published if there are no changes.
    """
    current = open_version(spark, store)
    store_df = current.read(PUBLICATIONS).select(
        "ingest_seq", "doi", "citations", partition_folder_column().alias("folder")
    )
    changes_df = find_citation_changes(store_df, scan_table(spark, FEED, feed)).select(
        "ingest_seq", "latest", "folder"
    )
    staged = stage(changes_df, "changes", folders=collect_set("folder"))
    if not staged.rows:
        return current
    draft = Draft(current)
    rewrite_df = detach_parts_for_rewrite(draft, staged.totals["folders"]).join(
        staged.df, "ingest_seq", "left"
    )
    write_publications(
        draft, rewrite_df.withColumn("citations", coalesce("latest", "citations"))
    )
    log.info("changing %d citation counts in %s", staged.rows, store)
    return draft.publish()


def compact(
    spark: SparkSession, location: str, small_mb: int = SMALL_PART_MB
) -> Version:
    """Compact the small parts left by repeated appends to a store or warehouse, without changing any rows."""
    return merge_small_parts(open_version(spark, location), small_mb)


def report_quality(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Flag publications with data quality issues, and publish the count for each flag as ``quality_totals``."""
    flagged_df = quality_flags(read_publications(spark, store))
    replace_tables(spark, output, {"quality_totals": quality_totals(flagged_df)})
    return flagged_df
