"""Jobs that load the star schema. Its tables are published atomically, so readers never see orphaned facts."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from bibliomill.functions.records import scraped_since
from bibliomill.operators.backfill import (
    WAREHOUSE_QUARTILE_WEIGHTS,
    fill_category,
    fill_metrics,
)
from bibliomill.operators.editions import GLOBAL_DATA
from bibliomill.operators.numbering import add_entry_ids, add_row_numbers
from bibliomill.plans.publish import export_global_data
from bibliomill.schemas import WORK_FIELDS
from bibliomill.sources.exports import EXPORT_FIELDS, read_exports
from bibliomill.sources.jdbc import copy_to_database
from bibliomill.sources.scratch import scratch_scope, stage
from bibliomill.sources.store import read_publications
from bibliomill.sources.versions import Draft, Version, open_version
from bibliomill.warehouse.integrity import (
    IntegrityError,
    check_integrity,
    find_offending_rows,
)
from bibliomill.warehouse.star import (
    BRIDGE,
    DIMENSIONS,
    FACT,
    METRIC_COLUMNS,
    Star,
    build_warehouse,
    fill_defaults,
    star_rows,
)

log = logging.getLogger(__name__)

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT, BRIDGE)

# Audit tables written alongside the star schema during a load.
INTEGRITY = "integrity"
OFFENDING_ROWS = "offending_rows"
INVALID_FILES = "unusable_files"
WITHOUT_YEAR = "records_without_year"

# IDs of facts loaded from exports start here, so publications merged in later can keep their ingest_seq.
_FIRST_EXPORTED_ID = -(2**62)

# Flag column marking facts whose metrics are placeholders.
METRICS_IMPUTED = "metrics_imputed"


class ExportError(ValueError):
    """Raised when the store's own export cannot be fully loaded."""


def read_star(warehouse: Version) -> dict[str, DataFrame]:
    """Read the star schema tables from a warehouse version, dimensions first."""
    return {
        name: warehouse.read(name) for name in STAR_TABLES if name in warehouse.tables
    }


def write_star(draft: Draft, rows: DataFrame, authors: bool = True) -> None:
    """Append rows to the draft as new facts, along with the required dimension members and author bridge rows."""

    def append_members(name: str, members: DataFrame) -> DataFrame:
        draft.write(name, members, append=True)
        return draft.version.read(name)

    tables = build_warehouse(rows, authors, read_star(draft.version), append_members)
    draft.write_all(
        {name: tables[name] for name in (FACT, BRIDGE) if name in tables}, append=True
    )


def write_audit(draft: Draft, star: Star) -> list[Row]:
    """Run integrity checks on a star schema, and write the per-table results and offending rows to the draft."""
    results_df = check_integrity(star)
    results = results_df.collect()
    draft.write_all(
        {
            INTEGRITY: results_df.coalesce(1),
            OFFENDING_ROWS: find_offending_rows(star, results),
        }
    )
    return results


def _create_replacement_draft(spark: SparkSession, warehouse: str) -> Draft:
    current = open_version(spark, warehouse)
    if current.tables and FACT not in current.tables:
        raise FileExistsError(
            f"{warehouse} holds {sorted(current.tables)} and no star; give the star its own location"
        )
    return Draft(current, start_empty=True)


def validate_draft(draft: Draft) -> None:
    """Raise on primary or foreign key violations. Overlong names only log a warning, as files do not truncate them."""
    results = write_audit(draft, read_star(draft.version))
    if violations := [
        row for row in results if row.duplicate_keys or row.null_keys or row.orphans
    ]:
        raise IntegrityError(
            f"{violations}; the rows are in {draft.version.paths(OFFENDING_ROWS)[0]}"
        )
    if too_long := {row.table_name: row.too_long for row in results if row.too_long}:
        log.warning(
            "names too long for a database column, listed in %s: %s",
            OFFENDING_ROWS,
            too_long,
        )
    draft.version.notes["facts"] = next(
        row.row_count for row in results if row.table_name == FACT
    )


def _validate_and_publish(draft: Draft) -> Version:
    validate_draft(draft)
    log.info(
        "loaded %d facts into %s", draft.version.notes["facts"], draft.version.root
    )
    return draft.publish()


def write_warehouse(
    publications: DataFrame, warehouse: str, notes: Mapping[str, Any] | None = None
) -> Version:
    """Overwrite the warehouse with a star schema built from the given publications."""
    draft = _create_replacement_draft(publications.sparkSession, warehouse)
    draft.version.notes.update(notes or {})
    write_star(draft, star_rows(publications))
    return _validate_and_publish(draft)


def load_star(spark: SparkSession, store: str, warehouse: str) -> Version:
    """Rebuild the seven-table star schema from the store, including metrics and authors."""
    return write_warehouse(read_publications(spark, store), warehouse)


def _nullify_metrics(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: lit(None).cast(WORK_FIELDS[name]) for name in METRIC_COLUMNS}
    )


def _write_exported_star(
    draft: Draft, exports: Sequence[str], format: str, authors: bool
) -> None:
    parsed = read_exports(draft.version.spark, exports, format)
    if invalid_count := parsed.files.totals["unusable"]:
        log.warning(
            "%d of %d export files are missing or unreadable",
            invalid_count,
            parsed.files.rows,
        )
    if invalid_count == parsed.files.rows and (
        invalid_count or draft.version.number > 1
    ):
        raise FileNotFoundError(
            f"no usable export file of the format {format!r} in {list(exports)}"
        )
    valid_df = fill_defaults(parsed.records.filter("year IS NOT NULL"))
    last_position = parsed.files.totals["last_position"]
    rows = add_entry_ids(
        valid_df,
        parsed.files.df,
        "file_id",
        last_position,
        "pub_id",
        _FIRST_EXPORTED_ID,
    )
    draft.write_all(
        {
            INVALID_FILES: parsed.unusable,
            WITHOUT_YEAR: parsed.records.filter("year IS NULL"),
        }
    )
    write_star(
        draft,
        stage(
            _nullify_metrics(rows) if authors else rows.drop("authors"), "records"
        ).df,
        authors,
    )


@scratch_scope()
def load_star_from_exports(
    spark: SparkSession,
    exports: Sequence[str],
    warehouse: str,
    format: str = "parquet",
    authors: bool = False,
) -> Version:
    """Rebuild the star schema from JSON exports. Invalid files and records without a year go to audit tables.

    Use the 'jsonl' format for the folder written by ``export-details``, and 'json' for files that each hold an array.
    With ``authors``, all seven tables are built with null metrics, so a store can be merged in later.
    Nothing is published if no file is usable, for example because of a mistyped path or format.
    """
    draft = _create_replacement_draft(spark, warehouse)
    _write_exported_star(draft, exports, format, authors)
    return _validate_and_publish(draft)


@scratch_scope()
def consolidate_star(
    spark: SparkSession,
    exports: Sequence[str],
    store: str,
    warehouse: str,
    format: str = "parquet",
) -> Version:
    """Rebuild the seven-table star schema from other collections' exports, and merge the store into it.

    All facts share the same dimensions; exported facts have a ``file_id`` and ``position``. Both steps are published
    atomically, so the previous version stays visible until they finish. Use ``merge-star`` for later updates.
    """
    draft = _create_replacement_draft(spark, warehouse)
    _write_exported_star(draft, exports, format, authors=True)
    write_star_increment(draft, read_publications(spark, store))
    return _validate_and_publish(draft)


@scratch_scope()
def load_details(
    spark: SparkSession, export: str, warehouse: str, placeholders: bool = False
) -> Version:
    """Rebuild the seven-table star schema from a dashboard folder's detail export. Any corrupt data fails the load.

    The export has no metrics. With ``placeholders``, they are sampled and flagged as ``metrics_imputed``. Facts are
    numbered in content hash order, so IDs and sampled values do not depend on how the export was split into files.
    """
    draft = _create_replacement_draft(spark, warehouse)
    parsed = read_exports(spark, [f"{export}/{GLOBAL_DATA}"], "jsonl")
    if parsed.files.totals["unusable"] or not parsed.files.rows:
        raise ExportError(
            f"the details in {export} are missing or unreadable: {parsed.unusable.take(3)}"
        )
    records = fill_defaults(parsed.records).withColumn(
        "content", xxhash64(*EXPORT_FIELDS)
    )
    numbered_df = add_row_numbers(
        records, ["content", "file_id", "position"], "pub_id", _FIRST_EXPORTED_ID
    )
    total_count, with_year_count = numbered_df.selectExpr(
        "count(*)", "count(year)"
    ).first()
    if with_year_count < total_count:
        raise ExportError(
            f"{total_count - with_year_count} of the {total_count} records in {export} have no year"
        )
    rows = _nullify_metrics(numbered_df.drop("content")).withColumn(
        METRICS_IMPUTED, lit(placeholders)
    )
    if placeholders:
        imputed_df = fill_category(
            rows, "quartile", WAREHOUSE_QUARTILE_WEIGHTS, key="pub_id"
        )
        rows = fill_metrics(imputed_df, key="pub_id").select(rows.columns)
    write_star(draft, rows)
    draft.version.notes["exported"] = total_count
    log.info("%s holds %d exported records", export, total_count)
    return _validate_and_publish(draft)


def export_to_star(
    spark: SparkSession,
    store: str,
    export: str,
    warehouse: str,
    placeholders: bool = False,
) -> Version:
    """Publish the store's detail export for the dashboard, and rebuild the star schema from those same files.

    The warehouse's version notes record the number of ``exported`` records and loaded ``facts``.
    """
    return load_details(
        spark, export_global_data(spark, store, export).root, warehouse, placeholders
    )


def refresh_metrics(draft: Draft, publications: DataFrame) -> None:
    """Update the draft's facts with their publications' current metrics, leaving unmatched facts unchanged."""
    facts = draft.version.read(FACT)
    updates_df = star_rows(publications).select(
        "pub_id", struct(*METRIC_COLUMNS).alias("current")
    )
    metric_exprs = {
        name: expr(f"if(current IS NULL, {name}, current.{name})")
        for name in METRIC_COLUMNS
    }
    draft.write(
        FACT,
        facts.join(updates_df, "pub_id", "left")
        .withColumns(metric_exprs)
        .select(facts.columns),
    )


def write_star_increment(draft: Draft, publications: DataFrame) -> int:
    """Insert publications that are not yet in the draft's fact table, and return the number inserted."""
    rows = star_rows(publications).dropDuplicates(["pub_id"])
    if FACT in draft.version.tables:
        if BRIDGE not in draft.version.tables:
            raise ValueError(
                f"the star at {draft.version.root} was loaded without authors and cannot be merged into"
            )
        # New rows have recent IDs, so this range filter lets the scan skip nearly all of the fact table.
        min_id, max_id = (
            star_rows(publications).selectExpr("min(pub_id)", "max(pub_id)").first()
        )
        rows = rows.join(
            draft.version.read(FACT).filter(col("pub_id").between(min_id, max_id)),
            "pub_id",
            "left_anti",
        )
        if METRICS_IMPUTED in draft.version.read(FACT).columns:
            rows = rows.withColumn(METRICS_IMPUTED, lit(False))
    increment = stage(rows, "increment")
    if not increment.rows and FACT in draft.version.tables:
        return 0
    for stale_table in (INTEGRITY, OFFENDING_ROWS):
        draft.version.tables.pop(stale_table, None)
    write_star(draft, increment.df)
    draft.version.notes["facts"] = draft.version.notes.get("facts", 0) + increment.rows
    log.info("merging %d new facts into %s", increment.rows, draft.version.root)
    return increment.rows


@scratch_scope()
def merge_star(
    spark: SparkSession, store: str, warehouse: str, scraped_from: str | None = None
) -> Version:
    """Merge stored publications (all by default) into the star schema. Existing members keep IDs and coordinates."""
    publications = read_publications(spark, store)
    if scraped_from is not None:
        publications = publications.filter(scraped_since(scraped_from))
    current = open_version(spark, warehouse)
    draft = Draft(current)
    return (
        draft.publish()
        if write_star_increment(draft, publications) or FACT not in current.tables
        else current
    )


def audit_star(spark: SparkSession, warehouse: str, output: str) -> Version:
    """Rerun integrity checks on the published star schema, and publish the results and offending rows to ``output``."""
    draft = Draft(open_version(spark, output))
    write_audit(draft, read_star(open_version(spark, warehouse)))
    return draft.publish()


def copy_star(spark: SparkSession, warehouse: str, url: str, schema: str) -> None:
    """Copy the published star schema tables into an empty database schema over JDBC."""
    copy_to_database(read_star(open_version(spark, warehouse)), url, schema)
