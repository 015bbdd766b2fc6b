"""Purge job that removes duplicates from concurrent collectors that were missed at ingest.

The store is published first, together with a table of purged rows. The star schema is purged using that table rather
than the current run's duplicates, so if a run fails between the two steps, the next run completes the purge.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from bibliomill.operators.dedup import deduplicate
from bibliomill.plans.warehouse import validate_draft, read_star
from bibliomill.sources.scratch import scratch_scope, stage
from bibliomill.sources.store import (
    PUBLICATIONS,
    PURGED,
    partition_folder_column,
    detach_parts_for_rewrite,
    write_publications,
)
from bibliomill.sources.versions import Draft, Version, open_version
from bibliomill.warehouse.star import BRIDGE, FACT, prune_unused_members

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PurgeResult:
    """The store and warehouse versions after a purge."""

    store: Version
    warehouse: Version


def _draft_deduplicated_store(store: Version) -> Draft | None:
    """Detect duplicates from three narrow columns and rewrite only the affected parts. Return None if none exist."""
    store_df = store.read(PUBLICATIONS)
    duplicates_df = (
        deduplicate(store_df).filter("NOT kept").select("ingest_seq", "duplicate_of")
    )
    with_folder_df = store_df.select(
        "ingest_seq", partition_folder_column().alias("folder")
    ).join(duplicates_df, "ingest_seq")
    staged = stage(with_folder_df, "duplicates", folders=collect_set("folder"))
    log.info("found %d duplicates in %s", staged.rows, store.root)
    if not staged.rows:
        return None
    draft = Draft(store)
    rewrite_df = detach_parts_for_rewrite(draft, staged.totals["folders"])
    draft.write(
        PURGED, rewrite_df.join(staged.df.drop("folder"), "ingest_seq"), append=True
    )
    write_publications(draft, rewrite_df.join(staged.df, "ingest_seq", "left_anti"))
    return draft


def _draft_purged_warehouse(warehouse: Version, purged_df: DataFrame) -> Draft | None:
    star = read_star(warehouse)
    ids_to_delete = (
        star[FACT]
        .select("pub_id")
        .join(purged_df.selectExpr("ingest_seq AS pub_id"), "pub_id", "left_semi")
    )
    staged = stage(ids_to_delete, "facts")
    log.info("found %d facts of purged rows in %s", staged.rows, warehouse.root)
    if not staged.rows:
        return None
    draft = Draft(warehouse)
    draft.write_all(
        {
            name: star[name].join(staged.df, "pub_id", "left_anti")
            for name in (FACT, BRIDGE)
            if name in star
        }
    )
    draft.write_all(prune_unused_members(read_star(draft.version)))
    validate_draft(draft)
    return draft


@scratch_scope()
def purge_duplicates(spark: SparkSession, store: str, warehouse: str) -> PurgeResult:
    """Delete publications that share a DOI or title with an earlier retained one from the store and star schema.

    Deleted rows are archived in full in ``purged``, with a ``duplicate_of`` reference. Unreferenced dimension members
    are also deleted; all other IDs and values are unchanged. Nothing is published if there is nothing to delete.
    """
    store_version = open_version(spark, store)
    warehouse_version = open_version(spark, warehouse)
    if FACT not in warehouse_version.tables:
        raise FileNotFoundError(f"there is no star at {warehouse}")
    store_draft = _draft_deduplicated_store(store_version)
    store_version = store_draft.version if store_draft else store_version
    star_draft = (
        _draft_purged_warehouse(warehouse_version, store_version.read(PURGED))
        if PURGED in store_version.tables
        else None
    )
    if store_draft:
        store_draft.publish()
    return PurgeResult(
        store_version, star_draft.publish() if star_draft else warehouse_version
    )
