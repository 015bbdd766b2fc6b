"""Enrichment job that copies the store, backfills locations and metrics, and tracks the origin of each value."""

import logging

from pyspark.sql import SparkSession

from bibliomill.operators.backfill import ORIGIN_COLUMNS, count_origins, backfill_all
from bibliomill.sources.scratch import scratch_scope
from bibliomill.sources.store import (
    PUBLICATIONS,
    REVISED_IN,
    read_publications,
    write_publications,
)
from bibliomill.sources.tables import scan_table
from bibliomill.sources.versions import Draft, Version, open_version

log = logging.getLogger(__name__)

VALUE_ORIGINS = "value_origins"


@scratch_scope()
def backfill_store(
    spark: SparkSession,
    store: str,
    locations: str,
    journal_ranks: str,
    output: str,
    placeholders: bool = False,
) -> Version:
    """Publish a copy of the store with locations and metrics backfilled from coordinates and journal rankings.

    With ``placeholders``, remaining gaps are filled with sampled values. Reports and warehouse loads can read the copy
    as a store. The ``value_origins`` table counts values by field and origin. Rerunning overwrites the previous copy.
    """
    current = open_version(spark, output)
    publications = read_publications(spark, store)
    if current.tables and VALUE_ORIGINS not in current.tables:
        raise FileExistsError(
            f"{output} holds {sorted(current.tables)}; give the enriched copy its own location"
        )
    if not set(ORIGIN_COLUMNS).isdisjoint(publications.columns):
        raise ValueError(
            f"{store} is an enriched copy itself, and its placeholders would pass for stored values"
        )
    lookups = scan_table(spark, "locations", locations), scan_table(
        spark, "journal_ranks", journal_ranks
    )
    draft = Draft(current, start_empty=True)
    write_publications(
        draft, backfill_all(publications, *lookups, placeholders), extra=ORIGIN_COLUMNS
    )
    draft.write(VALUE_ORIGINS, count_origins(draft.version.read(PUBLICATIONS)))
    draft.version.notes[REVISED_IN] = draft.version.number
    log.info(
        "enriched %s into %s: %s",
        store,
        output,
        [*map(tuple, draft.version.read(VALUE_ORIGINS).collect())],
    )
    return draft.publish()
