"""Ingest job. Accepted rows, rejected rows and their counts are published together as one store version."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from bibliomill.operators.ingest import (
    STATUS_COUNT_COLUMNS,
    preview_ingest,
    ingest_progress,
    ingest_stats,
    to_publications,
)
from bibliomill.operators.validation import validate
from bibliomill.schemas import RAW_FIELDS
from bibliomill.session import run_concurrently
from bibliomill.sources.scratch import stage
from bibliomill.sources.store import (
    PUBLICATIONS,
    PURGED,
    read_stored_publications,
    write_publications,
)
from bibliomill.sources.tables import scan_table
from bibliomill.sources.versions import Draft, Version, open_version, replace_tables

log = logging.getLogger(__name__)

FEED = "raw_publications"

# Auxiliary tables stored alongside the publications.
QUARANTINE = "quarantine"
BATCH_COUNTS = "batch_counts"
PROGRESS = "progress"


class SequenceConflictError(ValueError):
    """Raised when a new record reuses a stored ``ingest_seq``, which would collapse both into one warehouse fact."""


@dataclass(frozen=True)
class IngestResult:
    """All batch records with their ``status`` and ``reason``, ``counts`` by status, and the new ``store`` version."""

    outcomes: DataFrame
    counts: dict[str, int]
    store: Version


def _read_used_ingest_seqs(store: Version, *extra_tables: str) -> DataFrame:
    extra_dfs = (
        store.read(name).select("ingest_seq")
        for name in extra_tables
        if name in store.tables
    )
    return reduce(
        DataFrame.union, extra_dfs, read_stored_publications(store).select("ingest_seq")
    )


def _check_ingest_seq_conflicts(
    accepted_df: DataFrame, store: Version, min_seq: int | None
) -> None:
    # A correctly numbered feed starts above the stored maximum, so file statistics let this filter skip the scan.
    recent_df = _read_used_ingest_seqs(store, PURGED).filter(
        col("ingest_seq") >= lit(min_seq)
    )
    if not recent_df.isEmpty() and (
        conflict := recent_df.join(accepted_df, "ingest_seq", "left_semi").first()
    ):
        next_seq = next_ingest_seq(store)
        raise SequenceConflictError(
            f"{store.root} already has ingest_seq {conflict.ingest_seq}; number the feed from {next_seq}"
        )


def write_ingest(draft: Draft, raw_df: DataFrame) -> IngestResult:
    """Validate and deduplicate records against a store draft, and write the results to that draft.

    Statuses are attached to the wide records only once. All outputs derive from that result, partitioned by status.
    """
    store = draft.version
    count_exprs = {
        name: expr(f"count_if(status = '{status}')")
        for status, name in STATUS_COUNT_COLUMNS.items()
    }
    min_seq = expr("min(if(status = 'inserted', ingest_seq, NULL))")
    staged = stage(
        preview_ingest(raw_df, read_stored_publications(store)),
        "outcomes",
        ["status"],
        lowest=min_seq,
        **count_exprs,
    )
    outcomes_df = staged.df
    _check_ingest_seq_conflicts(
        outcomes_df.filter("status = 'inserted'"), store, staged.totals["lowest"]
    )
    rejected_df = outcomes_df.filter("status != 'inserted'").selectExpr(
        *RAW_FIELDS, "status", "reason"
    )
    daily_stats = ingest_stats(
        staged.df, ["collector", expr("date(received_at) AS received_on")]
    )
    all_stats = (
        daily_stats.unionByName(store.read(PROGRESS), allowMissingColumns=True)
        if PROGRESS in store.tables
        else daily_stats
    )
    write_tasks = {
        PUBLICATIONS: lambda: write_publications(
            draft, to_publications(outcomes_df.filter("status = 'inserted'"))
        ),
        QUARANTINE: partial(draft.write, QUARANTINE, rejected_df, append=True),
        BATCH_COUNTS: partial(
            draft.write,
            BATCH_COUNTS,
            daily_stats.selectExpr(f"{store.number}L batch", "*"),
            append=True,
        ),
        PROGRESS: partial(draft.write, PROGRESS, ingest_progress(all_stats)),
    }
    run_concurrently(store.spark, write_tasks)
    counts = {
        **{name: staged.totals[name] for name in count_exprs},
        "total": staged.rows,
    }
    log.info("version %d of %s: %s", store.number, store.root, counts)
    return IngestResult(outcomes_df, counts, store)


def ingest_records(raw_df: DataFrame, store: Version) -> IngestResult:
    """Ingest records on top of the given store version, which must still be the latest."""
    draft = Draft(store)
    result = write_ingest(draft, raw_df)
    draft.publish()
    return result


def ingest_batch(
    spark: SparkSession, feed: str, store: str, feed_format: str = "parquet"
) -> IngestResult:
    """Validate, clean and deduplicate raw records, append new ones to the store and quarantine the rest.

    A failed run publishes nothing, and a repeated run inserts no duplicates. The feed is rejected if it would
    insert an ``ingest_seq`` that is already in use.
    """
    return ingest_records(
        scan_table(spark, FEED, feed, feed_format), open_version(spark, store)
    )


def validate_feed(
    spark: SparkSession, feed: str, output: str, feed_format: str = "parquet"
) -> DataFrame:
    """Validate raw records without ingesting them, and publish the invalid ones as ``quarantine``."""
    validated_df = validate(scan_table(spark, FEED, feed, feed_format))
    replace_tables(
        spark, output, {QUARANTINE: validated_df.filter("NOT valid").drop("valid")}
    )
    return validated_df


def next_ingest_seq(store: Version) -> int:
    """Return the next ``ingest_seq`` after all accepted, quarantined and purged records."""
    return (
        _read_used_ingest_seqs(store, QUARANTINE, PURGED)
        .selectExpr("coalesce(max(ingest_seq), 0) + 1")
        .first()[0]
    )
