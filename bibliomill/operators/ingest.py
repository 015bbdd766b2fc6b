"""Classification of raw records as inserted, duplicate or invalid during ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bibliomill.functions.numbers import to_int
from bibliomill.functions.records import doi_or_null
from bibliomill.operators.cleaning import (
    add_provenance,
    clean_records,
    clean_title,
    fill_local_id,
)
from bibliomill.operators.dedup import keep_first_occurrences, match_known_records
from bibliomill.operators.skew import skew_join
from bibliomill.operators.validation import validate
from bibliomill.schemas import PUBLICATION_FIELDS
from bibliomill.sources.scratch import stage

# Maps each status to the name of its count column.
STATUS_COUNT_COLUMNS = {
    "inserted": "inserted",
    "duplicate": "duplicates",
    "invalid": "invalid",
}


def classify_records(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Return each record's ``status``, ``collector`` and ``received_at``, plus a ``reason`` if it is not 'inserted'.

    The result is equivalent to processing records sequentially in ``ingest_seq`` order. Only titles and DOIs go
    through deduplication; abstracts and the other wide columns are not read.
    """
    columns = (
        "ingest_seq",
        "collector",
        "received_at",
        "reject_reason",
        "title",
        doi_or_null().alias("doi"),
    )
    validated = stage(clean_title(validate(raw)).select(*columns), "judged")
    matched = stage(
        match_known_records(validated.df, store, validated.rows), "matched"
    ).df
    validated.discard()
    new_records = matched.filter("reject_reason IS NULL AND known_by IS NULL").select(
        "ingest_seq", "title", "doi"
    )
    deduplicated = keep_first_occurrences(new_records).selectExpr(
        "ingest_seq", "true AS kept"
    )
    return matched.join(deduplicated, "ingest_seq", "left").selectExpr(
        "ingest_seq",
        "collector",
        "received_at",
        "CASE WHEN kept THEN 'inserted' WHEN reject_reason IS NULL THEN 'duplicate' ELSE 'invalid' END AS status",
        "if(kept, NULL, coalesce(reject_reason, 'known_' || known_by, 'repeated_in_batch')) AS reason",
    )


def attach_statuses(raw: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join the ``status`` and ``reason`` from ``classify_records`` onto the unmodified raw records."""
    return raw.join(statuses.select("ingest_seq", "status", "reason"), "ingest_seq")


def preview_ingest(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Dry-run an ingest, returning each record with the status it would get. Nothing is published."""
    return attach_statuses(raw, classify_records(raw, store))


def to_publications(raw: DataFrame) -> DataFrame:
    """Convert accepted raw records to the store schema: clean them, add provenance and fill in placeholder DOIs."""
    return (
        clean_records(raw)
        .transform(add_provenance)
        .transform(fill_local_id)
        .selectExpr(*PUBLICATION_FIELDS)
    )


def ingest_stats(
    statuses: DataFrame, group_by: Sequence[Column | str] = ("collector",)
) -> DataFrame:
    """Compute the ``inserted``, ``duplicates``, ``invalid`` and ``total`` record counts per group."""
    counts = (
        expr(f"count_if(status = '{status}') AS {name}")
        for status, name in STATUS_COUNT_COLUMNS.items()
    )
    return statuses.groupBy(*group_by).agg(*counts, expr("count(*) AS total"))


def ingest_progress(daily_stats: DataFrame) -> DataFrame:
    """Compute daily counts and running totals per collector. The input may have multiple rows per collector and day."""
    cumulative_window = Window.partitionBy("collector").orderBy("received_on")
    return (
        daily_stats.groupBy("collector", "received_on")
        .agg(*(F.sum(name).alias(name) for name in STATUS_COUNT_COLUMNS.values()))
        .withColumns(
            {
                f"total_{name}": F.sum(name).over(cumulative_window)
                for name in STATUS_COUNT_COLUMNS.values()
            }
        )
    )


def find_citation_changes(store: DataFrame, raw: DataFrame) -> DataFrame:
    """Return stored rows whose citation count differs from the latest raw count for their DOI, added as ``latest``.

    Ingestion drops those raw records as duplicates, but their citation counts are newer than the stored ones.
    """
    updates = (
        raw.select(
            "ingest_seq",
            doi_or_null().alias("doi"),
            to_int("citations").alias("citations"),
        )
        .filter("doi IS NOT NULL AND citations >= 0")
        .groupBy("doi")
        .agg(expr("max_by(citations, ingest_seq) AS latest"))
    )
    return skew_join(store, updates, ["doi"], "inner").filter(
        "latest IS DISTINCT FROM citations"
    )
