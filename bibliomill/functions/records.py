"""Placeholder values in publication records, and column expressions that handle them."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    startswith,
    translate,
)

# Placeholders that collectors and the ingest job write for a missing DOI, author list or abstract.
LOCAL_ID_PREFIX = "local:"
UNKNOWN_AUTHOR = "Unknown"
NO_ABSTRACT = "No abstract available"

QUARTILES = ("Q1", "Q2", "Q3", "Q4")


def is_local_id() -> Column:
    """Check whether ``doi`` is a placeholder ID generated during ingestion."""
    return startswith("doi", lit(LOCAL_ID_PREFIX))


def doi_or_null() -> Column:
    """Return ``doi``, or null if it is empty or a placeholder."""
    return expr(
        f"CASE WHEN doi != '' AND NOT startswith(doi, '{LOCAL_ID_PREFIX}') THEN doi END"
    )


def fold_doi(doi: Column | str) -> Column:
    """Lowercase a DOI for comparison. DOIs are case-insensitive for ASCII letters only."""
    return translate(doi, string.ascii_uppercase, string.ascii_lowercase)


def known_authors() -> Column:
    """Return the distinct ``authors``, excluding null, empty and placeholder names. The array is never null."""
    return expr(
        f"array_except(coalesce(authors, array()), array(NULL, '', '{UNKNOWN_AUTHOR}'))"
    )


def title_and_abstract() -> Column:
    """Concatenate the title and abstract, omitting the placeholder for a missing abstract."""
    return concat_ws(" ", "title", nullif("abstract", lit(NO_ABSTRACT)))


def scraped_since(cutoff: str) -> Column:
    """Check whether a row was scraped at or after a UTC date or timestamp, such as '2026-06-01'."""
    return col("scraped_at") >= lit(cutoff).cast("timestamp_ntz")
