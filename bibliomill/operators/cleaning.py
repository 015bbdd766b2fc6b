"""Cleaning and casting of raw records to the store schema. All steps are projections that Spark fuses with the scan."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    translate,
    when,
)

from bibliomill.functions.json_values import parse_json_string_array
from bibliomill.functions.numbers import to_double, to_int
from bibliomill.functions.records import LOCAL_ID_PREFIX, QUARTILES
from bibliomill.functions.text import (
    empty_to_null,
    is_missing,
    squeeze,
    strip,
    strip_entries,
)

MAX_ABSTRACT_LENGTH = 5000


def clean_title(records: DataFrame) -> DataFrame:
    """Collapse whitespace in the title. The normalised title is used as a deduplication key."""
    return records.withColumn("title", squeeze("title"))


def clean_abstract(
    records: DataFrame, max_length: int = MAX_ABSTRACT_LENGTH
) -> DataFrame:
    """Collapse whitespace in the abstract. If it still exceeds the store's length limit, truncate it and add '...'."""
    truncate_expr = f"if(length(abstract) > {max_length:d}, left(abstract, {max_length:d}) || '...', abstract)"
    return records.withColumn("abstract", squeeze("abstract")).withColumn(
        "abstract", expr(truncate_expr)
    )


def _parse_authors() -> Column:
    return strip_entries(parse_json_string_array("authors"))


def clean_authors(records: DataFrame) -> DataFrame:
    """Parse authors as a JSON array. Any other text is treated as a single name, since names can contain commas."""
    single_name = when(~is_missing("authors"), array(strip("authors")))
    return records.withColumn("authors", coalesce(_parse_authors(), single_name))


def clean_quartile(records: DataFrame) -> DataFrame:
    """Normalise Q1 to Q4 to upper case; any other value becomes null."""
    quartile = translate("quartile", "q", "Q")
    return records.withColumn("quartile", when(quartile.isin(*QUARTILES), quartile))


def clean_year(records: DataFrame) -> DataFrame:
    """Parse the year as an integer; invalid values become null."""
    return records.withColumn("year", to_int("year"))


def clean_citations(records: DataFrame) -> DataFrame:
    """Parse the citation count as an integer; missing or invalid values become 0."""
    return records.withColumn("citations", coalesce(to_int("citations"), lit(0)))


def clean_coordinates(records: DataFrame) -> DataFrame:
    """Parse latitude and longitude independently as doubles; invalid values become null. Ranges are not checked."""
    return records.withColumns(
        {"latitude": to_double("latitude"), "longitude": to_double("longitude")}
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Apply the full cleaning profile used during ingestion."""
    return (
        raw.transform(clean_title)
        .transform(clean_abstract)
        .transform(clean_authors)
        .transform(clean_quartile)
        .transform(clean_year)
        .transform(clean_citations)
        .transform(clean_coordinates)
    )


def clean_light(raw: DataFrame) -> DataFrame:
    """Apply the light cleaning profile, which preserves inner whitespace and leaves missing citation counts null.

    Author values that are not a JSON array are kept unchanged in ``authors_text``.
    """
    cleaned_columns = {
        "title": strip("title"),
        "authors": _parse_authors(),
        "authors_text": col("authors"),
        "citations": when(
            ~is_missing("citations"), coalesce(to_int("citations"), lit(0))
        ),
    }
    return (
        raw.withColumns(cleaned_columns)
        .withColumn("authors_text", expr("if(authors IS NULL, authors_text, NULL)"))
        .transform(clean_quartile)
        .transform(clean_year)
    )


def add_provenance(
    records: DataFrame, collector: str | None = None, at: datetime | None = None
) -> DataFrame:
    """Add ``spider_name`` and ``scraped_at`` (UTC), defaulting to each record's ``collector`` and ``received_at``."""
    return records.withColumns(
        {
            "scraped_at": (
                col("received_at")
                if at is None
                else lit(at.isoformat()).cast("timestamp_ntz")
            ),
            "spider_name": col("collector") if collector is None else lit(collector),
        }
    )


def fill_local_id(records: DataFrame) -> DataFrame:
    """Fill missing DOIs with a deterministic placeholder ID hashed from the cleaned title."""
    local_id = concat(lit(LOCAL_ID_PREFIX), md5("title"))
    return records.withColumn("doi", coalesce(empty_to_null("doi"), local_id))
