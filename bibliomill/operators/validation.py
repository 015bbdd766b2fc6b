"""Validation rules for collected records. They check raw values, before any cleaning, and never drop rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, expr, isnull, length, lit, when

from bibliomill.functions.numbers import is_integer, to_int
from bibliomill.functions.text import is_missing

# Validation limits for records entering the store.
MIN_TITLE_LENGTH = 5
MIN_YEAR = 1950
MAX_YEAR = 2030

# Data quality thresholds for flagging stored records.
MAX_PLAUSIBLE_AUTHORS = 50
MIN_ABSTRACT_LENGTH = 50

QUALITY_FLAGS = {
    "country_without_city": "coalesce(country, '') != '' AND coalesce(city, '') = ''",
    "many_authors": f"coalesce(array_size(authors), 0) > {MAX_PLAUSIBLE_AUTHORS}",
    "short_abstract": f"coalesce(length(abstract), 0) < {MIN_ABSTRACT_LENGTH}",
}


def _year_out_of_range() -> Column:
    """Check whether an integer year is out of range. Values that overflow 32 bits count as out of range."""
    return ~coalesce(to_int("year").between(MIN_YEAR, MAX_YEAR), lit(False))


def validate(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason``, the first ingest rule that a record fails, and ``valid``. Year is optional."""
    reason = (
        when(is_missing("title"), "missing_title")
        .when(is_missing("source"), "missing_source")
        .when(length("title") < MIN_TITLE_LENGTH, "short_title")
        .when(is_missing("year"), None)
        .when(~is_integer("year"), "year_not_integer")
        .when(_year_out_of_range(), "year_out_of_range")
    )
    return raw.withColumn("reject_reason", reason).withColumn(
        "valid", isnull("reject_reason")
    )


def validate_strict(raw: DataFrame) -> DataFrame:
    """Add ``message`` and ``valid`` using the strict profile, which requires a year but has no minimum title length."""
    missing_field_errors = (
        when(is_missing(name), f"Missing required field: {name}")
        for name in ("title", "year", "source")
    )
    message = coalesce(
        *missing_field_errors,
        when(~is_integer("year"), concat(lit("Year must be a number, got: "), "year")),
        when(_year_out_of_range(), concat(lit("Invalid year: "), "year")),
    )
    return raw.withColumn("message", message).withColumn("valid", isnull("message"))


def quality_flags(publications: DataFrame) -> DataFrame:
    """Add non-null data quality flags for the location, author list and abstract."""
    return publications.withColumns(
        {name: expr(rule) for name, rule in QUALITY_FLAGS.items()}
    )


def quality_totals(flagged: DataFrame) -> DataFrame:
    """Return one row with the total publication count and the count for each quality flag."""
    return flagged.selectExpr(
        "count(*) AS publications",
        *(f"count_if({name}) AS {name}" for name in QUALITY_FLAGS),
    )
