"""Parse a preprint site's search result pages into publication records."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    equal_null,
    expr,
    get,
    isnull,
    lit,
    regexp_substr,
    size,
    when,
)

from bibliomill.functions.records import NO_ABSTRACT, UNKNOWN_AUTHOR
from bibliomill.functions.text import (
    to_absolute_url,
    empty_to_null,
    squeeze,
    strip,
    strip_entries,
)
from bibliomill.operators.pages import extract_items
from bibliomill.tasks.markup import Extractor

# HTML tags and CSS classes that identify a search result and its fields on the preprint site.
RESULT_SELECTOR = ("li", "arxiv-result")
TITLE_SELECTOR = ("p", "title", "is-5")
DATE_SELECTOR = ("p", "is-size-7")
RESULT_EXTRACTORS = {
    "title_texts": Extractor("own_texts", TITLE_SELECTOR),
    "full_titles": Extractor("full_text", TITLE_SELECTOR),
    "date_texts": Extractor("own_texts", DATE_SELECTOR),
    "full_dates": Extractor("full_text", DATE_SELECTOR),
    "author_texts": Extractor("own_texts", ("a",), inside=("p", "authors")),
    "full_abstract_texts": Extractor("own_texts", ("span", "abstract-full")),
    "short_abstract_texts": Extractor("own_texts", ("span", "abstract-short")),
    "hrefs": Extractor("href", ("a",), inside=("p", "list-title")),
}

# Spark cannot push column pruning into a Python task, so each caller lists the fields it needs.
COUNT_FIELDS = ("title_texts", "date_texts")
CANDIDATE_FIELDS = (*COUNT_FIELDS, "hrefs")
RECORD_FIELDS = (
    *CANDIDATE_FIELDS,
    "author_texts",
    "full_abstract_texts",
    "short_abstract_texts",
)
FULL_TITLE_FIELDS = (*CANDIDATE_FIELDS, "full_titles", "full_dates")

# Patterns for the year in a result's date line and the preprint identifier in its link.
YEAR_PATTERN = "(?:19|20)[0-9]{2}"
IDENTIFIER_PATTERN = r"[0-9]{4}\.[0-9]{4,5}"


@dataclass(frozen=True)
class ListingSite:
    """Configuration and crawl limits for a preprint site.

    By default only an element's direct text nodes are extracted, so search highlighting truncates titles and drops
    words from abstracts. Set ``inline_text`` to include the text inside inline markup.
    """

    url: str
    doi_prefix: str
    source: str
    journal: str
    collector: str = "preprints"
    first_year: int = 2015
    last_year: int = 2026
    default_year: int = 2024
    page_size: int = 50
    max_offset: int = 350
    inline_text: bool = False


def parse_listings(
    pages: DataFrame, site: ListingSite, fields: Iterable[str] = RECORD_FIELDS
) -> DataFrame:
    """Replace ``html`` with ``results``: each search result's raw ``fields``, as defined in ``RESULT_EXTRACTORS``."""
    extractors = {name: RESULT_EXTRACTORS[name] for name in fields}
    if site.inline_text:
        extractors |= {
            name: spec._replace(take="full_text")
            for name, spec in extractors.items()
            if spec.take == "own_texts"
        }
    return extract_items(pages.drop("url"), "results", RESULT_SELECTOR, extractors)


def _extract_year(date_texts: Column | str, site: ListingSite) -> Column:
    year_text = regexp_substr(get(date_texts, 0), lit(YEAR_PATTERN))
    return coalesce(year_text.cast("int"), lit(site.default_year))


def _extract_title(title_texts: Column | str) -> Column:
    return empty_to_null(strip(get(title_texts, 0)))


def skip_reason(
    title_texts: Column | str, date_texts: Column | str, site: ListingSite
) -> Column:
    """Return the reason a search result is skipped, or null if it is collected."""
    in_range = _extract_year(date_texts, site).between(site.first_year, site.last_year)
    return when(isnull(_extract_title(title_texts)), "no_title").when(
        ~in_range, "year_out_of_range"
    )


def extract_listing(listings: DataFrame) -> DataFrame:
    """Explode ``parse_listings`` output to one row per result, with ``position``, raw text, ``title`` and ``href``."""
    page_columns = [name for name in listings.columns if name != "results"]
    return (
        listings.selectExpr(*page_columns, "posexplode(results) AS (index, result)")
        .selectExpr(*page_columns, "index + 1 AS position", "result.*")
        .withColumns({"title": _extract_title("title_texts"), "href": get("hrefs", 0)})
    )


def extract_year(results: DataFrame, site: ListingSite) -> DataFrame:
    """Add ``year``, parsed from the date line or set to the site's default, and ``skip_reason``."""
    return results.withColumns(
        {
            "year": _extract_year("date_texts", site),
            "skip_reason": skip_reason("title_texts", "date_texts", site),
        }
    )


def extract_authors(results: DataFrame) -> DataFrame:
    """Add ``authors``: the names in listed order, or a placeholder if there are none."""
    names = strip_entries("author_texts")
    return results.withColumn(
        "authors", when(size(names) > 0, names).otherwise(lit([UNKNOWN_AUTHOR]))
    )


def extract_abstract(results: DataFrame) -> DataFrame:
    """Add ``abstract``, preferring the full abstract (even if blank), then the short one, then a placeholder."""
    text = expr(
        """CASE WHEN size(full_abstract_texts) > 0 THEN array_join(full_abstract_texts, ' ')
                WHEN size(short_abstract_texts) > 0 THEN array_join(short_abstract_texts, ' ') END"""
    )
    return results.withColumn("abstract", coalesce(strip(text), lit(NO_ABSTRACT)))


def derive_identifiers(results: DataFrame, site: ListingSite) -> DataFrame:
    """Add a version-independent ``doi`` and ``url`` for each preprint. Old-style links get a null DOI."""
    identifier = regexp_substr("href", lit(IDENTIFIER_PATTERN))
    canonical_url = concat(lit(f"{site.url}/abs/"), identifier)
    return results.withColumns(
        {
            "doi": concat(lit(site.doi_prefix), identifier),
            "url": coalesce(
                canonical_url, to_absolute_url(empty_to_null("href"), site.url)
            ),
        }
    )


def tag_source(results: DataFrame, site: ListingSite) -> DataFrame:
    """Add constant columns: the site's source and journal, a null quartile and zero citations."""
    return results.withColumns(
        {
            "source": lit(site.source),
            "journal": lit(site.journal),
            "quartile": lit(None).cast("string"),
            "citations": lit(0),
        }
    )


def build_listing_records(listings: DataFrame, site: ListingSite) -> DataFrame:
    """Build one publication record for each search result that is not skipped."""
    return (
        extract_listing(listings)
        .transform(extract_year, site)
        .filter("skip_reason IS NULL")
        .transform(extract_authors)
        .transform(extract_abstract)
        .transform(derive_identifiers, site)
        .transform(tag_source, site)
        .select(
            "page_id",
            "position",
            "crawl_id",
            "fetched_at",
            "title",
            "year",
            "authors",
            "abstract",
            "doi",
            "url",
            "keyword",
            "source",
            "journal",
            "quartile",
            "citations",
        )
    )


def full_titles(results: DataFrame, site: ListingSite) -> DataFrame:
    """Re-extract title and year, including text inside inline markup. ``repaired`` flags changed titles."""
    title = empty_to_null(squeeze(get("full_titles", 0)))
    return results.select(
        "page_id",
        "position",
        title.alias("title"),
        _extract_year("full_dates", site).alias("year"),
        (~equal_null(title, squeeze(results["title"]))).alias("repaired"),
    )
