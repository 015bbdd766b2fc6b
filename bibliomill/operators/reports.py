"""Dashboard reports and exports.

Reports take the output of ``analysis_base``. Each is a single aggregation over a few columns, combined map-side, so
skew towards one country or topic adds no cost. Ties are broken by the grouping keys, so results are deterministic.
Most reports also accept rows pre-aggregated by ``count_cells``, which lets them share one scan.
"""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr

from bibliomill.functions.numbers import to_int
from bibliomill.functions.text import plain_words

IS_BASE_ROW = "year IS NOT NULL AND country IS NOT NULL"

SLIM_COLUMNS = ("title", "year", "country", "city", "keyword", "source")
DETAIL_COLUMNS = (*SLIM_COLUMNS, "authors", "abstract", "doi", "url")
LABORATORY_SUFFIX = " Research Center"

# The grouping sets that ``count_cells`` aggregates by, mapped to the reports that can be derived from each.
REPORTS_BY_GROUPING_SET = {
    ("year", "keyword"): (
        "publications_by_year",
        "publications_by_keyword",
        "temporal_evolution",
    ),
    ("country", "keyword"): ("publications_by_country", "country_keyword_matrix"),
    ("city", "country"): ("publications_by_city", "top_laboratories"),
    ("quartile",): ("quartiles_distribution",),
}
_MEAN_CITATIONS_FROM_CELLS = "try_divide(sum(citations), sum(cited))"

# The ``global_stats`` columns, derived from ``count_cells`` output, where each publication counts once per grouping set.
CELL_STATS_EXPRS = {
    "loaded": f"coalesce(sum(count), 0) div {len(REPORTS_BY_GROUPING_SET)}",
    "total": f"coalesce(sum(if(cell IS NULL, 0, count)), 0) div {len(REPORTS_BY_GROUPING_SET)}",
    "avg_citations": _MEAN_CITATIONS_FROM_CELLS,
    "min_year": "min(if(cell IS NULL, NULL, year))",
    "max_year": "max(if(cell IS NULL, NULL, year))",
}


def _as_int(df: DataFrame, name: str) -> Column:
    return (
        to_int(name) if dict(df.dtypes)[name] == "string" else col(name).try_cast("int")
    )


def analysis_base(publications: DataFrame) -> DataFrame:
    """Return the publications used by the reports and the warehouse: those with a year and a country.

    Year and citations are first cast to integers if the source uses another type.
    """
    columns_to_cast = [
        name
        for name, dtype in publications.dtypes
        if name in ("year", "citations") and dtype != "int"
    ]
    return publications.withColumns(
        {name: _as_int(publications, name) for name in columns_to_cast}
    ).filter(IS_BASE_ROW)


def row_counts(publications: DataFrame) -> DataFrame:
    """Return one row with the number of publications ``loaded`` and the number ``valid`` for reporting."""
    return publications.selectExpr(
        "count(*) AS loaded", f"count_if({IS_BASE_ROW}) AS valid"
    )


def global_stats(publications: DataFrame) -> DataFrame:
    """Return one row with the overall publication count and the base rows' count, mean citations and year range."""
    return publications.selectExpr(
        "count(*) AS loaded",
        f"count_if({IS_BASE_ROW}) AS total",
        f"avg(citations) FILTER (WHERE {IS_BASE_ROW}) AS avg_citations",
        f"min(year) FILTER (WHERE {IS_BASE_ROW}) AS min_year",
        f"max(year) FILTER (WHERE {IS_BASE_ROW}) AS max_year",
    )


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        (F.sum("count") if "cell" in df.columns else F.count("*")).alias("count")
    )


def _count_by_descending(df: DataFrame, *keys: str) -> DataFrame:
    return _count_by(df, *keys).orderBy(desc("count"), *keys)


def publications_by_year(base: DataFrame) -> DataFrame:
    """Return the publication count and mean citations per year."""
    count, mean = (
        ("sum(count)", _MEAN_CITATIONS_FROM_CELLS)
        if "cell" in base.columns
        else ("count(*)", "avg(citations)")
    )
    return (
        base.groupBy("year")
        .agg(expr(f"{count} AS count"), expr(f"{mean} AS avg_citations"))
        .orderBy("year")
    )


def publications_by_country(base: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by publication count."""
    return _count_by_descending(base, "country").limit(k)


def publications_by_keyword(base: DataFrame) -> DataFrame:
    """Count publications per search keyword, in descending order of count."""
    return _count_by_descending(base, "keyword")


def publications_by_city(base: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by publication count. Same-named cities in different countries count separately."""
    return _count_by_descending(base, "city", "country").limit(k)


def top_keywords(base: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most frequent plain words in titles. Stop words are not removed."""
    return _count_by_descending(
        base.select(explode(plain_words("title")).alias("word")), "word"
    ).limit(k)


def country_keyword_matrix(base: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` (country, keyword) pairs by publication count, one row per pair."""
    return _count_by_descending(base, "country", "keyword").limit(k)


def temporal_evolution(base: DataFrame) -> DataFrame:
    """Count publications per year and keyword. Gaps are not filled."""
    return _count_by(base, "year", "keyword").orderBy("year", "keyword")


def quartiles_distribution(base: DataFrame) -> DataFrame:
    """Count publications per stored quartile, with nulls as a separate group."""
    return _count_by(base, "quartile").orderBy("quartile")


def top_authors(base: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent authors. All entries count, including placeholders and duplicates in a list."""
    authors = base.selectExpr("explode(authors) AS author")
    return (
        _count_by_descending(authors, "author")
        .limit(k)
        .withColumnRenamed("count", "publications")
    )


def top_laboratories(base: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` laboratories by publication count, using the city as a proxy for the laboratory."""
    return publications_by_city(base, k).selectExpr(
        f"city || '{LABORATORY_SUFFIX}' laboratory", "count publications"
    )


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "publications_by_year": publications_by_year,
    "publications_by_country": publications_by_country,
    "publications_by_keyword": publications_by_keyword,
    "publications_by_city": publications_by_city,
    "top_keywords": top_keywords,
    "country_keyword_matrix": country_keyword_matrix,
    "temporal_evolution": temporal_evolution,
    "quartiles_distribution": quartiles_distribution,
    "top_authors": top_authors,
    "top_laboratories": top_laboratories,
}


def count_cells(publications: DataFrame) -> DataFrame:
    """Aggregate counts and citations for all grouping sets in one scan. ``cell`` is the set index (base rows only)."""
    df = publications.withColumn("is_base", expr(IS_BASE_ROW))
    keys = dict.fromkeys(chain(*REPORTS_BY_GROUPING_SET))
    when_clauses = (
        f"WHEN {' + '.join(f'grouping({key})' for key in columns)} = 0 THEN {i}"
        for i, columns in enumerate(REPORTS_BY_GROUPING_SET)
    )
    return df.groupingSets(
        [("is_base", *columns) for columns in REPORTS_BY_GROUPING_SET], "is_base", *keys
    ).agg(
        expr(f"CASE WHEN NOT is_base THEN NULL {' '.join(when_clauses)} END AS cell"),
        expr("count(*) AS count"),
        expr("count(if(is_base, citations, NULL)) AS cited"),
        expr("sum(if(is_base, citations, NULL)) AS citations"),
    )


def build_all_reports(base: DataFrame, aggregates: DataFrame) -> dict[str, DataFrame]:
    """Build all reports, keyed by name. Word and author reports read ``base``; the rest use ``count_cells`` output."""
    report_inputs = {
        name: aggregates.filter(f"cell = {i}")
        for i, names in enumerate(REPORTS_BY_GROUPING_SET.values())
        for name in names
    }
    return {
        name: report(report_inputs.get(name, base)) for name, report in REPORTS.items()
    }


def global_data(base: DataFrame) -> DataFrame:
    """Select the detail columns used by the dashboard and the export-based warehouse load."""
    return base.selectExpr(*DETAIL_COLUMNS)


def resolve_year(collection: DataFrame) -> DataFrame:
    """Cast ``year`` to an integer, deriving it from the legacy ``date_pub`` if there is no ``year`` column."""
    return collection.withColumn(
        "year",
        _as_int(collection, "year" if "year" in collection.columns else "date_pub"),
    )


def global_data_slim(collection: DataFrame, keyword: str | None = None) -> DataFrame:
    """Select the dashboard's filter columns from a current or legacy collection, optionally for one keyword."""
    df = analysis_base(resolve_year(collection)).selectExpr(*SLIM_COLUMNS)
    return df if keyword is None else df.filter(col("keyword") == keyword)
