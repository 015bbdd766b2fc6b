"""Topic analytics: growth, specialisation by country and keyword trends.

Each job first aggregates publications into counts. Window functions run over those aggregates, whose size depends on
the number of years, topics and countries rather than on the size of the store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    desc,
    explode,
    expr,
    lower,
    struct,
    transform,
)

from bibliomill.functions.text import plain_words, strip_entries
from bibliomill.operators.pairs import find_repeated_pairs
from bibliomill.operators.skew import skew_join, top_k_per_group
from bibliomill.sources.scratch import stage


def topic_growth(publications: DataFrame) -> DataFrame:
    """Compute each topic's ``count``, ``share``, ``growth`` and ``cumulative`` count for every year in the data."""
    counts = (
        publications.filter("keyword IS NOT NULL").groupBy("keyword", "year").count()
    )
    yearly_totals = (
        counts.groupBy("year")
        .agg(F.sum("count").alias("total"))
        .agg(collect_list(struct("year", "total")))
    )
    return (
        counts.groupBy("keyword")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(bigint(year), count))) AS counts"
            )
        )
        .withColumn("years", yearly_totals.scalar())
        .selectExpr("keyword", "counts", "inline(years)")
        .selectExpr("*", "coalesce(counts[year], 0) AS count")
        .selectExpr(
            "keyword",
            "year",
            "count",
            "count / total AS share",
            "count / counts[year - 1L] - 1 AS growth",
            "sum(count) OVER (PARTITION BY keyword ORDER BY year) AS cumulative",
        )
    )


def compute_country_specialisation(publications: DataFrame) -> DataFrame:
    """Compute each topic's ``share`` of a country's output and its ratio to the global share (``specialisation``)."""
    counts = (
        publications.filter("keyword IS NOT NULL").groupBy("country", "keyword").count()
    )
    return (
        counts.withColumn("world", counts.agg(F.sum("count")).scalar())
        .selectExpr(
            "*",
            "count / sum(count) OVER (PARTITION BY country) AS share",
            "sum(count) OVER (PARTITION BY keyword) / world AS world_share",
        )
        .selectExpr(
            "country",
            "keyword",
            "count",
            "share",
            "share / world_share AS specialisation",
        )
    )


def top_cited_per_topic_year(publications: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most cited publications per topic and year."""
    cited = publications.filter("citations IS NOT NULL")
    ranked = top_k_per_group(
        cited, ["keyword", "year"], [desc("citations"), "ingest_seq"], k
    )
    return ranked.select("keyword", "year", "rank", "ingest_seq", "title", "citations")


def find_emerging_title_words(
    publications: DataFrame, k: int = 10, min_titles: int = 5
) -> DataFrame:
    """Find the ``k`` words per year with the highest year-over-year growth in title count.

    Each count is emitted for both its own year and the next, which avoids a self-join.
    """
    title_words = publications.select(
        "year", explode(array_distinct(plain_words("title"))).alias("word")
    )
    trending_words = (
        title_words.groupBy("year", "word")
        .count()
        .selectExpr(
            "word",
            "stack(2, bigint(year), count, 0L, year + 1L, 0L, count) AS (year, titles, previous)",
        )
        .groupBy("year", "word")
        .agg(expr("sum(titles) AS titles"), expr("sum(previous) AS previous"))
        .filter(f"titles >= {min_titles:d} AND titles > previous")
        .selectExpr("*", "(titles + 1) / (previous + 1) AS rise")
    )
    ranked = top_k_per_group(
        trending_words, ["year"], [desc("rise"), desc("titles"), "word"], k
    )
    return ranked.selectExpr(
        "int(year) AS year", "rank", "word", "titles", "previous", "rise"
    )


def compute_keyword_cooccurrence(publications: DataFrame) -> DataFrame:
    """Count pairs of ``keywords`` that co-occur in at least two publications. ``lift`` is 1 for independent terms."""
    terms = array_distinct(transform(strip_entries("keywords"), lower))
    term_lists = stage(
        publications.filter("size(keywords) > 0").select(
            "ingest_seq", "year", terms.alias("members")
        ),
        "terms",
        with_terms=expr("count_if(size(members) > 0)"),
    )
    counts = (
        term_lists.df.selectExpr("explode(members) AS term").groupBy("term").count()
    )
    pairs = find_repeated_pairs(term_lists.df)
    for side in ("a", "b"):
        pairs = skew_join(pairs, counts.toDF(side, f"count_{side}"), [side])
    lift = f"double(together) * {term_lists.totals['with_terms']} / (double(count_a) * count_b) AS lift"
    return pairs.selectExpr(
        "a AS term_a", "b AS term_b", "together", "count_a", "count_b", lift
    )


def forecast_topic_output(
    publications: DataFrame, first_year: int = 2015, last_year: int = 2025
) -> DataFrame:
    """Fit a least-squares line to each topic's yearly output and return its ``slope`` and next-year ``forecast``.

    The fit needs only a topic's publication count and the sum of its publication years, so years without publications
    count as 0 with no gap filling.
    """
    num_years = last_year - first_year + 1
    if num_years < 2:
        raise ValueError("a trend needs at least two years")
    mean_year = (first_year + last_year) / 2
    sum_sq_deviations = num_years * (num_years**2 - 1) / 12
    return (
        publications.filter(
            f"keyword IS NOT NULL AND year BETWEEN {first_year:d} AND {last_year:d}"
        )
        .groupBy("keyword")
        .agg(
            expr("count(*) AS publications"),
            expr(f"sum(year - {mean_year}D) / {sum_sq_deviations}D AS trend"),
        )
        .selectExpr(
            "keyword",
            "publications",
            "round(trend, 6) AS slope",
            f"round(greatest(0D, publications / {num_years} + trend * {last_year + 1 - mean_year}D), 6) AS forecast",
        )
    )
