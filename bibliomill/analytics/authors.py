"""Author metrics and co-authorship graphs. Names are matched exactly; see ``models.persons`` for entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from bibliomill.functions.records import known_authors
from bibliomill.graph.communities import communities
from bibliomill.graph.components import connected_components
from bibliomill.graph.distances import compute_shortest_distances
from bibliomill.operators.pairs import find_repeated_pairs
from bibliomill.sources.scratch import stage


def _with_author_lists(publications: DataFrame) -> DataFrame:
    return publications.withColumn("members", known_authors())


def author_profiles(publications: DataFrame) -> DataFrame:
    """Compute each author's output, ``fractional`` credit, active years, citations, ``h_index`` and ``main_keyword``.

    Publications are pre-aggregated by author, topic and citation count, so the window functions run over a small
    histogram even for prolific authors. The h-index is the maximum of min(c, publications with at least c citations).
    """
    histogram = (
        _with_author_lists(publications)
        .selectExpr(
            "*", "1 / size(members) AS credit", "greatest(citations, 0) AS cited"
        )
        .filter("size(members) > 0")
        .selectExpr("explode(members) AS author", "keyword", "cited", "credit", "year")
        .groupBy("author", "keyword", "cited")
        .agg(
            *map(
                expr,
                (
                    "count(*) rows",
                    "sum(credit) credit",
                    "min(year) first_year",
                    "max(year) last_year",
                ),
            )
        )
    )
    return (
        histogram.selectExpr(
            "*",
            "sum(rows) OVER (PARTITION BY author ORDER BY cited DESC) AS cited_as_often",
            "sum(rows) OVER (PARTITION BY author ORDER BY keyword RANGE CURRENT ROW) AS on_topic",
        )
        .groupBy("author")
        .agg(
            expr("sum(rows) AS publications"),
            expr("sum(credit) AS fractional"),
            expr("min(first_year) AS first_year"),
            expr("max(last_year) AS last_year"),
            expr("sum(rows * cited) AS citations"),
            expr("int(max(least(cited, cited_as_often))) AS h_index"),
            expr(
                "min(if(keyword IS NULL, NULL, struct(-on_topic, keyword))).keyword AS main_keyword"
            ),
        )
    )


def coauthor_pairs(publications: DataFrame) -> DataFrame:
    """Find author pairs with at least two ``joint`` publications. Larger teams contribute less to ``strength``."""
    return find_repeated_pairs(_with_author_lists(publications)).selectExpr(
        "a AS author_a",
        "b AS author_b",
        "together AS joint",
        "strength",
        "first_year",
        "last_year",
    )


def find_coauthor_components(publications: DataFrame) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph.

    Linking a publication's authors to the name that sorts first gives the same components as linking every pair.
    """
    edges = (
        _with_author_lists(publications)
        .selectExpr("members", "array_min(members) AS b")
        .selectExpr("explode(members) a", "b")
    )
    return connected_components(edges).withColumnRenamed("node", "author")


def detect_coauthor_communities(publications: DataFrame) -> DataFrame:
    """Detect communities in the weighted graph of repeat co-authors."""
    edges = find_repeated_pairs(_with_author_lists(publications)).selectExpr(
        "a", "b", "strength AS weight"
    )
    return communities(edges).withColumnRenamed("node", "author")


def compute_collaboration_distance(
    publications: DataFrame, origin: str | None = None
) -> DataFrame:
    """Compute each author's shortest co-authorship distance from ``origin``, or null if unreachable.

    ``origin`` defaults to the author with the most publications.
    """
    memberships = _with_author_lists(publications).selectExpr(
        "ingest_seq AS team", "explode(members) AS member"
    )
    most_prolific = expr("min(struct(-count, member)).member")
    authors = stage(
        memberships.groupBy("member").count(), "authors", most_prolific=most_prolific
    )
    origin_col = lit(origin or authors.totals["most_prolific"]).cast("string")
    distances = compute_shortest_distances(
        memberships, authors.df.filter(col("member") == origin_col)
    )
    return authors.df.join(distances, "member", "left").select(
        col("member").alias("author"), origin_col.alias("origin"), "distance"
    )
