"""BI-style analytical queries over the star schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from bibliomill.operators.skew import skew_join, top_k_per_group
from bibliomill.warehouse.star import (
    AUTHOR,
    BRIDGE,
    DIMENSIONS,
    FACT,
    FACT_DIMENSIONS,
    GEO,
    Dimension,
    Star,
)

# Additive aggregates over the fact table, which can be rolled up further, and the measures derived from them.
_BASE_AGGREGATES = {
    "publications": "sum(publication_count)",
    "q1_publications": "count_if(quartile = 'Q1')",
    "citations": "sum(citations)",
    "impact_sum": "sum(impact_factor)",
    "impact_count": "count(impact_factor)",
}
MEASURES = {
    "publications": ("publications", ["publications"]),
    "q1_publications": ("q1_publications", ["q1_publications"]),
    "citations": ("citations", ["citations"]),
    "avg_impact_factor": (
        "try_divide(impact_sum, impact_count)",
        ["impact_sum", "impact_count"],
    ),
    "authors": ("coalesce(authors, 0)", ["publications"]),
}


def denormalize_facts(star: Star) -> DataFrame:
    """Join the fact table to its four dimensions.

    Each dimension is deduplicated on its id, which lets Spark eliminate joins to dimensions that a query does not use.
    """
    facts_df = star[FACT]
    for dimension in FACT_DIMENSIONS:
        facts_df = skew_join(
            facts_df,
            star[dimension.table].dropDuplicates([dimension.id]),
            [dimension.id],
        )
    return facts_df


def authorships(star: Star) -> DataFrame:
    """Return the bridge table joined with author names."""
    return skew_join(star[BRIDGE], star[AUTHOR.table], [AUTHOR.id]).select(
        "pub_id", "author", AUTHOR.id
    )


def star_query(
    star: Star,
    by: Sequence[str],
    measures: Sequence[str],
    where: Column | str | None = None,
    cube: bool = False,
) -> DataFrame:
    """Compute the requested ``MEASURES`` over the facts matching ``where``, grouped by fact or dimension columns.

    Grouping by ``author`` joins through the bridge table and credits each author with a fact's full measures. Otherwise
    a fact counts once, however many authors it has. With ``cube``, every combination of grouping columns is returned,
    with null marking a subtotal; subtotals are rolled up from the finest-grained groups rather than from the facts.
    """
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {sorted(MEASURES)}"
        )
    if cube and "author" in by:
        raise ValueError(
            "totals over authors would count a publication once per author"
        )

    def apply_grouping(df: DataFrame):
        return df.cube(*by) if cube else df.groupBy(*by)

    def sum_aggregates(grouped, df: DataFrame) -> DataFrame:
        return grouped.agg(*(F.sum(name).alias(name) for name in df.columns[len(by) :]))

    facts_df = denormalize_facts(star)
    if "author" in by:
        facts_df = skew_join(
            facts_df.join(star[BRIDGE], "pub_id"), star[AUTHOR.table], [AUTHOR.id]
        )
    if where is not None:
        facts_df = facts_df.filter(where)
    agg_names = dict.fromkeys(
        name for measure in measures for name in MEASURES[measure][1]
    )
    totals_df = facts_df.groupBy(*by).agg(
        *(expr(_BASE_AGGREGATES[name]).alias(name) for name in agg_names)
    )
    if cube:
        totals_df = sum_aggregates(apply_grouping(totals_df), totals_df)
    if "authors" in measures:
        author_facts_df = (
            facts_df if "author" in by else facts_df.join(star[BRIDGE], "pub_id")
        )
        author_counts_df = apply_grouping(author_facts_df).agg(
            count_distinct(AUTHOR.id).alias("authors")
        )
        totals_df = totals_df.unionByName(author_counts_df, allowMissingColumns=True)
        totals_df = sum_aggregates(totals_df.groupBy(*by), totals_df)
    return totals_df.selectExpr(
        *by, *(f"{MEASURES[measure][0]} AS {measure}" for measure in measures)
    )


def dashboard_cube(star: Star) -> DataFrame:
    """Compute the dashboard's measures for every combination of its four filters."""
    measures = ["publications", "q1_publications", "citations", "avg_impact_factor"]
    return star_query(
        star, ["year", "country", "keyword", "source"], measures, cube=True
    )


def geo_map(star: Star) -> DataFrame:
    """Return each city's coordinates and its publication, citation and distinct author counts."""
    return star_query(
        star, [*GEO.key, *GEO.attributes], ["publications", "citations", "authors"]
    )


def author_ranking(
    star: Star, by: Sequence[str], where: Column | str | None = None, k: int = 10
) -> DataFrame:
    """Return the ``k`` most cited authors per group, over the facts matching ``where``."""
    totals_df = star_query(
        star, [*by, "author"], ["publications", "citations"], where
    ).fillna({"citations": 0})
    ranked_df = top_k_per_group(
        totals_df, by, [desc("citations"), desc("publications"), "author"], k
    )
    return ranked_df.select(*by, "rank", "author", "publications", "citations")


def member_usage(star: Star, previous: Star) -> DataFrame:
    """Return each dimension member with its ``publications`` count and whether it was ``added`` since ``previous``."""

    def select_members(tables: Star, dimension: Dimension) -> DataFrame:
        return tables[dimension.table].selectExpr(
            f"'{dimension.name}' AS dimension",
            f"string({dimension.key[0]}) AS member",
            "city" if dimension is GEO else "string(NULL) AS city",
            f"{dimension.id} AS member_id",
        )

    current_df, previous_df = (
        reduce(DataFrame.union, (select_members(tables, d) for d in DIMENSIONS))
        for tables in (star, previous)
    )
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.id}" for dimension in FACT_DIMENSIONS
    )
    references_df = star[FACT].selectExpr(
        f"stack({len(FACT_DIMENSIONS)}, {stack_args}) AS (dimension, member_id)"
    )
    references_df = references_df.union(
        star[BRIDGE].selectExpr(f"'{AUTHOR.name}'", AUTHOR.id)
    )
    join_key = ["dimension", "member_id"]
    return (
        current_df.join(
            previous_df.selectExpr(*join_key, "true AS known"), join_key, "left"
        )
        .join(references_df.groupBy(*join_key).count(), join_key, "left")
        .selectExpr(
            *current_df.columns,
            "known IS NULL AS added",
            "coalesce(count, 0) AS publications",
        )
    )
