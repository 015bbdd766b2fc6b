"""Data quality checks for raw collector records and stored publications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from bibliomill.functions.records import (
    LOCAL_ID_PREFIX,
    NO_ABSTRACT,
    UNKNOWN_AUTHOR,
    is_local_id,
)
from bibliomill.operators.cleaning import clean_title
from bibliomill.operators.pairs import explode_pairs
from bibliomill.operators.skew import skew_join
from bibliomill.schemas import PUBLICATION_FIELDS

PROFILED_FIELDS = (
    "title",
    "doi",
    "url",
    "abstract",
    "keyword",
    "keywords",
    "authors",
    "institution",
    "year",
    "journal",
    "issn",
    "quartile",
    "citations",
    "impact_factor",
    "country",
    "city",
    "latitude",
    "longitude",
)

_EMPTY_CONDITIONS = {"string": "{} = ''", "array<string>": "array_size({}) = 0"}
_PLACEHOLDER_CONDITIONS = {
    "doi": f"startswith(doi, '{LOCAL_ID_PREFIX}')",
    "abstract": f"abstract = '{NO_ABSTRACT}'",
    "authors": f"authors = array('{UNKNOWN_AUTHOR}')",
}


def profile_fields(
    store: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Compute null, empty and placeholder counts and the fill rate per source and field, in a single scan."""

    def build_counts_expr(field: str) -> str:
        is_empty = _EMPTY_CONDITIONS.get(PUBLICATION_FIELDS[field], "false").format(
            field
        )
        return f"""struct('{field}' AS field, count_if({field} IS NULL) AS nulls, count_if({is_empty}) AS empties,
                          count_if({_PLACEHOLDER_CONDITIONS.get(field, "false")}) AS placeholders)"""

    return (
        store.groupBy("source")
        .agg(
            expr("count(*) AS documents"),
            expr(f"array({', '.join(map(build_counts_expr, fields))}) AS tallies"),
        )
        .selectExpr("source", "documents", "inline(tallies)")
        .select("source", "field", "documents", "nulls", "empties", "placeholders")
        .selectExpr(
            "*",
            "(documents - nulls - empties - placeholders) / documents AS filled_share",
        )
    )


def find_stored_duplicates(store: DataFrame) -> DataFrame:
    """Find duplicate titles and non-placeholder DOIs in the store, which concurrent collector writes can cause."""
    keys = store.withColumn("doi", when(~is_local_id(), col("doi"))).selectExpr(
        "ingest_seq",
        "source",
        "stack(2, 'title', title, 'doi', doi) AS (key_kind, key_value)",
    )
    return (
        keys.filter("key_value IS NOT NULL")
        .groupBy("key_kind", "key_value")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT source) AS sources"),
            expr("min(ingest_seq) AS first_seq"),
            expr("max(ingest_seq) AS last_seq"),
        )
        .filter("copies > 1")
    )


def source_overlap(raw: DataFrame) -> DataFrame:
    """Count the works (distinct cleaned titles) shared by each pair of sources and compute their Jaccard similarity.

    Works are pre-aggregated by source combination, so pairs are generated from those few combinations rather than
    once per work.
    """
    records = clean_title(raw).filter("source != '' AND title != ''")
    combinations = records.groupBy("title").agg(
        expr("sort_array(collect_set(source)) AS members")
    )
    combinations = combinations.groupBy("members").count()
    work_counts = (
        combinations.selectExpr("explode(members) AS source", "count")
        .groupBy("source")
        .sum("count")
    )
    overlap = (
        explode_pairs(combinations).groupBy("a", "b").agg(expr("sum(count) AS shared"))
    )
    for side in ("a", "b"):
        overlap = skew_join(overlap, work_counts.toDF(side, f"works_{side}"), [side])
    jaccard = "shared / (works_a + works_b - shared) AS jaccard"
    return overlap.selectExpr(
        "a AS source_a", "b AS source_b", "works_a", "works_b", "shared", jaccard
    )
