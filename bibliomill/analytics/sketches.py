"""Approximate aggregations using bounded-size, mergeable sketches that tasks build independently."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from bibliomill.functions.records import known_authors, title_and_abstract
from bibliomill.functions.text import plain_words

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8 %.
AUTHOR_SKETCH_BITS = 14

# Number of intermediate groups in which per-task word sketches are merged before the final merge.
_MERGE_GROUPS = 256


def build_author_sketches(publications: DataFrame) -> DataFrame:
    """Build an HLL author ``sketch`` per topic and year, and count the ``publications`` that have a known author."""
    return (
        publications.filter("keyword IS NOT NULL")
        .select("keyword", "year", posexplode(known_authors()).alias("index", "author"))
        .groupBy("keyword", "year")
        .agg(
            expr("count_if(index = 0) AS publications"),
            hll_sketch_agg("author", AUTHOR_SKETCH_BITS).alias("sketch"),
        )
    )


def merge_author_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge ``build_author_sketches`` results from several loads without double-counting authors."""
    grouped = reduce(DataFrame.unionByName, sketches).groupBy("keyword", "year")
    return grouped.agg(
        F.sum("publications").alias("publications"),
        hll_union_agg("sketch").alias("sketch"),
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` per topic and year, per topic, per year and overall. Null keys mark totals."""
    return sketches.cube("keyword", "year").agg(
        F.sum("publications").alias("publications"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
    )


def compute_citation_quantiles(
    publications: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute citation count percentiles per topic, by default ``p50``, ``p90`` and ``p99``.

    Citation counts have low cardinality, so this uses a histogram. It is smaller than a quantile sketch per task, is
    merged in parallel even for a dominant topic, and gives exact results.
    """
    percentile_exprs = (
        expr(f"min(citations) FILTER (WHERE 100 * up_to >= {p:d} * total) AS p{p:d}")
        for p in percentiles
    )
    return (
        publications.filter("citations IS NOT NULL")
        .groupBy("keyword", "citations")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY keyword ORDER BY citations) AS up_to",
            "sum(count) OVER (PARTITION BY keyword) AS total",
        )
        .groupBy("keyword")
        .agg(F.sum("count").alias("publications"), *percentile_exprs)
    )


def find_frequent_words(
    publications: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find words that make up at least ``min_share`` of the ``plain_words`` in titles and abstracts, in one pass.

    The error in ``occurrences`` is less than ``tolerance`` times the total word count, and no word with a share below
    ``min_share - tolerance`` is returned. No task holds counts for the whole vocabulary.
    """
    # A frequent-items sketch of n items has an error of at most 3.5 / n of the total; size it for half the tolerance.
    max_items_tracked = round(3.5 / (tolerance / 2))
    threshold = min_share - tolerance / 2
    partial_sketches = (
        publications.select(explode(plain_words(title_and_abstract())).alias("word"))
        .groupBy(expr(f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global merge would fail on it.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {int(1 / (min_share - tolerance)) + 1}))",
        )
        .filter(f"count >= {threshold}D * total")
        .selectExpr("item AS word", "count AS occurrences")
    )
