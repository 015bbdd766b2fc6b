"""Citation metrics based on source-reported counts and on the cited DOIs in the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    min_by,
    size,
    transform,
    xxhash64,
)

from bibliomill.functions.records import fold_doi, is_local_id, known_authors
from bibliomill.graph.pagerank import pagerank
from bibliomill.operators.skew import skew_join
from bibliomill.sources.scratch import stage


def resolve_cited_dois(publications: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per publication (``source``) and distinct cited DOI, with the matching ``target``, if any.

    The given attributes of both publications are included as ``source_NAME`` and ``target_NAME``. This saves callers
    a second join on the target, where highly cited publications are hot keys.
    """
    targets = (
        publications.filter(~is_local_id())
        .groupBy(fold_doi("doi").alias("cited_doi"))
        .agg(
            F.min("ingest_seq").alias("target"),
            *(min_by(a, "ingest_seq").alias(f"target_{a}") for a in attributes),
        )
    )
    references = publications.select(
        col("ingest_seq").alias("source"),
        explode(array_distinct(transform("cited_dois", fold_doi))).alias("cited_doi"),
        *(col(name).alias(f"source_{name}") for name in attributes),
    )
    return skew_join(references.filter("cited_doi IS NOT NULL"), targets, ["cited_doi"])


def build_citation_edges(publications: DataFrame, *attributes: str) -> DataFrame:
    """Return the rows of ``resolve_cited_dois`` whose target is a different publication in the store."""
    return resolve_cited_dois(publications, *attributes).filter("source != target")


def _find_self_citations(edges: DataFrame, author_lists: DataFrame) -> DataFrame:
    """Find edges whose source and target share an author. Only the shorter author list is shuffled with each edge."""
    source_is_smaller = "source_team_size <= target_team_size"
    candidates = edges.filter(
        "source_team_size > 0 AND target_team_size > 0"
    ).selectExpr(
        "target",
        f"if({source_is_smaller}, source, target) smaller",
        f"if({source_is_smaller}, target, source) larger",
    )
    for side in ("smaller", "larger"):
        candidates = skew_join(
            candidates, author_lists.toDF(side, f"{side}_team"), [side], "inner"
        )
    return candidates.filter("arrays_overlap(smaller_team, larger_team)")


def resolve_citations(publications: DataFrame) -> DataFrame:
    """Count each publication's outgoing, unresolved and incoming citations, and its incoming author self-citations."""
    references = stage(
        resolve_cited_dois(
            publications.withColumn("team_size", size(known_authors())), "team_size"
        ),
        "cited",
    ).df
    citation_flags = references.selectExpr(
        """stack(2, source, source != target, target IS NULL AND cited_doi != '', false,
                    nullif(target, source), false, false, true) AS (ingest_seq, cites, unresolved, cited_by)"""
    )
    author_lists = publications.select(
        "ingest_seq", transform(known_authors(), lambda name: xxhash64(name))
    )
    self_citations = _find_self_citations(
        references.filter("source != target"), author_lists
    ).selectExpr("target ingest_seq", "true self_cited_by")
    return (
        citation_flags.filter("ingest_seq IS NOT NULL")
        .unionByName(self_citations, allowMissingColumns=True)
        .unionByName(publications.select("ingest_seq"), allowMissingColumns=True)
        .groupBy("ingest_seq")
        .agg(
            *(
                count_if(name).alias(name)
                for name in (*citation_flags.columns[1:], "self_cited_by")
            )
        )
    )


def citation_pagerank(
    publications: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each publication's PageRank ``score`` in the citation graph."""
    nodes = publications.selectExpr("ingest_seq AS node")
    return pagerank(
        nodes, build_citation_edges(publications), iterations, damping
    ).withColumnRenamed("node", "ingest_seq")


def journal_citation_impact(publications: DataFrame) -> DataFrame:
    """Compute each journal's two-year ``impact`` factor per year, and its ``quartile`` among that year's journals."""
    citable_items = publications.selectExpr(
        "issn", "explode(array(year + 1L, year + 2L)) AS year", "true AS is_citable"
    )
    citations = (
        build_citation_edges(publications, "issn", "year")
        .filter("bigint(source_year) - target_year IN (1, 2)")
        .selectExpr("target_issn", "bigint(source_year)", "false")
    )
    zero_based_rank = "rank() OVER (PARTITION BY year ORDER BY impact DESC) - 1"
    return (
        citable_items.union(citations)
        .filter("issn IS NOT NULL AND year IS NOT NULL")
        .groupBy("issn", "year")
        .agg(
            expr("count_if(is_citable) AS citable"),
            expr("count_if(NOT is_citable) AS cites"),
        )
        .join(publications.selectExpr("bigint(year) AS year").distinct(), "year")
        .selectExpr(
            "issn", "int(year) AS year", "citable", "cites", "cites / citable AS impact"
        )
        .selectExpr(
            "*",
            f"'Q' || (1 + 4L * ({zero_based_rank}) div count(*) OVER (PARTITION BY year)) AS quartile",
        )
    )


def institution_impact(publications: DataFrame) -> DataFrame:
    """Compute each institution's citation impact, normalised by peer group (same topic and year).

    A publication is ``highly_cited`` if at most 10% of its peer group have at least as many citations. Ranking uses a
    histogram of citation counts, so a dominant topic's window partition has a few thousand rows instead of millions.
    """
    histogram_keys = ["keyword", "year", "citations"]
    counts = (
        publications.filter("citations >= 0")
        .groupBy(*histogram_keys, "institution", "country")
        .count()
    )
    peer_window = "PARTITION BY keyword, year"
    peer_metrics = (
        counts.groupBy(*histogram_keys)
        .agg(F.sum("count").alias("rows"))
        .selectExpr(
            *histogram_keys,
            f"try_divide(citations, sum(rows * citations) OVER ({peer_window}) / sum(rows) OVER ({peer_window})) AS relative",
            f"10 * sum(rows) OVER ({peer_window} ORDER BY citations DESC) <= sum(rows) OVER ({peer_window}) AS is_high",
        )
    )
    # Drop null institutions last, by filtering on an aggregate. A plain predicate would be pushed down into one of
    # the two branches that read ``counts``, causing the store to be scanned twice.
    return (
        skew_join(counts, peer_metrics, histogram_keys, nulls_match=True)
        .groupBy("institution", "country")
        .agg(
            expr("sum(count) AS publications"),
            expr("sum(count * citations) AS citations"),
            expr(
                "sum(count * relative) / sum(if(relative IS NULL, NULL, count)) AS mean_relative_impact"
            ),
            expr("sum(if(is_high, count, 0)) AS highly_cited"),
            expr("count(institution) AS named"),
        )
        .filter("named > 0")
        .drop("named")
    )
