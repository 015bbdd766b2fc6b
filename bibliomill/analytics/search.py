"""Ranked full-text search over titles and abstracts for a batch of queries.

Scores are BM25 (Robertson and Zaragoza, "The probabilistic relevance framework", 2009). Joining every query to every
document that contains one of its terms would replicate a frequent term's postings once per query. MaxScore pruning
avoids most of that without changing the results (Turtle and Flood, "Query evaluation: strategies and optimizations",
1995).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    expr,
    lit,
    log,
    sort_array,
    try_divide,
)

from bibliomill.functions.records import title_and_abstract
from bibliomill.functions.text import words
from bibliomill.operators.skew import skew_join, tiled_join, top_k_per_group
from bibliomill.sources.scratch import stage

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Scores that are equal to this many decimals tie. The margin keeps potential ties with the k-th hit from being pruned.
_SCORE_DECIMALS = 6
_TIE_MARGIN = 2 * 10**-_SCORE_DECIMALS


def build_postings(publications: DataFrame) -> DataFrame:
    """Return one row per publication and distinct ``word``, with its ``frequency`` and document ``length`` in words.

    Term frequencies are computed as run lengths in each publication's sorted word array, which avoids a shuffle.
    """
    posting_sql = "struct(words[start] AS word, coalesce(get(starts, i + 1), size(words)) - start AS frequency)"
    return (
        publications.select(
            "ingest_seq", sort_array(words(title_and_abstract())).alias("words")
        )
        .selectExpr(
            "*",
            "array_compact(transform(words, (word, i) -> if(word = get(words, i - 1), NULL, i))) starts",
        )
        .selectExpr(
            "ingest_seq",
            "size(words) AS length",
            f"transform(starts, (start, i) -> {posting_sql}) AS runs",
        )
        # With a non-outer generator, Spark would evaluate ``runs`` a second time just to filter out empty arrays.
        .selectExpr("ingest_seq", "length", "inline_outer(runs)")
        .filter("word IS NOT NULL")
    )


def extract_query_terms(queries: DataFrame, text: Column | str) -> DataFrame:
    """Return one row per ``search`` and ``word``. Queries are keyed and deduplicated by their sorted distinct terms."""
    term_sets = queries.select(
        sort_array(array_distinct(words(text))).alias("words")
    ).distinct()
    return term_sets.selectExpr(
        "array_join(words, ' ') AS search", "explode(words) AS word"
    )


def compute_bm25_weights(
    postings: DataFrame, vocabulary: DataFrame, num_docs: int, avg_doc_length: float
) -> DataFrame:
    """Compute BM25 weights for the postings of the vocabulary's terms. ``holders`` is a term's document frequency."""
    idf = log(1 + (num_docs - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * try_divide("length", lit(avg_doc_length))
    )
    weight = idf * (BM25_K1 + 1) * col("frequency") / (col("frequency") + length_norm)
    matched_postings = skew_join(
        postings, vocabulary.select("word", "holders"), ["word"], "inner"
    )
    return matched_postings.select("word", "ingest_seq", weight.alias("weight"))


def _with_pruning_bounds(terms: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Add a lower bound on each term's weight in a top-k hit (``least``) and flag the essential terms (``leads``).

    A top-k hit scores at least the k-th highest weight of any single query term. The lowest-weight terms, which
    together cannot reach that threshold, are non-essential: they only add to candidates matched by an essential term.
    """
    term_bounds = (
        top_k_per_group(weights, ["word"], [desc("weight")], k)
        .groupBy("word")
        .agg(
            expr("max(weight) AS best"),
            expr(f"max(if(rank = {k:d}, weight, 0)) - {_TIE_MARGIN} AS reached"),
        )
    )
    query_window = "PARTITION BY search"
    return skew_join(terms, term_bounds, ["word"], "inner").selectExpr(
        "search",
        "word",
        f"max(reached) OVER ({query_window}) - sum(best) OVER ({query_window}) + best AS least",
        f"sum(best) OVER ({query_window} ORDER BY best, word) >= max(reached) OVER ({query_window}) AS leads",
    )


def get_top_k_hits(terms: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` publications per query by total weight, breaking ties by lowest ``ingest_seq``."""
    weights = stage(weights, "weights").df
    bounded_terms = stage(_with_pruning_bounds(terms, weights, k), "terms").df
    essential_terms = bounded_terms.filter("leads").drop("leads")
    min_weights = essential_terms.groupBy("word").agg(F.min("least").alias("lowest"))
    candidate_postings = (
        skew_join(weights, min_weights, ["word"], "inner")
        .filter("weight >= lowest")
        .drop("lowest")
    )
    matched = tiled_join(essential_terms, candidate_postings, "word").filter(
        "weight >= least"
    )
    candidates = stage(
        matched.groupBy("search", "ingest_seq").agg(F.sum("weight").alias("weight")),
        "found",
    ).df
    probes = skew_join(
        candidates.drop("weight"),
        bounded_terms.filter("NOT leads").select("search", "word"),
        ["search"],
        "inner",
    )
    nonessential_weights = skew_join(
        probes, weights, ["word", "ingest_seq"], "inner"
    ).drop("word")
    scores = (
        candidates.unionByName(nonessential_weights)
        .groupBy("search", "ingest_seq")
        .agg(F.sum("weight").alias("score"))
    )
    ranked = top_k_per_group(
        scores, ["search"], [F.round("score", _SCORE_DECIMALS).desc(), "ingest_seq"], k
    )
    return ranked.select("search", "rank", "ingest_seq", "score")
