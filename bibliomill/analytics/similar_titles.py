"""Near-duplicate title detection, using an exact similarity join with prefix filtering.

Sort each title's words by ascending document frequency. If at most d of a title's words can be missing from a similar
title, their k rarest shared words all lie among its first d + k (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). Titles are therefore joined on k-word combinations from those prefixes. With k = 4, unrelated
titles rarely share a join key, even in a large store. Very long titles would produce too many combinations and are
joined on single words instead.
"""

from fractions import Fraction
from itertools import combinations
from math import ceil, comb, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, expr, sort_array

from bibliomill.functions.text import words
from bibliomill.operators.skew import skew_join, tiled_join
from bibliomill.sources.scratch import stage

_SIGNATURE_WORDS = 4
# Titles that can have more unmatched words than this are joined on single words.
_MAX_LOST_WORDS = 5


def _build_signatures(
    titles: DataFrame,
    min_overlap: Fraction,
    k: int,
    max_short_size: int,
    long_size_cutoff: int,
) -> DataFrame:
    """Build the join keys for titles that must share at least the fraction ``min_overlap`` of their words."""
    max_unmatched_sql = (
        f"int(size * {(1 - min_overlap).numerator} div {(1 - min_overlap).denominator})"
    )
    # Sort by highest index so that the combinations for a shorter prefix come first.
    index_combos = sorted(combinations(range(_MAX_LOST_WORDS + k), k), key=max)
    combos_sql = ", ".join(
        f"array({', '.join(map(str, combo))})" for combo in index_combos
    )
    combo_counts_sql = ", ".join(
        str(comb(d + k, k)) for d in range(_MAX_LOST_WORDS + 1)
    )
    combo_words_sql = ", ".join(f"words[choice[{i}]]" for i in range(k))
    short_title_sql = f"transform(slice(array({combos_sql}), 1, array({combo_counts_sql})[{max_unmatched_sql}]), choice -> xxhash64({combo_words_sql}))"
    long_title_sql = (
        f"transform(slice(words, 1, {max_unmatched_sql} + 1), word -> xxhash64(word))"
    )
    signatures_sql = f"if(size <= {max_short_size}, {short_title_sql}, array()) || if(size > {long_size_cutoff}, {long_title_sql}, array())"
    return titles.selectExpr("id", "size", f"explode({signatures_sql}) AS signature")


def _jaccard_self_join(
    titles: DataFrame, threshold: Fraction, min_words: int
) -> DataFrame:
    k = min(_SIGNATURE_WORDS, ceil(min_words * threshold))
    max_match_size = ceil((_MAX_LOST_WORDS + 1) / (1 - threshold)) - 1
    max_short_size = floor(max_match_size * threshold)
    # The smaller of two similar sets shares a larger fraction of its words, so it needs fewer signatures.
    smaller = _build_signatures(
        titles, 2 * threshold / (1 + threshold), k, max_short_size, max_short_size
    )
    larger = _build_signatures(titles, threshold, k, max_match_size, max_short_size)
    pairs = (
        tiled_join(
            smaller.toDF("a", "size_a", "signature"),
            larger.toDF("b", "size_b", "signature"),
            "signature",
        )
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(f"{threshold.denominator}L * size_a >= {threshold.numerator}L * size_b")
        .select("a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, titles.selectExpr(f"id AS {side}", f"words AS words_{side}"), [side]
        )
    return (
        pairs.selectExpr("*", "size(array_intersect(words_a, words_b)) AS shared")
        .selectExpr(
            "a", "b", "shared", "size(words_a) + size(words_b) - shared AS either"
        )
        .filter(f"{threshold.denominator}L * shared >= {threshold.numerator}L * either")
        .selectExpr("a", "b", "shared / either AS jaccard")
    )


def similar_titles(
    publications: DataFrame, min_jaccard: float = 0.8, min_words: int = 4
) -> DataFrame:
    """Find all pairs ``seq_a`` < ``seq_b`` whose title word sets have a Jaccard similarity of at least ``min_jaccard``.

    Identical word sets are deduplicated before the similarity join. They are expanded into publication pairs only at
    the end, with a tiled join that spreads the work across tasks.
    """
    if not 0 < min_jaccard < 1:
        raise ValueError("min_jaccard must lie between 0 and 1")
    word_set = sort_array(array_distinct(words("title")))
    title_words = publications.select("ingest_seq", word_set.alias("words"))
    distinct_sets = title_words.groupBy("words").agg(F.min("ingest_seq").alias("id"))
    members = stage(
        skew_join(title_words, distinct_sets, ["words"]), "title-words"
    ).df.filter(f"size(words) >= {min_words:d}")

    postings = members.filter("ingest_seq = id").selectExpr(
        "id", "explode(words) AS word"
    )
    frequency_sorted_sets = (
        skew_join(postings, postings.groupBy("word").count(), ["word"])
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(count, word))).word AS words"),
            expr("int(count(*)) AS size"),
        )
    )
    similar = _jaccard_self_join(
        stage(frequency_sorted_sets, "titles").df, Fraction(str(min_jaccard)), min_words
    )
    identical = (
        members.filter("ingest_seq != id")
        .selectExpr("id AS a", "id AS b", "1D AS jaccard")
        .distinct()
    )

    left = skew_join(
        members.selectExpr("id AS a", "ingest_seq AS left_seq"),
        similar.union(identical),
        ["a"],
        "inner",
    )
    right = members.selectExpr("id AS b", "ingest_seq AS right_seq")
    return (
        tiled_join(stage(left, "similar").df, right, "b")
        .filter("a != b OR left_seq < right_seq")
        .selectExpr(
            "least(left_seq, right_seq) AS seq_a",
            "greatest(left_seq, right_seq) AS seq_b",
            "jaccard",
        )
    )
