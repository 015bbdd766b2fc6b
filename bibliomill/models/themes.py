"""Research theme discovery beyond search keywords, using soft spherical k-means on title and abstract TF-IDF vectors.

Short texts share few words, so standard k-means gets stuck at its initial assignment. Here each publication contributes
to every centroid, and the weight of the nearest one increases over the iterations (Rose, "Deterministic annealing for
clustering", Proceedings of the IEEE, 1998). Each iteration is one scan. Only the centroids are sent over the network,
and the parameters bound their size: every word, however rare, is hashed into a fixed number of features.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, transform, xxhash64

from bibliomill.functions.records import title_and_abstract
from bibliomill.functions.text import words
from bibliomill.operators.skew import skew_join, top_k_per_group
from bibliomill.sources.scratch import stage
from bibliomill.tasks.vectors import (
    VECTOR_SCHEMA,
    feature_vectors,
    nearest_centre,
    pull_on_centres,
)

# The first iteration uses near-hard assignments, since soft ones would collapse the random initial centroids into one.
_INVERSE_TEMPERATURE_SCHEDULE = (1e6, *np.geomspace(30, 60, 11))


@dataclass(frozen=True)
class ThemeClusteringResult:
    """Each publication's theme (``assignments``) and each theme's size and representative words (``descriptions``)."""

    assignments: DataFrame
    descriptions: DataFrame


def _compute_feature_weights(
    hashed_texts: DataFrame, num_docs: int, num_themes: int
) -> dict[int, float]:
    """Return each feature's squared IDF, which downweights words common to many themes.

    The weight is capped for document frequencies below a quarter of the average theme size.
    """
    doc_freqs = (
        hashed_texts.selectExpr("explode(array_distinct(words)) AS feature")
        .groupBy("feature")
        .count()
    )
    return {
        feature: log(min((num_docs + 1) / count, 4 * num_themes)) ** 2
        for feature, count in sorted(doc_freqs.collect())
    }


def _fit_centroids(
    vectors: DataFrame, count: int, num_features: int, seed: int
) -> np.ndarray:
    centroids = np.random.default_rng(seed).exponential(size=(count, num_features))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    for inverse_temperature in _INVERSE_TEMPERATURE_SCHEDULE if num_features else ():
        partial_sums = vectors.mapInArrow(
            partial(pull_on_centres, centroids, inverse_temperature),
            "theme int, sum array<double>",
        )
        for theme, total in (
            partial_sums.groupBy("theme")
            .agg(Summarizer.sum(array_to_vector("sum")))
            .collect()
        ):
            if total.norm(2):
                centroids[theme] = total.toArray() / total.norm(2)
    return centroids


def _find_representative_words(clustered_texts: DataFrame, count: int) -> DataFrame:
    doc_freqs = (
        clustered_texts.selectExpr("theme", "explode(array_distinct(words)) AS word")
        .groupBy("theme", "word")
        .count()
    )
    doc_freqs = skew_join(
        doc_freqs,
        doc_freqs.groupBy("word").agg(F.sum("count").alias("everywhere")),
        ["word"],
    )
    top_words = top_k_per_group(
        doc_freqs, ["theme"], [expr("count / everywhere * count").desc(), "word"], count
    )
    return top_words.groupBy("theme").agg(
        expr("sort_array(collect_list(struct(rank, word))).word AS typical_words")
    )


def discover_themes(
    publications: DataFrame,
    count: int = 40,
    words_per_theme: int = 8,
    num_features: int = 2**15,
    seed: int = 1,
) -> ThemeClusteringResult:
    """Cluster publications into at most ``count`` themes. Only publications with no words get a null theme.

    A theme's representative words are those that are frequent in its publications and rare in others.
    """
    texts = stage(
        publications.select("ingest_seq", words(title_and_abstract()).alias("words")),
        "texts",
    )
    hashed_texts = texts.df.withColumn(
        "words",
        transform("words", lambda word: pmod(xxhash64(word), lit(num_features))),
    )
    weights = _compute_feature_weights(hashed_texts, texts.rows, count)
    vectors = stage(
        hashed_texts.filter("size(words) > 0").mapInArrow(
            partial(feature_vectors, weights), VECTOR_SCHEMA
        ),
        "vectors",
    )

    centroids = _fit_centroids(vectors.df, count, len(weights), seed)
    predictions = vectors.df.mapInArrow(
        partial(nearest_centre, centroids),
        "ingest_seq bigint, theme int, similarity double",
    )
    assigned = stage(predictions, "themes").df
    unassigned = texts.df.filter("size(words) = 0").select("ingest_seq")
    vectors.discard()

    theme_words = _find_representative_words(
        texts.df.join(assigned, "ingest_seq"), words_per_theme
    )
    descriptions = (
        assigned.groupBy("theme")
        .agg(F.count("*").alias("theme_size"))
        .join(theme_words, "theme")
    )
    return ThemeClusteringResult(
        assigned.unionByName(unassigned, allowMissingColumns=True), descriptions
    )
