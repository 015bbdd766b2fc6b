"""Tests for similar titles and related publications, checked against an all-pairs comparison."""

import math
import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from bibliomill.analytics.similar_titles import similar_titles
from tests import plain
from tests.tables import (
    assert_rows_equal,
    create_df,
    publication,
    read_rows,
    collect_rows,
)


def pairwise_dot_products(vectors):
    """Yield each sparse vector's dot products with all vectors. Each vector is a dict of word to weight."""
    postings = plain.group_by(
        ((word, i, v[word]) for i, v in enumerate(vectors) for word in v), itemgetter(0)
    )
    columns = {
        word: [np.array(values) for values in list(zip(*entries))[1:]]
        for word, entries in postings.items()
    }
    for vector in vectors:
        dot_products = np.zeros(len(vectors))
        for word, weight in vector.items():
            dot_products[columns[word][0]] += weight * columns[word][1]
        yield dot_products


def brute_force_similar_pairs(publications, min_jaccard=0.8, min_words=4):
    title_vectors = {
        row["ingest_seq"]: dict.fromkeys(plain.words(row["title"]), 1)
        for row in publications
    }
    seqs = sorted(
        seq for seq, vector in title_vectors.items() if len(vector) >= min_words
    )
    sizes = np.array([len(title_vectors[seq]) for seq in seqs])
    for i, intersection_sizes in enumerate(
        pairwise_dot_products([title_vectors[seq] for seq in seqs])
    ):
        jaccard = intersection_sizes / (sizes + sizes[i] - intersection_sizes)
        for j in np.flatnonzero(jaccard >= min_jaccard):
            if i < j:
                yield {"seq_a": seqs[i], "seq_b": seqs[j], "jaccard": float(jaccard[j])}


@pytest.mark.query("similar_titles")
def test_similar_titles(folder, result):
    assert_rows_equal(
        result, brute_force_similar_pairs(read_rows(folder, "publications"))
    )


@pytest.mark.parametrize(("min_jaccard", "min_words"), [(0.8, 4), (0.5, 2)])
def test_finds_all_similar_pairs_across_title_lengths(spark, min_jaccard, min_words):
    rng, titles = random.Random(5), []
    for length in [*range(1, 45), 150]:
        base_words = rng.sample(range(400), length)
        for _ in range(8):
            subset = rng.sample(base_words, length - rng.randint(0, length // 4))
            titles.append(
                " ".join(
                    f"w{word}"
                    for word in subset + rng.sample(range(400), rng.randint(0, 2))
                )
            )
    rows = [
        publication(seq, title=title)
        for seq, title in enumerate(titles + titles[60:70] * 3)
    ]
    pairs_df = similar_titles(
        create_df(spark, "publications", rows), min_jaccard, min_words
    )
    assert_rows_equal(pairs_df, brute_force_similar_pairs(rows, min_jaccard, min_words))


@pytest.mark.query("related_publications")
def test_related_publications(folder, result):
    publications = read_rows(folder, "publications")
    term_freqs = [
        Counter(plain.words(plain.get_publication_text(row))) for row in publications
    ]
    doc_freqs = Counter(word for doc in term_freqs for word in doc)
    tfidf = [
        {
            word: n * math.log(len(term_freqs) / doc_freqs[word])
            for word, n in doc.items()
        }
        for doc in term_freqs
    ]
    vectors = [
        {word: w / (math.hypot(*doc.values()) or 1) for word, w in doc.items()}
        for doc in tfidf
    ]
    index_by_seq = {row["ingest_seq"]: index for index, row in enumerate(publications)}

    neighbors = plain.group_by(
        collect_rows(result), lambda row: index_by_seq[row["ingest_seq"]]
    )
    actual_score = optimal_score = 0
    for index, cosines in enumerate(pairwise_dot_products(vectors)):
        cosines[index] = 0
        ranked = sorted(neighbors[index], key=itemgetter("rank"))
        similarities = [row["similarity"] for row in ranked]
        assert [row["rank"] for row in ranked] == list(
            range(1, len({row["related_seq"] for row in ranked}) + 1)
        )
        assert (
            len(ranked) <= 5
            and all(similarities)
            and similarities == sorted(similarities, reverse=True)
        )
        assert similarities == pytest.approx(
            [cosines[index_by_seq[row["related_seq"]]] for row in ranked], rel=1e-9
        )
        actual_score = actual_score + sum(similarities)
        optimal_score = optimal_score + np.sort(cosines)[-5:].sum()
    assert actual_score >= 0.9 * optimal_score
