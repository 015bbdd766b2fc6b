"""Tests for the search index, compared with brute-force BM25 scoring."""

import math
import random

import pytest

from bibliomill.plans.search import (
    HITS,
    search_top_k,
    build_search_index,
    search_publications,
)
from tests import plain
from tests.tables import assert_rows_equal, publication, write_table


def brute_force_search(rows, queries, k):
    docs = {row["ingest_seq"]: plain.words(row["title"]) for row in rows}
    avg_doc_length = sum(map(len, docs.values())) / len(docs)
    for terms in {tuple(sorted({*plain.words(query or "")})) for query in queries}:
        scores = {}
        for term in terms:
            matching_docs = {
                seq: tokens for seq, tokens in docs.items() if term in tokens
            }
            idf = math.log(
                1 + (len(docs) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
            )
            for seq, tokens in matching_docs.items():
                denominator = tokens.count(term) + 1.2 * (
                    0.25 + 0.75 * len(tokens) / avg_doc_length
                )
                scores[seq] = (
                    scores.get(seq, 0) + idf * 2.2 * tokens.count(term) / denominator
                )
        for rank, seq in enumerate(
            sorted(scores, key=lambda seq: (-round(scores[seq], 6), seq))[:k], 1
        ):
            yield {
                "search": " ".join(terms),
                "rank": rank,
                "ingest_seq": seq,
                "score": scores[seq],
            }


def test_top_k_pruning_matches_brute_force_with_frequent_terms_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(5)

    def generate_text(max_words):
        return " ".join(
            f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, max_words))
        )

    rows = [
        publication(seq, title="w1 w2 w9" if seq % 3 == 0 else generate_text(25))
        for seq in range(600)
    ]
    queries = [
        *(generate_text(5) for _ in range(300)),
        None,
        "?!",
        "W2, w1 w2",
        "unheard w3",
    ]
    store = write_table(tmp_path / "store.parquet", "publications", rows)
    index = build_search_index(spark, store, f"{tmp_path}/index", buckets=4)
    queries_df = spark.createDataFrame([(query,) for query in queries], "search string")
    for k in (1, 10):
        assert_rows_equal(
            search_top_k(index, queries_df, k=k), brute_force_search(rows, queries, k)
        )


def test_search_uses_existing_index_without_reading_store(spark, tmp_path):
    rows = [
        publication(1, title="Lattice routing"),
        publication(2, title="Other", abstract="No abstract available"),
    ]
    store = write_table(tmp_path / "store.parquet", "publications", rows)
    spark.createDataFrame([("ROUTING",), ("abstract",)], "wish string").write.parquet(
        f"{tmp_path}/wishes"
    )
    paths = f"{tmp_path}/index", f"{tmp_path}/wishes", f"{tmp_path}/hits"
    with pytest.raises(FileNotFoundError):
        search_publications(spark, *paths, column="wish")
    initial_hits = (
        search_publications(spark, *paths, store, "wish").read(HITS).collect()
    )
    write_table(store, "publications", [])
    assert (
        search_publications(spark, *paths, column="wish").read(HITS).collect()
        == initial_hits
    )
    assert [(hit.search, hit.rank, hit.ingest_seq) for hit in initial_hits] == [
        ("routing", 1, 1)
    ]
