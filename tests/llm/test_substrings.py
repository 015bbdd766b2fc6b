"""Test substring deduplication against a reference that indexes every sliding window."""

import random

import duckdb
import pytest

from bibliomill.llm import queries, suffix_trees
from bibliomill.llm.substrings import find_repeats, remove_repeats
from tests.llm import plain
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    edge_case_rows,
    random_text,
    has_same_rows,
    collect_tuples,
    random_words,
)


def assert_matches_reference(spark, rows, min_words, **options):
    actual = find_repeats(
        create_documents_df(spark, rows, clashing=True), min_words, **options
    )
    actual = [
        (doc_id, plain.split(text), num_removed)
        for doc_id, text, num_removed in collect_tuples(actual.drop("removed"))
    ]
    expected = plain.deduplicate_substrings(rows, min_words)
    assert has_same_rows(
        actual,
        [
            (*row, len(plain.split(text)) - len(row[1]))
            for row, (_, text) in zip(expected, rows)
        ],
    )
    assert any(num_removed for *_, num_removed in actual)


def test_sample_corpus_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_WORDS_SQL).fetchall()
    assert has_same_rows(
        collect_tuples(queries.repeated_words(spark, sample_folder)), expected
    )


def test_handles_edge_case_rows_and_minimum_repeat_length(spark):
    rng = random.Random(2)
    passage = random_words(rng, 50)
    repeat_cases = [
        (20, " ".join(passage)),
        (21, "before\n" + "\t ".join(passage) + "\nafter"),
        (22, " ".join(passage[:49] + random_words(rng, 30))),
        (23, " ".join(random_words(rng, 60) * 2)),
        (24, " ".join(passage).upper()),
    ]
    assert_matches_reference(spark, edge_case_rows() + repeat_cases, 50)


@pytest.mark.parametrize("min_words", [1, 6, 8])
def test_small_groups_with_long_prefixes_and_hot_nodes(spark, min_words):
    rng = random.Random(min_words)
    passage = random_words(rng, 14)

    def generate_text():
        shared_words = (
            passage[rng.randrange(4) : 14 - rng.randrange(4)]
            if rng.random() < 0.7
            else []
        )
        return " ".join(
            random_words(rng, rng.randrange(25), 3)
            + shared_words
            + random_words(rng, rng.randrange(25), 2)
        )

    rows = [(rng.randrange(-50, 150), generate_text()) for _ in range(200)] + [
        (500, "w0 " * 300),
        (501, "w0 " * 200),
    ]
    assert_matches_reference(spark, rows, min_words, group_leaves=200)


def test_group_size_is_bounded_when_all_documents_share_a_passage(spark):
    rng = random.Random(3)
    shared_text = random_text(rng, 6)
    rows = [
        (doc_id, f"{random_text(rng, 1)} {shared_text} {random_text(rng, 1)}")
        for doc_id in range(3_000)
    ]
    passages_df = create_documents_df(spark, rows).selectExpr(
        "doc_id", "0L AS text_key", "0L AS start", "text"
    )
    partitioning = suffix_trees.partition_by_prefix(passages_df, min_words=6, limit=100)
    [batch] = passages_df.toArrow().combine_chunks().to_batches()
    groups = suffix_trees.partition_leaves(batch, partitioning, groups=20)[
        "leaves"
    ].to_pylist()
    sizes = [len(leaves) // partitioning.leaf.itemsize for leaves in groups]
    assert len(partitioning.hot) == 1 and sum(sizes) == 9_000 and max(sizes) < 600


def test_preserves_columns_and_whitespace_and_drops_fully_duplicated_rows(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ny  a b c\nz\t!\n"),
        (3, "a\tb\nc "),
        (4, None),
        (5, " "),
        (None, "a b c"),
    ]
    deduplicated_df = remove_repeats(
        create_documents_df(spark, rows, clashing=True), min_words=3
    )
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert has_same_rows(
        collect_tuples(deduplicated_df),
        [
            (*row, *COLLIDING_COLUMN_NAMES)
            for row in [rows[0], (2, "x\n\ny  z\t!"), *rows[3:]]
        ],
    )
