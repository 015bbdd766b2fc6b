"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import pytest

from bibliomill.llm import queries
from bibliomill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    edge_case_rows,
    read_pairs,
    has_same_rows,
    collect_tuples,
)


def test_sample_corpus_matches_all_pairs_reference(spark, sample_folder):
    actual = collect_tuples(queries.simhash_groups(spark, sample_folder))
    assert has_same_rows(actual, plain.simhash_groups(read_pairs(sample_folder)))
    assert any(doc_id != component_id for doc_id, _, component_id in actual)


def test_handles_edge_case_rows(spark):
    actual = collect_tuples(
        find_near_duplicate_groups(
            create_documents_df(spark, edge_case_rows(), clashing=True)
        )
    )
    assert has_same_rows(
        [(a, f"{b % 2**64:016x}", c) for a, b, c in actual],
        plain.simhash_groups(edge_case_rows()),
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_edges_preserve_connected_components_with_skewed_segments(spark, max_distance):
    rng, values = random.Random(max_distance), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    values |= {(0xF00D << 48) | rng.getrandbits(17) for _ in range(300)}
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "fingerprint bigint"
    )
    edges = {
        (a % 2**64, b % 2**64)
        for a, b in collect_tuples(
            build_fingerprint_edges(signed_df, max_distance, block_size=40)
        )
    }
    expected = plain.groups(values, lambda a, b: (a ^ b).bit_count() <= max_distance)
    assert plain.groups(values, lambda a, b: (a, b) in edges) == expected


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    num_edges = build_fingerprint_edges(spark.range(1024).toDF("fingerprint")).count()
    assert 1023 <= num_edges < 1024 * 175 // 2 // 10


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = edge_case_rows()[:-1]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, clashing=True)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    expected = [rows[index] for index in (0, 3, 4, 5, 6, 7, 9, 10, 12, 14)]
    assert has_same_rows(
        collect_tuples(deduplicated_df),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in expected],
    )


def test_variants_and_blocks_are_never_broadcast(spark, capsys):
    """File sizes underestimate the join inputs because each fingerprint expands to 64 variants."""
    build_fingerprint_edges(
        spark.range(200).selectExpr("xxhash64(id) AS fingerprint")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_min_ids_per_group_are_never_broadcast(spark, capsys):
    find_near_duplicate_groups(
        spark.range(20).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
