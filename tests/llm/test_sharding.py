"""Test the Maglev lookup table and shard assignment."""

import re
from collections import Counter

import pytest
import xxhash

from bibliomill.llm import queries
from bibliomill.llm.sharding import (
    DEFAULT_SLOTS,
    MAX_SLOTS,
    assign_shards,
    build_maglev_table,
)
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    edge_case_rows,
    read_pairs,
    has_same_rows,
    collect_tuples,
)


def hash_partition(key, num_slots):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    return (key_hash - (key_hash >> 63 << 64)) % num_slots


@pytest.mark.parametrize(
    "shards, slots", [(1, 2), (7, 7), (5, 101), (64, DEFAULT_SLOTS)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_maglev_table(range(shards), slots))
    assert (
        slot_counts.keys() == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_maglev_table(range(64))
    after = build_maglev_table([shard for shard in reversed(range(64)) if shard != 17])
    assert (
        sum(old != new and old != 17 for old, new in zip(before, after))
        < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize(
    "shards, slots",
    [([0], 100), ([0], MAX_SLOTS + 10), ([], 7), ([1, 1], 7), (range(8), 7)],
)
def test_rejects_invalid_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(shards, slots)


def test_sample_corpus_round_trips_through_shards(spark, sample_folder):
    table = build_maglev_table(range(queries.NUM_SHARDS))
    slots = [
        (doc_id, hash_partition(doc_id, DEFAULT_SLOTS))
        for doc_id, _ in read_pairs(sample_folder)
    ]
    assert has_same_rows(
        collect_tuples(queries.document_shards(spark, sample_folder)),
        [(i, table[s], s) for i, s in slots],
    )


def test_handles_edge_case_rows(spark):
    table = build_maglev_table([3, 9], 11)
    sharded_df = assign_shards(
        create_documents_df(spark, edge_case_rows(), clashing=True), [3, 9], slots=11
    )
    assert sorted(sharded_df.columns) == sorted(
        ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    )
    expected = [(*row, table[hash_partition(row[0], 11)]) for row in edge_case_rows()]
    assert has_same_rows(
        collect_tuples(sharded_df, "doc_id", "text", "shard"), expected
    )


def test_assigns_shards_without_shuffle_or_python_execution(spark, capsys):
    assign_shards(spark.range(100).toDF("doc_id"), 4, slots=101).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "hashpartitioning|Python|Arrow|RDD", plan
    )
