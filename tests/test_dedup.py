"""Test deduplication by title and DOI against a sequential reference implementation."""

import random
from operator import itemgetter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bibliomill.operators.dedup import deduplicate, match_known_prefix
from tests import plain
from tests.tables import (
    assert_rows_equal,
    create_df,
    publication,
    read_rows,
    record,
    collect_rows,
)


def deduplicate_sequentially(records):
    seq_by_title, seq_by_doi, outcomes = {}, {}, []
    for row in sorted(records, key=itemgetter("ingest_seq")):
        title = plain.squeeze(row["title"])
        doi = plain.get_real_doi(row)
        seq = row["ingest_seq"]
        if title is not None:
            duplicate_of = (
                seq_by_doi[doi]
                if doi and doi in seq_by_doi
                else seq_by_title.get(title)
            )
            if duplicate_of is None:
                seq_by_title[title] = seq_by_doi[doi] = seq
            outcomes.append(
                {
                    "ingest_seq": seq,
                    "kept": duplicate_of is None,
                    "duplicate_of": duplicate_of,
                }
            )
    return outcomes


def assert_dedup_matches_reference(spark, keys, **dedup_options):
    records = [
        record(seq, title=title, doi=doi) for seq, (title, doi) in enumerate(keys)
    ]
    assert_rows_equal(
        deduplicate(create_df(spark, "raw_publications", records), **dedup_options),
        deduplicate_sequentially(records),
    )


def make_duplicate_chain(name, length):
    return [
        (f"{name} title {i // 2}", f"{name} doi {(i + 1) // 2}") for i in range(length)
    ]


@pytest.mark.query("deduplicate_batch")
def test_deduplicates_full_table(folder, result):
    assert_rows_equal(
        result, deduplicate_sequentially(read_rows(folder, "raw_publications"))
    )


def test_ignores_keys_of_dropped_duplicates(spark):
    records = [
        record(1, title="A", doi="d1"),
        record(2, title="A", doi="d2"),
        record(3, title="B", doi="d2"),
    ]
    outcomes = (
        deduplicate(create_df(spark, "raw_publications", records))
        .orderBy("ingest_seq")
        .collect()
    )
    assert [tuple(row) for row in outcomes] == [
        (1, True, None),
        (2, False, 1),
        (3, True, None),
    ]


def test_deduplicates_long_chain(spark):
    assert_dedup_matches_reference(spark, make_duplicate_chain("a", 5_001))


@pytest.mark.parametrize("lengths", [[30] * 8, [150]], ids=["many chains", "one chain"])
def test_deduplicates_chains_exceeding_task_row_limit(spark, lengths):
    chains = [make_duplicate_chain(name, length) for name, length in enumerate(lengths)]
    assert_dedup_matches_reference(
        spark, [key for keys in zip(*chains) for key in keys], task_rows=100
    )


def test_iterative_passes_alone_resolve_dense_conflicts_with_hot_keys(spark):
    rng = random.Random(1)
    titles = [f"t{max(0, rng.randint(-20, 40))}" for _ in range(600)]
    assert_dedup_matches_reference(
        spark,
        [
            (title, rng.choice([None, "hot", f"d{rng.randrange(40)}"]))
            for title in titles
        ],
        task_rows=1,
    )


DEDUP_KEY_STRATEGY = st.tuples(
    st.sampled_from([None, "", *"ABCDEFG"]),
    st.sampled_from([None, "local:1", *"12345"]),
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(DEDUP_KEY_STRATEGY, min_size=25))
def test_matches_reference_for_arbitrary_key_sequences(spark, keys):
    assert_dedup_matches_reference(spark, keys)


def test_matches_prefix_that_expands_when_lowercased(spark):
    stored = [
        publication(1, title="İ" * 30 + " and more"),
        publication(2, title="İ" * 29),
    ]
    batch_df = create_df(spark, "raw_publications", [record(9, title="İ" * 35)])
    [row] = collect_rows(
        match_known_prefix(batch_df, create_df(spark, "publications", stored))
    )
    assert (row["prefix"], row["matches"], row["stored_seq"]) == (
        ("İ" * 30).lower(),
        1,
        1,
    )
