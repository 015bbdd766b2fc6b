"""Test bin completion against exhaustive search, and packed sequences against their source documents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from bibliomill.llm import queries
from bibliomill.llm.bin_completion import best_fit_decreasing, pack
from bibliomill.llm.packing import assemble_sequences, pack_documents
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    read_pairs,
    has_same_rows,
    collect_tuples,
)


def size_histogram(sizes, capacity):
    return [sizes.count(size) for size in range(capacity + 1)]


def optimal_bin_count(sizes, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = (
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for (n, used), size in transitions
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(size for items in bins for size in items) == Counter(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def chunk_document(doc_id, text, capacity):
    ids = plain.token_ids(text)
    stops = range(len(ids), 0, -capacity)[::-1]
    spans = [(max(stop - capacity, 0), stop) for stop in stops]
    return [
        (doc_id, chunk_index, start, stop - start, ids[start:stop])
        for chunk_index, (start, stop) in enumerate(spans)
    ]


def count_gapless_sequences(placements, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *offsets, end = accumulate((length for _, length in chunks), initial=0)
        assert offsets == [offset for offset, _ in chunks] and end <= capacity
    return len(sequences)


def test_search_finds_and_proves_the_optimum():
    rng, num_improved = random.Random(8), 0
    for _ in range(600):
        capacity = rng.choice([20, 61, 100])
        low, high = rng.choice(
            [
                (1, capacity),
                (capacity // 6, capacity // 2),
                (capacity // 5, 2 * capacity // 3),
            ]
        )
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        packing = pack(size_histogram(sizes, capacity))
        assert_valid_packing(packing.bins, sizes, capacity)
        assert packing.optimal and len(packing.bins) == optimal_bin_count(
            sizes, capacity
        )
        num_improved += len(packing.bins) < len(
            best_fit_decreasing(size_histogram(sizes, capacity))
        )
    assert num_improved >= 5


def test_search_returns_valid_packing_at_step_limit():
    rng = random.Random(9)
    sizes = [rng.randint(150, 500) for _ in range(600)]
    counts = size_histogram(sizes, 1_000)
    for max_steps in (0, 1, 50, 1_000, 10_000):
        assert_valid_packing(bins := pack(counts, max_steps).bins, sizes, 1_000)
        assert len(bins) <= len(best_fit_decreasing(counts))
    assert len(pack(counts).bins) < len(best_fit_decreasing(counts))


def test_sample_corpus_packing_is_near_optimal(spark, sample_folder):
    actual = collect_tuples(queries.packed_pieces(spark, sample_folder))
    expected = [
        chunk
        for row in read_pairs(sample_folder)
        for chunk in chunk_document(*row, 1024)
    ]
    assert has_same_rows(
        [row[:5] for row in actual],
        [(*chunk[:4], plain.crc32(chunk[4])) for chunk in expected],
    )
    num_sequences = count_gapless_sequences(
        [(*row[5:], row[3]) for row in actual], 1024
    )
    assert num_sequences <= 1.005 * sum(row[3] for row in actual) / 1024 + 1


def test_packs_edge_case_rows_with_multiple_pools_per_task(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(10)
    rows = (
        edge_case_rows()
        + [(doc_id, random_text(rng, rng.randrange(90))) for doc_id in range(100, 400)]
        + [(7, "")] * 500
    )
    chunks_df = pack_documents(
        create_documents_df(spark, rows, clashing=True),
        sequence_length=128,
        pool_bytes=2**15,
    ).cache()
    expected = [
        (*chunk[:4], plain.pack_token_ids(chunk[4]))
        for row in rows
        for chunk in chunk_document(*row, 128)
    ]
    assert has_same_rows(
        collect_tuples(chunks_df, "doc_id", "piece", "start", "length", "token_ids"),
        expected,
    )
    count_gapless_sequences(
        collect_tuples(chunks_df, "sequence_id", "offset", "length"), 128
    )

    expected_sequences = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        collect_tuples(chunks_df, "sequence_id", "offset", "token_ids")
    ):
        expected_sequences[sequence_id] += ids
    assert has_same_rows(
        collect_tuples(assemble_sequences(chunks_df), "sequence_id", "token_ids"),
        expected_sequences.items(),
    )
    assert len({sequence_id >> 32 for sequence_id in expected_sequences}) > 1
    chunks_df.unpersist()
