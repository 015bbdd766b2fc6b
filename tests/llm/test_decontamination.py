"""Test benchmark decontamination against a brute-force reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from bibliomill.llm import queries
from bibliomill.llm.decontamination import (
    LeakDetectionConfig,
    drop_contaminated,
    find_leaks,
    compute_window_fingerprints,
    get_window_size,
)
from bibliomill.llm.hamming import HammingIndex
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    edge_case_rows,
    random_text,
    read_pairs,
    has_same_rows,
    collect_tuples,
    random_words,
)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).toDF("item_id", "text")


def jaccard(a, b):
    a, b = (
        {tuple(text[start : start + 5]) for start in range(len(text) - 4)}
        for text in (a, b)
    )
    return len(a & b) / len(a | b)


def brute_force_leaks(texts, items):
    """Return each (text, item) pair's highest weighted similarity over all text spans, if it is at least 0.8."""
    texts, items = (
        [list(zip(*(text[n:] for n in range(5)))) for text in group]
        for group in (texts, items)
    )
    item_frequency = Counter(shingle for item in items for shingle in set(item))
    leaks = {}
    for item_id, item_shingles in enumerate(map(Counter, items)):
        weights = {
            shingle: math.log1p(len(items) / item_frequency[shingle])
            for shingle in item_shingles
        }
        total_weight = sum(map(weights.get, item_shingles.elements()))
        for doc_id, text in enumerate(texts):
            for start in (
                position
                for position, shingle in enumerate(text)
                if shingle in item_shingles
            ):
                seen = Counter()
                intersection = 0
                union = total_weight
                for shingle in text[start:]:
                    seen[shingle] += 1
                    if seen[shingle] <= item_shingles[shingle]:
                        intersection += weights[shingle]
                    else:
                        union += weights.get(shingle, math.log1p(len(items)))
                    if round(intersection / union, 9) >= 0.8:
                        leaks[doc_id, item_id] = max(
                            leaks.get((doc_id, item_id), 0), intersection / union
                        )
    return leaks


def collect_leaks(spark, texts, items):
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, group))) for group in (texts, items)
    )
    results = collect_tuples(
        find_leaks(
            create_documents_df(spark, doc_rows), create_benchmark_df(spark, item_rows)
        )
    )
    return {
        (doc_id, leak["item_id"]): leak["similarity"]
        for doc_id, leaks in results
        for leak in leaks
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_index_returns_exactly_the_fingerprints_within_the_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(200)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(15)))
        for value in indexed * 10
    ]
    actual = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    expected = {
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(*actual)) == expected


@pytest.mark.parametrize("sizes", [[1, 3, 41], [9, 301]])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    shingles = np.random.default_rng(1).integers(2**64, size=9_000, dtype=np.uint64)
    bits = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    for size, actual in zip(sizes, compute_window_fingerprints(shingles, sizes)):
        votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        assert np.array_equal(
            actual, np.packbits(2 * votes > size, bitorder="little").view(np.uint64)
        )


def test_window_size_is_close_to_item_length():
    assert all(
        0.79 * length <= get_window_size(length) <= length for length in range(5, 3_000)
    )


def test_sample_corpus_contamination_matches_substring_search(spark, sample_folder):
    items = read_pairs(sample_folder, "benchmark", ["text"])
    expected = [
        (doc_id, any(item in text for (item,) in items))
        for doc_id, text in read_pairs(sample_folder)
    ]
    assert has_same_rows(
        collect_tuples(
            queries.benchmark_leaks(spark, sample_folder), "doc_id", "contaminated"
        ),
        expected,
    )
    assert any(contaminated for _, contaminated in expected)


@pytest.mark.parametrize(
    "block_shingles", [250_000, 1_500], ids=["one block", "several blocks"]
)
def test_detects_edited_items_with_exact_similarity(spark, block_shingles):
    rng = random.Random(4)
    items = [random_words(rng, rng.randrange(5, 150)) for _ in range(60)]
    rows, copy_similarities = [], {}
    for doc_id in range(300):
        item = items[doc_id % 60]
        copy = list(item)
        for _ in range(doc_id // 100):
            position = rng.randrange(len(copy))
            copy[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(2)
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    random_words(rng, rng.choice([0, 90]))
                    + copy
                    + random_words(rng, rng.choice([0, 90]))
                ),
            )
        )
        copy_similarities[doc_id] = jaccard(item, copy)
    benchmark_df = create_benchmark_df(
        spark, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    leaks_by_doc = dict(
        collect_tuples(
            find_leaks(
                create_documents_df(spark, rows),
                benchmark_df,
                LeakDetectionConfig(block_shingles=block_shingles),
            )
        )
    )
    for doc_id, text in rows:
        for leak in leaks_by_doc[doc_id]:
            exact_similarity = jaccard(
                items[leak["item_id"]], text.split()[leak["start"] : leak["stop"]]
            )
            assert leak["item_id"] == doc_id % 60 and leak[
                "similarity"
            ] == pytest.approx(exact_similarity)
            assert exact_similarity >= max(0.8, copy_similarities[doc_id]) - 1e-9
    assert all(
        leaks_by_doc[doc_id]
        for doc_id, similarity in copy_similarities.items()
        if similarity == 1
    )
    edits_detected = [
        bool(leaks_by_doc[doc_id])
        for doc_id, similarity in copy_similarities.items()
        if 0.8 <= similarity < 1
    ]
    assert len(edits_detected) > 50 and all(edits_detected)


def test_shared_template_is_not_flagged_as_leak(spark):
    rng = random.Random(5)
    template = random_text(rng, 100)
    items = [(item_id, f"{template} {random_text(rng, 12)}") for item_id in range(50)]
    rows = [(1, f"{template} {random_text(rng, 12)}"), (2, items[7][1])]
    leaks_by_doc = dict(
        collect_tuples(
            find_leaks(
                create_documents_df(spark, rows), create_benchmark_df(spark, items)
            )
        )
    )
    assert leaks_by_doc[1] == [] and [leak["item_id"] for leak in leaks_by_doc[2]] == [
        7
    ]


def test_detects_questions_quoted_without_template(spark):
    # The benchmark and the documents that quote it are synthetic.
    rng = random.Random(6)
    template = random_words(rng, 25)
    questions = [random_words(rng, 40) for _ in range(200)]
    items = [template + question for question in questions]
    texts = [
        random_words(rng, rng.choice([0, 60]))
        + question
        + random_words(rng, rng.choice([0, 60]))
        for question in questions
    ]
    actual = collect_leaks(spark, texts, items)
    expected = brute_force_leaks(texts, items)
    assert len(actual) == len(expected) == 200 and actual == pytest.approx(expected)


def test_no_false_negatives_near_threshold(spark):
    # The items and their truncated or edited copies are synthetic.
    rng = random.Random(7)
    items = [
        random_words(rng, count) for count in (15, 17, 21, 25, 31, 37, 45, 55) * 25
    ]
    copies = [item[: 4 + math.ceil(0.8 * (len(item) - 4))] for item in items]
    for item in items:
        position = rng.randrange(len(item))
        copies.append(item[:position] + random_words(rng, 1) + item[position + 1 :])
    texts = [random_words(rng, 30) + copy + random_words(rng, 30) for copy in copies]
    actual = collect_leaks(spark, texts, items)
    expected = brute_force_leaks(texts, items)
    assert len(actual) == len(expected) > 250 and actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "rule",
    [LeakDetectionConfig(), LeakDetectionConfig(block_shingles=4)],
    ids=["one block", "several blocks"],
)
def test_handles_edge_case_rows_and_items(spark, rule):
    rows = [
        *edge_case_rows(),
        (11, "He said:“WHAT is-the capital,\nof Atlantis?”Nobody knew."),
    ]
    suffix = " ".join(rows[-2][1].split()[-20:])
    items = [
        (None, "What is the capital of Atlantis"),
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows, clashing=True),
        create_benchmark_df(spark, items),
        rule,
    )
    assert has_same_rows(
        collect_tuples(clean_df), [(*row, *COLLIDING_COLUMN_NAMES) for row in rows[:-2]]
    )
    assert drop_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    ).count() == len(rows)
