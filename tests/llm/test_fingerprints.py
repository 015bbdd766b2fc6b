"""Test invertible paragraph sketches against exact multiset differences."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from bibliomill.llm.fingerprints import (
    DEFAULT_NUM_CELLS,
    fingerprint,
    fingerprint_versions,
    paragraphs_by_digest,
    subtract_fingerprints,
)
from tests.llm.corpus import edge_case_rows, random_text

VERSIONS_SCHEMA = "old string, new string"


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")))
    )


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(12)
    texts = [text for _, text in edge_case_rows()]
    pairs = [
        *zip(texts, texts[1:]),
        ("a\na\na\nb", "b\r\n\n a \n"),
        ("a\nb", "b\na"),
        ("same\n" * 5_000, ""),
    ]
    for num_changes in [*range(40), 300, 20_000]:
        lines = [random_text(rng, 2, 30) for _ in range(200 + num_changes)]
        pairs.append(
            (
                "\n".join(lines[num_changes // 2 :]),
                "\n".join(lines[: 200 + num_changes // 2]),
            )
        )
    versions_df = spark.createDataFrame(pairs, VERSIONS_SCHEMA).withColumn(
        "fingerprint", lit(0)
    )
    stored_diff = subtract_fingerprints("fingerprint", "new_fingerprint")
    lookup_columns = {
        f"{side}_names": paragraphs_by_digest(side) for side in ("old", "new")
    }
    return (
        fingerprint_versions(versions_df, "old", "new")
        .withColumns({"stored": stored_diff, **lookup_columns})
        .collect()
    )


def test_peeling_recovers_exactly_the_differing_paragraphs(compared):
    for row in compared:
        old = count_paragraphs(row.old)
        new = count_paragraphs(row.new)
        assert (
            Counter(row.old_names[digest] for digest in row.difference.removed)
            == old - new
        )
        assert (
            Counter(row.new_names[digest] for digest in row.difference.added)
            == new - old
        )
        assert row.difference.likeness == (
            (old & new).total() / (old | new).total() if old | new else 1
        )
        assert (row.fingerprint == row.new_fingerprint) == (old == new)


def test_sketch_size_scales_with_diff_size_not_text_length(compared):
    assert len({len(row.fingerprint) for row in compared}) == 1
    cells = {
        len(row.difference.removed + row.difference.added): row.difference.cells
        for row in compared
    }
    assert cells[0] == cells[3] == DEFAULT_NUM_CELLS and cells[max(cells)] > max(cells)


def test_stored_fingerprints_decode_small_diffs_and_return_null_otherwise(compared):
    assert all(
        row.stored
        == (row.difference if row.difference.cells == DEFAULT_NUM_CELLS else None)
        for row in compared
    )


def test_missing_or_mismatched_fingerprints_return_null(spark):
    fingerprints_df = spark.range(1).select(
        fingerprint(lit("a")).alias("usual"), fingerprint(lit("a"), 64).alias("large")
    )
    invalid_operands = [col("large"), lit(None).cast("string")]
    assert list(
        fingerprints_df.select(
            *(subtract_fingerprints("usual", operand) for operand in invalid_operands)
        ).first()
    ) == [None, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprint_versions(
            spark.createDataFrame([], VERSIONS_SCHEMA), "old", "new"
        ).collect()
        == []
    )
