"""Tests for sketch-based estimates, compared with exact counts."""

import math
import re
from collections import Counter, defaultdict
from operator import itemgetter

import pytest

from bibliomill.analytics.sketches import estimate_distinct_authors, find_frequent_words
from bibliomill.plans.summaries import SKETCHES, update_author_sketches
from bibliomill.sources.store import append_publications
from tests import plain
from tests.tables import create_df, publication, read_rows, collect_rows


@pytest.mark.query("approx_distinct_authors")
def test_distinct_authors(folder, result):
    authors_by_group = defaultdict(list)
    for row in plain.filter_base_rows(read_rows(folder, "publications")):
        if row["keyword"] is not None and plain.get_known_authors(row):
            for group_key in (
                (keyword, year)
                for keyword in (row["keyword"], None)
                for year in (row["year"], None)
            ):
                authors_by_group[group_key].append(plain.get_known_authors(row))
    estimates = collect_rows(result)
    assert Counter((row["keyword"], row["year"]) for row in estimates) == Counter(
        authors_by_group.keys()
    )
    for row in estimates:
        author_sets = authors_by_group[row["keyword"], row["year"]]
        expected = len(set().union(*author_sets))
        assert row["publications"] == len(author_sets) and abs(
            row["authors"] - expected
        ) <= max(2, 0.05 * expected)


def test_incremental_loads_are_merged_into_sketches_exactly_once(spark, tmp_path):
    store = str(tmp_path / "store")
    output = str(tmp_path / "sketches")
    for row in (
        publication(5, keyword="k", authors=["Ana", "Bo"]),
        publication(2, keyword="k", authors=["Bo", "Cy"]),
    ):
        append_publications(create_df(spark, "publications", [row]), store)
        update_author_sketches(spark, store, output)
    totals_df = estimate_distinct_authors(
        update_author_sketches(spark, store, output).read(SKETCHES)
    )
    assert {(row.publications, row.authors) for row in totals_df.collect()} == {(2, 3)}


@pytest.mark.query("approx_citation_quantiles")
def test_citation_quantiles(folder, result):
    rows = [
        row
        for row in plain.filter_base_rows(read_rows(folder, "publications"))
        if row["citations"] is not None
    ]
    rows_by_keyword = plain.group_by(rows, itemgetter("keyword"))
    estimates = collect_rows(result)
    assert Counter(row["keyword"] for row in estimates) == Counter(
        rows_by_keyword.keys()
    )
    for row in estimates:
        values = sorted(pub["citations"] for pub in rows_by_keyword[row["keyword"]])
        assert row["publications"] == len(values)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            lower = math.floor((quantile - 0.005) * len(values))
            upper = math.ceil((quantile + 0.005) * len(values))
            assert row[column] in values[max(lower, 1) - 1 : upper]


def assert_heavy_hitters(estimates, counts):
    total = counts.total()
    assert {
        word for word, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    assert all(
        counts[w] >= 0.0008 * total and abs(n - counts[w]) <= 0.0002 * total
        for w, n in estimates.items()
    )


@pytest.mark.query("approx_frequent_words")
def test_frequent_words(folder, result):
    texts = [
        plain.get_publication_text(row).lower()
        for row in plain.filter_base_rows(read_rows(folder, "publications"))
    ]
    counts = Counter(
        word
        for text in texts
        for word in text.split(" ")
        if re.fullmatch("[a-z]{4,}", word)
    )
    assert_heavy_hitters(dict(result.collect()), counts)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_id_expr = "CASE WHEN id % 1000 = 0 THEN 1 WHEN id % 1300 = 1 THEN 2 WHEN id % 3 = 0 THEN 3 ELSE id + 9 END"
    title_expr = f"'word' || translate(string({word_id_expr}), '0123456789', 'abcdefghij') AS title"
    df = spark.range(600_000, numPartitions=3).selectExpr(
        title_expr, "string(NULL) AS abstract"
    )
    assert_heavy_hitters(
        dict(find_frequent_words(df).collect()),
        Counter(df.toArrow()["title"].to_pylist()),
    )
