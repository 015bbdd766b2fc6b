"""Tests that HTML parsing tasks hold only a few megabytes of markup in memory, regardless of page count."""

import tracemalloc
from datetime import datetime
from itertools import islice

import pytest

from bibliomill.operators.listing import parse_listings
from bibliomill.operators.pages import extract_page_fields
from bibliomill.queries import collection
from bibliomill.queries.inputs import PREPRINT_SITE
from bibliomill.sources.tables import read_table
from bibliomill.tasks.markup import Extractor
from tests.tables import publication, write_input_tables

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_PAGES = 100


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    """Write 10 MB of synthetic pages with one result each."""
    html = (
        '<li class="arxiv-result"><p class="title is-5">Paper {}</p></li>'
        + "filler " * 15_000
    )
    page = {
        "keyword": "Optics",
        "page_offset": 0,
        "url": "https://x.example",
        "fetched_at": datetime(2026, 1, 1),
    }
    pages = [
        page | {"page_id": n, "crawl_id": n, "html": html.format(n)}
        for n in range(NUM_PAGES)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("crawl"),
        listing_pages=pages,
        publications=[publication(1)],
    )


@pytest.fixture(scope="module")
def illustrated_crawl(tmp_path_factory):
    """Write 40 MB of synthetic pages, each with one result and a unique inline image."""
    html = (
        '<li class="arxiv-result"><img src="data:,{0}'
        + "x" * 400_000
        + '"><p class="title is-5">Paper {0}</p></li>'
    )
    page = {
        "keyword": "Optics",
        "page_offset": 0,
        "url": "https://x.example",
        "fetched_at": datetime(2026, 1, 1),
    }
    pages = [
        page | {"page_id": n, "crawl_id": n, "html": html.format(n)}
        for n in range(NUM_PAGES)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("illustrated"),
        listing_pages=pages,
        publications=[publication(1)],
    )


@pytest.fixture
def frugal_session(spark, monkeypatch):
    """Return a session where one task reads an entire small file and fails if its peak memory exceeds 20 MB."""
    df_class = type(spark.range(0))
    original = df_class.mapInArrow

    def check_peak_memory(batches):
        # Exclude the first batch from the measurement because it also triggers library imports.
        yield from islice(batches, 1)
        tracemalloc.start()
        try:
            yield from batches
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        if peak > 20 * 10**6:
            raise ValueError(f"a task held {peak} bytes")

    def patched_map_in_arrow(df, func, schema):
        return original(df, lambda batches: check_peak_memory(func(batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(
        "bibliomill.sources.files.reads_few_small_files", lambda *_: False
    )
    return spark.newSession()


@pytest.fixture
def generous_session(spark, monkeypatch):
    """Return a session that allows large Arrow batches but fails if a batch over 4 MiB reaches Python."""
    df_class = type(spark.range(0))
    original = df_class.mapInArrow

    def check_batch_bytes(batch):
        if batch.nbytes > 4 * 2**20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original(
            df, lambda batches: func(map(check_batch_bytes, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(
        "bibliomill.sources.files.reads_few_small_files", lambda *_: False
    )
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "256MB")
    return session


def test_large_batch_is_emitted_in_slices(spark, crawl, monkeypatch):
    df_class = type(spark.range(0))
    original = df_class.mapInArrow

    def check_batch_rows(batch):
        if len(batch) > 10:
            raise ValueError(f"a slice of {len(batch)} pages")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original(
            df, lambda batches: map(check_batch_rows, func(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "64MB")
    listings = parse_listings(
        read_table(session, crawl, "listing_pages"), PREPRINT_SITE
    )
    titles = dict(listings.selectExpr("page_id", "results[0].title_texts[0]").collect())
    assert titles == {n: f"Paper {n}" for n in range(NUM_PAGES)}
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "64MB"


@pytest.mark.parametrize(
    "query",
    [
        collection.extract_publications,
        collection.crawl_to_store,
        collection.extract_listing,
        collection.pages_in_scope,
    ],
)
def test_pages_reach_python_in_small_batches(spark, crawl, monkeypatch, query):
    df_class = type(spark.range(0))
    original = df_class.mapInArrow

    def check_batch_bytes(batch):
        if batch.nbytes > 4 * 2**20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original(
            df, lambda batches: func(map(check_batch_bytes, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(
        "bibliomill.sources.files.reads_few_small_files", lambda *_: False
    )
    assert len(query(spark.newSession(), crawl).collect()) == NUM_PAGES


def test_crawl_to_store_uses_bounded_memory(frugal_session, illustrated_crawl):
    outcomes = collection.crawl_to_store(frugal_session, illustrated_crawl).select(
        "page_id", "title", "status"
    )
    assert sorted(outcomes.collect()) == [
        (n, f"Paper {n}", "inserted") for n in range(NUM_PAGES)
    ]


def test_extract_listing_uses_bounded_memory(frugal_session, illustrated_crawl):
    results = collection.extract_listing(frugal_session, illustrated_crawl).select(
        "page_id", "position", "full_titles"
    )
    assert sorted(results.collect()) == [
        (n, 1, [f"Paper {n}"]) for n in range(NUM_PAGES)
    ]


def test_pages_in_scope_uses_bounded_memory(frugal_session, illustrated_crawl):
    pages = collection.pages_in_scope(frugal_session, illustrated_crawl).select(
        "page_id", "valid"
    )
    assert sorted(pages.collect()) == [(n, 1) for n in range(NUM_PAGES)]


@pytest.mark.parametrize("reset", [False, True])
def test_extract_listing_limits_batch_size_regardless_of_session_config(
    generous_session, crawl, reset
):
    results = collection.extract_listing(generous_session, crawl).select(
        "page_id", "position", "full_titles"
    )
    if reset:
        generous_session.conf.unset(MAX_BATCH_BYTES_KEY)
    assert sorted(results.collect()) == [
        (n, 1, [f"Paper {n}"]) for n in range(NUM_PAGES)
    ]


@pytest.mark.parametrize("rows_per_batch", [1, 7, 10_000])
def test_pages_stay_intact_across_batch_boundaries(spark, settings, rows_per_batch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    # Synthetic text covering every UTF-8 byte width and several kinds of line terminator.
    texts = [
        ("a😀é\n语\u2028\0\x85" * 400)[:length]
        for length in (0, 1, 252, 253, 254, 509, 3_000)
    ]
    rows = [
        (None, None),
        ("empty", ""),
        *[(text, f"<p>{text}") for text in texts] * 2,
        (None, None),
    ]
    pages = (
        spark.createDataFrame(rows, "`page.note` string, html string")
        .coalesce(1)
        .selectExpr("*", "1 AS always")
    )
    extractors = {"texts": Extractor("full_text", ("p",))}
    expected = [(note, 1, [note] if html else []) for note, html in rows]
    assert extract_page_fields(pages, extractors).collect() == expected
    assert extract_page_fields(pages.select("html"), extractors).collect() == [
        row[2:] for row in expected
    ]


def test_pages_in_scope_limits_batch_size_regardless_of_session_config(
    generous_session, crawl
):
    pages = collection.pages_in_scope(generous_session, crawl).select(
        "page_id", "valid"
    )
    assert sorted(pages.collect()) == [(n, 1) for n in range(NUM_PAGES)]
