"""Integration tests for chained jobs: stored pages to landing folder, publication store and star schema."""

import pytest

from bibliomill.plans.collect import extract_to_landing
from bibliomill.plans.ingest import (
    BATCH_COUNTS,
    FEED,
    SequenceConflictError,
    ingest_batch,
)
from bibliomill.plans.warehouse import load_star
from bibliomill.queries.inputs import PREPRINT_SITE
from bibliomill.sources.store import read_publications
from bibliomill.sources.versions import Draft, open_version
from bibliomill.streaming.loads import ingest_stream
from tests.tables import JULY, create_df, record, write_table


@pytest.fixture
def crawl(spark, tmp_path):
    """Return a function that extracts a page with the given titles into a landing folder."""

    def extract(landing, *titles, **sequence_options):
        html = "".join(
            f"<li class=arxiv-result><p class='title is-5'>{title}" for title in titles
        )
        page = {
            "page_id": 1,
            "crawl_id": 1,
            "keyword": "k",
            "page_offset": 0,
            "fetched_at": JULY,
            "html": html,
        }
        pages_path = write_table(
            tmp_path / f"{titles[0]}.parquet", "listing_pages", [page]
        )
        return extract_to_landing(
            spark,
            pages_path,
            str(tmp_path / landing),
            PREPRINT_SITE,
            **sequence_options,
        ).root

    return extract


def test_crawls_get_unique_sequence_numbers_and_conflicts_are_rejected(
    spark, tmp_path, crawl
):
    store = str(tmp_path / "store")
    ingest_batch(spark, crawl("one", "First work", "Second work", store=store), store)
    ingest_batch(spark, crawl("two", "Third work", store=store), store)
    with pytest.raises(SequenceConflictError):
        ingest_batch(spark, crawl("three", "Fourth work", first_seq=2), store)
    with pytest.raises(ValueError, match="first_seq"):
        crawl("four", "Fifth work")

    stored_df = read_publications(spark, store)
    assert sorted(row.ingest_seq for row in stored_df.collect()) == [1, 2, 3]
    stored_df.fillna({"country": "Aland"}).write.parquet(f"{tmp_path}/located")
    assert (
        load_star(spark, f"{tmp_path}/located", f"{tmp_path}/star").notes["facts"] == 3
    )


@pytest.mark.parametrize("batch_size", [None, 1])
def test_streaming_and_batch_ingest_counts_match(spark, tmp_path, crawl, batch_size):
    crawl("landing", "First work", "tiny", first_seq=1)
    landing = crawl("landing", "Second work", "First work", first_seq=1)
    Draft(open_version(spark, landing)).write(
        FEED, create_df(spark, FEED, [record(99)]), append=True
    )

    counts = ingest_batch(spark, landing, f"{tmp_path}/batch").counts
    ingest_stream(
        spark, landing, f"{tmp_path}/store", f"{tmp_path}/state", batch_size=batch_size
    ).awaitTermination()
    batches = open_version(spark, f"{tmp_path}/store").read(BATCH_COUNTS).collect()
    assert counts == {"inserted": 2, "duplicates": 1, "invalid": 1, "total": 4}
    assert counts == {name: sum(batch[name] for batch in batches) for name in counts}
    assert len(batches) == (2 if batch_size else 1)
