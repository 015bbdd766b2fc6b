"""The streaming jobs: their results, and that stops and replays do not change them."""

from collections import Counter
from datetime import timedelta
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from bibliomill.plans.ingest import PROGRESS, QUARANTINE
from bibliomill.plans.maintenance import compact, merge_citation_updates
from bibliomill.plans.warehouse import read_star
from bibliomill.queries.inputs import PREPRINT_SITE
from bibliomill.sources.store import (
    append_publications,
    create_store,
    read_publications,
    write_publications,
)
from bibliomill.sources.versions import Draft, open_version
from bibliomill.streaming import loads, monitors, sinks
from bibliomill.streaming.sinks import read_current, upsert
from tests import plain, plain_pages
from tests.tables import (
    JULY,
    assert_ids_match_values,
    assert_rows_equal,
    create_df,
    publication,
    read_rows,
    record,
    collect_rows,
    write_table,
)


@pytest.mark.query("ingest_stream")
def test_streamed_ingest_adds_what_a_batch_would(folder, result):
    expected = plain.get_inserted_publications(
        read_rows(folder, "raw_publications"), read_rows(folder, "publications")
    )
    assert_rows_equal(result, expected)


@pytest.mark.query("ingest_progress")
def test_progress(folder, result):
    outcomes = plain.ingest(
        read_rows(folder, "raw_publications"), read_rows(folder, "publications")
    )
    days = plain.group_by(
        outcomes, lambda row: (row["collector"], row["received_at"].date())
    )
    totals = {}
    expected = []
    for collector, day in sorted(days):
        counts = plain.status_counts(days[collector, day])
        totals.setdefault(collector, Counter()).update(counts)
        running = {f"total_{name}": total for name, total in totals[collector].items()}
        expected.append(
            {"collector": collector, "received_on": day, **counts, **running}
        )
    assert_rows_equal(result, expected)


@pytest.mark.query("stream_listing_sightings")
def test_sightings(folder, result):
    records = [
        row
        for page in plain_pages.read_listings(read_rows(folder, "listing_pages"))
        for row in page["records"]
    ]
    records.sort(key=itemgetter("fetched_at", "page_id", "position"))
    expected = [
        seen[-1]
        | {"sightings": len(seen), "keywords": len({row["keyword"] for row in seen})}
        | {"first_seen": seen[0]["fetched_at"], "last_seen": seen[-1]["fetched_at"]}
        for url, seen in plain.group_by(records, itemgetter("url")).items()
        if url is not None
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("stream_star_load")
def test_streamed_star(folder, result):
    assert_rows_equal(
        result.drop("geo_id"), plain.build_star_facts(read_rows(folder, "publications"))
    )
    assert_ids_match_values(collect_rows(result), "geo_id", "country", "city")


class StreamHarness:
    """A landing folder, and a job that is run on it by hand."""

    def __init__(self, spark, folder, job, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.monkeypatch = monkeypatch
        self.output = str(folder / "output")

    def deliver(self, *rows, table="raw_publications"):
        write_table(
            self.folder
            / "landing"
            / f"{len(list(self.folder.glob('landing/*')))}.parquet",
            table,
            rows,
        )

    def run(self):
        landing = str(self.folder / "landing")
        checkpoint = str(self.folder / "checkpoint")
        self.job(self.spark, landing, self.output, checkpoint).awaitTermination()
        return open_version(self.spark, self.output)

    def crash(self, after_publishing):
        publish = Draft.publish

        def fail(draft):
            if after_publishing:
                publish(draft)
            raise OSError("stopped for the test")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(Draft, "publish", fail)
            self.run()


def test_ingest_counts_a_replayed_batch_once_and_merges_its_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 2)
    feed = StreamHarness(spark, tmp_path, loads.ingest_stream, monkeypatch)
    feed.deliver(record(1), record(2, source=None))
    feed.crash(after_publishing=False)
    feed.crash(after_publishing=True)
    feed.deliver(record(3, title=record(1)["title"]), record(4))
    store = feed.run()
    assert sorted(
        row.ingest_seq for row in read_publications(spark, store.root).collect()
    ) == [1, 4]
    reasons = dict(store.read(QUARANTINE).select("ingest_seq", "reason").collect())
    assert reasons == {2: "missing_source", 3: "known_title"}
    [day] = store.read(PROGRESS).collect()
    assert (day.total_inserted, day.total_duplicates, day.total_invalid) == (2, 1, 1)
    assert all(len(store.paths(name)) == 1 for name in store.tables)


def test_late_record_joins_two_runs_across_a_replay(spark, tmp_path, monkeypatch):
    def at(seq, minutes):
        return record(seq, received_at=JULY + timedelta(minutes=minutes))

    feed = StreamHarness(spark, tmp_path, monitors.stream_collector_runs, monkeypatch)
    feed.deliver(at(1, 10), at(2, 70))
    feed.crash(after_publishing=True)
    assert feed.run().read(monitors.RUNS).count() == 2
    feed.deliver(at(3, 40), at(4, 70))
    [run] = collect_rows(feed.run().read(monitors.RUNS))
    assert (run["ended_at"] - run["started_at"], run["records"]) == (
        timedelta(hours=1),
        4,
    )
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == monitors.STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def listing_page(page_id):
    html = "<li class=arxiv-result><p class=list-title><a href=/abs/2001.0001></a><p class='title is-5'>A work"
    return {
        "page_id": page_id,
        "crawl_id": 1,
        "keyword": "k",
        "page_offset": 0,
        "fetched_at": JULY,
        "html": html,
    }


REPLAYED_JOBS = {
    "dashboard": (
        loads.stream_dashboard_counts,
        "publications",
        publication,
        loads.dashboard_counts,
        "sum(count)",
    ),
    "star": (
        loads.stream_star_load,
        "publications",
        partial(publication, authors=["Ana"]),
        lambda output: output.read("bridge_author").join(
            output.read("fact_publication"), "pub_id"
        ),
        "count(*)",
    ),
    "sightings": (
        partial(loads.stream_listing_sightings, site=PREPRINT_SITE),
        "listing_pages",
        listing_page,
        loads.works_seen,
        "sum(sightings)",
    ),
    "quality": (
        monitors.stream_quality_windows,
        "raw_publications",
        record,
        partial(read_current, name=monitors.QUALITY_WINDOWS),
        "sum(records)",
    ),
}


@pytest.mark.parametrize("name", REPLAYED_JOBS)
def test_replayed_batch_counts_once(spark, tmp_path, monkeypatch, name):
    job, table, row, read, total = REPLAYED_JOBS[name]
    feed = StreamHarness(spark, tmp_path, job, monkeypatch)
    feed.deliver(row(1), row(2), table=table)
    feed.crash(after_publishing=False)
    feed.crash(after_publishing=True)
    feed.deliver(row(3), table=table)
    assert read(feed.run()).selectExpr(total).first()[0] == 3


def test_running_and_new_streams_show_merged_citations(spark, tmp_path):
    store = append_publications(
        create_df(spark, "publications", [publication(1, citations=1)]),
        f"{tmp_path}/store",
    ).root

    def citations(name):
        for job in (loads.stream_dashboard_counts, loads.stream_star_load):
            output = f"{tmp_path}/{name}/{job.__name__}"
            job(spark, store, output, f"{output}-checkpoint").awaitTermination()
        [counts] = loads.dashboard_counts(
            open_version(spark, f"{tmp_path}/{name}/stream_dashboard_counts")
        ).collect()
        facts = read_star(open_version(spark, output))["fact_publication"]
        return (
            counts["count"],
            counts.avg_citations,
            sorted(row.citations for row in facts.collect()),
        )

    assert citations("running") == (1, 1, [1])
    sighting = record(9, doi="10.5555/s.1", citations="99")
    merge_citation_updates(
        spark,
        write_table(tmp_path / "feed.parquet", "raw_publications", [sighting]),
        store,
    )
    append_publications(
        create_df(spark, "publications", [publication(2, citations=3)]), store
    )
    assert citations("running") == citations("new") == (2, 51, [3, 99])


def test_following_a_store_skips_rewrites_and_unpublished_loads(spark, tmp_path):
    history = write_table(
        tmp_path / "history.parquet", "publications", [publication(1, citations=1)]
    )
    store = create_store(spark, str(tmp_path / "store"), adopt=history).root
    output = str(tmp_path / "counts")

    def counts():
        loads.stream_dashboard_counts(
            spark, store, output, str(tmp_path / "checkpoint")
        ).awaitTermination()
        [row] = collect_rows(loads.dashboard_counts(open_version(spark, output)))
        return row["count"], row["avg_citations"]

    append_publications(create_df(spark, "publications", [publication(2)]), store)
    assert counts() == (2, 1)
    write_publications(
        Draft(open_version(spark, store)),
        create_df(spark, "publications", [publication(9)]),
    )
    append_publications(
        create_df(spark, "publications", [publication(3, citations=2)]), store
    )
    compact(spark, store)
    append_publications(
        create_df(spark, "publications", [publication(4, citations=6)]), store
    )
    assert counts() == (4, 3)


def test_upserted_table_is_compacted_without_losing_a_row(spark, tmp_path):
    version = open_version(spark, str(tmp_path))
    for changed in (
        [("a", 1), (None, 1)],
        [("a", None), ("b", 2)],
        [(None, 3)],
        [("b", 4)],
    ):
        draft = Draft(version)
        upsert(
            draft,
            "table",
            spark.createDataFrame(changed, "key string, value int"),
            ["key"],
            max_parts=3,
        )
        version = draft.publish()
    assert dict(read_current(version, "table").collect()) == {
        "a": None,
        "b": 4,
        None: 3,
    }
    assert len(version.paths("table")) == 2
