"""Tests for store compaction, deduplication and enrichment."""

import random
from collections import Counter
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from bibliomill.plans import warehouse
from bibliomill.plans.compact import compact_store
from bibliomill.plans.enrich import VALUE_ORIGINS, backfill_store
from bibliomill.plans.ingest import SequenceConflictError, ingest_batch, next_ingest_seq
from bibliomill.plans.maintenance import merge_citation_updates
from bibliomill.plans.publish import publish_reports
from bibliomill.plans.purge import purge_duplicates
from bibliomill.queries import sql_statements
from bibliomill.sources.store import (
    PURGED,
    append_publications,
    create_store,
    create_weekly_store,
    read_publications,
)
from bibliomill.sources.versions import Draft, open_version
from bibliomill.warehouse.star import FACT
from tests import plain
from tests.tables import (
    assert_rows_equal,
    create_df,
    publication,
    read_rows,
    record,
    collect_rows,
    run_sql,
    write_input_tables,
    write_table,
)


def get_data_files(store):
    return {Path(urlparse(uri).path) for uri in store.read("publications").inputFiles()}


def collect_sorted_values(df, column="ingest_seq"):
    return sorted(row[column] for row in df.collect())


@pytest.mark.query("compact_store")
def test_compaction_preserves_rows(folder, result):
    rows = read_rows(folder, "publications")
    week_counts = Counter(
        year
        for year, _ in {
            (row["year"], row["scraped_at"].isocalendar()[:2]) for row in rows
        }
    )
    assert_rows_equal(
        result,
        [
            row | {"files_before": week_counts[row["year"]], "files_after": 1}
            for row in rows
        ],
    )


def test_compaction_skips_compacted_partitions_and_store_remains_writable(
    spark, tmp_path
):
    years = [2019, 2020, 2020, None, None]
    rows = [
        publication(n, year=year, scraped_at=datetime(2026, 1 + n // 2, 1))
        for n, year in enumerate(years)
    ]
    store = create_weekly_store(
        create_df(spark, "publications", rows), f"{tmp_path}/store"
    )
    compacted = compact_store(spark, store.root)
    assert {*map(tuple, compacted.report.collect())} == {
        (2019, 1, 1, 1, 1),
        (2020, 2, 1, 2, 2),
        (None, 2, 1, 2, 2),
    }
    assert [
        file.parent.name
        for file in get_data_files(store) & get_data_files(compacted.store)
    ] == ["year=2019"]
    assert compact_store(spark, store.root).store.number == compacted.store.number

    append_publications(create_df(spark, "publications", [publication(5)]), store.root)
    update = record(9, doi=rows[0]["doi"], citations="42")
    merge_citation_updates(
        spark,
        write_table(tmp_path / "feed.parquet", "raw_publications", [update]),
        store.root,
    )
    recompacted = compact_store(spark, store.root).store
    expected = [{"ingest_seq": n, "citations": None if n else 42} for n in range(6)]
    assert_rows_equal(
        recompacted.read("publications").select("ingest_seq", "citations"), expected
    )
    assert len(get_data_files(recompacted)) == 3


def test_compaction_splits_large_adopted_partition_to_target_file_size(spark, tmp_path):
    rng, target_bytes = random.Random(1), 2**17
    rows = [
        publication(n, year=2020 + (n < 5), abstract=rng.randbytes(300).hex())
        for n in range(2000)
    ]
    store = create_store(
        spark,
        f"{tmp_path}/store",
        adopt=write_table(tmp_path / "old.parquet", "publications", rows),
    )
    compacted = compact_store(spark, store.root, target_bytes / 2**20).store
    sizes = [
        file.stat().st_size
        for file in get_data_files(compacted)
        if file.parent.name == "year=2020"
    ]
    assert len(sizes) > 4 and all(
        target_bytes / 4 <= size <= 2 * target_bytes for size in sizes
    )
    assert_rows_equal(
        compacted.read("publications").select("ingest_seq", "year", "abstract"), rows
    )
    assert (
        compact_store(spark, store.root, target_bytes / 2**20).store.number
        == compacted.number
    )


def inject_crash_before_publish(patch, root):
    original_publish = Draft.publish

    def failing_publish(draft):
        if draft.version.root == root:
            raise InterruptedError
        return original_publish(draft)

    patch.setattr(Draft, "publish", failing_publish)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    rows = [
        publication(n, scraped_at=datetime(2026, 1, 1) + timedelta(weeks=n))
        for n in range(3)
    ]
    store = create_weekly_store(
        create_df(spark, "publications", rows), str(tmp_path)
    ).root
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_crash_before_publish(patch, store)
        compact_store(spark, store)
    assert collect_sorted_values(read_publications(spark, store)) == [0, 1, 2]
    assert collect_sorted_values(
        compact_store(spark, store).store.read("publications")
    ) == [0, 1, 2]


@pytest.mark.query("purge_store_duplicates")
def test_purge_matches_sequential_deduplication(folder, result):
    rows = sorted(read_rows(folder, "publications"), key=itemgetter("ingest_seq"))
    seq_by_doi = {}
    seq_by_title = {}
    for row in rows:
        row["duplicate_of"] = seq_by_doi.get(
            plain.get_real_doi(row), seq_by_title.get(row["title"])
        )
        row["in_store"] = row["duplicate_of"] is None
        if row["in_store"]:
            seq_by_title[row["title"]] = row["ingest_seq"]
            seq_by_doi |= (
                {row["doi"]: row["ingest_seq"]} if plain.get_real_doi(row) else {}
            )
    authors_by_seq = {
        row["ingest_seq"]: plain.get_known_authors(row)
        for row in plain.filter_base_rows(rows)
    }
    retained_authors = set().union(
        *(authors_by_seq.get(row["ingest_seq"], ()) for row in rows if row["in_store"])
    )
    for row in rows:
        authors = authors_by_seq.get(row["ingest_seq"], set())
        row["in_star"] = row["in_store"] and row["ingest_seq"] in authors_by_seq
        row |= {
            "author_links": len(authors) * row["in_star"],
            "authors_dropped": len(authors - retained_authors),
        }
    assert_rows_equal(result, rows)


def test_rerun_completes_purge_interrupted_after_store_commit(
    spark, tmp_path, monkeypatch
):
    rows = [
        publication(1, title="Twice", country=None),
        publication(
            2, title="Twice", city="Port", latitude=5.0, authors=["Gone", "Stays"]
        ),
        publication(3, city="Port", latitude=6.0, authors=["Stays"]),
        publication(4, doi="10.5555/s.3", year=1999),
    ]
    store = append_publications(
        create_df(spark, "publications", rows), f"{tmp_path}/store"
    ).root
    before = warehouse.load_star(spark, store, f"{tmp_path}/star")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_crash_before_publish(patch, before.root)
        purge_duplicates(spark, store, before.root)
    assert collect_sorted_values(read_publications(spark, store)) == [1, 3]
    assert collect_sorted_values(
        open_version(spark, before.root).read(FACT), "pub_id"
    ) == [2, 3, 4]

    after = purge_duplicates(spark, store, before.root)
    star = warehouse.read_star(after.warehouse)
    assert collect_sorted_values(star[FACT], "pub_id") == [3] and collect_sorted_values(
        star["dim_time"], "year"
    ) == [2020]
    assert collect_sorted_values(star["dim_author"], "author") == ["Stays"]
    assert star["dim_geo"].collect() == [(2, "Aland", "Port", 5.0, 0.0)]
    purged_rows = [rows[1] | {"duplicate_of": 1}, rows[3] | {"duplicate_of": 3}]
    assert_rows_equal(
        after.store.read(PURGED).select("ingest_seq", "title", "year", "duplicate_of"),
        purged_rows,
    )
    rerun = purge_duplicates(spark, store, before.root)
    assert (rerun.store.number, rerun.warehouse.number) == (
        after.store.number,
        after.warehouse.number,
    )

    assert next_ingest_seq(after.store) == 5
    with pytest.raises(SequenceConflictError):
        ingest_batch(
            spark,
            write_table(tmp_path / "feed.parquet", "raw_publications", [record(4)]),
            store,
        )


@pytest.mark.query("backfill_store")
def test_backfill_matches_fill_queries_applied_sequentially(folder, tmp_path, result):
    def run_fill_query(name, input_dir=folder):
        return {
            row["ingest_seq"]: row
            for row in run_sql(input_dir, sql_statements()[name]).to_pylist()
        }

    def fill_missing(origin, lookup, field, *extra_fields, label=None):
        for row in rows:
            source_row = lookup.get(row["ingest_seq"], {})
            if (
                f"{label or field}_origin" not in row
                and source_row.get(field) is not None
            ):
                row |= {name: source_row[name] for name in (field, *extra_fields)} | {
                    f"{label or field}_origin": origin
                }

    rows = read_rows(folder, "publications")
    stored_by_seq = {row["ingest_seq"]: row for row in rows}
    ranks_by_seq = run_fill_query("fill_journal_ranks")
    location_fields = (
        "country",
        "city",
        "latitude",
        "longitude",
        "affiliation",
        "institution",
    )
    fill_missing("stored", stored_by_seq, "country", label="location")
    fill_missing(
        "coordinates",
        run_fill_query("locate_by_coordinates"),
        "country",
        "city",
        label="location",
    )
    fill_missing(
        "placeholder",
        run_fill_query("fill_location"),
        *location_fields,
        label="location",
    )
    for field in ("quartile", "impact_factor", "citations"):
        fill_missing("stored", stored_by_seq, field)
        fill_missing("ranking", ranks_by_seq, field)
    quartiles = {
        seq: {"quartile": row["report_quartile"]}
        for seq, row in run_fill_query("fill_quartile").items()
    }
    fill_missing("placeholder", quartiles, "quartile")
    placeholder_metrics = run_fill_query(
        "fill_metrics", write_input_tables(tmp_path, publications=rows)
    )
    for field in ("impact_factor", "citations"):
        fill_missing("placeholder", placeholder_metrics, field)
    assert_rows_equal(result, rows)


def test_enriched_copy_without_placeholders_is_usable_as_store(
    spark, odd_folder, tmp_path
):
    store, *lookups = (
        f"{odd_folder}/{name}.parquet"
        for name in ("publications", "locations", "journal_ranks")
    )
    enriched_store = backfill_store(spark, store, *lookups, f"{tmp_path}/copy")
    rows = read_rows(odd_folder, "publications")
    enriched_df = enriched_store.read("publications")
    assert_rows_equal(
        enriched_df.select(*rows[0]).drop(
            "country", "city", "quartile", "impact_factor"
        ),
        rows,
    )
    origins = collect_rows(enriched_store.read(VALUE_ORIGINS))
    assert sum(row["count"] for row in origins) == 4 * len(rows)
    assert "placeholder" not in {row["origin"] for row in origins}
    expected_count = len(plain.filter_base_rows(collect_rows(enriched_df)))
    assert (
        publish_reports(spark, enriched_store.root, f"{tmp_path}/reports").notes[
            "stats"
        ]["total"]
        == expected_count
    )
    assert (
        warehouse.load_star(spark, enriched_store.root, f"{tmp_path}/star").notes[
            "facts"
        ]
        == expected_count
    )
    with pytest.raises(FileExistsError):
        backfill_store(
            spark, store, *lookups, create_store(spark, f"{tmp_path}/store").root
        )
    with pytest.raises(ValueError, match="enriched copy itself"):
        backfill_store(spark, enriched_store.root, *lookups, f"{tmp_path}/other")
