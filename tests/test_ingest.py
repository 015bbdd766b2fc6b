"""Tests for batch ingestion and the end-to-end refresh."""

import json
from datetime import datetime
from operator import itemgetter
from statistics import mean

import pytest

from bibliomill.operators.cleaning import add_provenance, clean_authors
from bibliomill.operators.ingest import preview_ingest
from bibliomill.plans import refresh as refresh_job
from bibliomill.plans.ingest import (
    BATCH_COUNTS,
    QUARANTINE,
    ingest_batch,
    validate_feed,
)
from bibliomill.plans.refresh import ReconciliationError, refresh
from bibliomill.plans.warehouse import write_warehouse
from bibliomill.sources.store import create_store, read_publications
from bibliomill.sources.versions import Draft, open_version
from tests import plain
from tests.tables import (
    assert_rows_equal,
    create_df,
    publication,
    read_rows,
    record,
    collect_rows,
    write_table,
)


class SimulatedCrash(Exception):
    pass


def stop(*_):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def outcomes(folder):
    return plain.ingest(
        read_rows(folder, "raw_publications"), read_rows(folder, "publications")
    )


@pytest.mark.query("ingest_batch")
def test_ingest_outcomes_match_reference(outcomes, result):
    expected = [
        row | {"title": None, "doi": None} if row["reject_reason"] else plain.keyed(row)
        for row in outcomes
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("ingest_stats")
def test_ingest_stats_match_reference(outcomes, result):
    by_collector = plain.group_by(outcomes, itemgetter("collector")).values()
    assert_rows_equal(
        result, [rows[0] | plain.status_counts(rows) for rows in by_collector]
    )


def test_incremental_ingest_recovers_from_crash_and_is_idempotent(
    spark, odd_folder, tmp_path, monkeypatch
):
    stored = read_rows(odd_folder, "publications")
    records = sorted(
        read_rows(odd_folder, "raw_publications"), key=itemgetter("ingest_seq")
    )
    first_batch = write_table(
        tmp_path / "first.parquet", "raw_publications", records[:131]
    )
    second_batch = write_table(
        tmp_path / "second.parquet", "raw_publications", records[131:]
    )
    store = create_store(
        spark, str(tmp_path / "store"), adopt=f"{odd_folder}/publications.parquet"
    ).root

    ingest_batch(spark, first_batch, store)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "publish", stop)
        ingest_batch(spark, second_batch, store)
    version = ingest_batch(spark, second_batch, store).store

    outcomes = plain.ingest(records, stored)
    quarantine_df = version.read(QUARANTINE)
    assert_rows_equal(
        quarantine_df.drop("reason"),
        [row for row in outcomes if row["status"] != "inserted"],
    )
    reasons = {
        row["reason"]
        for row in collect_rows(quarantine_df.filter("status = 'duplicate'"))
    }
    assert reasons == {"known_doi", "known_title", "repeated_in_batch"}
    assert dict(version.read(BATCH_COUNTS).groupBy("batch").sum("total").collect()) == {
        2: 131,
        3: 169,
    }

    assert (
        ingest_batch(spark, f"{odd_folder}/raw_publications.parquet", store).counts[
            "inserted"
        ]
        == 0
    )
    assert_rows_equal(
        read_publications(spark, store),
        stored + plain.get_inserted_publications(records, stored),
    )


def test_ingests_json_feed_into_new_store(spark, tmp_path):
    records = [
        record(1, year=2020, authors=[" Ana "], citations=3),
        record(2, year=2020.7),
        record(3, authors="A, B"),
    ]
    feed = tmp_path / "feed.json"
    feed.write_text(
        "\n".join(json.dumps(row, default=datetime.isoformat) for row in records)
    )
    ingested = ingest_batch(spark, str(feed), str(tmp_path / "store"), "json")
    assert ingested.counts == {"inserted": 2, "duplicates": 0, "invalid": 1, "total": 3}
    stored_df = read_publications(spark, ingested.store.root).select(
        "authors", "citations"
    )
    assert_rows_equal(
        stored_df,
        [{"authors": ["Ana"], "citations": 3}, {"authors": ["A, B"], "citations": 0}],
    )


def test_rejected_records_are_quarantined_unchanged(spark, odd_folder, tmp_path):
    validate_feed(spark, f"{odd_folder}/raw_publications.parquet", str(tmp_path))
    rejected = [
        row
        for row in plain.ingest(read_rows(odd_folder, "raw_publications"), [])
        if row["reject_reason"]
    ]
    assert_rows_equal(open_version(spark, str(tmp_path)).read(QUARANTINE), rejected)


def test_dry_run_reports_rejection_reasons(spark):
    stored_df = create_df(spark, "publications", [publication(1)])
    records = [
        record(2, doi="10.5555/s.1"),
        record(3, title=" Stored  work 1"),
        record(4),
        record(5, year="1900"),
    ]
    outcomes = (
        preview_ingest(create_df(spark, "raw_publications", records), stored_df)
        .orderBy("ingest_seq")
        .collect()
    )
    assert [row.reason for row in outcomes] == [
        "known_doi",
        "known_title",
        None,
        "year_out_of_range",
    ]


def test_clean_authors_handles_very_long_lists(spark):
    names = [f'Name "{number}"' for number in range(20_000)]
    [row] = collect_rows(
        clean_authors(
            create_df(spark, "raw_publications", [record(1, authors=json.dumps(names))])
        )
    )
    assert row["authors"] == names


def test_add_provenance_accepts_explicit_values(spark):
    scraped_at = datetime(2026, 10, 4, 2, 30)
    [row] = collect_rows(
        add_provenance(
            create_df(spark, "raw_publications", [record(1)]), "by hand", scraped_at
        )
    )
    assert (row["spider_name"], row["scraped_at"]) == ("by hand", scraped_at)


def expected_yearly_totals(stored_rows, inserted_rows):
    inserted_ids = {row["ingest_seq"] for row in inserted_rows}
    for year, facts in plain.group_by(
        plain.build_star_facts(stored_rows + inserted_rows), itemgetter("year")
    ).items():
        citation_counts = [
            fact["citations"] for fact in facts if fact["citations"] is not None
        ]
        inserted_count = sum(fact["pub_id"] in inserted_ids for fact in facts)
        yield {
            "year": year,
            "stored_before": len(facts) - inserted_count,
            "inserted": inserted_count,
            "report_count": len(facts),
            "avg_citations": float(mean(citation_counts)) if citation_counts else None,
            "fact_count": len(facts),
            "author_links": sum(fact["author_links"] for fact in facts),
        }


@pytest.mark.query("refresh_end_to_end")
def test_refresh(folder, result):
    stored = read_rows(folder, "publications")
    records = read_rows(folder, "raw_publications")
    expected = expected_yearly_totals(
        stored, plain.get_inserted_publications(records, stored)
    )
    assert_rows_equal(result, expected)


def test_refresh_resumes_and_detects_reconciliation_mismatch(
    spark, odd_folder, tmp_path, monkeypatch
):
    stored = read_rows(odd_folder, "publications")
    records = read_rows(odd_folder, "raw_publications")
    output_paths = [str(tmp_path / name) for name in ("store", "reports", "warehouse")]
    create_store(spark, output_paths[0], adopt=f"{odd_folder}/publications.parquet")

    def run_refresh(only=None):
        return refresh(
            spark,
            f"{odd_folder}/raw_publications.parquet",
            *output_paths,
            run="july",
            only=only,
        )

    def get_versions():
        return [open_version(spark, path).number for path in output_paths]

    with pytest.raises(ValueError, match="not been ingested"):
        run_refresh("reports")
    run_refresh("ingest")
    assert get_versions() == [2, 0, 0]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh_job, "write_warehouse", stop)
        run_refresh()
    assert get_versions() == [2, 1, 0]
    assert_rows_equal(
        run_refresh(),
        expected_yearly_totals(
            stored, plain.get_inserted_publications(records, stored)
        ),
    )
    assert get_versions() == [2, 1, 1]

    write_warehouse(create_df(spark, "publications", [publication(1)]), output_paths[2])
    with pytest.raises(ReconciliationError):
        run_refresh("reconcile")
