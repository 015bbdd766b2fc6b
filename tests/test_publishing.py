"""Tests for publishing the dashboard's JSON datasets."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from bibliomill.operators.reports import REPORTS, analysis_base, publications_by_year
from bibliomill.plans import publish
from bibliomill.sources.json_files import read_json_records, write_json_records
from tests.tables import (
    assert_rows_equal,
    with_read_counter,
    create_df,
    publication,
    write_table,
)


def test_write_reports_publishes_only_complete_runs_and_scans_four_times(
    spark, tmp_path, monkeypatch
):
    def read_published_counts():
        [year_row] = json.loads((tmp_path / "publications_by_year.json").read_text())
        return (
            year_row["count"],
            spark.read.json(
                str(tmp_path / "global_data"), recursiveFileLookup=True
            ).count(),
        )

    for size in (3, 2):
        df, read_counter = with_read_counter(
            create_df(spark, "publications", map(publication, range(size)))
        )
        publish.write_reports(df, str(tmp_path))
        assert (
            read_published_counts() == (size, size) and read_counter.value == 4 * size
        )
    monkeypatch.setattr(publish, "export_jsonl", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish.write_reports(df.limit(1), str(tmp_path))
    assert read_published_counts() == (2, 2) and not list(
        tmp_path.glob("_unpublished*")
    )


def test_slim_export_filters_by_keyword_and_preserves_full_export(spark, tmp_path):
    rows = [
        publication(1, keyword="it's"),
        publication(2, keyword="other"),
        publication(3),
    ]
    store = write_table(tmp_path / "store.parquet", "publications", rows)
    output = str(tmp_path / "exports")
    publish.export_global_data(spark, store, output)
    publish.export_slim_data(spark, store, output)
    exports = publish.export_slim_data(spark, store, output, keyword="it's")
    assert_rows_equal(exports.read(publish.SLIM_DATA), [rows[0] | {"city": None}])
    assert exports.read(publish.GLOBAL_DATA).count() == 3


def test_reports_accept_years_and_citations_as_strings(spark):
    rows = [
        ("2020", "3", "Aland"),
        (" 2020", "many", "Aland"),
        ("2020.7", "1", "Aland"),
        ("2020", "1", None),
    ]
    base_df = analysis_base(
        spark.createDataFrame(rows, "year string, citations string, country string")
    )
    assert_rows_equal(
        publications_by_year(base_df),
        [{"year": 2020, "count": 2, "avg_citations": 3.0}],
    )


def test_large_report_preserves_row_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report_path = tmp_path / "report.json"
    write_json_records(
        spark.range(25_000).orderBy("id", ascending=False), str(report_path)
    )
    assert json.loads(report_path.read_text()) == [
        {"id": number} for number in reversed(range(25_000))
    ]


def test_write_json_records_raises_when_max_rows_exceeded(spark, tmp_path):
    with pytest.raises(ValueError, match="JSON lines"):
        write_json_records(spark.range(11), str(tmp_path / "report.json"), max_rows=10)
    assert not list(tmp_path.iterdir())


def test_read_json_records_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_json_records(spark, str(tmp_path / "missing.json"), "id bigint")
