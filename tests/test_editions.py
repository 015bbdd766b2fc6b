"""Test publishing successive versions of the dashboard datasets."""

import json

import pytest

from bibliomill.operators.reports import REPORTS
from bibliomill.plans.publish import CHANGES, publish_reports, republish_dashboard
from bibliomill.queries import sql_statements
from tests import plain
from tests.tables import publication, read_rows, run_sql, write_table


def expected_entries(folder):
    for name in REPORTS:
        for position, row in enumerate(
            run_sql(folder, sql_statements()[name]).to_pylist(), 1
        ):
            values = [
                value
                for field, value in row.items()
                if field not in ("count", "publications", "avg_citations")
            ]
            labels = [None if value is None else str(value) for value in values]
            count = row.get("count", row.get("publications"))
            yield {
                "dataset": name,
                "position": position,
                "labels": labels,
                "count": count,
            }
    detail_count = len(plain.filter_base_rows(read_rows(folder, "publications")))
    yield {"dataset": "global_data", "position": 0, "labels": [], "count": detail_count}


def test_changes_reflect_current_published_version(spark, tmp_path):
    def write_publications(*countries):
        rows = [
            publication(seq, country=country) for seq, country in enumerate(countries)
        ]
        return write_table(tmp_path / f"{len(rows)}.parquet", "publications", rows)

    def read_rank_changes():
        lines = (
            line
            for file in (output_path / CHANGES).glob("*.json")
            for line in file.read_text().splitlines()
        )
        rows = (
            row
            for row in map(json.loads, lines)
            if row["dataset"] == "publications_by_country"
        )
        return sorted(
            (*row["labels"], row["previous_position"], row["position"]) for row in rows
        )

    output_path = tmp_path / "dashboard"
    republish_dashboard(spark, write_publications("Aland"), str(output_path))
    assert read_rank_changes() == [("Aland", None, 1)]
    publish_reports(
        spark, write_publications("Aland", "Borovia", "Borovia"), str(output_path)
    )
    assert read_rank_changes() == [("Aland", 1, 2), ("Borovia", None, 1)]
