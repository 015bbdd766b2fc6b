"""Tests for the named queries against their reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bibliomill.operators.reports import REPORTS
from bibliomill.queries import named_queries, sql_statements
from tests.tables import assert_rows_equal, run_sql, write_input_tables

STATEMENTS = sql_statements()


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in STATEMENTS]
)
def test_query_matches_reference_sql(folder, result, name):
    expected = run_sql(folder, STATEMENTS[name])
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected.to_pylist(), ordered=name in REPORTS)


def test_empty_tables_return_only_summary_rows(spark, tmp_path):
    folder = write_input_tables(tmp_path)
    queries = named_queries()
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(
                queries,
                pool.map(
                    lambda query: len(query(spark, folder).collect()), queries.values()
                ),
            )
        )
    expected_counts = {
        "row_counts": 1,
        "global_stats": 1,
        "publish_reports": 11,
        "check_integrity": 7,
    }
    expected_counts |= {"republish_dashboard": 1}
    assert {
        name: count for name, count in row_counts.items() if count
    } == expected_counts
