"""Helpers for building input tables from dicts and comparing results with expected rows."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bibliomill.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}

JULY = datetime(2026, 7, 1)


def publication(seq, **fields):
    defaults = {
        "title": f"Stored work {seq}",
        "doi": f"10.5555/s.{seq}",
        "source": "Index",
        "spider_name": "index",
    }
    return {
        "ingest_seq": seq,
        **defaults,
        "year": 2020,
        "country": "Aland",
        "scraped_at": datetime(2026, 1, 1),
        **fields,
    }


def record(seq, **fields):
    defaults = {
        "title": f"Collected work {seq}",
        "source": "Index",
        "year": "2020",
        "country": "Aland",
    }
    return {
        "ingest_seq": seq,
        "collector": "index",
        "received_at": JULY + timedelta(seconds=seq),
        **defaults,
        **fields,
    }


def create_arrow_table(name, rows):
    fields = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), path)
    return str(path)


def write_input_tables(folder, **tables):
    """Write all input tables to the folder and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def create_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def with_read_counter(df):
    """Return the DataFrame and an accumulator counting rows read. Scans of different columns count separately."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    return repr(
        [round(value, 6) + 0.0 if isinstance(value, float) else value for value in row]
    )


def assert_rows_equal(result, expected, ordered=False):
    """Assert that a DataFrame or Arrow table has exactly the expected rows (dicts whose extra keys are ignored)."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def to_tuples(rows):
        values = [tuple(row[name] for name in table.column_names) for row in rows]
        return values if ordered else sorted(values, key=_sort_key)

    actual_rows = to_tuples(table.to_pylist())
    expected_rows = to_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{table.column_names}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_ids_match_values(rows, id_column, *value_columns):
    """Assert that IDs are non-null and map one-to-one to distinct combinations of the value columns."""
    pairs = {
        (row[id_column], tuple(row[name] for name in value_columns)) for row in rows
    }
    assert all(member_id is not None for member_id, _ in pairs)
    assert (
        len(pairs)
        == len({member_id for member_id, _ in pairs})
        == len({values for _, values in pairs})
    )
