"""Named queries over a folder of input tables. Each query takes ``(spark, folder)`` and returns a DataFrame.

The folder contains one ``NAME.parquet`` per table in ``bibliomill.schemas.TABLE_SCHEMAS``. Queries that run a job write
to scratch space, never to the input folder, and read the result back. Queries that can be expressed in SQL have an
equivalent DuckDB statement in ``sql/NAME.sql``, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from bibliomill.queries import (
    analytics,
    backfill,
    collection,
    ingest,
    models,
    reports,
    store,
    streams,
    warehouse,
)

type Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            ingest,
            store,
            reports,
            warehouse,
            backfill,
            analytics,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the available SQL statements, keyed by query name."""
    sql_files = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
