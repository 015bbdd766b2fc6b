"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Writing an intermediate result cuts its lineage in a way that survives the loss of executors. It also tells the planner
the result's true size, which decides whether it may be broadcast. Each application works in a folder of its own making
and removes nothing outside it.
"""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from bibliomill.sources.files import ManagedFolder

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_scope: ContextVar["Scope | None"] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Staged:
    """A materialized intermediate table, with its row count and the aggregates observed during the write."""

    df: DataFrame
    rows: int
    totals: dict[str, Any]
    _folder: ManagedFolder

    def discard(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        self._folder.remove()


class Scope:
    """Tracks the staged tables that a ``scratch_scope`` deletes on exit."""

    def __init__(self):
        self.tables: list[Staged] = []

    def keep(self, table: Staged) -> None:
        """Exclude a table from this scope's cleanup."""
        self.tables = [other for other in self.tables if other is not table]


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            folder = ManagedFolder(
                spark, checkpoint_dir or f"file:{tempfile.gettempdir()}", "bibliomill"
            )
            folder.keep_until_exit()
            _application_folders[cache_key] = folder.location
        return _application_folders[cache_key]


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for temporary output that is deleted when the application exits."""
    return ManagedFolder(spark, _get_application_folder(spark), label).location


def stage(
    df: DataFrame, label: str, split_by: Sequence[str] = (), **totals: Column
) -> Staged:
    """Materialize ``df`` as Parquet and read it back, computing the ``totals`` aggregates during the write.

    The output is partitioned by ``split_by``, so filters on those columns benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, _get_application_folder(spark), label)
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": count("*"), **totals}.items()
    ]
    df.observe(observation, *metric_exprs).write.parquet(
        folder.location, partitionBy=list(split_by)
    )
    metrics = observation.get
    staged_df = spark.read.schema(df.schema).parquet(folder.location)
    staged = Staged(
        staged_df.select(df.columns) if split_by else staged_df,
        metrics["rows"],
        metrics,
        folder,
    )
    if scope := _scope.get():
        scope.tables.append(staged)
    return staged


def read_as_single_scan(tables: Sequence[Staged]) -> DataFrame:
    """Read staged tables that share a schema in one scan, so the query plan does not grow with the table count."""
    first_df = tables[0].df
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table._folder.location for table in tables)
    )


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete all tables staged in this context on exit, so that they do not accumulate in long-running jobs."""
    scope = Scope()
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for table in scope.tables:
            table.discard()
