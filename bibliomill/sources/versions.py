"""Atomic multi-table commits on storage without transaction support.

A job writes data to new directories, then commits a small manifest that lists the directories of every table::

    root/TABLE/load=VERSION-ID/...     plain Parquet or JSON files, immutable once written
    root/_versions/VERSION.json        manifest with the version's tables and the job's progress metadata

Readers use the latest manifest, so they see all of a load or none of it, and a job that fails midway has no effect.
Only one writer is supported at a time. If another writer commits first, the later commit fails instead of
overwriting it.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bibliomill.session import run_concurrently
from bibliomill.sources import files


@dataclass(frozen=True)
class Table:
    """Metadata for reading a table: any external ``adopted`` files, followed by its ``parts`` under the root."""

    schema: dict[str, Any]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    parts: Sequence[str] = ()
    adopted: str | None = None


@dataclass(frozen=True)
class Version:
    """A snapshot of the tables under ``root``. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        """Return the paths of the parts written for a table."""
        if name not in self.tables:
            raise LookupError(
                f"{self.root} has no table {name!r}; it has {sorted(self.tables)}"
            )
        return [f"{self.root}/{part}" for part in self.tables[name].parts]

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        paths, table = self.paths(name), self.tables[name]
        schema = StructType.fromJson(table.schema)
        scans = (
            [self.spark.read.load(table.adopted, table.format, schema, **table.options)]
            if table.adopted
            else []
        )
        if paths:
            base_path_option = (
                {"basePath": f"{self.root}/{name}"} if table.partition_by else {}
            )
            scan = self.spark.read.load(
                paths, table.format, schema, **table.options, **base_path_option
            )
            scans.append(scan.selectExpr(*schema.names) if table.partition_by else scan)
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.spark.createDataFrame([], schema).limit(0)
        )


class Draft:
    """The uncommitted next version, invisible to readers until ``publish`` is called.

    Inherits the tables and metadata of the base version unless ``start_empty`` is set.
    """

    def __init__(self, base: Version, start_empty: bool = False):
        if base.number == 0 and not is_versioned(base.spark, base.root):
            if not files.is_empty(base.spark, base.root):
                raise FileExistsError(
                    f"{base.root} holds other files; give a new or empty folder"
                )
            files.make_folder(base.spark, f"{base.root}/_versions")
        tables, notes = (
            ({}, {}) if start_empty else (dict(base.tables), dict(base.notes))
        )
        self.version = Version(base.spark, base.root, base.number + 1, tables, notes)

    def new_part(self, directory: str) -> str:
        """Return a unique part path in ``directory``, relative to the root."""
        return f"{directory}/load={self.version.number:010d}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        append: bool = False,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite a table with ``df``, or append to it if ``append`` is set."""
        root = self.version.root
        tables = self.version.tables
        part = self.new_part(name)
        new_table = Table(
            df.schema.jsonValue(), format, dict(options or {}), partition_by, [part]
        )
        df.write.options(**new_table.options).save(
            f"{root}/{part}", format, partitionBy=list(partition_by)
        )
        existing = tables.get(name) if append else None
        tables[name] = (
            replace(existing, parts=[*existing.parts, *new_table.parts])
            if existing
            else new_table
        )

    def write_all(self, tables: Mapping[str, DataFrame], append: bool = False) -> None:
        """Write several Parquet tables concurrently."""
        writes = {
            name: partial(self.write, name, df, append) for name, df in tables.items()
        }
        run_concurrently(self.version.spark, writes)

    def publish(self) -> Version:
        """Commit all writes atomically by writing the manifest."""
        version = self.version
        manifest = {
            "tables": {name: asdict(table) for name, table in version.tables.items()},
            "notes": version.notes,
        }
        files.write_text(
            version.spark,
            _manifest_path(version.root, version.number),
            json.dumps(manifest),
        )
        return version


def _manifest_path(root: str, version_number: int) -> str:
    return f"{root}/_versions/{version_number:010d}.json"


def _find_latest_version_number(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search. Version numbers have no gaps, so O(log n) probes suffice."""

    def is_missing(version_number: int) -> bool:
        return not files.exists(spark, _manifest_path(root, version_number))

    upper_bound = next(2**power for power in count() if is_missing(2**power))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has been initialized as a versioned root."""
    return files.exists(spark, f"{path}/_versions")


def open_version(
    spark: SparkSession, root: str, version_number: int | None = None
) -> Version:
    """Load the given version, defaulting to the latest."""
    root = root.rstrip("/")
    if version_number is None:
        version_number = _find_latest_version_number(spark, root)
    if version_number == 0:
        return Version(spark, root)
    manifest = json.loads(files.read_text(spark, _manifest_path(root, version_number)))
    tables = {name: Table(**table) for name, table in manifest["tables"].items()}
    return Version(spark, root, version_number, tables, manifest["notes"])


def open_appended_view(
    spark: SparkSession, root: str, name: str, version_numbers: Iterable[int]
) -> Version:
    """Return a view of the rows that the given versions appended to a table, skipping versions that rewrote it."""
    appended = None
    for number in sorted(version_numbers):
        before, after = (
            open_version(spark, root, n).tables.get(name) for n in (number - 1, number)
        )
        if before is None:
            appended = after
        elif (before.adopted, before.parts) == (
            after.adopted,
            after.parts[: len(before.parts)],
        ):
            appended = appended or replace(after, parts=[], adopted=None)
            appended = replace(
                appended, parts=[*appended.parts, *after.parts[len(before.parts) :]]
            )
    return Version(spark, root.rstrip("/"), tables={name: appended} if appended else {})


def replace_tables(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> Version:
    """Commit the given tables as Parquet, overwriting any existing tables with the same names."""
    draft = Draft(open_version(spark, root))
    draft.write_all(tables)
    return draft.publish()
