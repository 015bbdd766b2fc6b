"""Streaming sources for landing files and committed table versions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bibliomill.schemas import TABLE_SCHEMAS
from bibliomill.sources.store import REVISED_IN
from bibliomill.sources.tables import format_options
from bibliomill.sources.versions import (
    Draft,
    open_appended_view,
    is_versioned,
    open_version,
)


@dataclass(frozen=True)
class ChangeBatch:
    """A micro-batch's changes: appended ``rows`` or, if ``complete``, a full snapshot that replaces earlier data."""

    rows: DataFrame
    complete: bool = False


def read_landing_stream(
    spark: SparkSession,
    table: str,
    landing: str,
    format: str = "parquet",
    batch_size: int | None = None,
) -> DataFrame:
    """Stream files recursively from a landing directory, using the table's declared schema.

    By default a micro-batch reads all new files, so files that are moved in atomically are processed together.
    ``batch_size`` limits the files per micro-batch, oldest first, and defers the rest to later batches.
    """
    path = f"{landing}/{table}" if is_versioned(spark, landing) else landing
    options = format_options(format) | (
        {"maxFilesPerTrigger": batch_size} if batch_size else {}
    )
    return spark.readStream.load(
        path, format, TABLE_SCHEMAS[table], recursiveFileLookup="true", **options
    )


def read_change_stream(
    spark: SparkSession,
    table: str,
    path: str,
    format: str = "parquet",
    batch_size: int | None = None,
) -> tuple[DataFrame, Callable[[Draft, DataFrame], ChangeBatch]]:
    """Return a stream over ``path`` and a function that maps an output draft and a micro-batch to a ``ChangeBatch``.

    For a versioned source, the stream reads manifests rather than data files, because data files include uncommitted
    loads and rewrites of rows already processed. The last processed source version is stored as an offset in the
    output's metadata. A full snapshot is returned if the output is new or existing source values have been updated.
    For these sources, ``batch_size`` counts versions.
    """
    if not is_versioned(spark, path):
        return read_landing_stream(
            spark, table, path, format, batch_size
        ), lambda draft, df: ChangeBatch(df)
    offset_key = f"follows {path.rstrip('/')}"

    def get_changes(draft: Draft, manifests_df: DataFrame) -> ChangeBatch:
        offset = draft.version.notes.get(offset_key, 0)
        max_version_df = manifests_df.selectExpr(
            f"greatest(max(bigint(split_part(name, '.', 1))), {offset:d})"
        )
        source = open_version(
            spark, path, max_version_df.first()[0] if batch_size else None
        )
        draft.version.notes[offset_key] = source.number
        is_snapshot = not offset or source.notes.get(REVISED_IN, 0) > offset
        view = (
            source
            if is_snapshot
            else open_appended_view(
                spark, path, table, range(offset + 1, source.number + 1)
            )
        )
        return ChangeBatch(
            (
                view.read(table)
                if table in view.tables
                else spark.createDataFrame([], TABLE_SCHEMAS[table])
            ),
            is_snapshot,
        )

    reader = spark.readStream.options(
        **{"maxFilesPerTrigger": batch_size} if batch_size else {}
    )
    return (
        reader.text(f"{path}/_versions").selectExpr("_metadata.file_name AS name"),
        get_changes,
    )
