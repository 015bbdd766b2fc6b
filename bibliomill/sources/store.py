"""The append-only publication store, partitioned and sorted for lookups by year and keyword."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract
from pyspark.sql.types import StructType

from bibliomill.schemas import PUBLICATION_FIELDS, TABLE_SCHEMAS
from bibliomill.sources import files
from bibliomill.sources.tables import format_options, scan_table
from bibliomill.sources.versions import (
    Draft,
    Table,
    Version,
    open_appended_view,
    open_version,
)

PUBLICATIONS = "publications"

# Table of rows removed by deduplication. Their ingest_seq values are never reused.
PURGED = "purged"

# Metadata key for the last version that modified stored values. Incremental consumers of appends must check it.
REVISED_IN = "revised_in"

_SORT_COLUMNS = ("year", "keyword", "ingest_seq")


def create_store(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    adopt: str | None = None,
) -> Version:
    """Create a store. If ``adopt`` is given, register the publication files at that path in place as initial data."""
    base_version = open_version(spark, location)
    if base_version.number:
        raise FileExistsError(f"there already is a store at {location}")
    if adopt is not None:
        if not files.exists(spark, adopt):
            raise FileNotFoundError(adopt)
        adopt = files.qualify_path(spark, adopt)
    schema = StructType.fromDDL(TABLE_SCHEMAS[PUBLICATIONS]).jsonValue()
    draft = Draft(base_version)
    draft.version.tables[PUBLICATIONS] = Table(
        schema, format, format_options(format), ["year"], adopted=adopt
    )
    return draft.publish()


def read_stored_publications(store: Version) -> DataFrame:
    """Read the publications in a store version, or return an empty DataFrame if nothing has been stored yet."""
    if PUBLICATIONS in store.tables:
        return store.read(PUBLICATIONS)
    return store.spark.createDataFrame([], TABLE_SCHEMAS[PUBLICATIONS]).limit(0)


def read_appended_publications(
    spark: SparkSession, location: str, versions: Iterable[int]
) -> DataFrame:
    """Read the publications appended in the given versions. Rewrite-only versions contribute no rows."""
    return read_stored_publications(
        open_appended_view(spark, location, PUBLICATIONS, versions)
    )


def read_publications(
    spark: SparkSession, location: str | None, format: str = "parquet", **options: str
) -> DataFrame:
    """Scan all publications with the declared schema.

    ``location`` is a store or plain files in ``format``. To read from a database, pass ``None`` as the location and
    its Spark connector as the format, for example ``format="mongodb", database=..., collection=...``.
    """
    return scan_table(spark, PUBLICATIONS, location, format, **options)


def write_publications(
    draft: Draft,
    publications: DataFrame,
    append: bool = True,
    extra: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write publications to a draft of the store, partitioned by year and sorted by keyword.

    Rebalancing splits skewed years across tasks and coalesces small ones to produce evenly sized files. Only the
    declared fields, the ``extra`` columns and columns already in the store's schema are written.
    """
    table = draft.version.tables.get(PUBLICATIONS)
    format, stored_columns = (
        (table.format, StructType.fromJson(table.schema).names)
        if table
        else ("parquet", [])
    )
    columns = dict.fromkeys(
        [
            *PUBLICATION_FIELDS,
            *extra,
            *(name for name in stored_columns if name in publications.columns),
        ]
    )
    df = publications.selectExpr(*columns)
    sorted_df = (
        df.hint("rebalance", "year") if rebalance else df
    ).sortWithinPartitions(*_SORT_COLUMNS)
    draft.write(
        PUBLICATIONS,
        sorted_df,
        append,
        format,
        format_options(format),
        partition_by=["year"],
    )


def partition_folder_column() -> Column:
    """Return each row's load/year partition folder in a scan of the store, or an empty string for adopted files."""
    return regexp_extract(
        input_file_name(), f"/({PUBLICATIONS}/load=[^/]+/year=[^/]+)/[^/]+$", 1
    )


def detach_parts_for_rewrite(draft: Draft, folders: Iterable[str]) -> DataFrame:
    """Remove the parts containing ``folders`` from a draft and return their rows for rewriting.

    ``folders`` are values of ``partition_folder_column``.
    """
    store = draft.version
    table = draft.version.tables[PUBLICATIONS]
    # A part is an entire load or, after compaction, one of its year partitions.
    parts = set(table.parts)
    affected_parts = {
        folder if folder in parts else folder.rpartition("/")[0] for folder in folders
    }
    adopted_path = table.adopted if affected_parts - parts else None
    detached_table = replace(
        table,
        parts=[part for part in table.parts if part in affected_parts],
        adopted=adopted_path,
    )
    remaining_parts = [part for part in table.parts if part not in affected_parts]
    store.tables[PUBLICATIONS] = replace(
        table, parts=remaining_parts, adopted=None if adopted_path else table.adopted
    )
    store.notes[REVISED_IN] = store.number
    return replace(store, tables={PUBLICATIONS: detached_table}).read(PUBLICATIONS)


def append_publications(publications: DataFrame, location: str) -> Version:
    """Append publications to the store unchanged. Existing rows are never updated, merged or deleted."""
    draft = Draft(open_version(publications.sparkSession, location))
    write_publications(draft, publications)
    return draft.publish()


def create_weekly_store(publications: DataFrame, location: str) -> Version:
    """Create a store with one append per ``scraped_at`` week (Monday to Sunday).

    All weeks are written in one pass, each to its own partition, and then published in chronological order.
    """
    store = create_store(publications.sparkSession, location)
    load_prefix = Draft(store).new_part(PUBLICATIONS).partition("=")[2]
    df = publications.selectExpr(
        *PUBLICATION_FIELDS,
        f"'{load_prefix}-' || string(trunc(date(scraped_at), 'week')) load",
    )
    sorted_df = df.hint("rebalance", "load", "year").sortWithinPartitions(
        "load", *_SORT_COLUMNS
    )
    sorted_df.write.parquet(
        f"{store.root}/{PUBLICATIONS}", partitionBy=["load", "year"]
    )
    for (load_id,) in sorted(df.select("load").distinct().collect()):
        draft = Draft(store)
        table = store.tables[PUBLICATIONS]
        draft.version.tables[PUBLICATIONS] = replace(
            table, parts=[*table.parts, f"{PUBLICATIONS}/load={load_id}"]
        )
        store = draft.publish()
    return store
