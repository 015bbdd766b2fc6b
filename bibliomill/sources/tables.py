"""Readers for the input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.schemas import TABLE_SCHEMAS
from bibliomill.sources import files
from bibliomill.sources.json_files import JSON_LINES_OPTIONS
from bibliomill.sources.versions import is_versioned, open_version

# Files below this size often contain a single row group, which cannot be split across tasks.
_UNSPLITTABLE_BYTES = 128 * 2**20


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a folder of input tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def format_options(format: str) -> dict[str, str]:
    """Return the options that a file format needs to round-trip values losslessly."""
    return dict(JSON_LINES_OPTIONS) if format == "json" else {}


def scan_table(
    spark: SparkSession,
    name: str,
    location: str | None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the named table from a versioned location published by a job, or from any Spark data source."""
    if location is not None and is_versioned(spark, location):
        return open_version(spark, location).read(name)
    return spark.read.load(
        location, format, TABLE_SCHEMAS[name], **{**format_options(format), **options}
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a folder of input tables."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores by a unique key, before expensive per-row work.

    A table with enough files or bytes to fully use the cluster is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if files.reads_few_small_files(df, parallelism, _UNSPLITTABLE_BYTES)
        else df
    )
