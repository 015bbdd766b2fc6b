"""Readers for JSON exports of this and other collections, used as input to the warehouse load.

An export is one JSON array of objects, or one object per line. A file with any malformed content is rejected entirely,
so a truncated transfer is never partially loaded. Fields that are missing or have the wrong JSON type are null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from bibliomill.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    json_int,
    json_number,
    json_strings,
    json_text,
    parse_json_strict,
)
from bibliomill.operators.skew import skew_join
from bibliomill.session import switched_on
from bibliomill.sources.scratch import Staged, stage
from bibliomill.sources.tables import scan_table, repartition_if_small
from bibliomill.sources.text_files import read_text_files

# Export fields used by the warehouse, mapped to their parsers.
EXPORT_FIELDS = {
    "title": json_text,
    "year": json_int,
    "country": json_text,
    "city": json_text,
    "keyword": json_text,
    "source": json_text,
    "latitude": json_number,
    "longitude": json_number,
    "authors": json_strings,
}

_RECORD_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in EXPORT_FIELDS)}>"


@dataclass(frozen=True)
class ParsedExports:
    """Parsed export ``files`` and the ``records`` of the valid ones, keyed by ``file_id`` and ``position``.

    Invalid files have a non-null ``problem``. ``files.totals`` holds the invalid file count (``unusable``) and the
    maximum position (``last_position``).
    """

    files: Staged
    records: DataFrame

    @property
    def unusable(self) -> DataFrame:
        """The id, name and problem of each 'missing' or 'unreadable' file."""
        return self.files.df.filter("problem IS NOT NULL").select(
            "file_id", "file_name", "problem"
        )


def _cast_record(record: Column) -> Column:
    return struct(
        *(parser(record[name]).alias(name) for name, parser in EXPORT_FIELDS.items())
    )


def _stage_files(files_df: DataFrame, position_expr: str) -> Staged:
    return stage(
        files_df,
        "exports",
        unusable=count("problem"),
        last_position=expr(f"coalesce(max({position_expr}), 0)"),
    )


def _parse_arrays(bodies: DataFrame) -> DataFrame:
    problem = """CASE WHEN value IS NULL THEN 'missing'
                      WHEN objects IS NULL OR exists(objects, record -> record IS NULL) THEN 'unreadable' END"""
    return (
        bodies.withColumn(
            "objects", parse_json_strict("value", f"array<{_RECORD_SCHEMA}>")
        )
        .withColumn("problem", expr(problem))
        .withColumn(
            "records", when(isnull("problem"), transform("objects", _cast_record))
        )
        .drop("value", "objects")
    )


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    records = parsed_df.selectExpr("file_id", "posexplode(records) AS (index, record)")
    return records.selectExpr("file_id", "index + 1 AS position", "record.*")


def _read_export_tables(
    spark: SparkSession, locations: Sequence[str], format: str
) -> ParsedExports:
    bodies = reduce(
        DataFrame.union,
        (scan_table(spark, "export_files", location, format) for location in locations),
    )
    parsed_df = _parse_arrays(
        repartition_if_small(bodies, "file_id").selectExpr(
            "file_id", "file_name", "body AS value"
        )
    )
    staged_files = _stage_files(parsed_df, "array_size(records)")
    return ParsedExports(staged_files, _explode_records(staged_files.df))


def _read_json_array_files(spark: SparkSession, paths: Sequence[str]) -> ParsedExports:
    file_index, parsed_df = read_text_files(spark, paths, _parse_arrays, whole=True)
    files_df = file_index.join(
        parsed_df.drop("file_name"), "file_id", "left"
    ).selectExpr(
        *file_index.columns,
        "if(line IS NULL, 'missing', problem) AS problem",
        "array_size(records) AS size",
    )
    return ParsedExports(_stage_files(files_df, "size"), _explode_records(parsed_df))


def _read_jsonl_files(spark: SparkSession, paths: Sequence[str]) -> ParsedExports:
    def parse_lines(lines: DataFrame) -> DataFrame:
        columns = {
            "record": when(isnotnull("object"), _cast_record(col("object"))),
            "problem": when(isnull("object") & col("value").rlike(r"\S"), "unreadable"),
        }
        return (
            lines.withColumn("object", parse_json_strict("value", _RECORD_SCHEMA))
            .withColumns(columns)
            .drop("value", "object")
        )

    file_index, lines = read_text_files(spark, paths, parse_lines)
    file_stats = lines.groupBy("file_id").agg(
        F.max("problem").alias("problem"), F.max("line").alias("size")
    )
    staged_files = _stage_files(file_index.join(file_stats, "file_id", "left"), "size")
    valid_df = skew_join(
        lines.filter("record IS NOT NULL"),
        staged_files.df.filter("problem IS NOT NULL"),
        ["file_id"],
        "left_anti",
    )
    return ParsedExports(
        staged_files,
        valid_df.selectExpr("file_id", "int(line) AS position", "record.*"),
    )


def read_exports(
    spark: SparkSession, paths: Sequence[str], format: str = "parquet"
) -> ParsedExports:
    """Parse export files or folders containing JSON arrays ('json') or JSON Lines ('jsonl').

    For any other format, the paths are read as tables with one JSON array file per row.
    """
    with switched_on(spark, ALLOW_DUPLICATE_KEYS_CONF):
        if format in ("json", "jsonl"):
            return (_read_json_array_files if format == "json" else _read_jsonl_files)(
                spark, paths
            )
        return _read_export_tables(spark, paths, format)
