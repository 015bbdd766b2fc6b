"""Reader for text files, numbered in name order. Content is parsed during the scan, so raw text is never shuffled."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.skew import skew_join
from bibliomill.sources import files
from bibliomill.sources.scratch import stage


def _normalize_uri(uri_column: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since the same file's URI can appear in either form."""
    return regexp_replace(uri_column, ":///", ":/").alias("file_name")


def _first_path_index_per_file(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the index of the first path that contains each ``file_name``, in the ``mention`` column."""
    listings = (
        files.list_input_files(spark.read.text(path, recursiveFileLookup=True))
        for path in paths
    )
    indexed_listings = (
        df.select(_normalize_uri("file_name"), lit(i).alias("mention"))
        for i, df in enumerate(listings)
    )
    return (
        reduce(DataFrame.union, indexed_listings)
        .groupBy("file_name")
        .agg(F.min("mention").alias("mention"))
    )


def read_text_files(
    spark: SparkSession,
    paths: Sequence[str],
    parse: Callable[[DataFrame], DataFrame],
    whole: bool = False,
    as_given: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return a file index (``file_id``, ``file_name``), including missing and empty files, and the parsed lines.

    ``parse`` must replace the ``value`` column (one line, or the entire file if ``whole`` is set) and preserve the
    other columns. Each parsed row then gets a ``file_id`` and a ``line`` number. Large files are split unless
    ``whole`` is set. With ``as_given``, files are ordered by position in ``paths`` first, then by name.
    """
    existing_paths = [path for path in paths if files.exists(spark, path)]
    raw_df = spark.read.text(existing_paths, wholetext=whole, recursiveFileLookup=True)
    missing_df = spark.range(1).select(
        explode(lit(sorted({*paths} - {*existing_paths})).cast("array<string>"))
    )
    # Empty files produce no rows, so take the file names from Spark's file listing instead.
    files_df = (
        files.list_input_files(raw_df)
        .select(_normalize_uri("file_name"))
        .union(missing_df)
    )
    order_by = ["file_name"]
    if as_given and len(existing_paths) > 1:
        files_df = files_df.join(
            _first_path_index_per_file(spark, existing_paths), "file_name", "left"
        )
        order_by = ["mention", *order_by]
    file_index = add_row_numbers(files_df, order_by, "file_id", start=1).drop("mention")

    position_columns = [
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_place"),
    ]
    parsed_df = stage(
        parse(
            raw_df.select(
                "value", _normalize_uri("_metadata.file_path"), *position_columns
            )
        ),
        "lines",
    ).df
    block_stats = parsed_df.groupBy("file_name", "_block").agg(
        F.max("_place").alias("last"), count("*").alias("lines")
    )
    offset_expr = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY _block) - last AS _shift"
    )
    line_offsets = block_stats.join(file_index, "file_name").selectExpr(
        "file_name", "_block", "file_id", offset_expr
    )
    lines = skew_join(parsed_df, line_offsets, ["file_name", "_block"]).withColumn(
        "line", expr("_place + _shift")
    )
    return file_index, lines.drop("_block", "_place", "_shift")
