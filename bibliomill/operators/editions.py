"""Reading published dashboard datasets as an external consumer would, and comparing consecutive editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, posexplode

from bibliomill.operators.reports import REPORTS
from bibliomill.sources import files

GLOBAL_DATA = "global_data"

_IS_LABEL_FIELD = "field NOT IN ('count', 'publications', 'avg_citations')"


def read_edition(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports in a folder as rows of ``dataset``, 1-based ``position``, string ``labels`` and ``count``.

    The detail dataset adds one row at position 0 with its record count. Missing datasets are skipped.
    """
    existing_paths = [
        path for name in REPORTS if files.exists(spark, path := f"{folder}/{name}.json")
    ]
    records = from_json("value", "array<map<string, string>>", {"mode": "FAILFAST"})
    entries = (
        spark.read.text(existing_paths, wholetext=True)
        .select("_metadata.file_name", posexplode(records).alias("index", "record"))
        .selectExpr(
            "substring_index(file_name, '.', 1) AS dataset",
            "index + 1 AS position",
            f"map_values(map_filter(record, (field, content) -> {_IS_LABEL_FIELD})) AS labels",
            "bigint(coalesce(record['count'], record['publications'])) AS count",
        )
    )
    if not files.exists(spark, f"{folder}/{GLOBAL_DATA}"):
        return entries
    details = spark.read.text(f"{folder}/{GLOBAL_DATA}")
    return entries.union(
        details.selectExpr(f"'{GLOBAL_DATA}'", "0", "array()", "count(*)")
    )


def compare_editions(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add the position and count of the previous edition's first entry with the same dataset and labels, if any."""
    previous_entries = previous.groupBy("dataset", "labels").agg(
        expr("min(position) AS previous_position"),
        expr("min_by(count, position) AS previous_count"),
    )
    joined = current.join(previous_entries, ["dataset", "labels"], "left")
    return joined.select(*current.columns, "previous_position", "previous_count")
