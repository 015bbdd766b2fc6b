"""JSON file I/O: a single array for small reports, JSON Lines for datasets that grow with the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, count, struct, to_json
from pyspark.sql.types import StructType

from bibliomill.sources import files

# By default, Spark omits null fields, truncates timestamps to milliseconds and reads malformed records as nulls.
JSON_LINES_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}
JSON_ARRAY_OPTIONS = {**JSON_LINES_OPTIONS, "multiLine": "true"}

# Reports are capped because each is a single file, produced by a single writer and loaded in a browser.
MAX_REPORT_ROWS = 100_000


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read UTF-8 files that each contain one JSON array of objects. Missing or malformed files raise an error."""
    return spark.read.load(path, "json", schema, **JSON_ARRAY_OPTIONS)


def write_json_records(
    report: DataFrame, path: str, max_rows: int = MAX_REPORT_ROWS
) -> None:
    """Write a report to a new file as a single JSON array, preserving row order and null fields.

    Raises ``ValueError`` without writing if the report exceeds ``max_rows``. Use ``export_jsonl`` for datasets that
    grow with the store.
    """
    documents = collect_list(to_json(struct("*"), JSON_LINES_OPTIONS))
    [(row_count, text)] = (
        report.limit(max_rows + 1).agg(count("*"), array_join(documents, ",")).collect()
    )
    if row_count > max_rows:
        raise ValueError(
            f"{path} would hold over {max_rows} records; export them as JSON lines"
        )
    files.write_text(report.sparkSession, path, f"[{text}]\n")


def export_jsonl(rows: DataFrame, folder: str) -> None:
    """Write the rows losslessly to a new folder as JSON Lines, in parallel."""
    rows.write.options(**JSON_LINES_OPTIONS).json(folder)
