"""Readers for JSON Lines dumps of a schemaless document store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    regexp_substr,
    when,
)

from bibliomill.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    parse_iso_timestamp_utc,
    json_boolean,
    json_int,
    get_variant_field,
    json_number,
    json_strings,
    json_text,
    variant_to_string_array,
    parse_json_strict,
)
from bibliomill.functions.numbers import INTEGER_PATTERN
from bibliomill.schemas import PUBLICATION_FIELDS
from bibliomill.session import switched_on
from bibliomill.sources import files
from bibliomill.sources.scratch import stage
from bibliomill.sources.tables import scan_table, repartition_if_small
from bibliomill.sources.text_files import read_text_files

ALL_FIELDS = tuple(name for name in PUBLICATION_FIELDS if name != "ingest_seq")
MAIN_FIELDS = (
    "title",
    "doi",
    "source",
    "keyword",
    "country",
    "city",
    "year",
    "citations",
    "authors",
    "scraped_at",
)

# Maps store field names to the legacy names used by collectors.
_LEGACY_FIELD_NAMES = {
    "cited_dois": "references",
    "page_count": "pages",
    "lang": "language",
}


def _parse_lenient_int(value: Column) -> Column:
    return coalesce(
        json_int(value),
        regexp_substr(json_text(value), lit(INTEGER_PATTERN)).try_cast("int"),
    )


def _parse_lenient_list(value: Column) -> Column:
    text = json_text(value)
    return when(isnotnull(text), array(text)).otherwise(variant_to_string_array(value))


def _parse_date(value: Column) -> Column:
    return parse_iso_timestamp_utc(json_text(get_variant_field(value, "$date")))


# Parsers by data type, with lenient overrides for fields whose JSON type changed over time in the source store.
_PARSERS = {
    "string": json_text,
    "int": json_int,
    "double": json_number,
    "boolean": json_boolean,
    "array<string>": json_strings,
    "timestamp_ntz": _parse_date,
}
_LENIENT_PARSERS = {
    "year": _parse_lenient_int,
    "citations": _parse_lenient_int,
    "authors": _parse_lenient_list,
}


def _parse_dump_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    json_keys = {name: _LEGACY_FIELD_NAMES.get(name, name) for name in fields}
    fields_ddl = ", ".join(f"`{key}`: variant" for key in json_keys.values())

    def parse_field(name: str) -> Column:
        return _LENIENT_PARSERS.get(name, _PARSERS[PUBLICATION_FIELDS[name]])(
            col("document")[json_keys[name]]
        )

    return (
        lines.withColumn(
            "document",
            parse_json_strict("value", f"struct<_id: variant, {fields_ddl}>"),
        )
        .withColumn("doc_id", json_text(get_variant_field("document._id", "$oid")))
        .withColumns(
            {
                "doc_json": expr("if(doc_id IS NULL, value, NULL)"),
                **{name: parse_field(name) for name in fields},
            }
        )
        .drop("value", "document")
    )


def read_dump(
    spark: SparkSession,
    dump_paths: Sequence[str] | str,
    format: str,
    fields: Sequence[str],
) -> DataFrame:
    """Parse each line of dump files ('jsonl'), or of a single table of dump lines, into a ``doc_id`` and typed fields.

    Lines that are not one complete JSON object with an id get a null ``doc_id``, and only those retain their raw
    ``doc_json``. Files are ordered from oldest to newest by position in ``dump_paths``, then by name within a folder.
    """
    paths = [dump_paths] if isinstance(dump_paths, str) else list(dump_paths)
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise FileNotFoundError(", ".join(missing_paths))
    if format != "jsonl" and len(paths) != 1:
        raise ValueError(
            "give exactly one table of lines, since line ids order only the lines of one table"
        )
    with switched_on(spark, ALLOW_DUPLICATE_KEYS_CONF):
        if format != "jsonl":
            lines = repartition_if_small(
                scan_table(spark, "store_dump", paths[0], format), "line_id"
            )
            return stage(
                _parse_dump_lines(lines.withColumnRenamed("doc_json", "value"), fields),
                "dump",
            ).df
        _, lines = read_text_files(
            spark, paths, partial(_parse_dump_lines, fields=fields), as_given=True
        )
    return lines.withColumns(
        {
            "dump_name": col("file_name"),
            "line_id": expr("shiftleft(file_id - 1, 40) + line"),
        }
    )


def get_latest_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid record per document from ``read_dump`` output, with a ``versions`` count.

    All fields come from that record; values are not merged across versions.
    """
    fields = [name for name in parsed_df.columns if name in ALL_FIELDS]
    return (
        parsed_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("max(line_id) AS line_id"),
            expr("min(line_id) AS first_line_id"),
            expr("count(*) AS versions"),
            expr(f"max_by(struct({', '.join(fields)}), line_id) AS latest"),
        )
        .select("doc_id", "line_id", "first_line_id", "versions", "latest.*")
    )


def unusable_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that ``read_dump`` could not parse into a document."""
    return parsed_df.filter("doc_id IS NULL").select("dump_name", "line_id", "doc_json")
