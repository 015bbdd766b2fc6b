"""Parse the HTML in a table of stored pages."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    explode,
    lit,
    regexp_extract_all,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from bibliomill.session import use_small_arrow_batches
from bibliomill.tasks.markup import DOCUMENT_SELECTOR, PageReader, Extractor

# Flush extracted values after this many characters of HTML. They take several times more space as Python objects.
_MAX_BUFFER_CHARS = 2**20
# HTML is sent to Python in rows of this many characters. Spark caps an Arrow batch at 10,000 rows by default, which
# keeps it to a few megabytes regardless of the session's byte limit at execution time.
_CHUNK_CHARS = 256


def _split_into_chunks(pages: DataFrame) -> DataFrame:
    """Split each page into a row per HTML chunk (``piece``) and a final row with its other columns (``others``)."""
    chunks = regexp_extract_all(
        coalesce("html", lit("")), lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0
    )
    return (
        pages.selectExpr("html", "struct(* EXCEPT (html)) AS others")
        .select(explode(array_append(chunks, None)).alias("piece"), "others")
        .selectExpr("piece", "if(piece IS NULL, others, NULL) AS others")
    )


def extract_items(
    pages: DataFrame,
    name: str,
    selector: tuple[str, ...],
    extractors: Mapping[str, Extractor],
) -> DataFrame:
    """Replace ``html`` with the column ``name``, holding each extractor's values for every ``selector`` match.

    Each page is parsed once, in the task that scans it, and yields one row with its other columns preserved. Pages are
    streamed a few megabytes at a time, so a task's memory use does not depend on how many it reads.
    """
    use_small_arrow_batches(pages.sparkSession)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader(extractors, selector)
        arrow_type = pa.list_(
            pa.struct(dict.fromkeys(extractors, pa.list_(pa.string())))
        )
        chunks = []
        for batch in batches:
            passthrough = pa.RecordBatch.from_struct_array(batch["others"].drop_null())
            items = []
            buffered_chars = 0
            for chunk in batch["piece"].to_pylist():
                if chunk is not None:
                    chunks.append(chunk)
                    continue
                html, chunks = "".join(chunks), []
                items.append(reader.read(html))
                buffered_chars += len(html)
                if buffered_chars >= _MAX_BUFFER_CHARS or len(items) == len(
                    passthrough
                ):
                    yield passthrough[: len(items)].append_column(
                        name, pa.array(items, arrow_type)
                    )
                    passthrough = passthrough[len(items) :]
                    items = []
                    buffered_chars = 0

    items_type = ArrayType(
        StructType(
            [StructField(field, ArrayType(StringType())) for field in extractors]
        )
    )
    schema = StructType([*pages.drop("html").schema, StructField(name, items_type)])
    return _split_into_chunks(pages).mapInArrow(parse_batches, schema)


def extract_page_fields(
    pages: DataFrame, extractors: Mapping[str, Extractor]
) -> DataFrame:
    """Replace ``html`` with one column per extractor, each applied to the whole page."""
    return (
        extract_items(pages, "page", DOCUMENT_SELECTOR, extractors)
        .selectExpr("*", "inline(page)")
        .drop("page")
    )
