"""Storage of token ids as a Parquet list column, optimized for selective reads.

The files contain ``doc_id``, ``n_tokens`` and ``token_ids``, sorted by ascending ``doc_id`` within and across files.
Row groups and pages are small and Parquet's page index records each page's id range, so filtering by document skips all
other pages, and reading the lengths does not scan any tokens. ``doc_id`` and ``n_tokens`` are delta-encoded.
Tokens are either dictionary-encoded, using only as many bits as the row group's vocabulary needs, or delta-encoded.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from bibliomill.llm.arrays import from_list_array, to_list_array
from bibliomill.llm.corpus import slice_batches, text_or_empty
from bibliomill.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    EOS_TOKEN_ID,
    TOKEN_ID_DTYPE,
    make_text_encoder,
)

TOKEN_FILE_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids array<int>"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet size and encoding settings. A page ends at ``page_bytes`` or ``page_rows``, whichever comes first."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128
    compression: str = "snappy"

    def options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": self.compression,
            # Version 2 pages delta-encode every integer column that has no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.dictionary.page.size": str(4 * 2**20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write the token ids to a new directory.

    A null or empty text produces only the EOS token. Null document ids sort first, and rows with the same id are all
    kept, ordered by text hash. Sorting happens before tokenization because the texts are smaller than their token ids.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_file, eos_token_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            token_ids, offsets = encode(batch["text"])
            token_lists = to_list_array(token_ids.view(np.int32), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_lists,
                }
            )

    # The last sort key, the input partition id, is only a salt to spread heavily duplicated rows across tasks.
    salted_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS salt",
    )
    sorted_docs = salted_docs.orderBy("doc_id", "tie", "salt").select(
        "doc_id", text_or_empty().alias("text")
    )
    sorted_docs.mapInArrow(tokenize, TOKEN_FILE_SCHEMA).write.options(
        **layout.options()
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files. Filters on ``doc_id`` skip row groups and pages, and unused columns are pruned."""
    return spark.read.schema(TOKEN_FILE_SCHEMA).parquet(path)


def read_token_index(
    spark: SparkSession, path: str, *extra_columns: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``start``, its global token offset across the files.

    Tokens are read only if one of ``extra_columns`` needs them. Running sums are computed per file, and only the
    per-file totals are collected to the driver, to compute each file's starting offset.
    """
    position_columns = [
        col("_metadata.file_name").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]
    rows = read_token_files(spark, path).select(
        "doc_id", "n_tokens", *extra_columns, *position_columns
    )
    file_totals = rows.groupBy("file").sum("n_tokens").collect()
    file_totals.sort(key=lambda total: (int(total.file.split("-")[1]), total.file))
    file_offsets = list(accumulate((total[1] for total in file_totals), initial=0))[:-1]
    offsets_table = pa.table(
        {"file": [total.file for total in file_totals], "before": file_offsets}
    )
    offsets_df = spark.createDataFrame(offsets_table, "file string, before bigint")
    running_total = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row"))
    start = col("before") + running_total - col("n_tokens")
    return rows.join(offsets_df, "file").select(
        "doc_id", start.alias("start"), *rows.columns[1:-2]
    )


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of token ids, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(token_lists: pa.Array) -> pa.Array:
        values, offsets = from_list_array(token_lists)
        values = values.astype("<i4", copy=False).view(TOKEN_ID_DTYPE)
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")(token_ids)
