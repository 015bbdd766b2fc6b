"""What the corpus operators share on the Spark side: reading tables, functions of texts, staging and sampling."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from bibliomill.llm.arrays import iter_slices_by_weight
from bibliomill.session import use_small_arrow_batches, switched_on
from bibliomill.sources.scratch import Staged, stage
from bibliomill.sources.tables import repartition_if_small, table_path

# A task works on this much text at a time, or on one text if that is longer. Its arrays are some tens of times larger.
SLICE_BYTES = 2**20

# What a row weighs beside its text, so that a slice of empty texts is bounded too.
ROW_BYTES = 256

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a folder of input tables, and prepare the session for work on long texts.

    Unless the session says otherwise, texts then reach Python in small batches. Each is held several times over, on
    both sides, so Spark's usual 64 MB would cost an executor hundreds of megabytes outside its heap.
    """
    use_small_arrow_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's corpus, dealt out to all cores if it is only a few small files."""
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, with nothing in place of null and U+FFFD in place of bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with a ``text_key`` that tells different texts with the same id apart."""
    return docs.select(*row_key_columns(), text_or_empty().alias("text"))


def row_key_columns() -> list[Column]:
    """``doc_id`` and ``text_key``, by which a result finds its way back to its document."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def assign_fold(folds: int) -> Column:
    """A document's fold for held-out evaluation: the CRC-32 of its id's digits modulo ``folds``, or null."""
    return crc32(col("doc_id").cast("string")) % folds


def iter_text_slices(
    texts: pa.StringArray, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut a batch of texts into slices of bounded size."""
    return iter_slices_by_weight(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def slice_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column, cut to bounded size."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], limit):
            yield batch[rows]
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    compute: Callable[..., pa.Array],
    returns: str,
    *texts: Column | str,
    limit: int = SLICE_BYTES,
) -> Column:
    """A column that ``compute`` derives from bounded slices of one or more text columns, which are never null to it."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        columns = [column.cast(pa.string()) for column in columns]
        results = [
            compute(*(column[rows] for column in columns))
            for rows in iter_text_slices(columns[0], limit)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    in_slices.__name__ = compute.__name__
    return arrow_udf(in_slices, returns)(*map(text_or_empty, texts))


def get_task_count(df: DataFrame, units: int) -> int:
    """One task per unit of work, but no more than the session's shuffle partitions; a task then takes several."""
    return min(units, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def stage_and_free_shuffle(df: DataFrame, label: str, **totals: Column) -> Staged:
    """Write an intermediate table to shared storage, and free the shuffle files that led to it at once.

    Spark would keep them until it happens to collect its garbage, and a job of several steps would need the sum of
    their disk space instead of the largest.
    """
    with switched_on(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df, label, **totals)


def fit_on_sample(
    examples: DataFrame, max_examples: int, fit: Callable[[pa.Table], dict], model: str
) -> dict | None:
    """Fit a model, in one task, on the ``max_examples`` rows with the smallest ``draw``; None if there is no row.

    ``fit`` gets them in that order and returns the flat NumPy arrays that the schema ``model`` names.
    """

    def fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample := [batch for batch in batches if batch.num_rows]:
            yield pa.record_batch(
                {
                    name: [values]
                    for name, values in fit(pa.Table.from_batches(sample)).items()
                }
            )

    fitted = (
        examples.orderBy("draw")
        .limit(max_examples)
        .coalesce(1)
        .mapInArrow(fit_task, model)
        .toArrow()
    )
    return (
        {name: fitted[name][0].values.to_numpy() for name in fitted.column_names}
        if fitted.num_rows
        else None
    )
