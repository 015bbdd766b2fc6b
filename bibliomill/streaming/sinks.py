"""Exactly-once micro-batch sinks.

Spark may replay the last batch after a restart. To keep writes idempotent, the batch ID is committed atomically with
the data, and batches that are already committed are skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from bibliomill.sources.compaction import merge_small_parts
from bibliomill.sources.scratch import scratch_scope
from bibliomill.sources.versions import Draft, Version, open_version

# An upserted table is compacted into a single part once it has this many parts.
MAX_PARTS = 32

# Number of batches between compactions of all tables' small parts. Without it, reads would slow down with every batch.
BATCHES_PER_COMPACTION = 50


def write_batches(
    stream_df: DataFrame,
    output: str,
    checkpoint: str,
    write_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` and commits one version of ``output`` per micro-batch.

    ``every`` is the trigger interval, such as '1 minute'. If omitted, the query processes all available data and
    stops, and the next run resumes from the checkpoint.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Key on the query ID: like the batch ID sequence, it persists for the lifetime of the checkpoint.
        last_batch_key = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        latest_version = open_version(spark, output)
        if batch_id <= latest_version.notes.get(last_batch_key, -1):
            # Stateful operators commit their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            draft = Draft(latest_version)
            write_batch(draft, batch_df)
            draft.version.notes[last_batch_key] = batch_id
            latest_version = draft.publish()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            merge_small_parts(latest_version)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()


def upsert(
    draft: Draft,
    name: str,
    updates_df: DataFrame,
    key: Sequence[str],
    max_parts: int = MAX_PARTS,
) -> None:
    """Upsert rows by key using merge-on-read: a batch appends only its own rows, and ``read_current`` deduplicates."""
    version = draft.version
    version.notes[f"key of {name}"] = list(key)
    draft.write(
        name, updates_df.selectExpr("*", f"{version.number}L AS version"), append=True
    )
    if len(version.tables[name].parts) >= max_parts:
        draft.write(
            name,
            read_current(version, name).selectExpr(
                "*", f"{version.number}L AS version"
            ),
        )


def get_latest_rows(versioned_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key from the rows written by ``upsert``."""
    columns = versioned_df.drop("version").columns
    latest_values = (
        max_by(column, "version").alias(column)
        for column in columns
        if column not in key
    )
    return versioned_df.groupBy(*key).agg(*latest_values).select(columns)


def read_current(version: Version, name: str) -> DataFrame:
    """Read an upserted table, keeping the latest row for each key."""
    return get_latest_rows(version.read(name), version.notes[f"key of {name}"])
