"""Streaming jobs that monitor the collector feed.

Both are stateful aggregations without a watermark, because late records must always be counted. The state still stays
small: one row per collector and window (an hour or half an hour), regardless of the number of records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, window
from pyspark.sql.streaming import StreamingQuery

from bibliomill.operators.validation import validate
from bibliomill.plans.ingest import FEED
from bibliomill.session import clone_session
from bibliomill.sources.versions import Draft
from bibliomill.streaming.sinks import read_current, upsert, write_batches
from bibliomill.streaming.sources import read_landing_stream

QUALITY_WINDOWS = "quality_windows"
ACTIVITY = "activity"
RUNS = "runs"

# Spark opens one state store per shuffle partition, which would otherwise mean thousands on a large cluster.
STATE_PARTITIONS = 4


def _read_classified_arrivals(
    spark: SparkSession, landing: str, state_partitions: int
) -> DataFrame:
    """Read and validate the feed in a cloned session, so its low shuffle partition count affects no other query."""
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    return validate(read_landing_stream(session, FEED, landing))


def stream_quality_windows(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    late_hours: int = 24,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert counts of invalid, incomplete and late records per collector and fetch hour into ``quality_windows``."""
    hourly_df = (
        _read_classified_arrivals(spark, landing, state_partitions)
        .withColumn("event_time", coalesce("fetched_at", "received_at"))
        .groupBy("collector", window("event_time", "1 hour"))
        .agg(
            expr("count(*) AS records"),
            expr("count_if(NOT valid) AS invalid"),
            expr("count_if(coalesce(country, '') = '') AS without_country"),
            expr(
                f"count_if(received_at > event_time + INTERVAL {late_hours:d} HOURS) AS late"
            ),
        )
        .selectExpr(
            "collector",
            "window.start AS window_start",
            "records",
            "invalid",
            "without_country",
            "late",
        )
    )

    def write_batch(draft: Draft, updates_df: DataFrame) -> None:
        upsert(draft, QUALITY_WINDOWS, updates_df, ["collector", "window_start"])

    return write_batches(hourly_df, output, checkpoint, write_batch, every, "update")


def sessionize_collector_runs(activity_df: DataFrame, pause_minutes: int) -> DataFrame:
    """Merge each collector's activity intervals into runs, splitting on gaps longer than ``pause_minutes``."""
    over_clause = "OVER (PARTITION BY collector ORDER BY started_at)"
    within_gap = f"started_at <= lag(ended_at) {over_clause} + INTERVAL {pause_minutes:d} MINUTES"
    return (
        activity_df.selectExpr("*", f"if({within_gap}, 0, 1) AS starts_run")
        .selectExpr("*", f"sum(starts_run) {over_clause} AS run")
        .groupBy("collector", "run")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(records) AS records"),
            expr("sum(invalid) AS invalid"),
        )
        .drop("run")
    )


def stream_collector_runs(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    pause_minutes: int = 30,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Sessionize each collector's feed by inactivity gap and write one summary row per run to ``runs``.

    Records are pre-aggregated into tumbling windows of ``pause_minutes``, so a window never spans two runs.
    Sessionizing the windows avoids sending all of a busy collector's records to one task, and a late record can still
    merge two runs.
    """
    windowed_df = (
        _read_classified_arrivals(spark, landing, state_partitions)
        .groupBy(
            "collector",
            window("received_at", f"{pause_minutes:d} minutes").alias("slot"),
        )
        .agg(
            expr("min(received_at) AS started_at"),
            expr("max(received_at) AS ended_at"),
            expr("count(*) AS records"),
            expr("count_if(NOT valid) AS invalid"),
        )
    )

    def write_batch(draft: Draft, updates_df: DataFrame) -> None:
        upsert(draft, ACTIVITY, updates_df, ["collector", "slot"])
        draft.write(
            RUNS,
            sessionize_collector_runs(
                read_current(draft.version, ACTIVITY), pause_minutes
            ),
        )

    return write_batches(windowed_df, output, checkpoint, write_batch, every, "update")
