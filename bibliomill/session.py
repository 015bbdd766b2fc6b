"""Helpers for configuring Spark sessions and running independent actions concurrently."""

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only improve performance or reduce noise. Job results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.app.name": "bibliomill",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 3 * 2**20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a separate session on the same cluster, using the config of ``spark`` with ``settings`` as overrides."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_SMALL_BATCH_BYTES))


@contextmanager
def switched_on(spark: SparkSession, key: str) -> Iterator[None]:
    """Temporarily enable a boolean setting. The change is visible to other threads, so it must be safe for them."""
    was_disabled = spark.conf.get(key) != "true"
    if was_disabled:
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(key, "false")


def run_concurrently[T](
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small jobs can use cores that large ones leave idle.

    The actions inherit the caller's job group and scratch scope. All of them finish before this returns or raises.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
