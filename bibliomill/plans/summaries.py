"""Job that maintains mergeable sketches so estimates can be computed without rescanning the store."""

from pyspark.sql import SparkSession

from bibliomill.analytics.sketches import build_author_sketches, merge_author_sketches
from bibliomill.operators.reports import analysis_base
from bibliomill.sources.store import (
    PUBLICATIONS,
    read_appended_publications,
    read_publications,
)
from bibliomill.sources.versions import Draft, Version, open_version

SKETCHES = "author_sketches"


def update_author_sketches(spark: SparkSession, store: str, output: str) -> Version:
    """Merge publications appended since the last run into the author sketches for each topic and year.

    Unversioned files cannot be read incrementally, so their sketches are fully recomputed.
    """
    draft = Draft(open_version(spark, output))
    latest_version = open_version(spark, store).number
    if last_processed := draft.version.notes.get("store_version"):
        appended_df = analysis_base(
            read_appended_publications(
                spark, store, range(last_processed + 1, latest_version + 1)
            )
        )
        sketches = merge_author_sketches(
            draft.version.read(SKETCHES), build_author_sketches(appended_df)
        )
    else:
        store_df = (
            open_version(spark, store, latest_version).read(PUBLICATIONS)
            if latest_version
            else read_publications(spark, store)
        )
        sketches = build_author_sketches(analysis_base(store_df))
    draft.write(SKETCHES, sketches)
    draft.version.notes["store_version"] = latest_version
    return draft.publish()
