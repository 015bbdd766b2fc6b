"""Jobs that publish JSON datasets for the dashboard at stable paths::

    output/NAME.json       a report, as a single JSON array
    output/NAME/           an export, as JSON Lines

Each run writes all datasets to a staging folder and then moves them into place, so direct file readers never see a
partial dataset or one that mixes two runs. Replaced datasets are archived under ``_superseded``.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from bibliomill.operators import reports
from bibliomill.operators.editions import GLOBAL_DATA, compare_editions, read_edition
from bibliomill.session import run_concurrently
from bibliomill.sources import files
from bibliomill.sources.json_files import (
    JSON_ARRAY_OPTIONS,
    JSON_LINES_OPTIONS,
    export_jsonl,
    write_json_records,
)
from bibliomill.sources.scratch import scratch_scope, stage
from bibliomill.sources.store import read_publications
from bibliomill.sources.versions import (
    Draft,
    Table,
    Version,
    is_versioned,
    open_version,
)

log = logging.getLogger(__name__)

SLIM_DATA = "global_data_slim"
CHANGES = "changes"


def _publish_datasets(
    draft: Draft, datasets: Mapping[str, DataFrame], changes: bool = False
) -> Version:
    spark = draft.version.spark
    root = draft.version.root
    run_id = f"{draft.version.number:010d}-{uuid.uuid4().hex[:8]}"
    staging_dir = files.ManagedFolder(spark, root, "_unpublished")
    parts = []

    def prepare_write(name: str, df: DataFrame) -> Callable[[], None]:
        is_report = name in reports.REPORTS
        part, options = (
            (f"{name}.json", JSON_ARRAY_OPTIONS)
            if is_report
            else (name, JSON_LINES_OPTIONS)
        )
        draft.version.tables[name] = Table(
            df.schema.jsonValue(), "json", options, parts=[part]
        )
        parts.append(part)
        return partial(
            write_json_records if is_report else export_jsonl,
            df,
            f"{staging_dir.location}/{part}",
        )

    try:
        run_concurrently(
            spark, {name: prepare_write(name, df) for name, df in datasets.items()}
        )
        if changes:
            prepare_write(
                CHANGES,
                compare_editions(
                    read_edition(spark, staging_dir.location), read_edition(spark, root)
                ),
            )()
        for part in parts:
            if files.exists(spark, f"{root}/{part}"):
                files.make_folder(spark, f"{root}/_superseded/{run_id}")
                files.move(
                    spark, f"{root}/{part}", f"{root}/_superseded/{run_id}/{part}"
                )
            files.move(spark, f"{staging_dir.location}/{part}", f"{root}/{part}")
    finally:
        staging_dir.remove()
    return draft.publish()


@scratch_scope()
def write_reports(
    publications: DataFrame,
    output: str,
    notes: Mapping[str, Any] | None = None,
    changes: bool = False,
) -> Version:
    """Publish the ten reports and the detail export for the publications, recording ``stats`` in the version notes.

    The publications are scanned four times, each reading different columns: for counts, words, authors and details.
    Once an output folder has a ``changes`` diff against the previous edition, every later edition includes one.
    """
    draft = Draft(open_version(publications.sparkSession, output))
    base_df = reports.analysis_base(publications)
    stats_exprs = {
        name: F.expr(expr) for name, expr in reports.CELL_STATS_EXPRS.items()
    }
    cells = stage(reports.count_cells(publications), "cells", **stats_exprs)
    draft.version.notes.clear()
    draft.version.notes.update(
        notes or {}, stats={name: cells.totals[name] for name in stats_exprs}
    )
    log.info("publishing the reports to %s: %s", output, draft.version.notes["stats"])
    datasets = {
        **reports.build_all_reports(base_df, cells.df),
        GLOBAL_DATA: reports.global_data(base_df),
    }
    return _publish_datasets(
        draft, datasets, changes or CHANGES in draft.version.tables
    )


def publish_reports(spark: SparkSession, store: str, output: str) -> Version:
    """Publish each dashboard report as NAME.json, and the publication details as JSON Lines."""
    return write_reports(read_publications(spark, store), output)


def republish_dashboard(spark: SparkSession, store: str, output: str) -> Version:
    """Replace the dashboard datasets, and publish a per-entry diff against the previous edition as ``changes``."""
    return write_reports(read_publications(spark, store), output, changes=True)


def export_global_data(spark: SparkSession, store: str, output: str) -> Version:
    """Publish only the publication details, as ``global_data``."""
    details_df = reports.global_data(
        reports.analysis_base(read_publications(spark, store))
    )
    return _publish_datasets(
        Draft(open_version(spark, output)), {GLOBAL_DATA: details_df}
    )


def export_slim_data(
    spark: SparkSession, collection: str, output: str, keyword: str | None = None
) -> Version:
    """Publish the dashboard's filter columns as ``global_data_slim``, from a store or a legacy Parquet collection."""
    df = (
        read_publications(spark, collection)
        if is_versioned(spark, collection)
        else spark.read.parquet(collection)
    )
    return _publish_datasets(
        Draft(open_version(spark, output)),
        {SLIM_DATA: reports.global_data_slim(df, keyword)},
    )


def register_datasets(spark: SparkSession, output: str) -> list[str]:
    """Register each dataset published at ``output`` as a temporary view of the same name, and return the names."""
    version = open_version(spark, output)
    for name in version.tables:
        version.read(name).createOrReplaceTempView(name)
    return sorted(version.tables)


def dataset_totals(version: Version) -> DataFrame:
    """Read back each dataset and return its ``row_count`` and the ``total`` of its count column (1 per row if none)."""

    def read_amounts(name: str) -> DataFrame:
        df = version.read(name)
        amount_expr = next(
            (column for column in ("count", "publications") if column in df.columns),
            "1L",
        )
        return df.selectExpr(f"'{name}' AS dataset", f"{amount_expr} AS amount")

    names_df = version.spark.range(1).select(
        explode(lit(list(version.tables))).alias("dataset")
    )
    amounts_df = reduce(
        DataFrame.union,
        map(read_amounts, version.tables),
        names_df.selectExpr("dataset", "NULL AS amount"),
    )
    return amounts_df.groupBy("dataset").agg(
        F.expr("count(amount) AS row_count"), F.expr("coalesce(sum(amount), 0) total")
    )
