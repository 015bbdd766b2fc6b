"""Restartable pipeline that runs ingest, reports and the warehouse load.

There is no separate checkpoint that could get out of sync with the data. The store's version notes record the last
ingested run, and those of the reports and warehouse record their source store version. This metadata is published
together with the tables it describes, and stages already recorded as complete are skipped.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bibliomill.operators.reports import analysis_base
from bibliomill.plans.ingest import FEED, write_ingest
from bibliomill.plans.publish import write_reports
from bibliomill.plans.warehouse import read_star, write_warehouse
from bibliomill.session import run_concurrently
from bibliomill.sources.scratch import stage
from bibliomill.sources.store import (
    read_appended_publications,
    read_stored_publications,
)
from bibliomill.sources.tables import scan_table
from bibliomill.sources.versions import Draft, Version, open_version
from bibliomill.warehouse.questions import denormalize_facts
from bibliomill.warehouse.star import BRIDGE

log = logging.getLogger(__name__)

STAGES = ("ingest", "reports", "warehouse", "reconcile")

_RECONCILIATION_COUNTS = (
    "stored_before",
    "inserted",
    "report_count",
    "fact_count",
    "author_links",
)


class ReconciliationError(RuntimeError):
    """Raised when publication counts differ between the store, the reports and the star schema."""


def _find_version_for_run(store: Version, run: str) -> Version | None:
    last_refresh = store.notes.get("refresh", {})
    return (
        open_version(store.spark, store.root, last_refresh["version"])
        if last_refresh.get("run") == run
        else None
    )


def _ingest_feed(store: Version, feed: str, run: str) -> Version:
    draft = Draft(store)
    write_ingest(draft, scan_table(store.spark, FEED, feed))
    draft.version.notes["refresh"] = {"run": run, "version": draft.version.number}
    return draft.publish()


def reconcile(store: Version, reports: Version, warehouse: Version) -> DataFrame:
    """Reconcile a store version's existing and inserted row counts with the reports and star schema, by year."""

    def select_year_counter(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr("year", f"1L AS {name}")

    star = read_star(warehouse)
    facts = denormalize_facts(star)
    previous_df = read_stored_publications(
        open_version(store.spark, store.root, store.number - 1)
    )
    count_dfs = [
        select_year_counter(analysis_base(previous_df), "stored_before"),
        select_year_counter(
            analysis_base(
                read_appended_publications(store.spark, store.root, [store.number])
            ),
            "inserted",
        ),
        reports.read("publications_by_year").withColumnRenamed("count", "report_count"),
        select_year_counter(facts, "fact_count"),
        select_year_counter(facts.join(star[BRIDGE], "pub_id"), "author_links"),
    ]
    yearly_counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy("year")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _RECONCILIATION_COUNTS
            ),
            F.max("avg_citations").alias("mean"),
        )
        .selectExpr(
            "year",
            *_RECONCILIATION_COUNTS[:3],
            "mean AS avg_citations",
            *_RECONCILIATION_COUNTS[3:],
        )
    )
    is_mismatch = (
        "stored_before + inserted != report_count OR report_count != fact_count"
    )
    staged = stage(
        yearly_counts,
        "reconciliation",
        differing=expr(f"sort_array(collect_list(if({is_mismatch}, year, NULL)))"),
    )
    if staged.totals["differing"]:
        raise ReconciliationError(
            f"store, reports and star differ in the years {staged.totals['differing']}"
        )
    return staged.df


def refresh(
    spark: SparkSession,
    feed: str,
    store: str,
    reports: str,
    warehouse: str,
    run: str,
    only: str | None = None,
) -> DataFrame | None:
    """Ingest a feed, publish the reports and star schema from the resulting store, and reconcile their totals.

    ``run`` identifies this feed delivery; reuse it to resume after a failure. ``only`` selects a single stage.
    """
    if only not in (None, *STAGES):
        raise ValueError(f"unknown stage {only!r}; choose from {STAGES}")
    selected_stages = STAGES if only is None else (only,)

    latest_version = open_version(spark, store)
    run_version = _find_version_for_run(latest_version, run)
    if run_version is None:
        if "ingest" not in selected_stages:
            raise ValueError(f"the feed of run {run!r} has not been ingested yet")
        run_version = _ingest_feed(latest_version, feed, run)

    lineage = {"store": [run_version.root, run_version.number]}
    outputs = {
        "reports": (write_reports, reports),
        "warehouse": (write_warehouse, warehouse),
    }
    pending_tasks = {
        name: partial(write, read_stored_publications(run_version), location, lineage)
        for name, (write, location) in outputs.items()
        if name in selected_stages
        and open_version(spark, location).notes.get("store") != lineage["store"]
    }
    log.info(
        "run %s, version %d of the store: publishing %s",
        run,
        run_version.number,
        list(pending_tasks) or "nothing new",
    )
    run_concurrently(spark, pending_tasks)

    if "reconcile" in selected_stages:
        return reconcile(
            run_version, open_version(spark, reports), open_version(spark, warehouse)
        )
    return None
