"""Command-line interface. Each job is a subcommand whose options are generated from the job's parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from bibliomill.operators.listing import ListingSite
from bibliomill.plans import (
    collect,
    compact,
    enrich,
    ingest,
    learning,
    maintenance,
    publish,
    purge,
    refresh,
    search,
    summaries,
    warehouse,
)
from bibliomill.queries import named_queries
from bibliomill.session import build_session
from bibliomill.sources.store import create_store
from bibliomill.sources.versions import open_version
from bibliomill.streaming import loads, monitors


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query over a folder of input tables; show its first rows, or write all to a new Parquet folder."""
    result = named_queries()[name](spark, tables)
    if output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(output)


def show_published(
    spark: SparkSession, location: str, table: str | None = None
) -> None:
    """Show the tables and notes that a job has published at a location, or the first rows of one table."""
    published = open_version(spark, location)
    if table is None:
        print(
            json.dumps(
                {
                    "version": published.number,
                    "tables": sorted(published.tables),
                    "notes": published.notes,
                }
            )
        )
    else:
        published.read(table).show(truncate=60)


COMMANDS: dict[str, Callable] = {
    "extract": collect.extract_to_landing,
    "crawl-to-store": collect.crawl_to_store,
    "plan-resume": collect.plan_resume,
    "harvest-portal": collect.harvest_portal,
    "create-store": create_store,
    "validate": ingest.validate_feed,
    "ingest": ingest.ingest_batch,
    "publish-reports": publish.publish_reports,
    "republish-dashboard": publish.republish_dashboard,
    "export-details": publish.export_global_data,
    "export-slim": publish.export_slim_data,
    "load-star": warehouse.load_star,
    "load-star-from-exports": warehouse.load_star_from_exports,
    "load-details": warehouse.load_details,
    "export-to-star": warehouse.export_to_star,
    "consolidate-star": warehouse.consolidate_star,
    "merge-star": warehouse.merge_star,
    "audit-star": warehouse.audit_star,
    "copy-star": warehouse.copy_star,
    "refresh": refresh.refresh,
    "backup": maintenance.backup_store,
    "restore-dump": maintenance.restore_dump,
    "restore-store": maintenance.restore_store,
    "merge-citations": maintenance.merge_citation_updates,
    "report-quality": maintenance.report_quality,
    "compact": maintenance.compact,
    "compact-store": compact.compact_store,
    "purge-duplicates": purge.purge_duplicates,
    "backfill": enrich.backfill_store,
    "index": search.build_search_index,
    "search": search.search_publications,
    "update-author-sketches": summaries.update_author_sketches,
    "train-topics": learning.train_topic_model,
    "train-quartiles": learning.train_quartile_model,
    "train-citations": learning.train_citation_model,
    "stream-ingest": loads.ingest_stream,
    "stream-star": loads.stream_star_load,
    "stream-dashboard": loads.stream_dashboard_counts,
    "stream-sightings": loads.stream_listing_sightings,
    "stream-quality": monitors.stream_quality_windows,
    "stream-runs": monitors.stream_collector_runs,
    "query": run_query,
    "show": show_published,
}


def listing_site(text: str) -> ListingSite:
    """Parse a JSON object into a ``ListingSite``."""
    return ListingSite(**json.loads(text))


_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    int | None: {"type": int},
    Sequence[str]: {"nargs": "+"},
    ListingSite: {
        "type": listing_site,
        "help": "JSON with url, doi_prefix, source, journal and any limits",
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n\n")[0].replace("``", "")


def _add_command(subparsers, name: str, job: Callable) -> None:
    subparser = subparsers.add_parser(
        name,
        help=_get_docstring_summary(job),
        description=inspect.getdoc(job).replace("``", ""),
    )
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        options = dict(_ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {}))
        options |= (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        if job is run_query and parameter.name == "name":
            options |= {
                "choices": named_queries(),
                "metavar": "NAME",
                "help": "see the command 'queries'",
            }
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="bibliomill", description="Spark jobs for scientific-publication metadata."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_command(subparsers, name, job)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A streaming job runs until it has caught up or, with --every, until it is stopped."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    settings = arguments.pop("conf")
    if command == "queries":
        print(
            "\n".join(
                f"{name:28}{_get_docstring_summary(query)}"
                for name, query in named_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bibliomill").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in settings))
    result = COMMANDS[command](spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
