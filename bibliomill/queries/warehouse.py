"""Queries that load the star schema and run analytics against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliomill.functions.records import scraped_since
from bibliomill.plans import publish
from bibliomill.plans import warehouse as jobs
from bibliomill.queries.inputs import INCREMENT_FROM, LAST_MONTH, publications
from bibliomill.sources.exports import read_exports
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.store import PUBLICATIONS
from bibliomill.sources.tables import table_path
from bibliomill.sources.versions import Draft, open_version, replace_tables
from bibliomill.warehouse import questions, star

_DIMENSION_COLUMNS = (
    "year",
    "country",
    "city",
    "latitude",
    "longitude",
    "keyword",
    "source",
)
_DENORMALIZED_COLUMNS = (
    "title",
    "time_id",
    "geo_id",
    "topic_id",
    "source_id",
    *_DIMENSION_COLUMNS,
    "publication_count",
)


def _load_star_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.star_rows(publications(spark, folder))


def _facts_with_authors(tables: star.Star) -> DataFrame:
    author_lists = (
        questions.authorships(tables)
        .groupBy("pub_id")
        .agg(expr("sort_array(collect_list(author)) AS team"))
    )
    facts = questions.denormalize_facts(tables).join(author_lists, "pub_id", "left")
    return facts.withColumn("authors", expr("coalesce(team, array())"))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension at year grain."""
    return star.dim_time(_load_star_rows(spark, folder))


def dim_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Build the geography dimension, taking each city's coordinates from its first publication."""
    return star.dim_geo(_load_star_rows(spark, folder))


def dim_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Build the topic dimension."""
    return star.dim_topic(_load_star_rows(spark, folder))


def dim_source(spark: SparkSession, folder: str) -> DataFrame:
    """Build the source dimension."""
    return star.dim_source(_load_star_rows(spark, folder))


def dim_author(spark: SparkSession, folder: str) -> DataFrame:
    """Build the author dimension."""
    return star.dim_author(_load_star_rows(spark, folder))


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table."""
    return star.build_warehouse(_load_star_rows(spark, folder), authors=False)[
        star.FACT
    ]


def author_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the author dimension and bridge table, then return each publication's named authors."""
    star_df = _load_star_rows(spark, folder)
    draft = Draft(open_version(spark, new_scratch_folder(spark, "warehouse")))
    draft.write(star.AUTHOR.table, star.dim_author(star_df))
    draft.write(
        star.BRIDGE,
        star.build_author_bridge(star_df, draft.version.read(star.AUTHOR.table)),
    )
    return questions.authorships(jobs.read_star(draft.publish()))


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON export files and fill in warehouse defaults. Invalid file names go to a separate table."""
    parsed = read_exports(spark, [table_path(folder, "export_files")])
    replace_tables(
        spark,
        new_scratch_folder(spark, "exports"),
        {jobs.INVALID_FILES: parsed.unusable},
    )
    return star.fill_defaults(parsed.records)


def load_star_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five-table star schema from the JSON export files and return its denormalized facts."""
    version = jobs.load_star_from_exports(
        spark,
        [table_path(folder, "export_files")],
        new_scratch_folder(spark, "warehouse"),
    )
    return questions.denormalize_facts(jobs.read_star(version)).selectExpr(
        "file_id", "position", *_DENORMALIZED_COLUMNS
    )


def load_star_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven-table star schema from the store and return its denormalized facts with authors."""
    tables = jobs.read_star(
        jobs.load_star(
            spark,
            table_path(folder, PUBLICATIONS),
            new_scratch_folder(spark, "warehouse"),
        )
    )
    return _facts_with_authors(tables).select(
        "pub_id", *_DENORMALIZED_COLUMNS, *star.METRIC_COLUMNS, "authors"
    )


def load_star_from_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the store's detail export and return its denormalized facts with authors."""
    exported = publish.export_global_data(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "export")
    )
    detail_paths = exported.paths(publish.GLOBAL_DATA)
    warehouse_path = new_scratch_folder(spark, "warehouse")
    version = jobs.load_star_from_exports(
        spark, detail_paths, warehouse_path, "jsonl", authors=True
    )
    return _facts_with_authors(jobs.read_star(version)).select(
        *_DENORMALIZED_COLUMNS, "authors"
    )


def export_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from the detail export and return its denormalized facts with authors.

    Placeholder metrics are flagged as imputed.
    """
    locations = (
        table_path(folder, PUBLICATIONS),
        new_scratch_folder(spark, "export"),
        new_scratch_folder(spark, "warehouse"),
    )
    facts = _facts_with_authors(
        jobs.read_star(jobs.export_to_star(spark, *locations, placeholders=True))
    )
    measures = ("publication_count", *star.METRIC_COLUMNS, jobs.METRICS_IMPUTED)
    return facts.select("pub_id", "title", *_DIMENSION_COLUMNS, *measures, "authors")


def consolidate_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export files and store into one star schema and return denormalized facts with origin and authors."""
    inputs = [table_path(folder, "export_files")], table_path(folder, PUBLICATIONS)
    facts = _facts_with_authors(
        jobs.read_star(
            jobs.consolidate_star(
                spark, *inputs, new_scratch_folder(spark, "warehouse")
            )
        )
    )
    origin_exprs = (
        "if(file_id IS NULL, 'store', 'export') AS origin",
        "coalesce(file_id, pub_id) AS origin_id",
        "coalesce(position, 0) AS position",
    )
    return facts.selectExpr(
        *origin_exprs,
        "pub_id",
        "geo_id",
        "title",
        *_DIMENSION_COLUMNS,
        *star.METRIC_COLUMNS,
        "authors"
    )


def merge_star_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Load historical data, merge the latest weeks incrementally and return every dimension member."""
    warehouse_path = new_scratch_folder(spark, "warehouse")
    history = jobs.write_warehouse(
        publications(spark, folder).filter(~scraped_since(LAST_MONTH)), warehouse_path
    )
    merged = jobs.merge_star(
        spark, table_path(folder, PUBLICATIONS), warehouse_path, INCREMENT_FROM
    )
    return questions.member_usage(jobs.read_star(merged), jobs.read_star(history))


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the store and return each table's size and constraint violations."""
    return jobs.load_star(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "warehouse")
    ).read(jobs.INTEGRITY)


def star_query(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all measures by source and quartile."""
    tables = star.build_warehouse(_load_star_rows(spark, folder))
    return questions.star_query(
        tables, ["source", "quartile"], list(questions.MEASURES)
    )


def star_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dashboard metrics for every combination of the year, country, topic and source filters."""
    return questions.dashboard_cube(
        star.build_warehouse(_load_star_rows(spark, folder), authors=False)
    )


def star_geo_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's coordinates and its publication, citation and distinct author counts."""
    return questions.geo_map(star.build_warehouse(_load_star_rows(spark, folder)))


def star_author_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most cited authors per topic in Q1 and Q2 journals since 2020."""
    tables = star.build_warehouse(_load_star_rows(spark, folder))
    return questions.author_ranking(
        tables, by=["keyword"], where="quartile IN ('Q1', 'Q2') AND year >= 2020"
    )
