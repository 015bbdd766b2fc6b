"""Build the star schema: a publication fact table, time, geography, topic and source dimensions, and an author bridge.

Input rows have a unique ``pub_id``. In the four fact dimensions, a member's surrogate key is the pub_id of the first
fact that references it, which needs no sequence generator and cannot collide with a key from an earlier load.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, grouping, lit, min_by, when

from bibliomill.functions.records import known_authors
from bibliomill.operators.reports import analysis_base
from bibliomill.operators.skew import skew_join, prefilter_by_batch
from bibliomill.session import run_concurrently
from bibliomill.sources.scratch import stage

type Star = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per natural ``key``. ``max_length`` is the VARCHAR limit of its key columns."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    max_length: int | None = None
    nullable: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"{self.name}_id"


TIME = Dimension("time", ("year",))
GEO = Dimension(
    "geo", ("country", "city"), ("latitude", "longitude"), max_length=100, nullable=True
)
TOPIC = Dimension("topic", ("keyword",), max_length=100)
SOURCE = Dimension("source", ("source",), max_length=100)
AUTHOR = Dimension("author", ("author",), max_length=200)
FACT_DIMENSIONS = (TIME, GEO, TOPIC, SOURCE)
DIMENSIONS = (*FACT_DIMENSIONS, AUTHOR)

FACT = "fact_publication"
BRIDGE = "bridge_author"
METRIC_COLUMNS = ("quartile", "citations", "impact_factor")

# Default values that replace nulls in the warehouse.
DEFAULTS = {
    "title": "Sans titre",
    "country": "Inconnu",
    "city": "Inconnu",
    "keyword": "Non spécifié",
    "source": "Autre",
    "latitude": 0.0,
    "longitude": 0.0,
    "authors": [],
}

# An author id is a hash of the name, with a sequence number in the low bits to resolve hash collisions.
_AUTHOR_HASH_BITS = 56


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace nulls with the warehouse defaults. Empty strings are preserved, and the year has no default."""
    return df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in DEFAULTS.items()}
    )


def star_rows(publications_df: DataFrame) -> DataFrame:
    """Select the publications and columns to load into the star schema, adding ``pub_id`` and filling defaults."""
    rows = analysis_base(publications_df).selectExpr(
        "ingest_seq AS pub_id", "year", *DEFAULTS, *METRIC_COLUMNS
    )
    return fill_defaults(rows)


def _find_first_occurrences(
    dimensions: Sequence[Dimension], rows: DataFrame
) -> DataFrame:
    """Find each dimension member's lowest ``pub_id`` and that row's attributes, for all dimensions in a single scan."""
    keys = [dimension.key for dimension in dimensions]
    name_exprs = (
        when(grouping(dimension.key[0]) == 0, dimension.name)
        for dimension in dimensions
    )
    attributes = (
        min_by(name, "pub_id").alias(name)
        for dimension in dimensions
        for name in dimension.attributes
    )
    return rows.groupingSets(keys, *chain(*keys)).agg(
        coalesce(*name_exprs).alias("dimension"),
        F.min("pub_id").alias("pub_id"),
        *attributes,
    )


def _find_new_members(
    dimension: Dimension, first_seen_df: DataFrame, existing: DataFrame | None
) -> DataFrame:
    members_df = first_seen_df.filter(col("dimension") == dimension.name)
    if existing is not None:
        members_df = members_df.join(existing, list(dimension.key), "left_anti")
    return members_df.select(
        col("pub_id").alias(dimension.id), *dimension.key, *dimension.attributes
    )


def dimension_members(
    dimension: Dimension, rows: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return a fact dimension's members in ``rows`` but not in ``existing``, each with its first row's attributes."""
    return _find_new_members(
        dimension, _find_first_occurrences([dimension], rows), existing
    )


dim_time = partial(dimension_members, TIME)
dim_geo = partial(dimension_members, GEO)
dim_topic = partial(dimension_members, TOPIC)
dim_source = partial(dimension_members, SOURCE)


def _explode_authors(rows: DataFrame) -> DataFrame:
    return rows.select("pub_id", explode(known_authors()).alias("author"))


def dim_author(
    rows: DataFrame,
    existing: DataFrame | None = None,
    hash_bits: int = _AUTHOR_HASH_BITS,
) -> DataFrame:
    """Return the named authors in ``rows`` but not in ``existing``, with their surrogate keys.

    Co-authors can share a first ``pub_id``, so the key is a hash of the name instead. Collisions are expected among
    billions of names; colliding names get sequence numbers, continuing after those that already have an id.
    """
    slot_expr = f"shiftrightunsigned(xxhash64(author), {64 - hash_bits}) AS slot"
    authors_df = _explode_authors(rows).selectExpr(
        "author", slot_expr, "bigint(NULL) AS author_id"
    )
    if existing is not None:
        existing_slots_df = existing.selectExpr("author", slot_expr, "author_id")
        authors_df = authors_df.union(
            prefilter_by_batch(
                existing_slots_df, authors_df, ["slot"], authors_df.count()
            )
        )
    sequence_expr = (
        "row_number() OVER (PARTITION BY slot ORDER BY known_id NULLS LAST, author) - 1"
    )
    return (
        authors_df.groupBy("author", "slot")
        .agg(F.max("author_id").alias("known_id"))
        .selectExpr(
            f"shiftleft(slot, {63 - hash_bits}) + ({sequence_expr}) AS author_id",
            "author",
            "known_id",
        )
        .filter("known_id IS NULL")
        .drop("known_id")
    )


def build_fact(rows: DataFrame, dimensions: Star) -> DataFrame:
    """Build one fact per row, replacing dimension values with surrogate keys. Other columns, such as metrics, stay."""
    excluded_cols = {"pub_id", "title", "authors"}
    for dimension in FACT_DIMENSIONS:
        rows = skew_join(
            rows,
            dimensions[dimension.table].select(dimension.id, *dimension.key),
            dimension.key,
        )
        excluded_cols |= {dimension.id, *dimension.key, *dimension.attributes}
    id_cols = (d.id for d in FACT_DIMENSIONS)
    other_cols = (name for name in rows.columns if name not in excluded_cols)
    return rows.selectExpr(
        "pub_id", "title", *id_cols, "1 AS publication_count", *other_cols
    )


def build_author_bridge(rows: DataFrame, authors: DataFrame) -> DataFrame:
    """Build the bridge table, with one (``pub_id``, ``author_id``) pair per publication and named author."""
    return skew_join(_explode_authors(rows), authors, ["author"]).select(
        "pub_id", "author_id"
    )


def prune_unused_members(star: Star) -> dict[str, DataFrame]:
    """Return the dimension tables with only the members that the fact or bridge table references."""
    child_tables = {
        dimension: BRIDGE if dimension is AUTHOR else FACT
        for dimension in DIMENSIONS
        if dimension.table in star
    }
    return {
        dimension.table: star[dimension.table].join(
            star[child].select(dimension.id).distinct(), dimension.id, "semi"
        )
        for dimension, child in child_tables.items()
    }


def build_warehouse(
    rows: DataFrame,
    authors: bool = True,
    existing: Star | None = None,
    save: Callable[[str, DataFrame], DataFrame] = lambda name, members_df: stage(
        members_df, name
    ).df,
) -> dict[str, DataFrame]:
    """Build the full dimension tables, plus the fact and author bridge records for ``rows``.

    ``save`` takes a dimension's new members (those not in ``existing``) and returns the full dimension as written.
    Spark then knows each dimension's actual size and broadcasts the small ones, which avoids shuffling the facts.
    """
    spark, existing = rows.sparkSession, existing or {}

    def build_fact_dimensions() -> dict[str, DataFrame]:
        first_seen_df = stage(
            _find_first_occurrences(FACT_DIMENSIONS, rows), "members"
        ).df
        new_members = {
            d.table: _find_new_members(d, first_seen_df, existing.get(d.table))
            for d in FACT_DIMENSIONS
        }
        return run_concurrently(
            spark, {name: partial(save, name, df) for name, df in new_members.items()}
        )

    def build_author_dimension() -> dict[str, DataFrame]:
        return (
            {
                AUTHOR.table: save(
                    AUTHOR.table, dim_author(rows, existing.get(AUTHOR.table))
                )
            }
            if authors
            else {}
        )

    results = run_concurrently(
        spark, {"facts": build_fact_dimensions, "authors": build_author_dimension}
    )
    tables = results["facts"] | results["authors"]
    tables[FACT] = build_fact(rows, tables)
    if authors:
        authors_df = tables[AUTHOR.table]
        authorships_df = _explode_authors(rows)
        if existing:
            authors_df = prefilter_by_batch(
                authors_df, authorships_df, ["author"], authorships_df.count()
            )
        tables[BRIDGE] = build_author_bridge(rows, authors_df)
    return tables
