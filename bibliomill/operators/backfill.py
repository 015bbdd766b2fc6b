"""Backfilling of missing publication attributes.

Backfills are opt-in for every job. They never overwrite a stored value, and they flag the values they fill.
Placeholder sampling is deterministic on the row key, so a row gets the same value in every run.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from bibliomill.functions.numbers import deterministic_uniform
from bibliomill.operators.geocoding import locate_by_coordinates
from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.skew import skew_join

LOCATION_COLUMNS = (
    "country",
    "city",
    "latitude",
    "longitude",
    "affiliation",
    "institution",
)
ORIGIN_COLUMNS = (
    "location_origin",
    "quartile_origin",
    "impact_factor_origin",
    "citations_origin",
)


@dataclass(frozen=True)
class MetricRanges:
    """Inclusive ranges for the citation count and the impact factor (in hundredths)."""

    citations: tuple[int, int]
    impact_hundredths: tuple[int, int]


# Placeholder quartile distributions for the reports and the warehouse, and typical metric ranges per quartile.
REPORT_QUARTILE_WEIGHTS = {"Q1": 30, "Q2": 38.5, "Q3": 23.625, "Q4": 7.875}
WAREHOUSE_QUARTILE_WEIGHTS = {"Q1": 2, "Q2": 2, "Q3": 1, "Q4": 1}
QUARTILE_RANGES = {
    "Q1": MetricRanges((50, 500), (300, 1000)),
    "Q2": MetricRanges((20, 100), (150, 400)),
}
DEFAULT_METRIC_RANGES = MetricRanges((0, 30), (10, 200))


def fill_location(
    publications: DataFrame,
    locations: DataFrame,
    key: str = "ingest_seq",
    salt: str = "location",
) -> DataFrame:
    """Impute all location columns from one sampled location where the country is null, and set ``location_imputed``."""
    numbered = add_row_numbers(locations, ["location_id"], "draw")
    candidates = numbered.selectExpr(
        "draw", f"struct({', '.join(LOCATION_COLUMNS)}) AS drawn"
    )
    sample_index = when(
        isnull("country"), floor(deterministic_uniform(salt, key) * numbered.count())
    )
    filled_columns = {
        name: expr(f"if(drawn IS NULL, {name}, drawn.{name})")
        for name in LOCATION_COLUMNS
    }
    return (
        skew_join(publications.withColumn("draw", sample_index), candidates, ["draw"])
        .withColumns({**filled_columns, "location_imputed": isnotnull("drawn")})
        .drop("draw", "drawn")
    )


def fill_category(
    rows: DataFrame,
    column: str,
    weights: Mapping[str, float],
    key: str = "ingest_seq",
    salt: str | None = None,
) -> DataFrame:
    """Impute nulls in ``column`` by weighted sampling of categories, and set ``<column>_imputed``."""
    uniform = deterministic_uniform(salt or column, key)
    total_weight = sum(weights.values())
    thresholds = [
        cumulative_weight / total_weight
        for cumulative_weight in accumulate(weights.values())
    ]
    cases = (
        when(uniform < threshold, category)
        for category, threshold in zip(weights, thresholds)
    )
    return rows.withColumns(
        {column: coalesce(column, *cases), f"{column}_imputed": isnull(column)}
    )


def fill_metrics(
    publications: DataFrame,
    ranges: Mapping[str, MetricRanges] = QUARTILE_RANGES,
    default_ranges: MetricRanges = DEFAULT_METRIC_RANGES,
    key: str = "ingest_seq",
) -> DataFrame:
    """Impute and flag missing citations and impact factors, sampling from the ranges for the row's quartile."""

    def sample_metric(metric: str, salt: str) -> Column:
        uniform = deterministic_uniform(salt, key)

        def scale_to(bounds: MetricRanges) -> Column:
            low, high = getattr(bounds, metric)
            return floor(uniform * (high - low + 1)) + low

        cases = (
            when(col("quartile") == quartile, scale_to(bounds))
            for quartile, bounds in ranges.items()
        )
        return coalesce(*cases, scale_to(default_ranges))

    return publications.withColumns(
        {
            "citations": coalesce(
                "citations", sample_metric("citations", "citations").cast("int")
            ),
            "impact_factor": coalesce(
                "impact_factor", sample_metric("impact_hundredths", "impact") / 100
            ),
            "citations_imputed": isnull("citations"),
            "impact_imputed": isnull("impact_factor"),
        }
    )


def fill_journal_ranks(publications: DataFrame, ranks: DataFrame) -> DataFrame:
    """Fill missing quartiles and impact factors from the journal's latest ranking as of the publication year.

    Rankings are first deduplicated to the latest release per journal and year, each valid until the next ranked year.
    The as-of join is then an equi-join on ISSN with a range condition, so publications need no sort and do not fan out.
    """
    precedence = "ORDER BY released_at DESC, quartile, impact_factor DESC NULLS LAST"
    validity_periods = (
        ranks.filter("quartile IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY issn, rank_year {precedence}) AS precedence",
        )
        .filter("precedence = 1")
        .selectExpr(
            "issn AS ranked_issn",
            "rank_year",
            "lead(rank_year) OVER (PARTITION BY issn ORDER BY rank_year) AS next_rank_year",
            "struct(quartile, impact_factor) AS ranking",
        )
    )
    in_period = "issn = ranked_issn AND year >= rank_year AND (next_rank_year IS NULL OR year < next_rank_year)"
    filled_columns = {
        "quartile": coalesce("quartile", "ranking.quartile"),
        "impact_factor": coalesce("impact_factor", "ranking.impact_factor"),
        "filled": expr("""quartile IS NULL AND ranking.quartile IS NOT NULL
               OR impact_factor IS NULL AND ranking.impact_factor IS NOT NULL"""),
    }
    # As in ``skew_join``, the hash lets Spark split a skewed ISSN if the rankings are too large to broadcast.
    joined = publications.join(
        validity_periods,
        expr(f"xxhash64(issn) = xxhash64(ranked_issn) AND {in_period}"),
        "left",
    )
    return joined.withColumns(filled_columns).drop(
        "ranked_issn", "next_rank_year", "ranking"
    )


def _tag_origins(rows: DataFrame, origin: str) -> DataFrame:
    """Set the origin of each non-null value that has none yet. A location counts as present if its country is set."""
    fields = dict(
        zip(ORIGIN_COLUMNS, ("country", "quartile", "impact_factor", "citations"))
    )
    return rows.withColumns(
        {name: coalesce(name, when(isnotnull(fields[name]), origin)) for name in fields}
    )


def backfill_all(
    publications: DataFrame,
    locations: DataFrame,
    ranks: DataFrame,
    placeholders: bool = False,
) -> DataFrame:
    """Backfill locations and metrics from reference data and add the ``ORIGIN_COLUMNS``.

    If ``placeholders`` is set, values that are still missing are imputed with placeholders.

    An origin is 'stored', 'coordinates', 'ranking' or 'placeholder', or null if the value remains missing.
    Only rows without a country go through the location joins.
    """
    stored = _tag_origins(
        publications.withColumns(
            dict.fromkeys(ORIGIN_COLUMNS, lit(None).cast("string"))
        ),
        "stored",
    )
    geocoded = locate_by_coordinates(publications, locations).filter(
        "country IS NOT NULL"
    )
    located = (
        stored.filter("country IS NULL")
        .join(
            geocoded.selectExpr("ingest_seq", "struct(country, city) AS nearby"),
            "ingest_seq",
            "left",
        )
        .withColumns(
            {
                name: expr(f"if(nearby IS NULL, {name}, nearby.{name})")
                for name in ("country", "city")
            }
        )
        .transform(_tag_origins, "coordinates")
    )
    if placeholders:
        located = _tag_origins(fill_location(located, locations), "placeholder")
    rows = stored.filter("country IS NOT NULL").union(located.select(stored.columns))
    rows = _tag_origins(fill_journal_ranks(rows, ranks), "ranking")
    if placeholders:
        rows = _tag_origins(
            fill_metrics(fill_category(rows, "quartile", REPORT_QUARTILE_WEIGHTS)),
            "placeholder",
        )
    return rows.select(stored.columns)


def count_origins(backfilled: DataFrame) -> DataFrame:
    """Count the values per ``field`` and ``origin`` in the output of ``backfill_all``."""
    origins = backfilled.select(
        *(col(name).alias(name.removesuffix("_origin")) for name in ORIGIN_COLUMNS)
    )
    return (
        origins.unpivot([], origins.columns, "field", "origin")
        .groupBy("field", "origin")
        .count()
    )
