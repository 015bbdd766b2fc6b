"""Reverse geocoding of coordinates to the nearest known location.

Places are compared as points on the unit sphere, where the nearest neighbour by chord distance is also the nearest by
great-circle distance. This avoids special cases for the antimeridian and the poles.
"""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from bibliomill.operators.skew import skew_join, tiled_join
from bibliomill.sources.scratch import stage

EARTH_RADIUS_KM = 6371
MAX_DISTANCE_KM = 100

# Up to this many distinct places are broadcast as a single array. Larger sets are searched with a spatial grid.
MAX_BROADCAST_PLACES = 2_000

# Edge lengths of the cubic grid cells, in Earth radii, from about 12 km up to the whole globe.
_GRID_CELL_SIZES = tuple(2.0 / 4**level for level in reversed(range(6)))

_UNIT_VECTOR_EXPR = """struct(cos(radians(latitude)) * cos(radians(longitude)) AS x,
                   cos(radians(latitude)) * sin(radians(longitude)) AS y,
                   sin(radians(latitude)) AS z) AS point"""
_CHORD_DISTANCE_EXPR = f"sqrt({' + '.join(f'pow(point.{axis} - place.point.{axis}, 2)' for axis in 'xyz')})"
# Quantise distances to sub-millimetre steps so that equidistant places tie despite floating-point error.
_MATCH_STRUCT_EXPR = f"struct(rint({_CHORD_DISTANCE_EXPR} * 1e12) AS steps, place.location_id, {_CHORD_DISTANCE_EXPR} AS chord)"


def _find_nearest_by_scan(points: DataFrame, places: DataFrame) -> DataFrame:
    all_places = places.agg(collect_list("place")).scalar()
    return points.withColumn("places", all_places).selectExpr(
        "ingest_seq",
        f"array_min(transform(places, place -> {_MATCH_STRUCT_EXPR})) AS nearest",
    )


def _find_nearest_by_grid(points: DataFrame, places: DataFrame) -> DataFrame:
    """Find each point's nearest place by searching its grid cell and the 26 neighbouring cells.

    The best match within one cell size is the true nearest neighbour. Unmatched points are retried on a coarser grid.
    """

    def build_cell_key(
        point: str, cell_size: float, offset: tuple[int, int, int] = (0, 0, 0)
    ) -> str:
        indices = (
            f"floor({point}.{axis} / {cell_size}D) + {delta}"
            for axis, delta in zip("xyz", offset)
        )
        return f"xxhash64({', '.join(indices)})"

    results = []
    for cell_size in _GRID_CELL_SIZES:
        cells = ", ".join(
            build_cell_key("place.point", cell_size, offset)
            for offset in product((-1, 0, 1), repeat=3)
        )
        candidates = tiled_join(
            points.selectExpr(
                "ingest_seq", "point", f"{build_cell_key('point', cell_size)} AS cube"
            ),
            places.selectExpr("place", f"explode(array({cells})) AS cube"),
            "cube",
        )
        matches = candidates.groupBy("ingest_seq").agg(
            expr(f"min({_MATCH_STRUCT_EXPR}) AS nearest")
        )
        results.append(
            stage(
                matches.filter(f"least(nearest.chord, 2) <= {cell_size}D"), "nearest"
            ).df
        )
        unmatched = stage(
            points.join(results[-1], "ingest_seq", "left_anti"), "unmatched"
        )
        if not unmatched.rows:
            break
        points = unmatched.df
    return reduce(DataFrame.union, results).unionByName(
        unmatched.df.select("ingest_seq"), allowMissingColumns=True
    )


def locate_by_coordinates(
    publications: DataFrame,
    locations: DataFrame,
    max_distance_km: float = MAX_DISTANCE_KM,
    max_broadcast_places: int = MAX_BROADCAST_PLACES,
) -> DataFrame:
    """Return the nearest location and its ``distance_km`` for each publication with valid coordinates but no country.

    Country and city are null unless the location is within ``max_distance_km``.
    """
    points = publications.filter(
        """country IS NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
           AND (latitude != 0 OR longitude != 0)"""
    ).selectExpr("ingest_seq", _UNIT_VECTOR_EXPR)
    places = (
        locations.groupBy("latitude", "longitude")
        .agg(F.min("location_id").alias("location_id"))
        .selectExpr(f"struct(location_id, {_UNIT_VECTOR_EXPR}) AS place")
    )
    find_nearest = (
        _find_nearest_by_scan
        if places.count() <= max_broadcast_places
        else _find_nearest_by_grid
    )
    nearest = find_nearest(points, places).selectExpr(
        "ingest_seq",
        "nearest.location_id",
        f"round({2 * EARTH_RADIUS_KM} * asin(if(nearest.chord > 2, 1, nearest.chord / 2)), 1) AS distance_km",
    )
    enriched = skew_join(
        nearest, locations.select("location_id", "country", "city"), ["location_id"]
    )
    location_exprs = (
        f"if(distance_km <= {max_distance_km}, {name}, NULL) AS {name}"
        for name in ("country", "city")
    )
    return enriched.selectExpr(
        "ingest_seq", "location_id", "distance_km", *location_exprs
    )
