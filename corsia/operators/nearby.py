"""The nearest of many fixed places to each moving position, by great-circle distance.

Positions become points on a sphere in a grid of cubes as wide as the search distance, so a place
within that distance lies in the same cube or one beside it, also at the poles and the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def on_globe(lat: str = "lat", lon: str = "lon") -> Column:
    """True for a latitude and longitude that exist; false for nulls and NaN."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cube(width_m: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(EARTH_RADIUS_M / width_m * c) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def with_nearest(positions: DataFrame, places: DataFrame, place: str, max_distance_m: float) -> DataFrame:
    """``positions(lat, lon, ...)`` that have one of ``places(lat, lon, place)`` within ``max_distance_m``, with the nearest.

    Among equally near places the smallest ``place`` wins.  Positions and places off the globe, and places without
    a name, match nothing.  Places are repeated for the 27 cubes around them and gathered by cube, so every position
    meets one row of the small side and no shuffle has to bring its candidates together.
    """
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = places.where(on_globe() & F.col(place).isNotNull()).groupBy("lat", "lon").agg(F.min(place).alias("place"))
    around = around.select(F.struct("lat", "lon", "place").alias("_place"), *[c.alias(f"_c{i}") for i, c in enumerate(_cube(max_distance_m))])
    for i in range(3):
        around = around.withColumn(f"_d{i}", F.explode(steps)).withColumn(f"_c{i}", F.col(f"_c{i}") + F.col(f"_d{i}")).drop(f"_d{i}")
    cubes = around.groupBy("_c0", "_c1", "_c2").agg(F.collect_list("_place").alias("_places"))
    placed = positions.where(on_globe()).select("*", *[c.alias(f"_c{i}") for i, c in enumerate(_cube(max_distance_m))])
    ranked = F.transform("_places", lambda p: F.struct(distance_m(F.col("lat"), F.col("lon"), p["lat"], p["lon"]).alias("distance_m"), p["place"].alias("place")))
    return (placed.join(cubes, ["_c0", "_c1", "_c2"]).withColumn("_near", F.array_min(ranked))
            .where(F.col("_near.distance_m") <= max_distance_m)
            .select(*[positions[c] for c in positions.columns if c != place], F.col("_near.place").alias(place)))
