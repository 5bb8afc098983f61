"""Nearest points on a sphere, found through grids instead of all pairs.

Positions become points on a unit sphere in space, where neither poles nor the
180th meridian are special. Grids of cubes double in size from some 50 metres
to the whole sphere, so a query meets few targets even where they are crowded.
It takes the finest grid in which its own cube or one of the 26 around it holds a
target. That target is less than four cubes away, so
two grids up, the nearest one lies in the cubes around the query for certain,
and only what lies there is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edge lengths of the cubes, on a sphere of radius 1; with the largest, the cubes around any point hold the sphere.
SIZES = [2.0 ** -k for k in range(17, -2, -1)]
EARTH_KM = 6371.0


def usable(lat: Column, lon: Column) -> Column:
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column, radius: float = EARTH_KM) -> Column:
    """Great-circle distance (haversine)."""
    a, b = F.radians(lat), F.radians(other_lat)
    square = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _cubes(lat: Column, lon: Column) -> Column:
    """For each grid, its number and the cube of a position."""
    a, b = F.radians(lat), F.radians(lon)
    point = [F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)]
    return F.array(*[F.struct(F.lit(grid).alias("grid"), *[F.floor(value / size).cast("int").alias(axis)
                                                           for axis, value in zip("xyz", point)])
                     for grid, size in enumerate(SIZES)])


def nearest_point(queries: DataFrame, targets: DataFrame, target: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``queries`` with the nearest row of ``targets``: its ``target`` (a name)
    and ``distance_km``. Both have ``lat`` and ``lon`` in degrees; rows without a
    usable position are left out. Ties go to the smallest name. Queries that lie
    in one place are answered once."""
    cube = ["grid", "x", "y", "z"]
    places = queries.filter(usable(F.col(lat), F.col(lon))).select(lat, lon).distinct()
    # Of targets in one place, only the smallest name can be an answer.
    single = targets.filter(usable(F.col(lat), F.col(lon))).groupBy(
        F.col(lat).alias("to_lat"), F.col(lon).alias("to_lon")).agg(F.min(target).alias("name"))
    around = single.select("name", "to_lat", "to_lon", F.explode(_cubes(F.col("to_lat"), F.col("to_lon"))).alias("cube"))
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col("cube")[axis] + k for k in (-1, 0, 1)])))
    around = around.select("name", "to_lat", "to_lon", F.col("cube.grid").alias("grid"), *"xyz")
    cubes = places.select(lat, lon, F.explode(_cubes(F.col(lat), F.col(lon))).alias("cube")).select(lat, lon, "cube.*")
    finest = cubes.join(around.select(*cube).distinct(), cube, "left_semi").groupBy(lat, lon).agg(F.min("grid").alias("finest"))
    chosen = cubes.join(finest.withColumnsRenamed({lat: "at_lat", lon: "at_lon"}),
                        (F.col(lat) == F.col("at_lat")) & (F.col(lon) == F.col("at_lon"))) \
                  .filter(F.col("grid") == F.least(F.col("finest") + 2, F.lit(len(SIZES) - 1))).select(lat, lon, *cube)
    gap = distance_km(F.col(lat), F.col(lon), F.col("to_lat"), F.col("to_lon"))
    # The least distance first: it needs one number per query, while names would have all pairs sorted.
    least = chosen.join(around, cube).groupBy(lat, lon, *cube).agg(F.min(gap).alias("distance_km"))
    best = least.join(around, cube).filter(gap == F.col("distance_km")).groupBy(lat, lon, "distance_km").agg(
        F.min("name").alias("name")).select(lat, lon, F.struct("distance_km", F.col("name").alias(target)).alias("best"))
    return queries.join(best, [lat, lon]).select(*[F.col(name) for name in queries.columns], "best.*")
