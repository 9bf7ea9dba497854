"""Housing blocks beside the blocks around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
RADIUS_KM = 10.0


def _distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The great-circle distance of two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    across, along = F.sin((b - a) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), across * across + F.cos(a) * F.cos(b) * along * along)))


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    """The cube of ``side`` km that holds the point of the globe. Points within that
    distance lie in the same or adjoining cubes, at the poles and the date line too."""
    a, o = F.radians(lat), F.radians(lon)
    return [F.floor(EARTH_RADIUS_KM / side * c) for c in (F.cos(a) * F.cos(o), F.cos(a) * F.sin(o), F.sin(a))]


def neighbourhood_values(blocks: DataFrame, label: str, radius: float = RADIUS_KM, divisor: int = 1000) -> DataFrame:
    """``row_id, value, neighbours, mean_value, ratio``: each block's ``label`` by
    ``divisor`` beside the mean of all other blocks with a value at most ``radius``
    km away. Copies of a ``row_id`` count as one block; one with a missing or
    endless coordinate has no neighbours and is none.

    Blocks at one place are added up first, so a place with very many blocks is one
    row; places are then joined within their cubes, and results go back to the
    blocks. A block's own value is taken off its sum, which is exact for labels in
    whole numbers.
    """
    lat, lon, y = (F.col(c).cast("double") for c in ("latitude", "longitude", label))
    usable = F.abs(lat) + F.abs(lon) < float("inf")  # NaN is greater than all numbers
    own = blocks.dropDuplicates(["row_id"]).select(
        "row_id", F.when(~F.isnan(y), y).alias("y"), F.when(usable, lat + 0.0).alias("lat"), F.when(usable, lon + 0.0).alias("lon"))
    places = own.where("lat IS NOT NULL").groupBy("lat", "lon").agg(F.count("y").alias("n"), F.sum("y").alias("total"))

    x, y_, z = _cube(F.col("lat"), F.col("lon"), radius)
    cubes = places.withColumns({"x": x, "y": y_, "z": z})
    # Every place asks its own cube and the 26 around it.
    asking = cubes.select(F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon"), "x", "y", "z")
    for axis in "xyz":
        asking = asking.withColumn(axis, F.explode(F.array(*(F.col(axis) + d for d in (-1, 0, 1)))))
    near = _distance_km(F.col("at_lat"), F.col("at_lon"), F.col("lat"), F.col("lon")) <= radius
    around = asking.join(cubes.where("n > 0"), ["x", "y", "z"]).where(near).groupBy("at_lat", "at_lon").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))

    found = own.join(around, (F.col("lat") == F.col("at_lat")) & (F.col("lon") == F.col("at_lon")), "left")
    others = F.coalesce("n", F.lit(0)) - F.when(F.col("n").isNotNull() & F.col("y").isNotNull(), 1).otherwise(0)
    rest = F.col("total") - F.coalesce("y", F.lit(0.0))
    return found.select(
        "row_id", (F.col("y") / divisor).alias("value"), others.cast("long").alias("neighbours"),
        F.when(others > 0, rest / others / divisor).alias("mean_value"),
    ).withColumn("ratio", F.when(F.col("mean_value") != 0, F.col("value") / F.col("mean_value")))


# The same in DuckDB SQL over a ``housing`` view, comparing all blocks with all.
NEIGHBOURHOOD_VALUES_SQL = """
WITH b AS (
  SELECT row_id, any_value(latitude) AS lat, any_value(longitude) AS lon,
         any_value(CASE WHEN NOT isnan(median_house_value) THEN median_house_value / 1000 END) AS value
  FROM housing GROUP BY row_id),
pairs AS (
  SELECT a.row_id, count(*) AS neighbours, avg(o.value) AS mean_value
  FROM b a JOIN b o ON a.row_id <> o.row_id AND o.value IS NOT NULL AND abs(a.lat - o.lat) < 0.1
    AND NOT isnan(a.lat) AND NOT isnan(a.lon) AND NOT isnan(o.lat) AND NOT isnan(o.lon)
  WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(o.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - a.lon) / 2), 2))) <= 10
  GROUP BY a.row_id)
SELECT row_id, value, coalesce(neighbours, 0) AS neighbours, mean_value, CASE WHEN mean_value <> 0 THEN value / mean_value END AS ratio
FROM b LEFT JOIN pairs USING (row_id)
"""
