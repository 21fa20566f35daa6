"""One proper city name for every station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

EARTH_RADIUS_KM = 6371.0
UNKNOWN_CITY = "Unknown City"


def _trimmed(text: Column) -> Column:
    """``text`` without white space of any Unicode kind at its ends."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)^\s+|\s+$", "")


def _cubes(km: float) -> list[Column]:
    """The station's cell in a grid of cubes through the globe, ``km`` wide."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(place * EARTH_RADIUS_KM / km).alias(name) for place, name in zip(places, "xyz")]


def distance_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Great-circle distance between two points of a row, given by columns in degrees."""
    lat, other_lat = F.radians(latitude), F.radians(other_latitude)
    across = F.radians(F.col(other_longitude) - F.col(longitude))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def repair_station_cities(stations: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Each station's stored city, its repaired one, and how far away that name was found.

    Names that differ only in case or outer white space are one; the spelling
    most stations use wins, ties go to the first one.  A station without a
    known name takes that of the nearest station with one, up to ``max_km``
    away; ties go to the smaller location_id.  Close stations lie in the same
    or a neighbouring cube of a grid, so they meet through an equality join.
    """
    named = stations.select("location_id", "latitude", "longitude", F.col("city").alias("stored_city"),
                            _trimmed(F.col("city")).alias("spelling")).withColumn("name", F.lower("spelling"))
    unknown = F.col("name").isin("", UNKNOWN_CITY.lower())
    spellings = named.where(~unknown).groupBy("name", "spelling").count().groupBy("name").agg(
        F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias("city"))
    known = named.where(~unknown).join(spellings, "name")

    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    here = known.where(placed).select(
        F.col("location_id").alias("known_id"), F.col("latitude").alias("known_latitude"),
        F.col("longitude").alias("known_longitude"), "city", *_cubes(max_km))
    around = named.where(unknown & placed).select("location_id", "latitude", "longitude", *_cubes(max_km))
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    km = distance_km("latitude", "longitude", "known_latitude", "known_longitude")
    nearest = (around.join(here, ["x", "y", "z"]).withColumn("distance_km", km)
               .where(F.col("distance_km") <= max_km).groupBy("location_id")
               .agg(F.min(F.struct("distance_km", "known_id", "city")).alias("nearest")))
    repaired = named.where(unknown).join(nearest, "location_id", "left").select(
        "location_id", "stored_city", F.coalesce("nearest.city", F.lit(UNKNOWN_CITY)).alias("city"),
        "nearest.distance_km")
    return known.select("location_id", "stored_city", "city",
                        F.lit(None).cast("double").alias("distance_km")).unionByName(repaired)
