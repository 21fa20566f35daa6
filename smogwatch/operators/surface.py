"""PM2.5 between the stations: hourly estimates on a grid, weighted by distance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from smogwatch.functions.timefn import floor_to_seconds
from smogwatch.operators.calibration import HIGHEST_PM25, LOWEST_PM25
from smogwatch.operators.clean import SCORED_POLLUTANT
from smogwatch.operators.stations import EARTH_RADIUS_KM, distance_km
from smogwatch.sources.schemas import RAW_KEY_COLUMNS

GRID_STEP = 0.125
REACH_KM = 25.0
# Closer than this, a place and a grid point are the same point; it only absorbs rounding.
SAME_POINT_KM = 1e-9


def grid_points_near(places: DataFrame, step: float, max_km: float) -> DataFrame:
    """Every grid point at most ``max_km`` from a place, with its distance: grid_latitude, grid_longitude, km.

    Only the points in a box around the place are tried.  The box goes on
    beyond the 180th meridian, and holds all longitudes where it reaches a pole.
    """
    reach = max_km / EARTH_RADIUS_KM
    # A little wider than exact, so that rounding never loses a point on its edge.
    high = F.lit(math.degrees(reach) + 1e-9)
    latitude, longitude = F.col("latitude"), F.col("longitude")
    around_pole = F.abs(latitude) + high >= 90
    wide = F.when(around_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(min(reach, math.pi / 2))) / F.cos(F.radians(latitude)))))
        + F.lit(1e-9))

    def multiples(low: Column, high: Column) -> Column:
        first, last = F.ceil(low / F.lit(step)), F.floor(high / F.lit(step))
        numbers = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda number: number * F.lit(step))

    rows = multiples(F.greatest(latitude - high, F.lit(-90.0)), F.least(latitude + high, F.lit(90.0)))
    turns = [multiples(F.greatest(longitude + turn - wide, F.lit(-180.0)), F.least(longitude + turn + wide, F.lit(180.0)))
             for turn in (-360, 0, 360)]
    points = (places.withColumn("grid_latitude", F.explode(rows))
              .withColumn("grid_longitude", F.explode(F.array_distinct(F.concat(*turns))))
              .where(F.col("grid_longitude") < 180))
    km = distance_km("latitude", "longitude", "grid_latitude", "grid_longitude")
    return points.withColumn("km", km).where(F.col("km") <= max_km)


def pollution_surface(raw: DataFrame, step: float = GRID_STEP, max_km: float = REACH_KM) -> DataFrame:
    """Hourly PM2.5 at every multiple of ``step`` degrees with a measured place within ``max_km``.

    A place is a pair of coordinates; its readings of an hour are averaged,
    copies counting once.  Places weigh by the inverse square of their
    distance, and one on the grid point itself decides alone.  The search for
    grid points runs once per place, not per reading.
    """
    usable = ((F.col("pollutant_type") == SCORED_POLLUTANT) & F.col("recorded_at").isNotNull()
              & F.col("pollutant_value").between(LOWEST_PM25, HIGHEST_PM25)
              & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    values = raw.where(usable).select(*RAW_KEY_COLUMNS).distinct().groupBy(
        "latitude", "longitude", floor_to_seconds(F.col("recorded_at"), 3_600).alias("hour")).agg(
        F.avg("pollutant_value").alias("value"))
    places = raw.where(usable).select("latitude", "longitude").distinct()
    near = values.join(grid_points_near(places, step, max_km), ["latitude", "longitude"])
    here = F.col("km") < SAME_POINT_KM
    weight = F.when(~here, 1 / (F.col("km") * F.col("km")))
    return near.groupBy("hour", "grid_latitude", "grid_longitude").agg(
        F.coalesce(F.avg(F.when(here, F.col("value"))), F.sum(weight * F.col("value")) / F.sum(weight)).alias("pm25"),
        F.count("*").alias("places")).select(
        "hour", F.col("grid_latitude").alias("latitude"), F.col("grid_longitude").alias("longitude"), "pm25", "places")
