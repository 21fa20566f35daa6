"""Device readings beside the last station reading before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.timefn import MICROS_PER_HOUR, to_interval_micros
from smogwatch.operators.calibration import HIGHEST_PM25, LOWEST_PM25
from smogwatch.operators.clean import DEVICE_KEY_COLUMNS, SCORED_POLLUTANT


def device_station_pairs(devices: DataFrame, raw: DataFrame, max_age="6 hours") -> DataFrame:
    """Each distinct device reading with the newest station reading of its city, at most ``max_age`` older.

    Of station readings at one instant, that of the smallest station id counts,
    then the greatest value.  Readings without such a partner, and those of no
    known city, have nulls.  Cities are cut into hours, which are handled apart;
    each hour is also given the last reading of the hours before it, so no city
    has to fit in one task.
    """
    age = to_interval_micros(max_age)
    hour = lambda column: F.expr(f"unix_micros({column}) div {MICROS_PER_HOUR}")
    usable = ((F.col("pollutant_type") == SCORED_POLLUTANT) & F.col("pollutant_value").between(LOWEST_PM25, HIGHEST_PM25)
              & F.col("recorded_at").isNotNull() & (F.col("city") != "Unknown City"))
    # The greatest of these is the partner of whatever follows.
    reading = F.struct("recorded_at", (-F.col("location_id")).alias("negative_id"), "pollutant_value")
    instants = raw.where(usable).groupBy("city", "recorded_at").agg(F.max(reading).alias("station"))
    last_of_hour = instants.groupBy("city", hour("recorded_at").alias("hour")).agg(F.max("station").alias("station"))
    hours_on = F.sequence(F.col("hour") + 1, F.col("hour") + F.lit(-(-age // MICROS_PER_HOUR)))
    carried = last_of_hour.select("city", F.explode(hours_on).alias("hour"), "station").groupBy("city", "hour").agg(
        F.max("station").alias("station"))

    own = devices.select(*DEVICE_KEY_COLUMNS).distinct()
    events = own.select("city", hour("recorded_at").alias("hour"), "recorded_at", F.struct("device_id", "pm25").alias("device"))
    events = events.unionByName(
        instants.select("city", hour("recorded_at").alias("hour"), "recorded_at", "station").unionByName(
            carried.withColumn("recorded_at", F.col("station.recorded_at"))), allowMissingColumns=True)
    before = Window.partitionBy("city", "hour").orderBy("recorded_at", F.col("device").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    paired = events.withColumn("station", F.last("station", ignorenulls=True).over(before)).where("device is not null")
    near = F.unix_micros("recorded_at") - F.unix_micros("station.recorded_at") <= age
    partner = lambda column: F.when(near, column)
    return paired.select(
        "device.device_id", "city", "recorded_at", "device.pm25", partner(-F.col("station.negative_id")).alias("location_id"),
        partner(F.col("station.recorded_at")).alias("station_recorded_at"),
        partner(F.col("station.pollutant_value")).alias("station_pm25"))
