"""Calibration of low-cost devices against the monitoring stations of their city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from smogwatch.functions.timefn import floor_to_seconds
from smogwatch.operators.clean import DEVICE_KEY_COLUMNS, SCORED_POLLUTANT
from smogwatch.sources.schemas import RAW_KEY_COLUMNS

# PM2.5 the AQI scale covers; other values are faults and take no part.
LOWEST_PM25, HIGHEST_PM25 = 0.0, 500.4
# Fewer hours than this give no correction line.
LEAST_HOURS = 3


def _usable(value: str) -> Column:
    city = F.col("city")
    return (F.col(value).between(LOWEST_PM25, HIGHEST_PM25) & F.col("recorded_at").isNotNull()
            & city.isNotNull() & (city != "Unknown City"))


def paired_hours(devices: DataFrame, raw: DataFrame) -> DataFrame:
    """Each device's hourly mean next to that of its city's stations: device_id, hour, device, reference.

    The city's value is the mean of its stations' hourly means, so a busy
    station weighs no more than others.  Repeated readings count once.
    """
    hour = floor_to_seconds(F.col("recorded_at"), 3_600).alias("hour")
    device_hours = (devices.where(_usable("pm25")).select(*DEVICE_KEY_COLUMNS).distinct()
                    .groupBy("device_id", "city", hour).agg(F.avg("pm25").alias("device")))
    station_hours = (raw.where((F.col("pollutant_type") == SCORED_POLLUTANT) & _usable("pollutant_value"))
                     .select(*RAW_KEY_COLUMNS).distinct()
                     .groupBy("location_id", "city", hour).agg(F.avg("pollutant_value").alias("station")))
    city_hours = station_hours.groupBy("city", "hour").agg(F.avg("station").alias("reference"))
    return device_hours.join(city_hours, ["city", "hour"]).select("device_id", "hour", "device", "reference")


def calibrate_devices(devices: DataFrame, raw: DataFrame) -> DataFrame:
    """Per device: its bias against its city, their correlation, and the line that corrects it.

    ``slope`` and ``intercept`` turn a device value into the city's.  Devices
    without a common hour keep a row.
    """
    device, reference = F.col("device"), F.col("reference")
    compared = paired_hours(devices, raw).groupBy("device_id").agg(
        F.count("*").alias("hours"), F.avg(device - reference).alias("bias"),
        F.covar_pop("device", "reference").alias("covariance"),
        (F.stddev_pop("device") * F.stddev_pop("reference")).alias("spread"),
        F.regr_slope(reference, device).alias("slope"), F.regr_intercept(reference, device).alias("intercept"),
        (F.min("device") < F.max("device")).alias("device_varies"),
        (F.min("reference") < F.max("reference")).alias("city_varies"))
    fitted = (F.col("hours") >= LEAST_HOURS) & F.col("device_varies")
    return devices.select("device_id").distinct().join(compared, "device_id", "left").select(
        "device_id", F.coalesce("hours", F.lit(0)).alias("paired_hours"), "bias",
        F.when(fitted & F.col("city_varies"), F.try_divide("covariance", "spread")).alias("correlation"),
        F.when(fitted, F.col("slope")).alias("slope"), F.when(fitted, F.col("intercept")).alias("intercept"))
