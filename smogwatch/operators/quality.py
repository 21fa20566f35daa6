"""Data-quality reports over the raw and device reading tables.

The value and fault reports are two-level aggregations: readings are first
grouped by their full key (which removes copies and is spread by time, so a
busy station is split over many tasks), then folded per station or device
and UTC day with map-side partial aggregates.  The uptime report reduces
readings to distinct time slots before its per-day window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.aqi import OUTSIDE, aqi_band
from smogwatch.functions.timefn import MICROS_PER_DAY, MICROS_PER_HOUR, floor_to_seconds, shift, utc_date
from smogwatch.sources.schemas import RAW_KEY_COLUMNS

# Value the API uses for a missing measurement.
SENTINEL_VALUE = -999.0
# Largest PM2.5 value the AQI scale covers.
SCALE_TOP = 500.4
# A device reading arriving more than this after it was recorded is late.
DEVICE_LATE_AFTER_HOURS = 1
# The value a device reports for a failed CO2 sensor.
CO2_FAULT_VALUE = -1.0
# A raw reading loaded more than this after it was recorded is late.
RAW_LATE_AFTER_HOURS = 24


def station_data_quality(raw: DataFrame) -> DataFrame:
    """Per station, pollutant and UTC day of recording: stored rows, copies and faulty values.

    ``copies`` counts stored rows beyond the first of each distinct reading;
    ``band_gap_values`` counts PM2.5 values between two AQI bands (such as
    12.05), which score as UNKNOWN.  Rows without a time form their own day (NULL).
    """
    value = F.col("pollutant_value")
    late = F.col("loaded_at") > shift(F.col("recorded_at"), RAW_LATE_AFTER_HOURS * MICROS_PER_HOUR)
    per_reading = raw.groupBy(*RAW_KEY_COLUMNS).agg(
        F.count("*").alias("stored"), F.count_if(late).alias("late"))
    in_scale = ~F.isnan(value) & (value >= 0) & (value <= SCALE_TOP)
    gap = (F.col("pollutant_type") == "pm25") & in_scale & (aqi_band(value) == OUTSIDE)
    n = F.col("stored")
    return per_reading.groupBy(
        "location_id", "pollutant_type", utc_date(F.col("recorded_at")).alias("report_date")
    ).agg(
        F.sum(n).alias("stored_rows"),
        F.count("*").alias("distinct_readings"),
        (F.sum(n) - F.count("*")).alias("copies"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.isnan(value), n).otherwise(0)).alias("nan_values"),
        F.sum(F.when(value == SENTINEL_VALUE, n).otherwise(0)).alias("sentinel_values"),
        F.sum(F.when(~F.isnan(value) & (value < 0) & (value != SENTINEL_VALUE), n).otherwise(0))
        .alias("negative_values"),
        F.sum(F.when(~F.isnan(value) & (value > SCALE_TOP), n).otherwise(0)).alias("above_scale_values"),
        F.sum(F.when(gap, n).otherwise(0)).alias("band_gap_values"),
        F.sum("late").alias("late_rows"),
    ).select("location_id", "pollutant_type", "report_date", "stored_rows", "distinct_readings", "copies",
             "null_values", "nan_values", "sentinel_values", "negative_values", "above_scale_values",
             "band_gap_values", "late_rows")


DEVICE_READING_COLUMNS = ["device_id", "city", "recorded_at", "pm25", "co2_ppm", "latitude", "longitude"]


def device_fault_report(devices: DataFrame) -> DataFrame:
    """Per device and UTC day of recording: readings, re-sends, sensor faults and delivery delay.

    A re-send is a stored row beyond the first of a distinct reading; delay
    is measured from recording to the first arrival of each reading.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("recorded_at")
    per_reading = devices.groupBy(*DEVICE_READING_COLUMNS).agg(
        F.count("*").alias("stored"), F.min(delay).alias("delay"))
    late = F.col("delay") > F.lit(DEVICE_LATE_AFTER_HOURS * MICROS_PER_HOUR)
    return per_reading.groupBy("device_id", utc_date(F.col("recorded_at")).alias("report_date")).agg(
        F.sum("stored").alias("stored_rows"),
        F.count("*").alias("distinct_readings"),
        (F.sum("stored") - F.count("*")).alias("resent_rows"),
        F.count_if(F.col("co2_ppm") == CO2_FAULT_VALUE).alias("co2_faults"),
        F.count_if(F.col("pm25").isNull() | F.isnan("pm25")).alias("missing_pm25"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_position"),
        F.count_if(late).alias("late_readings"),
        (F.max("delay") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


# Reading slots of a station's day, in minutes.
SLOT_MINUTES = 15
MINUTES_PER_DAY = 24 * 60


def station_uptime(raw: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per station, pollutant and UTC day: reading slots filled, uptime share and longest silence.

    A slot is a ``slot_minutes`` interval of the day; it is filled when the
    station stored any reading recorded in it.  ``longest_gap_minutes`` is
    the longest stretch of the day without a filled slot, the day's start
    and end included.  The window below sees distinct slots only, at most
    one day's worth per station, however many readings the station stores.
    Days without any reading, from a station's first day to the table's last,
    have no filled slot and a gap of the whole day.
    """
    recorded = F.col("recorded_at")
    slots = raw.where(recorded.isNotNull()).select(
        "location_id", "pollutant_type", utc_date(recorded).alias("report_date"),
        floor_to_seconds(recorded, slot_minutes * 60).alias("slot")).distinct()
    day = Window.partitionBy("location_id", "pollutant_type", "report_date").orderBy("slot")
    day_start = F.unix_date("report_date").cast("long") * F.lit(MICROS_PER_DAY)
    minute_of_day = (F.unix_micros("slot") - day_start) / F.lit(60e6)
    start = minute_of_day
    previous_end = F.lag(minute_of_day).over(day) + F.lit(slot_minutes)
    before = start - F.coalesce(previous_end, F.lit(0.0))
    with_gaps = slots.withColumn("_minute", minute_of_day).withColumn("_before", before)
    per_day = with_gaps.groupBy("location_id", "pollutant_type", "report_date").agg(
        F.count("*").alias("filled_slots"),
        F.max("_before").alias("_inner_gap"),
        F.max("_minute").alias("_last"))
    expected = MINUTES_PER_DAY // slot_minutes
    tail = F.lit(float(MINUTES_PER_DAY)) - (F.col("_last") + F.lit(slot_minutes))
    keys = ["location_id", "pollutant_type", "report_date"]
    last_day = slots.agg(F.max("report_date")).first()[0]
    every_day = slots.groupBy("location_id", "pollutant_type").agg(
        F.min("report_date").alias("first_day")).select(
        "location_id", "pollutant_type",
        F.explode(F.sequence("first_day", F.lit(last_day).cast("date"))).alias("report_date"))
    found = per_day.withColumn("_gap", F.greatest(F.col("_inner_gap"), tail))
    same_day = [F.col(f"d.{key}").eqNullSafe(F.col(f"f.{key}")) for key in keys]
    per_day = every_day.alias("d").join(found.alias("f"), same_day, "left").select(
        *(f"d.{key}" for key in keys), F.coalesce("filled_slots", F.lit(0)).alias("filled_slots"),
        F.coalesce("_gap", F.lit(float(MINUTES_PER_DAY))).alias("longest_gap_minutes"))
    return per_day.select(
        *keys, "filled_slots",
        F.lit(expected).alias("expected_slots"),
        (F.col("filled_slots") / F.lit(float(expected))).alias("uptime"),
        "longest_gap_minutes")
