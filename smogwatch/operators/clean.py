"""Cleaning operators: raw and device readings -> scored clean readings.

The raw table is append-only and never deduplicated at ingestion, so the
same measurement can be stored several times (re-fetches, overlapping
history windows, re-sent device rows).  Cleaning removes those copies with
one hash aggregation per source (combined map-side, so copies inside a
task never cross the network), keeps timestamped PM2.5 readings and scores
them.  Unscorable readings stay, with a NULL AQI and risk UNKNOWN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from smogwatch.functions.aqi import aqi_band, band_aqi_value, band_category, band_health_risk
from smogwatch.functions.timefn import MICROS_PER_DAY, shift, timestamp_lit, to_micros, utc_date
from smogwatch.sources.schemas import CLEAN_COLUMNS, RAW_KEY_COLUMNS

# The pollutant the air-quality index is computed from.
SCORED_POLLUTANT = "pm25"
# Columns of a device reading other than its arrival time.
DEVICE_KEY_COLUMNS = ["device_id", "city", "recorded_at", "pm25", "co2_ppm", "latitude", "longitude"]


def score_pm25_readings(raw: DataFrame) -> DataFrame:
    """Every raw PM2.5 row (copies kept) with its AQI, category and health risk.

    The band is looked up once per row; value, category and risk read it.
    """
    pm25 = F.col("pm25")
    banded = raw.where(F.col("pollutant_type") == SCORED_POLLUTANT).select(
        "location_id", "city", "recorded_at", F.col("pollutant_value").alias("pm25"),
        aqi_band(F.col("pollutant_value")).alias("_band"))
    band = F.col("_band")
    return banded.select(
        "location_id", "city", "recorded_at", "pm25", band_aqi_value(band, pm25).alias("aqi_value"),
        band_category(band).alias("aqi_category"), band_health_risk(band).alias("health_risk"))


def score(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``aqi_value`` and ``health_risk`` from ``pm25`` and order the clean columns."""
    pm25 = F.col("pm25")
    band = F.col("_band")
    return readings.withColumn("_band", aqi_band(pm25)).select(
        "city", "recorded_at", band_aqi_value(band, pm25).alias("aqi_value"), "pm25", "co2_ppm",
        band_health_risk(band).alias("health_risk"), "latitude", "longitude", *(keep or []))


def _by_day(rows: DataFrame) -> DataFrame:
    """``rows`` with their UTC ``recorded_date``, rebalanced by day for a partitioned write.

    The rebalance hashes rows by day, and adaptive execution splits a day
    that is larger than the target partition size over several tasks and
    merges small days, so each task writes whole files of few days.
    """
    return rows.withColumn("recorded_date", utc_date(F.col("recorded_at"))).hint("rebalance", "recorded_date")


def raw_clean_rows(raw: DataFrame, by_day: bool = False) -> DataFrame:
    """Distinct timestamped PM2.5 raw readings as unscored clean rows.

    Copies are rows equal in the ten reading columns (``loaded_at`` aside);
    grouping treats NULL as equal to NULL and NaN as equal to NaN.  The
    ``distinct`` combines map-side, so even a reading stored millions of
    times reaches the shuffle once per task.  With ``by_day`` the distinct
    rows keep ``recorded_date`` and are laid out by day for writing.
    """
    readings = raw.where((F.col("pollutant_type") == SCORED_POLLUTANT) & F.col("recorded_at").isNotNull())
    distinct = readings.select(*RAW_KEY_COLUMNS).distinct()
    extra = []
    if by_day:
        distinct = _by_day(distinct)
        extra = ["recorded_date"]
    value = F.col("pollutant_value")
    return distinct.select(
        "city", "recorded_at", F.nanvl(value, F.lit(None).cast("double")).alias("pm25"),
        F.lit(None).cast("double").alias("co2_ppm"), "latitude", "longitude", *extra)


def device_clean_rows(devices: DataFrame, by_day: bool = False) -> DataFrame:
    """Distinct timestamped device readings (re-sends removed) as unscored clean rows."""
    distinct = devices.where(F.col("recorded_at").isNotNull()).select(*DEVICE_KEY_COLUMNS).distinct()
    extra = []
    if by_day:
        distinct = _by_day(distinct)
        extra = ["recorded_date"]
    return distinct.select("city", "recorded_at", "pm25", "co2_ppm", "latitude", "longitude", *extra)


def build_aqi_clean(raw: DataFrame, devices: DataFrame | None = None, by_day: bool = False) -> DataFrame:
    """Scored clean readings from raw readings and, optionally, device readings.

    With ``by_day`` the result also has ``recorded_date`` and is laid out for
    a write partitioned by it (see ``_by_day``).
    """
    rows = raw_clean_rows(raw, by_day)
    if devices is not None:
        rows = rows.unionByName(device_clean_rows(devices, by_day))
    columns = CLEAN_COLUMNS + (["recorded_date"] if by_day else [])
    return score(rows, keep=["recorded_date"] if by_day else []).select(*columns)


def with_recorded_date(clean: DataFrame) -> DataFrame:
    """``clean`` plus its UTC day, the partition column of the stored clean table."""
    return clean.withColumn("recorded_date", utc_date(F.col("recorded_at")))


def duplicate_raw_readings(raw: DataFrame) -> DataFrame:
    """Raw readings stored two or more times, with copy count and first/last load time."""
    return (raw.groupBy(*RAW_KEY_COLUMNS)
            .agg(F.count("*").alias("copies"), F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") >= 2)
            .select(*RAW_KEY_COLUMNS, "copies", "first_loaded_at", "last_loaded_at"))


def days_to_refresh(raw: DataFrame, since) -> DataFrame:
    """City-days touched by PM2.5 rows loaded after ``since``, with how many arrived late.

    A row is late when it was loaded more than 24 hours after it was recorded.
    """
    recorded, loaded = F.col("recorded_at"), F.col("loaded_at")
    fresh = raw.where((loaded > timestamp_lit(since)) & (F.col("pollutant_type") == SCORED_POLLUTANT)
                      & recorded.isNotNull())
    if "load_date" in raw.columns:
        first_day = F.date_from_unix_date(F.lit(to_micros(since) // MICROS_PER_DAY))
        fresh = fresh.where(F.col("load_date") >= first_day)
    late = loaded > shift(recorded, MICROS_PER_DAY)
    return (fresh.groupBy("city", utc_date(recorded).alias("report_date"))
            .agg(F.count("*").alias("new_rows"), F.count_if(late).alias("late_rows")))
