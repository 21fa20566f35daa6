"""Cleaning queries: scoring raw readings, building the clean table, raw-table audits.

``build_aqi_clean`` writes the clean readings table partitioned by UTC day
(``recorded_date``) so that the dashboard's time filters prune whole days.
The ``*_SQL`` constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import clean as ops
from smogwatch.plans.common import (
    AQI_CATEGORY_SQL, AQI_VALUE_SQL, HEALTH_RISK_SQL, UTC_DATE_SQL, fill,
)
from smogwatch.session import run_dir
from smogwatch.sources.schemas import AQI_CLEAN, CLEAN_COLUMNS
from smogwatch.sources.tables import read_partitioned, read_table, write_partitioned

DEFAULT_REFRESH_SINCE = "2025-05-01 00:00:00"


def score_pm25_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw PM2.5 reading with its AQI, category and health risk."""
    return ops.score_pm25_readings(read_table(spark, tables_dir, "raw_readings"))


SCORE_PM25_READINGS_SQL = f"""
SELECT location_id, city, recorded_at, pollutant_value AS pm25,
       {fill(AQI_VALUE_SQL, 'pollutant_value')} AS aqi_value,
       {fill(AQI_CATEGORY_SQL, 'pollutant_value')} AS aqi_category,
       {fill(HEALTH_RISK_SQL, 'pollutant_value')} AS health_risk
FROM raw_readings WHERE pollutant_type = 'pm25'
"""


def write_clean(clean: DataFrame, path: str) -> None:
    """Write clean readings partitioned by UTC day; a re-run replaces the whole table.

    Rows without ``recorded_date`` get it here and are laid out by day first.
    """
    if "recorded_date" not in clean.columns:
        clean = ops.with_recorded_date(clean).hint("rebalance", "recorded_date")
    write_partitioned(clean, path, "recorded_date")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The eight clean columns of a table written by ``write_clean``."""
    return read_clean_table(spark, path).select(*CLEAN_COLUMNS)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_clean`` with its ``recorded_date`` partition column.

    The dashboard operators accept it directly; their time bounds then prune
    whole day folders.
    """
    return read_partitioned(spark, path, AQI_CLEAN, "recorded_date")


def build_aqi_clean_job(spark: SparkSession, raw: DataFrame, devices: DataFrame | None,
                        output_path: str) -> DataFrame:
    """Clean, score and write the readings; returns the written table."""
    write_clean(ops.build_aqi_clean(raw, devices, by_day=True), output_path)
    return read_clean(spark, output_path)


def build_aqi_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean readings table from raw and device readings into a new folder."""
    raw = read_table(spark, tables_dir, "raw_readings")
    devices = read_table(spark, tables_dir, "device_readings")
    return build_aqi_clean_job(spark, raw, devices, run_dir(spark, "aqi_clean"))


BUILD_AQI_CLEAN_SQL = f"""
WITH r AS (
  SELECT DISTINCT location_id, station_name, city, country_code, latitude, longitude,
         pollutant_type, pollutant_value, unit, recorded_at
  FROM raw_readings WHERE pollutant_type = 'pm25' AND recorded_at IS NOT NULL),
d AS (
  SELECT DISTINCT device_id, city, recorded_at, pm25, co2_ppm, latitude, longitude
  FROM device_readings WHERE recorded_at IS NOT NULL),
u AS (
  SELECT city, recorded_at, CASE WHEN isnan(pollutant_value) THEN NULL ELSE pollutant_value END AS pm25,
         NULL::DOUBLE AS co2_ppm, latitude, longitude FROM r
  UNION ALL
  SELECT city, recorded_at, pm25, co2_ppm, latitude, longitude FROM d)
SELECT city, recorded_at, {fill(AQI_VALUE_SQL, 'pm25')} AS aqi_value, pm25, co2_ppm,
       {fill(HEALTH_RISK_SQL, 'pm25')} AS health_risk, latitude, longitude
FROM u
"""


def duplicate_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings stored more than once, with copy count and load times."""
    return ops.duplicate_raw_readings(read_table(spark, tables_dir, "raw_readings"))


DUPLICATE_RAW_READINGS_SQL = """
SELECT location_id, station_name, city, country_code, latitude, longitude, pollutant_type,
       pollutant_value, unit, recorded_at, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_readings
GROUP BY location_id, station_name, city, country_code, latitude, longitude, pollutant_type,
         pollutant_value, unit, recorded_at
HAVING count(*) >= 2
"""


def days_to_refresh(spark: SparkSession, tables_dir: str, since=DEFAULT_REFRESH_SINCE) -> DataFrame:
    """City-days touched by PM2.5 rows loaded after ``since``, with the late ones counted."""
    return ops.days_to_refresh(read_table(spark, tables_dir, "raw_readings"), since)


DAYS_TO_REFRESH_SQL = f"""
SELECT city, {fill(UTC_DATE_SQL, 'recorded_at')} AS report_date, count(*) AS new_rows,
       count(*) FILTER (WHERE loaded_at > recorded_at + INTERVAL 24 HOURS) AS late_rows
FROM raw_readings
WHERE loaded_at > TIMESTAMPTZ '2025-05-01 00:00:00+00' AND pollutant_type = 'pm25' AND recorded_at IS NOT NULL
GROUP BY 1, 2
"""
