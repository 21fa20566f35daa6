"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so a missing
optional column reads as typed NULLs and a type drift fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed API responses: the request key, the fetch time, the HTTP status and
# the unparsed JSON body.
LOCATION_PAGES = _schema(
    ("crawl_id", LongType()), ("page", IntegerType()), ("country_id", StringType()),
    ("fetched_at", TimestampType()), ("http_status", IntegerType()), ("body", StringType()),
)
LATEST_PAGES = _schema(
    ("response_id", LongType()), ("location_id", LongType()), ("fetched_at", TimestampType()),
    ("http_status", IntegerType()), ("body", StringType()),
)
SENSOR_PAGES = LATEST_PAGES
MEASUREMENT_PAGES = _schema(
    ("response_id", LongType()), ("sensor_id", LongType()), ("date_from", StringType()),
    ("date_to", StringType()), ("fetched_at", TimestampType()), ("http_status", IntegerType()),
    ("body", StringType()),
)

# The flat raw readings table: one pollutant measurement per row.
RAW_COLUMNS = (
    ("location_id", LongType()), ("station_name", StringType()), ("city", StringType()),
    ("country_code", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("pollutant_type", StringType()), ("pollutant_value", DoubleType()), ("unit", StringType()),
    ("recorded_at", TimestampType()),
)
RAW_READINGS = _schema(*RAW_COLUMNS, ("loaded_at", TimestampType()))

# Low-cost device readings that carry CO2 next to PM2.5.
DEVICE_READINGS = _schema(
    ("device_id", LongType()), ("city", StringType()), ("recorded_at", TimestampType()),
    ("pm25", DoubleType()), ("co2_ppm", DoubleType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("received_at", TimestampType()),
)

# Clean, scored readings: the dashboard's reading table.
AQI_CLEAN = _schema(
    ("city", StringType()), ("recorded_at", TimestampType()), ("aqi_value", DoubleType()),
    ("pm25", DoubleType()), ("co2_ppm", DoubleType()), ("health_risk", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
)

# One summary row per city and day.
CITY_DAILY = _schema(
    ("city", StringType()), ("report_date", DateType()), ("avg_aqi", DoubleType()),
    ("max_aqi", DoubleType()), ("min_aqi", DoubleType()), ("avg_pm25", DoubleType()),
    ("avg_co2", DoubleType()), ("dominant_risk", StringType()), ("reading_count", LongType()),
    ("livability_score", DoubleType()), ("health_advisory", StringType()),
    ("created_at", TimestampType()),
)

RAW_OUTPUT = RAW_READINGS
QUARANTINE = _schema(
    ("table_name", StringType()), ("response_id", LongType()), ("position", IntegerType()),
    ("reason", StringType()),
)

TABLES: dict[str, StructType] = {
    "location_pages": LOCATION_PAGES,
    "latest_pages": LATEST_PAGES,
    "sensor_pages": SENSOR_PAGES,
    "measurement_pages": MEASUREMENT_PAGES,
    "raw_readings": RAW_READINGS,
    "device_readings": DEVICE_READINGS,
    "aqi_clean": AQI_CLEAN,
    "city_daily": CITY_DAILY,
}

CLEAN_COLUMNS = [f.name for f in AQI_CLEAN.fields]
CITY_DAILY_COLUMNS = [f.name for f in CITY_DAILY.fields]
RAW_KEY_COLUMNS = [name for name, _ in RAW_COLUMNS]
RAW_OUTPUT_COLUMNS = [f.name for f in RAW_READINGS.fields]

