"""Station queries: their history, partners of devices, faults and particle sizes, with DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import pairs, percentiles, spikes, station_history as history_ops, surface
from smogwatch.plans.common import UTC_DATE_SQL, fill
from smogwatch.plans.ingest import LOCATIONS_CTE
from smogwatch.session import run_dir
from smogwatch.sources.tables import read_table, write_partitioned


def readings_with_station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every station's history, and give each raw reading what held when it was recorded."""
    path = run_dir(spark, "station_history")
    history = history_ops.station_history(read_table(spark, tables_dir, "location_pages"))
    history.write.parquet(path)
    return history_ops.with_station_history(read_table(spark, tables_dir, "raw_readings"),
                                            spark.read.schema(history.schema).parquet(path))


READINGS_WITH_STATION_HISTORY_SQL = f"""
WITH {LOCATIONS_CTE},
versions AS (
  SELECT * FROM locations WHERE location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, fetched_at
                             ORDER BY crawl_id DESC, page DESC, position DESC) = 1),
first_listing AS (SELECT location_id, min(fetched_at) AS first_at FROM versions GROUP BY location_id),
timed AS (
  SELECT r.*, CASE WHEN r.recorded_at IS NOT NULL THEN greatest(r.recorded_at, f.first_at) END AS asked_at
  FROM raw_readings r LEFT JOIN first_listing f USING (location_id))
SELECT t.location_id, CASE WHEN v.fetched_at IS NULL THEN t.station_name ELSE v.station_name END AS station_name,
       CASE WHEN v.fetched_at IS NULL THEN t.city ELSE v.city END AS city, country_code,
       CASE WHEN v.fetched_at IS NULL THEN t.latitude ELSE v.latitude END AS latitude,
       CASE WHEN v.fetched_at IS NULL THEN t.longitude ELSE v.longitude END AS longitude,
       pollutant_type, pollutant_value, unit, recorded_at, loaded_at, v.fetched_at AS listed_at
FROM timed t ASOF LEFT JOIN versions v ON t.location_id = v.location_id AND t.asked_at >= v.fetched_at
"""


def device_station_pairs(spark: SparkSession, tables_dir: str, max_age="6 hours") -> DataFrame:
    """Every device reading beside the last station reading of its city before it."""
    return pairs.device_station_pairs(read_table(spark, tables_dir, "device_readings"),
                                      read_table(spark, tables_dir, "raw_readings"), max_age)


DEVICE_STATION_PAIRS_SQL = """
WITH stations AS (
  SELECT city, recorded_at, location_id, pollutant_value FROM raw_readings
  WHERE pollutant_type = 'pm25' AND pollutant_value BETWEEN 0 AND 500.4 AND recorded_at IS NOT NULL
        AND city <> 'Unknown City'
  QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY location_id, pollutant_value DESC) = 1),
devices AS (SELECT DISTINCT * EXCLUDE (received_at) FROM device_readings),
paired AS (
  SELECT d.device_id, d.city, d.recorded_at, d.pm25, s.location_id, s.recorded_at AS station_at, s.pollutant_value,
         s.recorded_at >= d.recorded_at - INTERVAL 6 HOURS AS near
  FROM devices d ASOF LEFT JOIN stations s ON d.city = s.city AND d.recorded_at >= s.recorded_at)
SELECT device_id, city, recorded_at, pm25, CASE WHEN near THEN location_id END AS location_id,
       CASE WHEN near THEN station_at END AS station_recorded_at, CASE WHEN near THEN pollutant_value END AS station_pm25
FROM paired
"""


def aqi_percentiles(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                    last_day: str | None = None) -> DataFrame:
    """Write one small summary per city and day, and answer a period of days from them."""
    path = run_dir(spark, "aqi_summaries")
    summaries = percentiles.daily_summaries(read_table(spark, tables_dir, "aqi_clean"))
    write_partitioned(summaries, path, "report_date")
    return percentiles.city_percentiles(spark.read.schema(summaries.schema).parquet(path), first_day, last_day)


def station_spikes(spark: SparkSession, tables_dir: str, window="3 hours", factor: float = 10,
                   min_readings: int = 5) -> DataFrame:
    """Single station readings far off those around them in time."""
    return spikes.station_spikes(read_table(spark, tables_dir, "raw_readings"), window, factor, min_readings)


STATION_SPIKES_SQL = """
WITH readings AS (
  SELECT DISTINCT location_id, pollutant_type, recorded_at, pollutant_value FROM raw_readings
  WHERE recorded_at IS NOT NULL AND pollutant_value >= 0 AND isfinite(pollutant_value)),
surrounded AS (
  SELECT *, list(pollutant_value) OVER (
           PARTITION BY location_id, pollutant_type ORDER BY recorded_at
           RANGE BETWEEN INTERVAL 3 HOURS PRECEDING AND INTERVAL 3 HOURS FOLLOWING) AS around
  FROM readings),
middle AS (SELECT *, list_aggregate(around, 'median') AS usual_value FROM surrounded WHERE len(around) >= 5),
spread AS (SELECT *, list_aggregate(list_transform(around, lambda v: abs(v - usual_value)), 'median') AS spread FROM middle)
SELECT location_id, pollutant_type, recorded_at, pollutant_value, usual_value, len(around) AS surrounding_readings
FROM spread WHERE abs(pollutant_value - usual_value) > 10 * spread + 0.000001
"""


def fine_particle_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each city's daily PM10 is fine PM2.5."""
    return spikes.fine_particle_share(read_table(spark, tables_dir, "raw_readings"))


FINE_PARTICLE_SHARE_SQL = f"""
WITH hours AS (
  SELECT location_id, city, time_bucket(INTERVAL 1 HOUR, recorded_at) AS hour,
         avg(pollutant_value) FILTER (WHERE pollutant_type = 'pm25') AS pm25,
         avg(pollutant_value) FILTER (WHERE pollutant_type = 'pm10') AS pm10
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_readings)
  WHERE pollutant_type IN ('pm25', 'pm10') AND recorded_at IS NOT NULL AND pollutant_value >= 0
        AND isfinite(pollutant_value)
  GROUP BY ALL)
SELECT city, {fill(UTC_DATE_SQL, 'hour')} AS report_date, count(*) AS station_hours, avg(pm25) AS pm25,
       avg(pm10) AS pm10, avg(pm25) / nullif(avg(pm10), 0) AS fine_share
FROM hours WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL GROUP BY ALL
"""


def pollution_surface(spark: SparkSession, tables_dir: str, step: float = surface.GRID_STEP,
                      max_km: float = surface.REACH_KM) -> DataFrame:
    """Hourly PM2.5 between the stations, on a grid over every area with a station nearby."""
    return surface.pollution_surface(read_table(spark, tables_dir, "raw_readings"), step, max_km)


POLLUTION_SURFACE_SQL = """
WITH place_hours AS (
  SELECT latitude AS lat, longitude AS lon, time_bucket(INTERVAL 1 HOUR, recorded_at) AS hour,
         avg(pollutant_value) AS value
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_readings)
  WHERE pollutant_type = 'pm25' AND pollutant_value BETWEEN 0 AND 500.4 AND recorded_at IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY ALL),
grid_rows AS (SELECT unnest(range(-720, 721)) * 0.125::DOUBLE AS latitude),
grid_columns AS (SELECT unnest(range(-1440, 1440)) * 0.125::DOUBLE AS longitude),
near AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1.0, sin(radians(latitude - lat) / 2) ** 2
              + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2))) AS km
  FROM (SELECT DISTINCT lat, lon FROM place_hours) JOIN grid_rows ON abs(latitude - lat) < 0.25
       CROSS JOIN grid_columns)
SELECT hour, latitude, longitude,
       coalesce(avg(value) FILTER (WHERE km < 1e-9),
                sum(value / (km * km)) FILTER (WHERE km >= 1e-9) / sum(1 / (km * km)) FILTER (WHERE km >= 1e-9)) AS pm25,
       count(*) AS places
FROM place_hours JOIN near USING (lat, lon) WHERE km <= 25 GROUP BY ALL
"""
