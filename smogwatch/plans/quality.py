"""Data-quality queries over the raw and device reading tables, with DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import calibration, drift, quality as ops
from smogwatch.plans.common import UTC_DATE_SQL, fill
from smogwatch.sources.tables import read_table


def station_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, pollutant and day: stored rows, copies and faulty values."""
    return ops.station_data_quality(read_table(spark, tables_dir, "raw_readings"))


STATION_DATA_QUALITY_SQL = f"""
WITH per_reading AS (
  SELECT location_id, station_name, city, country_code, latitude, longitude, pollutant_type,
         pollutant_value AS v, unit, recorded_at, count(*) AS n,
         count(*) FILTER (WHERE loaded_at > recorded_at + INTERVAL 24 HOURS) AS late
  FROM raw_readings
  GROUP BY location_id, station_name, city, country_code, latitude, longitude, pollutant_type,
           pollutant_value, unit, recorded_at)
SELECT location_id, pollutant_type, {fill(UTC_DATE_SQL, 'recorded_at')} AS report_date,
       sum(n)::BIGINT AS stored_rows, count(*) AS distinct_readings, (sum(n) - count(*))::BIGINT AS copies,
       coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS null_values,
       coalesce(sum(n) FILTER (WHERE isnan(v)), 0)::BIGINT AS nan_values,
       coalesce(sum(n) FILTER (WHERE v = -999), 0)::BIGINT AS sentinel_values,
       coalesce(sum(n) FILTER (WHERE NOT isnan(v) AND v < 0 AND v <> -999), 0)::BIGINT AS negative_values,
       coalesce(sum(n) FILTER (WHERE NOT isnan(v) AND v > 500.4::DOUBLE), 0)::BIGINT AS above_scale_values,
       coalesce(sum(n) FILTER (WHERE pollutant_type = 'pm25' AND NOT isnan(v) AND v >= 0 AND v <= 500.4::DOUBLE
           AND NOT ((v >= 0.0::DOUBLE AND v <= 12.0::DOUBLE) OR (v >= 12.1::DOUBLE AND v <= 35.4::DOUBLE)
                 OR (v >= 35.5::DOUBLE AND v <= 55.4::DOUBLE) OR (v >= 55.5::DOUBLE AND v <= 150.4::DOUBLE)
                 OR (v >= 150.5::DOUBLE AND v <= 250.4::DOUBLE) OR (v >= 250.5::DOUBLE AND v <= 500.4::DOUBLE))),
           0)::BIGINT AS band_gap_values,
       sum(late)::BIGINT AS late_rows
FROM per_reading
GROUP BY 1, 2, 3
"""


def device_fault_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: readings, re-sends, sensor faults and delivery delay."""
    return ops.device_fault_report(read_table(spark, tables_dir, "device_readings"))


DEVICE_FAULT_REPORT_SQL = f"""
WITH per_reading AS (
  SELECT device_id, city, recorded_at, pm25, co2_ppm, latitude, longitude, count(*) AS n,
         min(epoch_us(received_at) - epoch_us(recorded_at)) AS delay
  FROM device_readings
  GROUP BY device_id, city, recorded_at, pm25, co2_ppm, latitude, longitude)
SELECT device_id, {fill(UTC_DATE_SQL, 'recorded_at')} AS report_date,
       sum(n)::BIGINT AS stored_rows, count(*) AS distinct_readings, (sum(n) - count(*))::BIGINT AS resent_rows,
       count(*) FILTER (WHERE co2_ppm = -1) AS co2_faults,
       count(*) FILTER (WHERE pm25 IS NULL OR isnan(pm25)) AS missing_pm25,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_position,
       count(*) FILTER (WHERE delay > 3600000000) AS late_readings,
       max(delay) / 1000000.0 AS max_delay_seconds
FROM per_reading
GROUP BY 1, 2
"""


def station_uptime(spark: SparkSession, tables_dir: str, slot_minutes: int = ops.SLOT_MINUTES) -> DataFrame:
    """Per station, pollutant and day: filled 15-minute slots, uptime and longest silence."""
    return ops.station_uptime(read_table(spark, tables_dir, "raw_readings"), slot_minutes)


STATION_UPTIME_SQL = f"""
WITH slots AS (
  SELECT DISTINCT location_id, pollutant_type, {fill(UTC_DATE_SQL, 'recorded_at')} AS report_date,
         to_timestamp((epoch_us(recorded_at) // 900000000) * 900) AS slot
  FROM raw_readings WHERE recorded_at IS NOT NULL),
minutes AS (
  SELECT *, (epoch_us(slot) - epoch_us(CAST(report_date AS TIMESTAMP))) / 60000000.0 AS minute
  FROM slots),
gaps AS (
  SELECT *, minute - coalesce(lag(minute) OVER (PARTITION BY location_id, pollutant_type, report_date
                                                ORDER BY slot) + 15, 0.0) AS before
  FROM minutes),
found AS (
  SELECT location_id, pollutant_type, report_date, count(*) AS filled,
         greatest(max(before), 1440.0 - (max(minute) + 15)) AS gap
  FROM gaps GROUP BY ALL),
days AS (
  SELECT location_id, pollutant_type, CAST(unnest(generate_series(
           CAST(min(report_date) AS TIMESTAMP), (SELECT CAST(max(report_date) AS TIMESTAMP) FROM slots),
           INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM slots GROUP BY location_id, pollutant_type)
SELECT location_id, pollutant_type, report_date, coalesce(filled, 0) AS filled_slots, 96 AS expected_slots,
       coalesce(filled, 0) / 96.0 AS uptime, coalesce(gap, 1440.0) AS longest_gap_minutes
FROM days LEFT JOIN found USING (location_id, pollutant_type, report_date)
"""


def calibrate_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias and correction line of every low-cost device against its city's stations."""
    return calibration.calibrate_devices(read_table(spark, tables_dir, "device_readings"),
                                         read_table(spark, tables_dir, "raw_readings"))


CALIBRATE_DEVICES_SQL = """
WITH device_hours AS (
  SELECT device_id, city, epoch_us(recorded_at) // 3600000000 AS hour, avg(pm25) AS device
  FROM (SELECT DISTINCT device_id, city, recorded_at, pm25, co2_ppm, latitude, longitude FROM device_readings)
  WHERE pm25 BETWEEN 0 AND 500.4 AND recorded_at IS NOT NULL AND city <> 'Unknown City'
  GROUP BY ALL),
station_hours AS (
  SELECT location_id, city, epoch_us(recorded_at) // 3600000000 AS hour, avg(pollutant_value) AS station
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_readings WHERE pollutant_type = 'pm25')
  WHERE pollutant_value BETWEEN 0 AND 500.4 AND recorded_at IS NOT NULL AND city <> 'Unknown City'
  GROUP BY ALL),
city_hours AS (SELECT city, hour, avg(station) AS reference FROM station_hours GROUP BY ALL),
compared AS (
  SELECT device_id, count(*) AS hours, avg(device - reference) AS bias, corr(device, reference) AS correlation,
         regr_slope(reference, device) AS slope, regr_intercept(reference, device) AS intercept,
         count(*) >= 3 AND min(device) < max(device) AS fitted, min(reference) < max(reference) AS city_varies
  FROM device_hours JOIN city_hours USING (city, hour) GROUP BY device_id)
SELECT device_id, coalesce(hours, 0) AS paired_hours, bias,
       CASE WHEN fitted AND city_varies THEN correlation END AS correlation,
       CASE WHEN fitted THEN slope END AS slope, CASE WHEN fitted THEN intercept END AS intercept
FROM (SELECT DISTINCT device_id FROM device_readings) LEFT JOIN compared USING (device_id)
"""


def device_drift_changes(spark: SparkSession, tables_dir: str, penalty: float = drift.DRIFT_PENALTY) -> DataFrame:
    """Periods of steady bias of every low-cost device, to show when it drifted."""
    return drift.device_drift_changes(read_table(spark, tables_dir, "device_readings"),
                                      read_table(spark, tables_dir, "raw_readings"), penalty)
