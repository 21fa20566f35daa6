"""The scheduled run: bring the clean readings and the city-day table up to date.

Only the UTC days that newly arrived readings touch are rebuilt, each from all
of its readings, however early they arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from smogwatch.functions.timefn import timestamp_lit, utc_date
from smogwatch.operators.clean import SCORED_POLLUTANT, build_aqi_clean
from smogwatch.operators.daily import build_city_daily, on_days
from smogwatch.plans.cleaning import BUILD_AQI_CLEAN_SQL, DEFAULT_REFRESH_SINCE, read_clean_table
from smogwatch.plans.common import DEFAULT_AS_OF, UTC_DATE_SQL, fill
from smogwatch.plans.summary import BUILD_CITY_DAILY_SQL, read_city_daily, write_city_daily
from smogwatch.session import run_dir
from smogwatch.sources.tables import read_table, write_partitioned


def arrived_days(raw: DataFrame, devices: DataFrame, since) -> list[dt.date]:
    """UTC days that PM2.5 or device readings arrived for after ``since``: a few calendar dates."""
    fresh = raw.where((F.col("pollutant_type") == SCORED_POLLUTANT) & (F.col("loaded_at") > timestamp_lit(since)))
    sent = devices.where(F.col("received_at") > timestamp_lit(since))
    recorded = fresh.select("recorded_at").union(sent.select("recorded_at")).where("recorded_at is not null")
    return [row["day"] for row in recorded.select(utc_date(F.col("recorded_at")).alias("day")).distinct().collect()]


def run_scheduled_etl(spark: SparkSession, raw: DataFrame, devices: DataFrame, clean_path: str,
                      daily_path: str, since, as_of=DEFAULT_AS_OF) -> list[dt.date]:
    """Replace the days touched since the last run in both tables; returns those days.

    Both tables are partitioned by day, and each touched day's partition is
    replaced whole, so running again on the same input changes nothing.
    """
    days = arrived_days(raw, devices, since)
    if days:
        clean = build_aqi_clean(on_days(raw, days), on_days(devices, days), by_day=True)
        write_partitioned(clean, clean_path, "recorded_date", keep_other_partitions=True)
        rebuilt = build_city_daily(on_days(read_clean_table(spark, clean_path), days), as_of)
        write_partitioned(rebuilt.hint("rebalance", "report_date"), daily_path, "report_date",
                          keep_other_partitions=True)
    return days


def scheduled_etl_run(spark: SparkSession, tables_dir: str, since=DEFAULT_REFRESH_SINCE,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish ``city_daily`` to a new folder, then bring it up to date with what arrived after ``since``."""
    folder = run_dir(spark, "scheduled_etl")
    write_city_daily(read_table(spark, tables_dir, "city_daily"), f"{folder}/city_daily")
    run_scheduled_etl(spark, read_table(spark, tables_dir, "raw_readings"),
                      read_table(spark, tables_dir, "device_readings"), f"{folder}/aqi_clean",
                      f"{folder}/city_daily", since, as_of)
    return read_city_daily(spark, f"{folder}/city_daily")


SCHEDULED_ETL_RUN_SQL = f"""
WITH touched AS (
  SELECT {fill(UTC_DATE_SQL, 'recorded_at')} AS day FROM raw_readings
  WHERE pollutant_type = 'pm25' AND loaded_at > TIMESTAMPTZ '2025-05-01 00:00:00+00' AND recorded_at IS NOT NULL
  UNION
  SELECT {fill(UTC_DATE_SQL, 'recorded_at')} FROM device_readings
  WHERE received_at > TIMESTAMPTZ '2025-05-01 00:00:00+00' AND recorded_at IS NOT NULL),
aqi_clean AS ({BUILD_AQI_CLEAN_SQL}),
rebuilt AS ({BUILD_CITY_DAILY_SQL})
SELECT * FROM city_daily WHERE report_date NOT IN (SELECT day FROM touched)
UNION ALL
SELECT * FROM rebuilt WHERE report_date IN (SELECT day FROM touched)
"""
