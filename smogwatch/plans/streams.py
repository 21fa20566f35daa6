"""Streaming queries over a folder of tables, run until caught up.

Each function starts its Structured Streaming job with an ``availableNow``
trigger over the tables of ``tables_dir`` (read as file streams), writes to
a new folder under the session's shared folder with its own checkpoint,
waits until every available input is processed, and returns the resulting
table as a batch DataFrame.  Stateful streams get one state partition per
core of the session (a run over a folder, not a long-lived deployment,
whose state partition count is chosen for its state size).  The same
``start_*`` functions in ``smogwatch.streaming`` run continuously with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators.recent import RECENT_WINDOW
from smogwatch.plans.cleaning import read_clean
from smogwatch.plans.common import DEFAULT_AS_OF, DEFAULT_AS_OF_SQL
from smogwatch.plans.ingest import read_raw_table
from smogwatch.plans.summary import read_city_daily, write_city_daily
from smogwatch.session import run_dir
from smogwatch.sources.tables import read_table
from smogwatch.streaming import clean_stream, dashboard_stream, ingest_stream, refresh, silence_stream
from smogwatch.streaming.sinks import table_stream_path


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def stream_build_aqi_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw and device readings into a clean table; return the table once caught up."""
    folder = run_dir(spark, "stream_aqi_clean")
    clean_stream.run_clean_stream(
        spark, table_stream_path(tables_dir, "raw_readings"), table_stream_path(tables_dir, "device_readings"),
        f"{folder}/table", f"{folder}/checkpoint", partitions=_cores(spark))
    return read_clean(spark, f"{folder}/table")


def stream_ingest_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed responses into a raw readings table; return the table once caught up."""
    folder = run_dir(spark, "stream_raw_readings")

    def lookups() -> tuple[DataFrame, DataFrame]:
        return ingest_stream.lookups_from_pages(
            read_table(spark, tables_dir, "location_pages"), read_table(spark, tables_dir, "sensor_pages"))

    ingest_stream.run_ingest_stream(
        spark, table_stream_path(tables_dir, "latest_pages"), table_stream_path(tables_dir, "measurement_pages"),
        lookups, f"{folder}/table", f"{folder}/checkpoint", partitions=_cores(spark))
    return read_raw_table(spark, f"{folder}/table")


def refresh_city_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``city_daily`` to a new folder, then refresh the days the clean readings touch."""
    folder = run_dir(spark, "refresh_city_daily")
    gold = f"{folder}/city_daily"
    write_city_daily(read_table(spark, tables_dir, "city_daily"), gold)
    clean = table_stream_path(tables_dir, "aqi_clean")
    refresh.run_refresh_stream(spark, clean, clean, gold, f"{folder}/checkpoint")
    return read_city_daily(spark, gold)


def stream_aqi_trend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW) -> DataFrame:
    """Keep the 10-minute city trend from the clean readings stream; read it at ``as_of``."""
    folder = run_dir(spark, "stream_aqi_trend")
    dashboard_stream.run(dashboard_stream.start_trend_stream(
        spark, table_stream_path(tables_dir, "aqi_clean"), f"{folder}/state", f"{folder}/checkpoint",
        partitions=_cores(spark)))
    return dashboard_stream.read_trend(spark, f"{folder}/state", as_of, window,
                                       read_table(spark, tables_dir, "aqi_clean"))


def stream_latest_per_city(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           window=RECENT_WINDOW) -> DataFrame:
    """Keep each city's newest reading from the clean readings stream; read it at ``as_of``."""
    folder = run_dir(spark, "stream_latest_per_city")
    dashboard_stream.run(dashboard_stream.start_latest_stream(
        spark, table_stream_path(tables_dir, "aqi_clean"), f"{folder}/state", f"{folder}/checkpoint",
        partitions=_cores(spark)))
    return dashboard_stream.read_latest(spark, f"{folder}/state", as_of, window)


def stream_live_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       window=RECENT_WINDOW) -> DataFrame:
    """Keep the 20-row alert feed from the clean readings stream; read it at ``as_of``."""
    folder = run_dir(spark, "stream_live_alerts")
    dashboard_stream.run(dashboard_stream.start_alerts_stream(
        spark, table_stream_path(tables_dir, "aqi_clean"), f"{folder}/state", f"{folder}/checkpoint",
        partitions=_cores(spark)))
    return dashboard_stream.read_alerts(spark, f"{folder}/state", as_of, window)


def stream_silent_stations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, max_age="6 hours") -> DataFrame:
    """Watch the raw readings stream for stations that fall silent; read all silences at ``as_of``."""
    folder = run_dir(spark, "stream_silent_stations")
    dashboard_stream.run(silence_stream.start_silence_stream(
        spark, table_stream_path(tables_dir, "raw_readings"), f"{folder}/silences", f"{folder}/checkpoint", max_age,
        partitions=_cores(spark)))
    return silence_stream.read_silences(spark, f"{folder}/silences", as_of, max_age)


STREAM_SILENT_STATIONS_SQL = f"""
WITH arrivals AS (
  SELECT location_id, loaded_at, max(least(recorded_at, loaded_at)) AS known FROM raw_readings
  WHERE recorded_at IS NOT NULL AND loaded_at <= {DEFAULT_AS_OF_SQL} GROUP BY ALL),
running AS (SELECT *, max(known) OVER (PARTITION BY location_id ORDER BY loaded_at) AS newest FROM arrivals),
states AS (
  SELECT *, greatest(newest + INTERVAL 6 HOURS, loaded_at) AS silent_from,
         newest + INTERVAL 6 HOURS <= loaded_at
           AND coalesce(lag(newest) OVER station + INTERVAL 6 HOURS < loaded_at, false) AS goes_on,
         lead(loaded_at) OVER station AS next_at,
         min(CASE WHEN newest + INTERVAL 6 HOURS > loaded_at THEN loaded_at END) OVER (
           PARTITION BY location_id ORDER BY loaded_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back_at
  FROM running WINDOW station AS (PARTITION BY location_id ORDER BY loaded_at))
SELECT location_id, silent_from, newest AS last_recorded_at, back_at FROM states
WHERE NOT goes_on AND silent_from <= {DEFAULT_AS_OF_SQL} AND (next_at IS NULL OR silent_from < next_at)
"""
