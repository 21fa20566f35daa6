"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

Runs over the sf0.01 tables and over the small tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir
from smogwatch.plans import cleaning, forecasting, ingest, live, quality, scheduled, stations, streams, summary

CASES = {
    "recent_clean_readings": (live.recent_clean_readings, live.RECENT_CLEAN_READINGS_SQL),
    "aqi_trend": (live.aqi_trend, live.AQI_TREND_SQL),
    "aqi_trend_full_history": (live.aqi_trend_full_history, live.AQI_TREND_FULL_HISTORY_SQL),
    "active_cities": (live.active_cities, live.ACTIVE_CITIES_SQL),
    "latest_per_city": (live.latest_per_city, live.LATEST_PER_CITY_SQL),
    "live_alerts": (live.live_alerts, live.LIVE_ALERTS_SQL),
    "city_positions": (live.city_positions, live.CITY_POSITIONS_SQL),
    "live_map_markers": (live.live_map_markers, live.LIVE_MAP_MARKERS_SQL),
    "risk_colors": (live.risk_colors, live.RISK_COLORS_SQL),
    "aqi_colors": (live.aqi_colors, live.AQI_COLORS_SQL),
    "build_city_daily": (summary.build_city_daily, summary.BUILD_CITY_DAILY_SQL),
    "current_city_daily": (summary.current_city_daily, summary.CURRENT_CITY_DAILY_SQL),
    "city_daily_snapshot": (summary.city_daily_snapshot, summary.CITY_DAILY_SNAPSHOT_SQL),
    "dashboard_kpis": (summary.dashboard_kpis, summary.DASHBOARD_KPIS_SQL),
    "highest_aqi_city_day": (summary.highest_aqi_city_day, summary.HIGHEST_AQI_CITY_DAY_SQL),
    "total_readings": (summary.total_readings, summary.TOTAL_READINGS_SQL),
    "pct_critical_readings": (summary.pct_critical_readings, summary.PCT_CRITICAL_READINGS_SQL),
    "data_as_of": (summary.data_as_of, summary.DATA_AS_OF_SQL),
    "city_aqi_livability": (summary.city_aqi_livability, summary.CITY_AQI_LIVABILITY_SQL),
    "score_pm25_readings": (cleaning.score_pm25_readings, cleaning.SCORE_PM25_READINGS_SQL),
    "build_aqi_clean": (cleaning.build_aqi_clean, cleaning.BUILD_AQI_CLEAN_SQL),
    "duplicate_raw_readings": (cleaning.duplicate_raw_readings, cleaning.DUPLICATE_RAW_READINGS_SQL),
    "days_to_refresh": (cleaning.days_to_refresh, cleaning.DAYS_TO_REFRESH_SQL),
    "latest_entries": (ingest.latest_entries, ingest.LATEST_ENTRIES_SQL),
    "sensor_entries": (ingest.sensor_entries, ingest.SENSOR_ENTRIES_SQL),
    "measurement_entries": (ingest.measurement_entries, ingest.MEASUREMENT_ENTRIES_SQL),
    "history_window_measurements": (ingest.history_window_measurements, ingest.HISTORY_WINDOW_MEASUREMENTS_SQL),
    "station_directory": (ingest.station_directory, ingest.STATION_DIRECTORY_SQL),
    "pm_sensor_entries": (ingest.pm_sensor_entries, ingest.PM_SENSOR_ENTRIES_SQL),
    "latest_raw_rows": (ingest.latest_raw_rows, ingest.LATEST_RAW_ROWS_SQL),
    "history_raw_rows": (ingest.history_raw_rows, ingest.HISTORY_RAW_ROWS_SQL),
    "ingest_raw_readings": (ingest.ingest_raw_readings, ingest.INGEST_RAW_READINGS_SQL),
    "crawl_page_coverage": (ingest.crawl_page_coverage, ingest.CRAWL_PAGE_COVERAGE_SQL),
    "crawl_locations": (ingest.crawl_locations, ingest.CRAWL_LOCATIONS_SQL),
    "payload_quality_report": (ingest.payload_quality_report, ingest.PAYLOAD_QUALITY_REPORT_SQL),
    "quarantine_bad_payloads": (ingest.quarantine_bad_payloads, ingest.QUARANTINE_BAD_PAYLOADS_SQL),
    "forecast_eligibility": (forecasting.forecast_eligibility, forecasting.FORECAST_ELIGIBILITY_SQL),
    "city_series": (forecasting.city_series, forecasting.CITY_SERIES_SQL),
    "forecast_grid": (forecasting.forecast_grid, forecasting.FORECAST_GRID_SQL),
    "forecast_aqi_linear": (forecasting.forecast_aqi_linear, forecasting.FORECAST_AQI_LINEAR_SQL),
    "station_data_quality": (quality.station_data_quality, quality.STATION_DATA_QUALITY_SQL),
    "device_fault_report": (quality.device_fault_report, quality.DEVICE_FAULT_REPORT_SQL),
    "station_uptime": (quality.station_uptime, quality.STATION_UPTIME_SQL),
    "calibrate_devices": (quality.calibrate_devices, quality.CALIBRATE_DEVICES_SQL),
    "recover_lost_readings": (ingest.recover_lost_readings, ingest.RECOVER_LOST_READINGS_SQL),
    "scheduled_etl_run": (scheduled.scheduled_etl_run, scheduled.SCHEDULED_ETL_RUN_SQL),
    "readings_with_station_history": (
        stations.readings_with_station_history, stations.READINGS_WITH_STATION_HISTORY_SQL),
    "device_station_pairs": (stations.device_station_pairs, stations.DEVICE_STATION_PAIRS_SQL),
    "stream_silent_stations": (streams.stream_silent_stations, streams.STREAM_SILENT_STATIONS_SQL),
    "station_spikes": (stations.station_spikes, stations.STATION_SPIKES_SQL),
    "fine_particle_share": (stations.fine_particle_share, stations.FINE_PARTICLE_SHARE_SQL),
    "pollution_surface": (stations.pollution_surface, stations.POLLUTION_SURFACE_SQL),
    "daily_weekly_cycle": (summary.daily_weekly_cycle, summary.DAILY_WEEKLY_CYCLE_SQL),
    "smog_travel": (summary.smog_travel, summary.SMOG_TRAVEL_SQL),
    "city_daily_drift": (summary.city_daily_drift, summary.CITY_DAILY_DRIFT_SQL),
}

FOLDERS = ("sf0.01", "odd")
_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duckdb_connection(tables_dir(folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    df = query(spark, tables_dir(folder))
    columns, expected = duck_rows(_con(folder), sql)
    assert df.columns == columns, f"{name}: columns {df.columns} != {columns}"
    assert_same_rows(spark_rows(df), expected, f"{name}@{folder}")
