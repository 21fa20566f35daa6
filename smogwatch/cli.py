"""Command line: run any query over a folder of tables.

    python -m smogwatch list
    python -m smogwatch run aqi_trend --tables /data/airquality --show 20
    python -m smogwatch run build_city_daily --tables /data/airquality --out /data/out/city_daily

``--out`` writes the result as Parquet to a folder that must not exist yet;
without it the first ``--show`` rows are printed.  Queries that take a
dashboard clock accept ``--as-of``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.errors import AnalysisException

from smogwatch.plans import cleaning, forecasting, ingest, live, quality, stations, streams, summary

CATALOG = {
    name: getattr(module, name)
    for module, names in (
        (ingest, ("latest_entries", "sensor_entries", "measurement_entries", "history_window_measurements",
                  "station_directory", "pm_sensor_entries", "latest_raw_rows", "history_raw_rows",
                  "ingest_raw_readings", "crawl_page_coverage", "crawl_locations", "payload_quality_report",
                  "quarantine_bad_payloads")),
        (cleaning, ("score_pm25_readings", "build_aqi_clean", "duplicate_raw_readings", "days_to_refresh")),
        (summary, ("build_city_daily", "current_city_daily", "city_daily_snapshot", "city_daily_drift",
                   "dashboard_kpis", "highest_aqi_city_day", "total_readings", "pct_critical_readings",
                   "data_as_of", "city_aqi_livability", "city_exposure_hours", "pollution_episodes",
                   "daily_weekly_cycle", "smog_travel")),
        (live, ("recent_clean_readings", "aqi_trend", "aqi_trend_full_history", "active_cities",
                "latest_per_city", "live_alerts", "live_map_markers", "city_positions", "risk_colors",
                "aqi_colors")),
        (forecasting, ("forecast_eligibility", "city_series", "forecast_grid", "forecast_aqi_linear",
                       "forecast_aqi", "forecast_interval", "city_forecasts")),
        (quality, ("station_data_quality", "device_fault_report", "station_uptime", "calibrate_devices")),
        (stations, ("readings_with_station_history", "device_station_pairs", "aqi_percentiles", "station_spikes",
                    "fine_particle_share")),
        (streams, ("stream_build_aqi_clean", "stream_ingest_raw_readings", "refresh_city_daily",
                   "stream_aqi_trend", "stream_latest_per_city", "stream_live_alerts",
                   "stream_silent_stations")),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smogwatch", description="Air-quality analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")
    run = commands.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(CATALOG))
    run.add_argument("--tables", required=True, help="folder holding one <name>.parquet per table")
    run.add_argument("--out", help="write the result here as Parquet (a new folder)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--as-of", help="dashboard clock, e.g. '2025-06-01 00:00:00' (UTC)")
    run.add_argument("--master", help="Spark master; default: the environment's")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(CATALOG):
            doc = (inspect.getdoc(CATALOG[name]) or "").splitlines()[0]
            print(f"{name:30s} {doc}")
        return 0

    from smogwatch.session import build_session
    spark = build_session(args.master)
    query = CATALOG[args.query]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(query).parameters:
        kwargs["as_of"] = args.as_of
    result = query(spark, args.tables, **kwargs)
    if args.out:
        try:
            result.write.mode("errorifexists").parquet(args.out)
        except AnalysisException as error:
            print(f"smogwatch: cannot write {args.out}: {error}", file=sys.stderr)
            return 2
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
