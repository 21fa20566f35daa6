"""Full builds replace their table, silent days are reported, and exposure adds up."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
from pyspark.sql import functions as F

from smogwatch.functions.timefn import parse_iso_instant
from smogwatch.operators.exposure import city_exposure_hours
from smogwatch.operators.forecast import solve_penalised
from smogwatch.operators.quality import station_uptime
from smogwatch.plans.cleaning import read_clean, write_clean
from smogwatch.plans.ingest import quarantine_bad_payloads_job
from smogwatch.plans.summary import build_city_daily_job, read_city_daily
from smogwatch.sources.schemas import AQI_CLEAN, LATEST_PAGES, MEASUREMENT_PAGES, SENSOR_PAGES
from smogwatch.streaming.refresh import recompute_days, touched_days


def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def _clean(spark, *rows):
    """Clean readings from (city, recorded_at, pm25)."""
    return spark.createDataFrame([(city, at, 10.0, pm25, None, "LOW", None, None) for city, at, pm25 in rows],
                                 AQI_CLEAN)


def test_builds_keep_no_days_of_an_earlier_run(spark):
    base = tempfile.mkdtemp(prefix="run-")
    two_days = _clean(spark, ("Lahore", _at(1), 5.0), ("Lahore", _at(2), 5.0))
    one_day = _clean(spark, ("Lahore", _at(2), 5.0))
    for clean, days in ((two_days, 2), (one_day, 1)):
        write_clean(clean, f"{base}/clean")
        build_city_daily_job(spark, clean, f"{base}/daily")
        assert read_clean(spark, f"{base}/clean").count() == days
        assert read_city_daily(spark, f"{base}/daily").count() == days


def test_quarantine_keeps_no_table_of_an_earlier_run(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/bad"
    failed = {name: (1, 1, _at(1), 500, None) for name in ("latest_pages", "sensor_pages")}
    empty = {"latest_pages": spark.createDataFrame([], LATEST_PAGES),
             "sensor_pages": spark.createDataFrame([], SENSOR_PAGES),
             "measurement_pages": spark.createDataFrame([], MEASUREMENT_PAGES)}
    both = empty | {"latest_pages": spark.createDataFrame([failed["latest_pages"]], LATEST_PAGES),
                    "sensor_pages": spark.createDataFrame([failed["sensor_pages"]], SENSOR_PAGES)}
    quarantine_bad_payloads_job(both, path)
    assert spark.read.parquet(path).count() == 2
    quarantine_bad_payloads_job(both | {"latest_pages": empty["latest_pages"]}, path)
    assert [row.table_name for row in spark.read.parquet(path).collect()] == ["sensor_pages"]


def test_refresh_scans_only_the_touched_days(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/clean"
    write_clean(_clean(spark, ("Lahore", _at(1), 5.0), ("Lahore", _at(2), 5.0)), path)
    days = touched_days(_clean(spark, ("Lahore", _at(2), 5.0)))
    by_partition = recompute_days(spark.read.parquet(path), days, "2025-06-01 00:00:00")
    plan = by_partition._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(recorded_date" in plan and by_partition.count() == 1
    flat = recompute_days(spark.read.parquet(path).drop("recorded_date"), days, "2025-06-01 00:00:00")
    assert "GreaterThanOrEqual(recorded_at" in flat._jdf.queryExecution().executedPlan().toString()


def test_a_silent_day_counts_as_a_day_without_readings(spark):
    raw = spark.createDataFrame([(1, "pm25", _at(1, 12)), (1, "pm25", _at(3, 12))],
                                "location_id long, pollutant_type string, recorded_at timestamp")
    rows = {row.report_date.day: row for row in station_uptime(raw).collect()}
    assert [rows[day].filled_slots for day in (1, 2, 3)] == [1, 0, 1]
    assert rows[2].longest_gap_minutes == 1440 and rows[2].uptime == 0


def test_times_without_seconds_or_with_long_fractions_are_read(spark):
    texts = ["2025-05-31T11:00Z", "2025-05-31T16:00:00.1234567+05:00", "31/05/2025 11:00", "2025-05-31T11:00:00", ""]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(
        F.unix_micros(parse_iso_instant(F.col("text"))).alias("t")).collect()
    start = 1_748_689_200_000_000
    assert [row.t for row in found] == [start, start + 123_456, None, None, None]


def test_exposure_splits_midnight_and_stops_after_long_gaps(spark):
    clean = _clean(
        spark, ("Lahore", _at(1, 22), 5.0), ("Lahore", _at(1, 22), 20.0), ("Lahore", _at(1, 22), -1.0),
        ("Lahore", _at(2, 1), 5.0), ("Lahore", _at(2, 1), 5.0), ("Lahore", _at(2, 20), 12.05), (None, _at(1), 5.0))
    hours = {(row.report_date.day, row.aqi_category): row.hours
             for row in city_exposure_hours(clean, "2025-05-02 21:30:00").collect()}
    assert hours == {(1, "MODERATE"): 2.0, (2, "MODERATE"): 1.0, (2, "GOOD"): 6.0, (2, "UNKNOWN"): 1.5}


def test_trend_coefficients_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(50):
        X = rng.normal(size=(40, 8)).cumsum(axis=1)
        A, b = X.T @ X, 2 * X.T @ rng.normal(size=40) * 5
        penalty = np.array([0.0, 0.0] + [20.0] * 6)
        theta = solve_penalised(A, b, penalty, np.zeros(8))
        slope = 2 * A @ theta - b
        assert np.allclose(slope[theta != 0], (-penalty * np.sign(theta))[theta != 0], atol=1e-5)
        assert (np.abs(slope) <= penalty + 1e-5).all()
