"""Row rules of cleaning, summaries and reports, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import numpy as np
import pytest

from conftest import assert_same_rows, spark_rows
from smogwatch.operators import clean, daily, drift, ingest, kpis, quality, recent, surface
from smogwatch.sources.schemas import (
    AQI_CLEAN, CITY_DAILY, DEVICE_READINGS, MEASUREMENT_PAGES, RAW_READINGS,
)

NAN = float("nan")


def _at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, hour, minute, second)


def _raw(spark, *rows):
    """Rows of (location, city, pollutant, value, recorded, loaded)."""
    return spark.createDataFrame(
        [(place, "S", city, "PK", 31.5, 74.25, kind, value, "µg/m³", at, loaded)
         for place, city, kind, value, at, loaded in rows], RAW_READINGS)


def _published(spark, *rows):
    """Rows of (city, date, average AQI, risk, readings, created)."""
    return spark.createDataFrame(
        [(city, date, aqi, None, None, None, None, risk, n, 1.0, "advice", made)
         for city, date, aqi, risk, n, made in rows], CITY_DAILY)


def test_cleaning_removes_copies_with_null_and_nan(spark):
    raw = _raw(spark,
               (1, None, "pm25", NAN, _at(1), _at(1)), (1, None, "pm25", NAN, _at(1), _at(2)),
               (1, None, "pm25", None, _at(1), _at(1)), (1, None, "pm25", None, _at(1), None),
               (1, "Lahore", "pm25", -999.0, _at(1), _at(1)), (1, "lahore ", "pm25", -999.0, _at(1), _at(1)),
               (1, "Lahore", "PM25", 5.0, _at(1), _at(1)), (1, "Lahore", "pm25", 5.0, None, _at(1)))
    devices = spark.createDataFrame([
        (7, "Lahore", _at(1), None, NAN, None, None, _at(1)), (7, "Lahore", _at(1), None, NAN, None, None, _at(3)),
        (8, "Lahore", _at(1), None, NAN, None, None, _at(1)), (8, "Lahore", None, 5.0, 1.0, None, None, _at(1))],
        DEVICE_READINGS)
    found = clean.build_aqi_clean(raw, devices)
    unknown = lambda city, pm25: (city, _at(1), None, pm25, None, "UNKNOWN", 31.5, 74.25)
    device = ("Lahore", _at(1), None, None, NAN, "UNKNOWN", None, None)
    # The NaN and the null reading stay two readings, though both end as null.
    assert_same_rows(spark_rows(found), [
        unknown(None, None), unknown(None, None), unknown("Lahore", -999.0), unknown("lahore ", -999.0),
        device, device])


def test_copies_are_counted_with_their_load_times(spark):
    raw = _raw(spark,
               (1, None, "pm25", NAN, None, _at(3)), (1, None, "pm25", NAN, None, _at(1)),
               (1, None, "pm25", NAN, None, None), (1, "A", "pm25", 5.0, _at(1), _at(1)),
               (1, "a", "pm25", 5.0, _at(1), _at(1)))
    found = clean.duplicate_raw_readings(raw).select("city", "pollutant_value", "copies", "first_loaded_at",
                                                     "last_loaded_at")
    assert_same_rows(spark_rows(found), [(None, NAN, 3, _at(1), _at(3))])


def test_days_are_refreshed_for_rows_loaded_after_the_cutoff(spark):
    raw = _raw(spark,
               (1, "A", "pm25", 5.0, _at(1, 23, 59, 59), _at(3)), (1, "A", "pm25", 5.0, _at(1, 23, 59, 59), _at(3)),
               (1, "A", "pm25", None, _at(2), _at(3)),  # loaded exactly 24 hours later
               (1, None, "pm25", 5.0, _at(2, 23), _at(3)), (1, "A", "pm25", 5.0, _at(1), _at(2)),
               (1, "A", "pm10", 5.0, _at(1), _at(3)), (1, "A", "pm25", 5.0, None, _at(3)))
    assert_same_rows(spark_rows(clean.days_to_refresh(raw, _at(2))), [
        ("A", dt.date(2025, 5, 1), 2, 2), ("A", dt.date(2025, 5, 2), 1, 0), (None, dt.date(2025, 5, 2), 1, 0)])


def test_cities_share_a_rank_when_seen_together(spark):
    readings = spark.createDataFrame(
        [(city, at, None, None, None, None, None, None) for city, at in (
            ("A", _at(31, 23)), ("A", _at(31, 20)), ("a", _at(31, 23)), (None, _at(31, 22)), ("B", _at(31, 18)),
            ("C", _at(31, 17, 59)), ("D", None))], AQI_CLEAN)
    assert_same_rows(spark_rows(recent.active_cities(readings, "2025-06-01 00:00:00")), [
        ("A", _at(31, 23), 1), ("a", _at(31, 23), 1), (None, _at(31, 22), 2), ("B", _at(31, 18), 3)])


def test_city_days_as_loaded_by_the_dashboard(spark):
    first, second = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    table = _published(spark, ("A", first, 10.0, "LOW", 1, _at(3)), ("A", first, 10.0, "LOW", 1, _at(3)),
                       ("A", second, None, "LOW", 1, _at(3)), ("a", None, None, "LOW", 1, _at(3)),
                       (None, second, 7.0, "LOW", 1, _at(3)), (None, first, 8.0, "LOW", 1, _at(4)))
    totals = kpis.city_aqi_livability(table)
    assert_same_rows(spark_rows(totals), [
        ("A", first, 10.0, 1.0, "advice", 20.0), ("A", first, 10.0, 1.0, "advice", 20.0),
        ("A", second, None, 1.0, "advice", 20.0), ("a", None, None, 1.0, "advice", None),
        (None, second, 7.0, 1.0, "advice", 15.0), (None, first, 8.0, 1.0, "advice", 15.0)])
    upper = table.toDF(*[name.upper() for name in table.columns])
    snapshot = daily.city_daily_snapshot(upper)
    assert snapshot.columns == [*table.columns, "date_rank"]
    assert_same_rows(spark_rows(snapshot.select("city", "report_date", "date_rank")), [
        ("a", None, 1), ("A", second, 2), (None, second, 2), ("A", first, 3), ("A", first, 3), (None, first, 3)])


def test_the_latest_version_of_a_city_day_counts(spark):
    day = dt.date(2025, 5, 1)
    table = _published(spark, ("A", day, 10.0, "LOW", 1, _at(3)), ("A", day, 11.0, "LOW", 1, _at(4)),
                       ("A", day, 11.0, "LOW", 1, _at(4)), ("A", day, 12.0, "LOW", 1, None),
                       (None, day, 1.0, "LOW", 1, _at(3)), (None, day, 2.0, "LOW", 1, _at(2)),
                       ("A", None, 3.0, "LOW", 1, None))
    found = daily.current_city_daily(table).select("city", "report_date", "avg_aqi")
    assert_same_rows(spark_rows(found), [("A", day, 11.0), (None, day, 1.0), ("A", None, 3.0)])


def test_published_days_are_compared_with_a_rebuild(spark):
    day, made = dt.date(2025, 5, 1), _at(3)
    readings = spark.createDataFrame(
        [(city, _at(1, 5), 50.0, 12.0, None, "LOW", None, None) for city in ("same", None, "risk", "new", "off")],
        AQI_CLEAN)
    table = _published(spark, ("same", day, 50.009, "LOW", 1, made), ("same", day, 90.0, "LOW", 1, _at(2)),
                       (None, day, 50.0, "LOW", 2, made), ("risk", day, 50.0, "HIGH", 1, made),
                       ("off", day, 50.02, "LOW", 1, made), ("gone", day, 50.0, "LOW", 1, made))
    found = daily.city_daily_drift(table, readings, made).select("city", "drift")
    assert_same_rows(spark_rows(found), [
        ("same", "unchanged"), (None, "changed"), ("risk", "changed"), ("off", "changed"), ("new", "only_rebuilt"),
        ("gone", "only_published")])


def test_history_window_includes_both_ends(spark):
    times = ["2025-05-31T00:00:00Z", "2025-05-30T23:59:59Z", "2025-06-01T05:00:00+05:00", "2025-06-01T00:00:01Z", None]
    body = json.dumps({"results": [{"value": i, "datetime": time} for i, time in enumerate(times)]})
    pages = spark.createDataFrame([(number, 5, None, None, _at(31), status, body)
                                   for number, status in ((1, 200), (2, 200), (3, 500))], MEASUREMENT_PAGES)
    found = ingest.history_window_measurements(pages, "2025-06-01 00:00:00")
    assert_same_rows(spark_rows(found), [
        (number, 5, position, at, value) for number in (1, 2)
        for position, at, value in ((1, _at(31), 0.0), (3, dt.datetime(2025, 6, 1), 2.0))])


def test_station_faults_are_counted_by_kind(spark):
    values = [None, NAN, -999.0, -1.0, 500.5, 12.05, 12.0, 12.0]
    raw = _raw(spark, *((1, "A", "pm25", value, _at(1), _at(2)) for value in values),
               (1, "A", "pm25", 12.0, _at(1), _at(2, 0, 0, 1)), (1, "A", "pm10", 12.05, None, _at(2)))
    assert_same_rows(spark_rows(quality.station_data_quality(raw)), [
        # stored, distinct, copies, null, NaN, -999, negative, above scale, between bands, late
        (1, "pm25", dt.date(2025, 5, 1), 9, 7, 2, 1, 1, 1, 1, 1, 1, 1), (1, "pm10", None, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0)])


def test_device_faults_are_counted_by_kind(spark):
    devices = spark.createDataFrame([
        (7, "A", _at(1), 5.0, -1.0, 31.5, 74.25, _at(1, 2)), (7, "A", _at(1), 5.0, -1.0, 31.5, 74.25, _at(1, 1)),
        (7, "A", _at(1, 5), NAN, 400.0, None, 74.25, _at(1, 6, 0, 1)), (7, "A", _at(1, 6), None, None, 31.5, 74.25, None)],
        DEVICE_READINGS)
    assert_same_rows(spark_rows(quality.device_fault_report(devices)), [
        # stored, distinct, re-sent, CO2 faults, no PM2.5, no position, late, longest delay
        (7, dt.date(2025, 5, 1), 4, 3, 1, 1, 2, 1, 1, 3601.0)])


def _cheapest_split(counts, sums, penalty):
    """Every split tried; rounding keeps equal costs equal."""
    def cost(starts):
        ends = [*starts[1:], len(counts)]
        total = penalty * (len(starts) - 1)
        for start, end in zip(starts, ends):
            n, s = counts[start:end], sums[start:end]
            total += float((n * (s / n - s.sum() / n.sum()) ** 2).sum())
        return round(total, 6)

    splits = [(0, *rest) for size in range(len(counts)) for rest in itertools.combinations(range(1, len(counts)), size)]
    return list(min(splits, key=lambda starts: (cost(starts), len(starts), starts)))


def test_steady_periods_equal_trying_every_split():
    rng = np.random.default_rng(5)
    for _ in range(150):
        days = int(rng.integers(1, 9))
        counts = rng.integers(1, 4, days).astype(float)
        # Few different means, so that equal costs occur.
        sums = counts * rng.integers(0, 4, days)
        penalty = float(rng.choice([0.0, 0.5, 2.0, 9.0]))
        assert drift.steady_periods(counts, sums, penalty) == _cheapest_split(counts, sums, penalty)
    assert drift.steady_periods(np.ones(3), np.array([0.0, 1.0, 2.0]), 0.6) == [0, 1]


def test_drifting_devices_get_a_row_per_period(spark):
    raw = _raw(spark, *((1, "A", "pm25", 50.0, _at(day, hour), _at(day)) for day in range(1, 9) for hour in range(24)))
    bias = lambda device, day: 40.0 if device == 7 and day >= 5 else 2.0
    devices = spark.createDataFrame(
        [(device, "A", _at(day, hour), 50.0 + bias(device, day), None, None, None, _at(9))
         for device in (7, 8) for day in (1, 2, 5, 8) for hour in range(24)]
        + [(9, "B", _at(1), 5.0, None, None, None, _at(9))], DEVICE_READINGS)
    day = lambda n: dt.date(2025, 5, n)
    assert_same_rows(spark_rows(drift.device_drift_changes(devices, raw)), [
        (7, day(1), day(2), 48, 2.0), (7, day(5), day(8), 48, 40.0), (8, day(1), day(8), 96, 2.0)])
    assert drift.device_drift_changes(devices.limit(0), raw).count() == 0


def test_surface_weighs_places_and_crosses_the_date_line(spark):
    def row(latitude, longitude, value, minute=0):
        return 1, "S", "A", "PK", latitude, longitude, "pm25", value, "µg/m³", _at(1, 3, minute), _at(2)

    raw = spark.createDataFrame([
        row(0.0, 179.9375, 10.0), row(0.0, 179.9375, 10.0), row(0.0, 179.9375, 40.0, 30), row(0.0, -179.75, 100.0),
        row(0.0, 0.0, 500.5), row(91.0, 0.0, 5.0), row(0.0, None, 5.0)], RAW_READINGS)
    found = {(r.latitude, r.longitude): (r.pm25, r.places)
             for r in surface.pollution_surface(raw, step=0.125, max_km=15).collect()}
    # One degree is 111.19 km: 15 km reach one grid step of 13.9 km.
    # The first place lies half a step off the grid, the second on it.
    assert found[0.0, -180.0] == (pytest.approx(25.0), 1) and found[0.0, 179.875] == (pytest.approx(25.0), 1)
    assert found[0.0, -179.75] == (pytest.approx(100.0), 1) and found[0.125, -179.75] == (pytest.approx(100.0), 1)
    assert found[0.0, -179.875] == (pytest.approx(100.0), 1) and len(found) == 7
    wider = {(r.latitude, r.longitude): (r.pm25, r.places)
             for r in surface.pollution_surface(raw, step=0.125, max_km=28).collect()}
    # 0.5 and 2 steps away: weights 4 and 1/4.
    assert wider[0.0, -180.0] == (pytest.approx((4 * 25 + 100 / 4) / 4.25), 2)


def test_surface_holds_every_longitude_near_a_pole(spark):
    raw = spark.createDataFrame([(1, "S", "A", "PK", 90.0, 12.0, "pm25", 7.0, "µg/m³", _at(1), _at(2))], RAW_READINGS)
    found = surface.pollution_surface(raw, step=30.0, max_km=25).collect()
    assert sorted(r.longitude for r in found) == [float(x) for x in range(-180, 180, 30)]
    assert all(r.latitude == 90.0 and r.pm25 == 7.0 for r in found)
