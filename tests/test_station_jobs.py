"""Episodes, calibration, city names, recovery and the scheduled run on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

from conftest import assert_same_rows, spark_rows, tables_dir
from smogwatch.operators.calibration import calibrate_devices
from smogwatch.operators.episodes import pollution_episodes
from smogwatch.operators.stations import repair_station_cities
from smogwatch.plans.cleaning import read_clean
from smogwatch.plans.ingest import LANDING_TABLES, read_raw_table, recover_lost_readings_job
from smogwatch.plans.scheduled import run_scheduled_etl
from smogwatch.plans.summary import read_city_daily, write_city_daily
from smogwatch.sources.schemas import AQI_CLEAN, CITY_DAILY, DEVICE_READINGS, RAW_READINGS
from smogwatch.sources.tables import read_table


def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def _raw(station, city, at, value, loaded=None):
    return (station, "S", city, "PK", 31.5, 74.3, "pm25", value, "µg/m³", at, loaded or at)


def test_episodes_end_at_healthy_hours_and_long_silence(spark):
    def row(city, at, aqi):
        return city, at, aqi, 60.0, None, "HIGH", None, None

    readings = [
        row("Lahore", _at(1, 0, 5), 160.0), row("Lahore", _at(1, 0, 5), 160.0), row("Lahore", _at(1, 0, 50), 170.0),
        row("Lahore", _at(1, 7), 200.0),  # six silent hours before it
        row("Lahore", _at(1, 15), 151.0),  # seven silent hours before it
        row("Lahore", _at(1, 16), 150.0), row("Lahore", _at(1, 17), 180.0),
        row("Lahore", _at(1, 18), None), row("Lahore", _at(1, 19), float("nan")),
        row(None, _at(1), 300.0), row("Multan", _at(1), 20.0)]
    found = pollution_episodes(spark.createDataFrame(readings, AQI_CLEAN))
    hour = lambda h: dt.datetime(2025, 5, 1, h)
    assert_same_rows(spark_rows(found), [
        ("Lahore", hour(0), hour(8), 2, 200.0), ("Lahore", hour(15), hour(16), 1, 151.0),
        ("Lahore", hour(17), hour(18), 1, 180.0)])


def test_calibration_weighs_stations_equally(spark):
    raw, devices = [], []
    for hour, value in enumerate((10.0, 20.0, 30.0)):
        # One station reports twice; both weigh the same, so the city's value is ``value``.
        raw += [_raw(1, "Lahore", _at(1, hour), value - 5), _raw(1, "Lahore", _at(1, hour, 30), value - 5),
                _raw(2, "Lahore", _at(1, hour), value + 5), _raw(2, "Lahore", _at(1, hour, 1), -999.0)]
        devices += [(7, "Lahore", _at(1, hour), 2 * value, 400.0, None, None, _at(2)),
                    (7, "Lahore", _at(1, hour), 2 * value, 400.0, None, None, _at(3)),
                    (8, "Lahore", _at(1, hour), 12.0, 400.0, None, None, _at(2))]
    devices.append((9, "Unknown City", _at(1), 12.0, 400.0, None, None, _at(2)))
    found = calibrate_devices(spark.createDataFrame(devices, DEVICE_READINGS), spark.createDataFrame(raw, RAW_READINGS))
    assert_same_rows(spark_rows(found), [
        (7, 3, 20.0, 1.0, 0.5, 0.0), (8, 3, -8.0, None, None, None), (9, 0, None, None, None, None)])


def test_station_cities_take_the_usual_spelling_or_the_nearest_name(spark):
    stations = spark.createDataFrame([
        (1, "Lahore", 31.50, 74.30), (2, "Lahore", 31.52, 74.30), (3, " lahore ", 31.60, 74.30),
        (4, "Unknown City", 31.51, 74.30),  # as far from 1 as from 2, or nearly
        (5, " unknown city", 31.70, 74.30), (6, None, 25.0, 67.0), (7, "", None, 74.0), (8, "", 31.5, 190.0),
        (9, "Suva", 0.0, 179.95), (10, "", 0.0, -179.95),  # on both sides of the date line
    ], "location_id long, city string, latitude double, longitude double")
    found = {row.location_id: row for row in repair_station_cities(stations).collect()}
    assert [found[i].city for i in range(1, 11)] == [
        "Lahore", "Lahore", "Lahore", "Lahore", "Lahore", "Unknown City", "Unknown City", "Unknown City",
        "Suva", "Suva"]
    assert found[3].stored_city == " lahore " and found[3].distance_km is None
    assert abs(found[4].distance_km - 1.112) < 0.001 and abs(found[10].distance_km - 11.119) < 0.001


def test_recovery_appends_each_lost_reading_once(spark):
    pages = {name: read_table(spark, tables_dir("odd"), name) for name in LANDING_TABLES}
    path = tempfile.mkdtemp(prefix="run-") + "/raw"
    empty = spark.createDataFrame([], RAW_READINGS)
    recovered = recover_lost_readings_job(pages, empty, path)
    table = read_raw_table(spark, path)
    key = ["location_id", "pollutant_type", "recorded_at", "pollutant_value"]
    assert recovered == table.count() == table.select(*key).distinct().count() > 0
    assert recover_lost_readings_job(pages, table, path) == 0
    assert read_raw_table(spark, path).count() == recovered


def test_scheduled_run_replaces_only_touched_days(spark):
    base = tempfile.mkdtemp(prefix="run-")
    old = [(city, dt.date(2025, 5, day), 1.0, 1.0, 1.0, 1.0, None, "LOW", 1, None, None, _at(9))
           for city in ("Lahore", "Multan") for day in (1, 2)]
    write_city_daily(spark.createDataFrame(old, CITY_DAILY), f"{base}/daily")
    raw = spark.createDataFrame([
        _raw(1, "Lahore", _at(1), 12.0), _raw(1, "Lahore", _at(2), 12.0), _raw(1, "Lahore", _at(2, 5), 6.0, _at(6)),
    ], RAW_READINGS)
    devices = spark.createDataFrame([], DEVICE_READINGS)
    args = (spark, raw, devices, f"{base}/clean", f"{base}/daily")
    assert run_scheduled_etl(*args, since=_at(7)) == []
    for _ in range(2):
        assert run_scheduled_etl(*args, since=_at(5)) == [dt.date(2025, 5, 2)]
        assert read_clean(spark, f"{base}/clean").count() == 2
        rows = read_city_daily(spark, f"{base}/daily").select("city", "report_date", "avg_aqi", "reading_count")
        assert_same_rows(spark_rows(rows), [
            ("Lahore", dt.date(2025, 5, 1), 1.0, 1), ("Multan", dt.date(2025, 5, 1), 1.0, 1),
            ("Lahore", dt.date(2025, 5, 2), 37.5, 2)])
