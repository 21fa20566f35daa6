"""Station history, device partners, percentiles, spikes and particle sizes on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pytest

from conftest import assert_same_rows, spark_rows, tables_dir
from smogwatch.operators.pairs import device_station_pairs
from smogwatch.operators.percentiles import city_percentiles, daily_summaries
from smogwatch.operators.spikes import fine_particle_share, station_spikes
from smogwatch.operators.station_history import station_history, with_station_history
from smogwatch.sources.schemas import AQI_CLEAN, DEVICE_READINGS, LOCATION_PAGES, RAW_READINGS
from smogwatch.sources.tables import read_table


def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def _plain(at: dt.datetime | None) -> dt.datetime | None:
    return at and at.replace(tzinfo=None)


def _raw(station, at, value=10.0, city="Lahore", pollutant="pm25", name="own"):
    return station, name, city, "PK", 1.0, 2.0, pollutant, value, "µg/m³", at, _at(30)


def test_readings_get_what_held_when_they_were_recorded(spark):
    def page(crawl, page_no, at, *locations):
        body = json.dumps({"results": [{"id": i, "name": name, "locality": city} for i, name, city in locations]})
        return crawl, page_no, "PK", at, 200, body

    pages = spark.createDataFrame([
        page(1, 1, _at(5, 12), (1, "old", "Lahore"), (2, "two", "Multan")),
        page(1, 1, _at(5, 12), (1, "old", "Lahore"), (2, "two", "Multan")),
        page(2, 1, _at(8), (1, None, "Lahore")),  # station 2 is missing from this run
        page(3, 1, _at(9, 6), (1, "lost", "A")), page(3, 2, _at(9, 6), (1, "lost too", "A"), (1, "new", "Kasur"))],
        LOCATION_PAGES)
    times = [(1, _at(1)), (1, _at(5, 12)), (1, _at(7, 23, 59)), (1, _at(8)), (1, _at(9, 5)), (1, _at(9, 6)), (1, _at(20)),
             (2, _at(2)), (2, _at(28)), (3, _at(9)), (1, None), (1, _at(20))]
    found = with_station_history(spark.createDataFrame([_raw(*row) for row in times], RAW_READINGS), station_history(pages))
    rows = [(row.location_id, row.recorded_at, row.station_name, row.city, row.listed_at) for row in found.collect()]
    first, second, third = _plain(_at(5, 12)), _plain(_at(8)), _plain(_at(9, 6))
    assert_same_rows(rows, [
        (1, _plain(_at(1)), "old", "Lahore", first), (1, first, "old", "Lahore", first),
        (1, _plain(_at(7, 23, 59)), "old", "Lahore", first), (1, second, None, "Lahore", second),
        (1, _plain(_at(9, 5)), None, "Lahore", second), (1, third, "new", "Kasur", third),
        (1, _plain(_at(20)), "new", "Kasur", third), (1, _plain(_at(20)), "new", "Kasur", third),
        (2, _plain(_at(2)), "two", "Multan", first), (2, _plain(_at(28)), "two", "Multan", first),
        (3, _plain(_at(9)), "own", "Lahore", None), (1, None, "own", "Lahore", None)])
    raw = spark.createDataFrame([_raw(1, _at(1))], RAW_READINGS)
    assert with_station_history(raw, station_history(pages.limit(0))).first().station_name == "own"


def test_devices_get_the_last_station_reading_before_them(spark):
    def device(device_id, city, at, received=_at(30)):
        return device_id, city, at, 7.0, 400.0, None, None, received

    raw = spark.createDataFrame([
        _raw(5, _at(1, 10, 30), 20.0), _raw(4, _at(1, 10, 30), 30.0), _raw(4, _at(1, 10, 30), 40.0),
        _raw(4, _at(1, 10, 31), 501.0), _raw(4, _at(1, 10, 31), 50.0, pollutant="pm10"), _raw(4, None, 5.0),
        _raw(4, _at(1, 23, 50), float("nan")), _raw(6, _at(1, 23, 59), 60.0), _raw(9, _at(1, 10), 1.0, city="Unknown City")],
        RAW_READINGS)
    devices = spark.createDataFrame([
        device(1, "Lahore", _at(1, 10, 29)), device(1, "Lahore", _at(1, 10, 30)), device(1, "Lahore", _at(1, 16, 30)),
        device(1, "Lahore", _at(1, 16, 31)), device(1, "Lahore", _at(2, 0, 1)), device(1, "Lahore", _at(2, 0, 1), _at(29)),
        device(2, "Unknown City", _at(1, 11)), device(2, None, _at(1, 11))], DEVICE_READINGS)
    found = {(row.device_id, row.city, row.recorded_at): tuple(row[4:]) for row in device_station_pairs(devices, raw).collect()}
    partner = (4, _plain(_at(1, 10, 30)), 40.0)
    none = (None, None, None)
    assert found == {
        (1, "Lahore", _plain(_at(1, 10, 29))): none, (1, "Lahore", _plain(_at(1, 10, 30))): partner,
        (1, "Lahore", _plain(_at(1, 16, 30))): partner, (1, "Lahore", _plain(_at(1, 16, 31))): none,
        (1, "Lahore", _plain(_at(2, 0, 1))): (6, _plain(_at(1, 23, 59)), 60.0),
        (2, "Unknown City", _plain(_at(1, 11))): none, (2, None, _plain(_at(1, 11))): none}


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("days", [(None, None), ("2025-05-30", "2025-06-01"), ("2025-03-01", "2025-05-20")])
def test_percentiles_stay_within_one_percent(spark, folder, days):
    clean = read_table(spark, tables_dir(folder), "aqi_clean")
    values = defaultdict(list)
    for row in clean.select("city", "recorded_at", "aqi_value").collect():
        day = str(row.recorded_at.date())
        if row.city is not None and row.aqi_value == row.aqi_value is not None and (
                days[0] or day) <= day <= (days[1] or day):
            values[row.city].append(row.aqi_value)
    found = {row.city: row for row in city_percentiles(daily_summaries(clean), *days).collect()}
    assert {city: row.readings for city, row in found.items()} == {city: len(rows) for city, rows in values.items()}
    for city, row in found.items():
        share = lambda chosen: sum(map(chosen, values[city])) / len(values[city])
        assert share(lambda value: value <= row.median_aqi) >= 0.49 <= share(lambda value: value >= row.median_aqi)
        assert share(lambda value: value <= row.p95_aqi) >= 0.94 and share(lambda value: value >= row.p95_aqi) >= 0.04


def test_percentiles_leave_out_readings_without_city_or_aqi(spark):
    rows = [(city, _at(1), aqi, None, None, "LOW", None, None) for city, aqi in (
        ("A", 5.0), ("A", 5.0), ("A", None), ("A", float("nan")), (None, 9.0), ("B", None))]
    found = city_percentiles(daily_summaries(spark.createDataFrame(rows, AQI_CLEAN)))
    assert spark_rows(found) == [("A", 2, 5.0, 5.0)]


def test_spikes_across_midnight(spark):
    usual = [_raw(1, _at(2, 0, minute), 10.0 + minute / 10) for minute in range(0, 50, 10)]
    rows = [*usual, _raw(1, _at(1, 23, 30), 900.0), _raw(1, _at(1, 23, 30), 900.0), _raw(1, _at(2, 3, 41), 500.0),
            _raw(2, _at(2), 1.0), _raw(2, _at(2, 1), 99.0), _raw(1, _at(2, 0, 5), -999.0), _raw(1, _at(2, 0, 5), float("nan")),
            *(_raw(3, _at(2, hour), 5.0) for hour in range(5)), _raw(3, _at(2, 2, 30), 5.0000005)]
    # Around 23:30 lie five readings of 10 to 14 and the spike; only they are within three hours.
    found = spark_rows(station_spikes(spark.createDataFrame(rows, RAW_READINGS)))
    assert_same_rows(found, [(1, "pm25", _plain(_at(1, 23, 30)), 900.0, 12.5, 6)])


def test_spikes_of_a_station_with_thousands_of_readings_around_each(spark, capsys):
    rng = np.random.default_rng(2)
    minutes, values = np.arange(4_000) / 10, rng.normal(50, 5, 4_000).round(1)
    values[[7, 1_999, 3_200]] = 900.0, 0.0, 88.0
    found = station_spikes(spark.createDataFrame(
        [_raw(1, _at(3, 20) + dt.timedelta(minutes=m), v) for m, v in zip(minutes.tolist(), values.tolist())],
        RAW_READINGS), factor=5)
    expected = []
    for minute, value in zip(minutes, values):
        around = values[abs(minutes - minute) <= 180 + 1e-6]
        middle = np.median(around)
        if abs(value - middle) > 5 * np.median(abs(around - middle)) + 0.000001:
            at = _plain(_at(3, 20)) + dt.timedelta(minutes=minute.item())
            expected.append((1, "pm25", at, value.item(), middle.item(), len(around)))
    assert len(expected) >= 3
    assert_same_rows(spark_rows(found), expected)
    # Readings must not each carry a copy of all those around them.
    capsys.readouterr()
    found.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_particle_share_needs_both_sizes_in_an_hour(spark):
    rows = [_raw(1, _at(1, 0, 10), 10.0), _raw(1, _at(1, 0, 20), 20.0), _raw(1, _at(1, 0, 20), 20.0),
            _raw(1, _at(1, 0, 59), 60.0, pollutant="pm10"), _raw(1, _at(1, 1), 99.0), _raw(2, _at(1), 5.0, city="Multan"),
            _raw(2, _at(1), 0.0, city="Multan", pollutant="pm10"), _raw(3, _at(1), 1.0, city="Kasur")]
    found = spark_rows(fine_particle_share(spark.createDataFrame(rows, RAW_READINGS)))
    day = dt.date(2025, 5, 1)
    assert_same_rows(found, [("Lahore", day, 1, 15.0, 60.0, 0.25), ("Multan", day, 1, 5.0, 0.0, None)])
