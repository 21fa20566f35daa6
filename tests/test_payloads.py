"""Ingestion on small landed responses built here; every body below is made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from smogwatch.operators import ingest
from smogwatch.sources.schemas import LATEST_PAGES, LOCATION_PAGES, MEASUREMENT_PAGES, SENSOR_PAGES

T0 = dt.datetime(2025, 5, 31, 12, 0, 0)


def _body(results) -> str:
    return json.dumps({"meta": {"found": len(results)}, "results": results})


def _locations(spark, rows):
    return spark.createDataFrame(rows, LOCATION_PAGES)


def _responses(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _stations(spark):
    results = [
        {"id": 1, "name": "Alpha", "locality": "", "city": "Multan", "coordinates": {"latitude": 30.1, "longitude": 71.4}},
        {"id": 2, "locality": None, "city": None, "coordinates": {"latitude": 31.0, "longitude": 74.0}},
        {"id": 3, "name": None, "locality": " Lahore ", "city": "Lahore"},
        {"id": 4, "name": "Delta"},
    ]
    pages = _locations(spark, [
        (10, 1, "PK", T0, 200, _body(results)),
        (10, 1, "PK", T0, 200, _body(results)),
        (11, 1, "PK", T0 + dt.timedelta(days=1), 200, _body([{"id": 4, "name": "Delta renamed", "locality": "Quetta"}])),
        (12, 1, "PK", T0, 500, None),
        (13, 1, "PK", T0, 200, '{"results": [{"id": 9'),
    ])
    return pages


def test_station_directory_resolves_names_cities_and_newest_listing(spark):
    rows = {r.location_id: r for r in ingest.station_directory(_stations(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1].station_name, rows[1].city, rows[1].latitude) == ("Alpha", "Multan", 30.1)
    assert (rows[2].station_name, rows[2].city) == ("Unknown", "Unknown City")
    assert rows[3].station_name is None and rows[3].city == " Lahore " and rows[3].latitude is None
    assert (rows[4].station_name, rows[4].city, rows[4].crawl_id) == ("Delta renamed", "Quetta", 11)


def _latest(spark):
    results = [
        {"id": 101, "parameter": {"name": "pm25", "units": "ug/m3"}, "latest": {"value": 40.0, "datetime": "2025-05-31T11:00:00Z"}},
        {"id": 102, "parameter": {"name": "pm10"}, "latest": {"value": -999, "datetime": "2025-05-31T16:00:00+05:00"}},
        {"id": 103, "parameter": {"name": "pm25", "units": None}},
        {"id": 104, "parameter": {"name": "o3", "units": "ppm"}, "latest": {"value": 0.1, "datetime": "2025-05-31T11:00:00Z"}},
        {"id": 105, "parameter": {"name": "PM25", "units": "x"}, "latest": {"value": 1.0, "datetime": "2025-05-31T11:00:00Z"}},
        {"id": 106, "latest": {"value": 5.0, "datetime": "31/05/2025 11:00"}},
        {"id": 107, "parameter": None, "latest": {"value": 5.0, "datetime": "N/A"}},
    ]
    return _responses(spark, [
        (1, 1, T0, 200, _body(results)),
        (1, 1, T0, 200, _body(results)),
        (2, 3, T0, 200, _body([{"id": 301, "parameter": {"name": "pm25", "units": ""},
                                "latest": {"value": 12.05, "datetime": ""}}])),
        (3, 99, T0, 200, _body([{"id": 901, "parameter": {"name": "pm25"}, "latest": {"value": 1.0}}])),
        (4, 1, T0, 429, '{"error": "rate limited"}'),
        (5, 1, T0, 200, "not json"),
    ], LATEST_PAGES)


def test_latest_entries_keep_absent_and_null_apart(spark):
    rows = {r.sensor_id: r for r in ingest.latest_entries(_latest(spark)).collect() if r.response_id == 1}
    assert len(rows) == 7
    assert rows[101].units == "ug/m3" and rows[101].recorded_at == dt.datetime(2025, 5, 31, 11)
    assert rows[102].units == "" and rows[102].value == -999.0
    assert rows[102].recorded_at == dt.datetime(2025, 5, 31, 11)
    assert rows[103].units is None and rows[103].value is None and rows[103].datetime_text is None
    assert rows[106].parameter_name is None and rows[106].units is None and rows[106].recorded_at is None
    assert rows[107].parameter_name is None and rows[107].units is None


def test_latest_raw_rows_filter_pollutants_and_need_a_station(spark):
    stations = ingest.station_directory(_stations(spark))
    rows = ingest.latest_raw_rows(_latest(spark), stations).collect()
    by_value = sorted(rows, key=lambda r: (r.location_id, str(r.pollutant_value)))
    assert [(r.location_id, r.pollutant_type, r.pollutant_value, r.unit) for r in by_value] == [
        (1, "pm10", -999.0, ""), (1, "pm25", 40.0, "ug/m3"), (1, "pm25", None, None),
        (3, "pm25", 12.05, ""),
    ]
    assert all(r.country_code == "PK" and r.loaded_at == T0 for r in rows)
    assert {r.city for r in rows} == {"Multan", " Lahore "}


def _sensors(spark):
    results = [
        {"id": 501, "parameter": {"name": "pm25", "units": "ug/m3"}},
        {"id": 0, "parameter": {"name": "pm10", "units": "ug/m3"}},
        {"parameter": {"name": "pm10", "units": "ug/m3"}},
        {"id": 502, "parameter": {"name": "pm10"}},
        {"id": 503, "parameter": {"name": "o3", "units": "ppm"}},
        {"id": 504},
    ]
    return _responses(spark, [
        (20, 1, T0, 200, _body(results)),
        (21, 1, T0 - dt.timedelta(days=2), 200, _body([{"id": 501, "parameter": {"name": "pm25", "units": "old"}}])),
    ], SENSOR_PAGES)


def test_pm_sensor_entries_need_usable_ids_and_take_newest_listing(spark):
    rows = {r.sensor_id: r for r in ingest.pm_sensor_entries(_sensors(spark)).collect()}
    assert set(rows) == {501, 502}
    assert rows[501].units == "ug/m3" and rows[502].units == "" and rows[502].pollutant_type == "pm10"


def _measurements(spark):
    fetched = T0
    many = [{"value": float(i), "datetime": (fetched - dt.timedelta(minutes=10 * i)).strftime("%Y-%m-%dT%H:%M:%SZ")}
            for i in range(60)]
    edge = [
        {"value": 1.0, "datetime": (fetched - dt.timedelta(hours=24)).strftime("%Y-%m-%dT%H:%M:%SZ")},
        {"value": 2.0, "datetime": (fetched - dt.timedelta(hours=24, seconds=1)).strftime("%Y-%m-%dT%H:%M:%SZ")},
        {"value": 3.0, "datetime": fetched.strftime("%Y-%m-%dT%H:%M:%SZ")},
        {"value": 4.0, "datetime": (fetched + dt.timedelta(seconds=1)).strftime("%Y-%m-%dT%H:%M:%SZ")},
        {"value": None, "datetime": "bad"},
    ]
    return _responses(spark, [
        (30, 501, "", "", fetched, 200, _body(many)),
        (31, 502, "", "", fetched, 200, _body(edge)),
        (31, 502, "", "", fetched, 200, _body(edge)),
        (32, 0, "", "", fetched, 200, _body(edge)),
        (33, 501, "", "", fetched, 200, '{"results": []}'),
    ], MEASUREMENT_PAGES)


def test_history_cap_and_window(spark):
    history = ingest.history_raw_rows(_measurements(spark), ingest.pm_sensor_entries(_sensors(spark)),
                                      ingest.station_directory(_stations(spark))).collect()
    capped = [r for r in history if r.pollutant_type == "pm25"]
    assert len(capped) == 50
    assert sorted(r.pollutant_value for r in capped) == [float(i) for i in range(50)]
    edge = sorted(r.pollutant_value for r in history if r.pollutant_type == "pm10")
    assert edge == [1.0, 3.0]


def test_measurement_entries_keep_every_element_once(spark):
    rows = ingest.measurement_entries(_measurements(spark)).collect()
    assert len(rows) == 60 + 5 + 5
    bad = [r for r in rows if r.datetime_text == "bad"]
    assert len(bad) == 2 and all(r.recorded_at is None and r.value is None for r in bad)


def test_same_reading_in_latest_and_history_gives_two_rows(spark):
    reading = {"value": 33.3, "datetime": "2025-05-31T11:00:00Z"}
    latest = _responses(spark, [(40, 1, T0, 200, _body([
        {"id": 501, "parameter": {"name": "pm25", "units": "ug/m3"}, "latest": reading}]))], LATEST_PAGES)
    history = _responses(spark, [(41, 501, "", "", T0, 200, _body([reading]))], MEASUREMENT_PAGES)
    rows = ingest.raw_rows(_stations(spark), latest, _sensors(spark), history).collect()
    assert [(r.pollutant_value, r.recorded_at) for r in rows] == [(33.3, dt.datetime(2025, 5, 31, 11))] * 2


def test_quarantine_reasons(spark):
    bad = ingest.quarantine_bad_payloads(_latest(spark), _sensors(spark), _measurements(spark)).collect()
    found = {(r.table_name, r.response_id, r.position, r.reason) for r in bad}
    assert ("latest_pages", 4, None, "http_error") in found
    assert ("latest_pages", 5, None, "unparsable") in found
    assert ("latest_pages", 1, 6, "no_parameter") in found and ("latest_pages", 1, 7, "no_parameter") in found
    assert ("latest_pages", 1, 6, "bad_datetime") in found and ("latest_pages", 1, 7, "bad_datetime") in found
    assert ("latest_pages", 2, 1, "bad_datetime") in found
    assert ("sensor_pages", 20, 2, "bad_sensor_id") in found and ("sensor_pages", 20, 3, "bad_sensor_id") in found
    assert ("sensor_pages", 20, 6, "no_parameter") in found and ("sensor_pages", 20, 6, "bad_sensor_id") not in found
    assert ("measurement_pages", 31, 5, "bad_datetime") in found
    assert len([f for f in found if f[0] == "measurement_pages" and f[1] == 31]) == 1


def _crawl(spark, crawl_id, pages):
    full = [{"id": i} for i in range(100)]
    rows = []
    for page, kind in pages:
        if kind == "full":
            rows.append((crawl_id, page, "PK", T0, 200, _body(full)))
        elif kind == "short":
            rows.append((crawl_id, page, "PK", T0, 200, _body(full[:7])))
        elif kind == "empty":
            rows.append((crawl_id, page, "PK", T0, 200, _body([])))
        elif kind == "failed":
            rows.append((crawl_id, page, "PK", T0, 500, None))
        elif kind == "truncated":
            rows.append((crawl_id, page, "PK", T0, 200, '{"results": [{"id": 1}'))
    return rows


def test_crawl_page_coverage_follows_the_paging_rule(spark):
    rows = (_crawl(spark, 1, [(1, "full"), (2, "short"), (3, "full")])
            + _crawl(spark, 2, [(1, "full"), (2, "full"), (3, "empty")])
            + _crawl(spark, 3, [(1, "full"), (3, "short")])
            + _crawl(spark, 4, [(1, "full"), (2, "failed"), (3, "short")])
            + _crawl(spark, 5, [(2, "short")])
            + _crawl(spark, 6, [(1, "full"), (1, "full"), (2, "truncated")])
            + _crawl(spark, 7, [(1, "full")]))
    got = {r.crawl_id: (r.pages_used, r.locations_used, r.complete)
           for r in ingest.crawl_page_coverage(_locations(spark, rows)).collect()}
    assert got == {1: (2, 107, True), 2: (2, 200, True), 3: (1, 100, False), 4: (1, 100, False),
                   5: (0, 0, False), 6: (1, 100, False), 7: (1, 100, False)}


def test_quality_report_counts(spark):
    report = {r.table_name: r for r in ingest.payload_quality_report(
        _stations(spark), _latest(spark), _sensors(spark), _measurements(spark)).collect()}
    latest = report["latest_pages"]
    assert (latest.landed_rows, latest.responses, latest.repeated_rows, latest.failed, latest.unparsable) == (6, 5, 1, 1, 1)
    assert latest.results == 7 + 1 + 1
    m = report["measurement_pages"]
    assert (m.landed_rows, m.responses, m.empty, m.results) == (5, 4, 1, 60 + 5 + 5)


def test_crawl_locations_are_the_elements_of_used_pages(spark):
    rows = (_crawl(spark, 1, [(1, "full"), (2, "short"), (3, "full")])
            + _crawl(spark, 3, [(1, "full"), (3, "short")])
            + _crawl(spark, 5, [(2, "short")]))
    pages = _locations(spark, rows)
    located = ingest.crawl_locations(pages).collect()
    per_crawl = {}
    for r in located:
        per_crawl.setdefault(r.crawl_id, set()).add((r.page, r.position))
    assert {k: len(v) for k, v in per_crawl.items()} == {1: 107, 3: 100}
    assert {page for page, _ in per_crawl[1]} == {1, 2}
    assert {page for page, _ in per_crawl[3]} == {1}
