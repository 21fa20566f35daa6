"""Dashboard views on small literal tables; the readings and summaries are made up for the test."""

from __future__ import annotations

import datetime as dt

from smogwatch.operators import daily, kpis, recent
from smogwatch.sources.schemas import AQI_CLEAN, CITY_DAILY

AS_OF = dt.datetime(2025, 6, 1)
DAY = dt.date(2025, 5, 30)


def _daily(spark, rows):
    full = [(city, day, aqi, None, None, None, None, risk, n, None, None, AS_OF) for city, day, aqi, risk, n in rows]
    return spark.createDataFrame(full, CITY_DAILY)


def _clean(spark, rows):
    return spark.createDataFrame(
        [(city, ts, aqi, None, None, risk, None, None) for city, ts, aqi, risk in rows], AQI_CLEAN)


def test_kpis_on_an_empty_table(spark):
    row = kpis.dashboard_kpis(_daily(spark, [])).first()
    assert tuple(row) == ("N/A", "0", "0%", "No Data")
    assert tuple(kpis.pct_critical_readings(_daily(spark, [])).first()) == (0, 0, 0.0)
    assert kpis.total_readings(_daily(spark, [])).first()[0] == 0
    assert kpis.data_as_of(_daily(spark, [])).first()[0] is None
    assert kpis.highest_aqi_city_day(_daily(spark, [])).count() == 0


def test_kpis_weight_whole_days_and_break_ties_by_newest_day(spark):
    table = _daily(spark, [
        ("Lahore", DAY, 310.4, "CRITICAL", 30),
        ("Karachi", DAY - dt.timedelta(days=1), 310.4, "LOW", 90),
        (None, DAY, None, "LOW", 0),
    ])
    row = kpis.dashboard_kpis(table).first()
    assert tuple(row) == ("Lahore (310)", "120", "25.0%", "2025-05-30")
    best = kpis.highest_aqi_city_day(table).first()
    assert (best.city, best.report_date) == ("Lahore", DAY)


def test_zero_counts_print_zero_percent_with_a_decimal(spark):
    row = kpis.dashboard_kpis(_daily(spark, [("Multan", DAY, 50.0, "CRITICAL", 0)])).first()
    assert row.critical_label == "0.0%" and row.total_label == "0"


def test_recent_window_edges(spark):
    edge = AS_OF - dt.timedelta(hours=6)
    rows = _clean(spark, [
        ("Lahore", edge, 10.0, "LOW"),
        ("Lahore", edge - dt.timedelta(microseconds=1), 20.0, "LOW"),
        ("Lahore", AS_OF + dt.timedelta(hours=1), 30.0, "LOW"),
    ])
    kept = sorted(r.aqi_value for r in recent.recent_readings(rows, AS_OF).collect())
    assert kept == [10.0, 30.0]


def test_ten_minute_buckets_and_null_city(spark):
    t1 = dt.datetime(2025, 5, 31, 22, 9, 59)
    t2 = dt.datetime(2025, 5, 31, 22, 10, 0)
    rows = _clean(spark, [("Lahore", t1, 100.0, "HIGH"), ("Lahore", t2, 50.0, "LOW"),
                          ("Lahore", t2, None, "UNKNOWN"), (None, t2, 70.0, "LOW")])
    trend = {(r.time_bucket, r.city): r.aqi_value for r in recent.aqi_trend(rows, AS_OF).collect()}
    assert trend == {(dt.datetime(2025, 5, 31, 22, 0), "Lahore"): 100.0,
                     (dt.datetime(2025, 5, 31, 22, 10), "Lahore"): 50.0}
    feed_cities = {r.city for r in recent.live_alerts(rows, AS_OF).collect()}
    assert None in feed_cities
    assert {r.city for r in recent.live_map_markers(rows, AS_OF).collect()} == {"Lahore"}


def test_feed_keeps_the_newest_twenty(spark):
    rows = _clean(spark, [("Quetta", AS_OF - dt.timedelta(minutes=i), float(i), "LOW") for i in range(25)])
    feed = recent.live_alerts(rows, AS_OF).orderBy("alert_rank").collect()
    assert [r.alert_rank for r in feed] == list(range(1, 21))
    assert [r.aqi_value for r in feed] == [float(i) for i in range(20)]
    assert {r.risk_color for r in feed} == {"green"}


def test_newest_row_per_city_keeps_a_null_aqi(spark):
    rows = _clean(spark, [("Sialkot", AS_OF - dt.timedelta(hours=1), 80.0, "LOW"),
                          ("Sialkot", AS_OF - dt.timedelta(minutes=5), None, "UNKNOWN")])
    latest = recent.latest_per_city(rows, AS_OF).first()
    assert latest.aqi_value is None and latest.health_risk == "UNKNOWN"
    marker = recent.live_map_markers(rows, AS_OF).first()
    assert (marker.marker_color, marker.aqi_label, marker.tooltip) == ("red", "nan", "Sialkot - nan")
    assert (marker.latitude, marker.longitude) == (30.0, 70.0)


def test_dominant_risk_tie_goes_to_the_more_severe(spark):
    t = dt.datetime(2025, 5, 30, 12)
    rows = _clean(spark, [("Multan", t, 40.0, "LOW"), ("Multan", t, 45.0, "LOW"),
                          ("Multan", t, 120.0, "MEDIUM"), ("Multan", t, 130.0, "MEDIUM"),
                          ("Multan", t, None, "weird")])
    row = daily.build_city_daily(rows, AS_OF).first()
    assert (row.dominant_risk, row.reading_count, row.avg_aqi, row.max_aqi, row.min_aqi) == (
        "MEDIUM", 5, 83.75, 130.0, 40.0)
