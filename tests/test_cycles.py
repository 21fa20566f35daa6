"""The usual week and the travel of smog on hourly readings built here."""

from __future__ import annotations

import datetime as dt
import math

from conftest import assert_same_rows, spark_rows
from smogwatch.operators.cycles import daily_weekly_cycle, smog_travel
from smogwatch.sources.schemas import AQI_CLEAN

MONDAY = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)


def _clean(spark, rows):
    return spark.createDataFrame(
        [(city, MONDAY + dt.timedelta(hours=hour), aqi, None, None, "LOW", None, None) for city, hour, aqi in rows], AQI_CLEAN)


def test_usual_week_weighs_weeks_not_readings(spark):
    week = 7 * 24
    rows = [("A", 20, 10.0), ("A", 20.5, 30.0), ("A", 20.5, 30.0), ("A", 20 + week, 60.0), ("A", 18.99, 5.0),
            ("A", 20, None), ("A", 20, float("nan")), (None, 20, 9.0), ("a", 6 * 24 + 19, 7.0)]
    # 20:00 UTC on Monday is 01:00 on Tuesday, five hours ahead.
    assert_same_rows(spark_rows(daily_weekly_cycle(_clean(spark, rows))), [
        ("A", 2, 1, 40.0, 2), ("A", 1, 23, 5.0, 1), ("a", 1, 0, 7.0, 1)])


def test_smog_arrives_three_hours_later(spark):
    hours = range(28 * 24)
    wave = lambda hour: 100 + 50 * math.sin(hour * hour / 977) + 20 * math.sin(hour / 5)
    rows = [(city, hour, wave(hour - delay)) for city, delay in (("A", 0), ("B", 3), ("Unknown City", 1)) for hour in hours]
    rows += [("C", hour, 50.0) for hour in hours] + [("D", hour, wave(hour)) for hour in range(100)]
    found = {(row.from_city, row.to_city): row for row in smog_travel(_clean(spark, rows)).collect()}
    assert set(found) == {("A", "B"), ("B", "A")}
    assert found["A", "B"].lag_hours == 3 and found["A", "B"].correlation > 0.9
    assert found["A", "B"].hours == len(hours) - 3
