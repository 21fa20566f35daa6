"""The forecast replay against forecasts made one at a time; the readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from smogwatch.operators.backtest import forecast_backtest
from smogwatch.sources.schemas import AQI_CLEAN

AS_OF = dt.datetime(2025, 6, 1)


def test_replay_equals_forecasts_made_one_at_a_time(spark):
    rng = np.random.default_rng(3)
    points = [("Lahore", round(float(x), 4), float(100 + 3 * x + rng.normal(0, 8)))
              for x in rng.uniform(-30, 1, 260)]
    points += points[:20]  # repeated readings count
    points += [("Lahore", -8.0, None), ("Lahore", -8.5, math.nan), (None, -3.0, 50.0)]
    points += [("Few", -7.0 - i / 10, 60.0) for i in range(9)] + [("Few", -1.0, 60.0)]
    # Ten readings of one time define no line.
    points += [("Still", -7.0, 60.0 + i) for i in range(10)] + [("Still", -1.0, 60.0)]
    clean = spark.createDataFrame(
        [(city, AS_OF + dt.timedelta(hours=x), y, None, None, "LOW", None, None) for city, x, y in points], AQI_CLEAN)

    errors = defaultdict(list)
    for origin in (-6, -12, -18, -24):
        known = [(x, y) for city, x, y in points if city == "Lahore" and origin - 6 <= x < origin
                 and y is not None and not math.isnan(y)]
        slope, offset = np.polyfit(*zip(*known), 1)
        mean = np.mean([y for _, y in known])
        for city, x, y in points:
            if city == "Lahore" and origin <= x < origin + 6 and y is not None and not math.isnan(y):
                errors[int(x - origin) + 1].append((abs(y - offset - slope * x), abs(y - mean)))

    rows = {(row.city, row.step): row for row in forecast_backtest(clean, AS_OF).collect()}
    assert set(rows) == {("Lahore", step) for step in errors}
    for step, expected in errors.items():
        row = rows["Lahore", step]
        assert row.readings == len(expected)
        assert row.linear_mae == pytest.approx(np.mean([line for line, _ in expected]))
        assert row.mean_mae == pytest.approx(np.mean([mean for _, mean in expected]))
        assert 0 < row.model_mae < 40
        assert 0 <= row.linear_coverage <= 1 and 0 <= row.model_coverage <= 1
    share = sum(row.model_coverage * row.readings for row in rows.values()) / sum(row.readings for row in rows.values())
    assert share > 0.5
