"""Forecasts on synthetic series with known trends; the readings are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from smogwatch.operators import forecast
from smogwatch.sources.schemas import AQI_CLEAN

AS_OF = dt.datetime(2025, 6, 1)


def _rows(city, points):
    return [(city, AS_OF + dt.timedelta(hours=x), y, None, None, "LOW", None, None) for x, y in points]


@pytest.fixture(scope="module")
def clean(spark):
    line = [(-6 + i / 12, 100 + 5 * (-6 + i / 12)) for i in range(72)]
    kink = [(-6 + i / 12, 150.0 if i < 36 else 150 + 20 * ((-6 + i / 12) + 3)) for i in range(72)]
    few = [(-1 + i / 12, 80.0) for i in range(9)]
    same_time = [(-2.0, 60.0 + i) for i in range(12)]
    with_nulls = [(-3 + i / 6, 90.0 if i % 2 else None) for i in range(12)]
    rows = (_rows("Line", line) + _rows("Kink", kink) + _rows("Few", few) + _rows("Flat", same_time)
            + _rows("Gappy", with_nulls) + _rows("Old", [(-30 + i, 70.0) for i in range(20)]))
    return spark.createDataFrame(rows, AQI_CLEAN)


def test_eligibility_counts_null_aqi(clean):
    got = {r.city: (r.row_count, r.eligible) for r in forecast.forecast_eligibility(clean, AS_OF).collect()}
    assert got == {"Line": (72, True), "Kink": (72, True), "Few": (9, False), "Flat": (12, True),
                   "Gappy": (12, True)}


def test_grid_is_history_plus_six_unaligned_hours(clean):
    grid = forecast.forecast_grid(clean, AS_OF).where("city = 'Gappy'").orderBy("ds").collect()
    history = [r for r in grid if not r.is_future]
    future = [r.ds for r in grid if r.is_future]
    assert len(history) == 6
    last = max(r.ds for r in history)
    assert future == [last + dt.timedelta(hours=k) for k in range(1, 7)]


def test_linear_forecast_recovers_a_line_and_skips_degenerate_cities(clean):
    rows = forecast.forecast_aqi_linear(clean, AS_OF).collect()
    line = [r for r in rows if r.city == "Line"]
    assert len(line) == 72 + 6
    for r in line:
        x = (r.ds - AS_OF).total_seconds() / 3600
        assert r.yhat == pytest.approx(100 + 5 * x, abs=1e-6)
        assert r.yhat_upper - r.yhat_lower == pytest.approx(0, abs=1e-4)
    flat = [r for r in rows if r.city == "Flat"]
    assert flat and all(r.yhat is None and r.yhat_lower is None for r in flat)
    assert {r.city for r in rows} == {"Line", "Kink", "Flat", "Gappy"}


def _future(rows, city):
    return sorted((r for r in rows if r.city == city and r.is_future), key=lambda r: r.ds)


def test_trend_model_follows_the_line_and_the_kink(clean):
    rows = forecast.forecast_trend(clean, AS_OF).collect()
    assert all(r.status == "ok" for r in rows)
    line = _future(rows, "Line")
    for r in line:
        x = (r.ds - AS_OF).total_seconds() / 3600
        assert r.yhat == pytest.approx(100 + 5 * x, rel=0.02)
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
    kink = _future(rows, "Kink")
    slope = (kink[-1].yhat - kink[0].yhat) / 5
    linear = forecast.forecast_aqi_linear(clean, AS_OF).where("city = 'Kink'").orderBy("ds").collect()[-6:]
    linear_slope = (linear[-1].yhat - linear[0].yhat) / 5
    assert abs(slope - 20) < abs(linear_slope - 20)
    assert slope == pytest.approx(20, rel=0.25)


def test_degenerate_series_does_not_fail_other_cities(clean):
    rows = forecast.forecast_trend(clean, AS_OF).collect()
    flat = [r for r in rows if r.city == "Flat"]
    assert len(flat) == 1 + 6
    assert all(r.status == "ok" for r in flat)
    hist = [r for r in flat if not r.is_future][0]
    assert hist.yhat == pytest.approx(65.5, rel=0.05)


def test_fit_failure_stays_with_its_city():
    import pandas as pd

    # Made-up statistics missing the sums of x squared, so the fit cannot run.
    bins = pd.DataFrame({"n": [3], "sx": [1.0], "sy": [9.0], "sxy": [2.0], "syy": [30.0],
                         "xmin": [-1.0], "xmax": [0.0], "yabs": [4.0], "bin_x": [-1.0]})
    out = forecast._fit_group(("Broken",), bins, 6)
    assert out.loc[0, "city"] == "Broken" and out.loc[0, "status"] == "failed"
    assert "KeyError" in out.loc[0, "message"] and out.loc[0, "n_rows"] == 3


def test_minute_statistics_give_the_exact_row_loss(spark):
    import numpy as np

    # Made-up readings: many rows per minute, irregular times, one busy city.
    rng = np.random.default_rng(7)
    seconds = np.sort(rng.integers(-6 * 3600, 0, size=400))
    values = 120 + 0.002 * seconds + rng.normal(0, 15, size=400)
    rows = [("Busy", AS_OF + dt.timedelta(seconds=int(s)), float(v)) for s, v in zip(seconds, values)]
    series = spark.createDataFrame(rows, "city string, ds timestamp, y double")
    bins = forecast.trend_statistics(series, AS_OF).toPandas()
    design = forecast.trend_design(bins)
    x = seconds / 3600.0
    t = (x - design["x0"]) / design["span"]
    y = values / design["y_scale"]
    for _ in range(5):
        theta = rng.normal(0, 1, size=design["H"].shape[0])
        model = theta[0] * t + theta[1] + np.maximum(t[:, None] - design["cps"], 0.0) @ theta[2:]
        direct = float(np.sum((y - model) ** 2))
        quadratic = float(theta @ design["H"] @ theta - 2 * design["g"] @ theta + design["C"])
        assert quadratic == pytest.approx(direct, rel=1e-8)
    assert len(design["cps"]) > 0


def test_one_city_is_forecast_alone_and_filtered_in_the_scan(clean, tmp_path):
    clean.write.parquet(str(tmp_path / "clean"))
    stored = clean.sparkSession.read.parquet(str(tmp_path / "clean"))
    chosen = forecast.forecast_trend(stored, AS_OF, city="Line")
    every = forecast.forecast_trend(stored, AS_OF).where("city = 'Line'")
    assert sorted(chosen.collect()) == sorted(every.collect())
    session = clean.sparkSession
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = forecast.forecast_trend(stored, AS_OF, city="Line")._jdf.queryExecution().executedPlan().toString()
    session.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scans and all("EqualTo(city,Line)" in line for line in scans)
