"""AQI scoring, colours and labels on literal values, and properties over random inputs."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from smogwatch.functions.aqi import AQI_BANDS, aqi_category, aqi_color, aqi_value, health_risk, pm25_health_risk, risk_color
from smogwatch.functions.labels import fixed, python_fixed, thousands

NAN = float("nan")

# pm25, AQI, category, risk, map colour
AQI_CASES = [
    (0.0, 0.0, "GOOD", "LOW", "green"),
    (0.0012, 0.01, "GOOD", "LOW", "green"),
    (0.03, 0.12, "GOOD", "LOW", "green"),
    (12.0, 50.0, "GOOD", "LOW", "yellow"),
    (12.1, 51.0, "MODERATE", "LOW", "yellow"),
    (20.0, 67.61, "MODERATE", "LOW", "yellow"),
    (35.4, 100.0, "MODERATE", "LOW", "orange"),
    (35.5, 101.0, "UNHEALTHY FOR SENSITIVE", "MEDIUM", "orange"),
    (55.4, 150.0, "UNHEALTHY FOR SENSITIVE", "MEDIUM", "orange"),
    (55.5, 151.0, "UNHEALTHY", "HIGH", "orange"),
    (100.0, 173.98, "UNHEALTHY", "HIGH", "orange"),
    (150.4, 200.0, "UNHEALTHY", "HIGH", "red"),
    (150.5, 201.0, "VERY UNHEALTHY", "HIGH", "red"),
    (250.4, 300.0, "VERY UNHEALTHY", "HIGH", "red"),
    (250.5, 301.0, "HAZARDOUS", "CRITICAL", "red"),
    (500.4, 500.0, "HAZARDOUS", "CRITICAL", "red"),
]
UNSCORABLE = [None, NAN, -1.0, 12.05, 35.45, 55.45, 150.45, 250.45, 500.5, -0.0001]


def _score(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "pm25 double")
    out = df.select("pm25", aqi_value("pm25").alias("aqi"), aqi_category("pm25").alias("cat"),
                    pm25_health_risk("pm25").alias("risk"), aqi_color(aqi_value("pm25")).alias("color"))
    return out.collect()


def test_band_edges_and_rounding(spark):
    rows = _score(spark, [c[0] for c in AQI_CASES])
    for row, (pm25, aqi, cat, risk, color) in zip(rows, AQI_CASES):
        assert (row.aqi, row.cat, row.risk, row.color) == (aqi, cat, risk, color), pm25


def test_unscorable_values_are_null_and_unknown(spark):
    rows = _score(spark, UNSCORABLE)
    for row in rows:
        assert row.aqi is None and row.cat is None and row.risk == "UNKNOWN" and row.color == "red"


def test_health_risk_of_other_text_is_unknown(spark):
    df = spark.createDataFrame([("GOOD",), ("good",), (None,), ("HAZARDOUS",)], "c string")
    assert [r[0] for r in df.select(health_risk("c")).collect()] == ["LOW", "UNKNOWN", "UNKNOWN", "CRITICAL"]


def test_risk_colors(spark):
    df = spark.createDataFrame([("LOW",), ("MEDIUM",), ("HIGH",), ("CRITICAL",), ("UNKNOWN",), (None,), ("low",)],
                               "r string")
    assert [r[0] for r in df.select(risk_color("r")).collect()] == [
        "green", "yellow", "orange", "red", "red", "red", "red"]


def test_map_colors_disagree_with_bands_at_limits(spark):
    df = spark.createDataFrame([(49.99,), (50.0,), (99.99,), (100.0,), (199.99,), (200.0,), (None,), (NAN,)],
                               "a double")
    assert [r[0] for r in df.select(aqi_color("a")).collect()] == [
        "green", "yellow", "yellow", "orange", "orange", "red", "red", "red"]


def _python_aqi(pm25: float):
    for low, high, aqi_low, aqi_high, _, _ in AQI_BANDS:
        if low <= pm25 <= high:
            return round((aqi_high - aqi_low) / (high - low) * (pm25 - low) + aqi_low, 2)
    return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-5, max_value=520, allow_nan=False),
    st.integers(min_value=0, max_value=50_040).map(lambda k: k / 100),
    st.integers(min_value=0, max_value=120_000).map(lambda k: k / 10_000),
), min_size=1, max_size=200))
def test_matches_python_rounding(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "pm25 double").select(
        "pm25", aqi_value("pm25").alias("aqi")).collect()
    for row in rows:
        assert row.aqi == _python_aqi(row.pm25), row.pm25


def test_aqi_is_monotonic_and_bounded(spark):
    grid = [k / 100 for k in range(0, 50_041)]
    rows = (spark.createDataFrame([(v,) for v in grid], "pm25 double")
            .select("pm25", aqi_value("pm25").alias("aqi")).where("aqi IS NOT NULL").orderBy("pm25").collect())
    values = [r.aqi for r in rows]
    assert all(0 <= v <= 500 for v in values)
    assert all(a <= b for a, b in zip(values, values[1:]))


@pytest.mark.parametrize("value, decimals, text", [
    (100.5, 0, "100"), (101.5, 0, "102"), (2.675, 2, "2.67"), (0.125, 2, "0.12"),
    (25.0, 1, "25.0"), (0.05, 1, "0.1"), (1234.5, 0, "1234"),
])
def test_fixed_labels_follow_python(spark, value, decimals, text):
    got = spark.createDataFrame([(value,)], "x double").select(fixed(F.col("x"), decimals)).first()[0]
    assert got == text == f"{value:.{decimals}f}"


def test_labels_for_null_and_counts(spark):
    df = spark.createDataFrame([(None, 1234567), (NAN, 0)], "x double, n long")
    rows = df.select(python_fixed(F.col("x"), 0), thousands(F.col("n"))).collect()
    assert [tuple(r) for r in rows] == [("nan", "1,234,567"), ("nan", "0")]
    assert f"{math.nan:.0f}" == "nan"
