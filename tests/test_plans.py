"""Physical plans: filters and columns reach the scan, top-k stays per task, no Python per row."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from smogwatch.plans import cleaning, forecasting, ingest, live, summary

FOLDER = "sf0.01"


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_recent_filter_and_columns_reach_the_scan(spark, capsys):
    plan = _plan(live.aqi_trend(spark, tables_dir(FOLDER)), capsys)
    assert "PushedFilters: [IsNotNull(recorded_at), GreaterThanOrEqual(recorded_at," in plan
    assert "ReadSchema: struct<city:string,recorded_at:timestamp,aqi_value:double>" in plan
    assert "partial_avg" in plan


def test_feed_is_a_per_task_top_k(spark, capsys):
    plan = _plan(live.live_alerts(spark, tables_dir(FOLDER)), capsys)
    assert "TakeOrderedAndProject" in plan


def test_newest_per_city_limits_before_the_shuffle(spark, capsys):
    plan = _plan(live.latest_per_city(spark, tables_dir(FOLDER)), capsys)
    assert plan.count("WindowGroupLimit") >= 2
    partial = plan.index("Partial")
    exchange = plan.index("Exchange")
    assert partial > exchange


def test_city_day_rollup_combines_map_side(spark, capsys):
    from smogwatch.operators.daily import build_city_daily
    from smogwatch.sources.tables import read_table
    plan = _plan(build_city_daily(read_table(spark, tables_dir(FOLDER), "aqi_clean"), "2025-06-01"), capsys)
    assert "partial_count" in plan and "partial_sum" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

NO_PYTHON = {
    "score_pm25_readings": cleaning.score_pm25_readings,
    "duplicate_raw_readings": cleaning.duplicate_raw_readings,
    "current_city_daily": summary.current_city_daily,
    "dashboard_kpis": summary.dashboard_kpis,
    "city_daily_snapshot": summary.city_daily_snapshot,
    "recent_clean_readings": live.recent_clean_readings,
    "live_map_markers": live.live_map_markers,
    "latest_entries": ingest.latest_entries,
    "history_raw_rows": ingest.history_raw_rows,
    "crawl_page_coverage": ingest.crawl_page_coverage,
    "forecast_aqi_linear": forecasting.forecast_aqi_linear,
    "city_series": forecasting.city_series,
}


@pytest.mark.parametrize("name", sorted(NO_PYTHON))
def test_no_python_in_the_plan(spark, capsys, name):
    plan = _plan(NO_PYTHON[name](spark, tables_dir(FOLDER)), capsys)
    assert not any(node in plan for node in PYTHON_NODES), name


def test_trend_model_is_the_only_grouped_python_step(spark, capsys):
    plan = _plan(forecasting.city_forecasts(spark, tables_dir(FOLDER)), capsys)
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("query", [forecasting.forecast_grid, forecasting.forecast_aqi_linear,
                                   forecasting.city_forecasts])
def test_forecasts_scan_the_readings_twice(spark, capsys, query):
    plan = _plan(query(spark, tables_dir(FOLDER)), capsys)
    assert plan.count("ReadSchema") == 2


def test_recent_window_prunes_day_partitions(spark, capsys, tmp_path):
    from smogwatch.operators import recent
    from smogwatch.plans.cleaning import read_clean_table, write_clean
    from smogwatch.sources.tables import read_table
    out = str(tmp_path / "clean")
    clean = read_table(spark, tables_dir("odd"), "aqi_clean")
    write_clean(clean, out)
    partitioned = read_clean_table(spark, out)
    trend = recent.aqi_trend(partitioned, "2025-06-01 00:00:00")
    plan = _plan(trend, capsys)
    assert "PartitionFilters: [isnotnull(recorded_date" in plan and "(recorded_date#" in plan
    from conftest import assert_same_rows, spark_rows
    assert_same_rows(spark_rows(trend), spark_rows(recent.aqi_trend(clean, "2025-06-01 00:00:00")), "pruned")
