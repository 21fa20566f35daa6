"""Forecast queries over the recent clean readings, for every eligible city at once or one chosen ``city``.

The ``*_SQL`` constants state the deterministic ones (eligibility, series,
grid, straight-line forecast) in DuckDB; the trend-model forecasts are
checked against series with known trends instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import backtest, forecast as ops
from smogwatch.operators.recent import RECENT_WINDOW
from smogwatch.plans.common import DEFAULT_AS_OF, DEFAULT_AS_OF_SQL
from smogwatch.sources.tables import read_table

_RECENT = f"SELECT * FROM aqi_clean WHERE recorded_at >= {DEFAULT_AS_OF_SQL} - INTERVAL 6 HOURS"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aqi_clean")


def forecast_eligibility(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW,
                         min_rows: int = ops.MIN_ROWS) -> DataFrame:
    """Recent row count per city and whether it is enough to forecast."""
    return ops.forecast_eligibility(_clean(spark, tables_dir), as_of, window, min_rows)


FORECAST_ELIGIBILITY_SQL = f"""
SELECT city, count(*) AS row_count, count(*) >= 10 AS eligible
FROM ({_RECENT}) WHERE city IS NOT NULL GROUP BY city
"""


def city_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW,
                city: str | None = None) -> DataFrame:
    """Every city's recent AQI as (ds, y) pairs, ranked by time within the city."""
    return ops.city_series(_clean(spark, tables_dir), as_of, window, city)


CITY_SERIES_SQL = f"""
SELECT city, recorded_at AS ds, aqi_value AS y,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY recorded_at) AS INTEGER) AS ds_rank
FROM ({_RECENT}) WHERE city IS NOT NULL
"""

_ELIGIBLE_SERIES = f"""
  eligible AS (SELECT city FROM ({_RECENT}) WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 10),
  series AS (SELECT city, recorded_at AS ds, aqi_value AS y FROM ({_RECENT})
             WHERE city IN (SELECT city FROM eligible) AND aqi_value IS NOT NULL),
  grid AS (
    SELECT DISTINCT city, ds, false AS is_future FROM series
    UNION ALL
    SELECT city, last_ds + step * INTERVAL 1 HOUR AS ds, true AS is_future
    FROM (SELECT city, max(ds) AS last_ds, unnest(range(1, 7)) AS step FROM series GROUP BY city))"""


def forecast_grid(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW,
                  min_rows: int = ops.MIN_ROWS, steps: int = ops.FORECAST_STEPS,
                  city: str | None = None) -> DataFrame:
    """History times plus six hourly steps per eligible city."""
    return ops.forecast_grid(_clean(spark, tables_dir), as_of, window, min_rows, steps, city)


FORECAST_GRID_SQL = f"""
WITH {_ELIGIBLE_SERIES}
SELECT city, ds, is_future FROM grid
"""


def forecast_aqi_linear(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW,
                        min_rows: int = ops.MIN_ROWS, steps: int = ops.FORECAST_STEPS,
                        city: str | None = None) -> DataFrame:
    """Straight-line forecast per eligible city with an 80% prediction band."""
    return ops.forecast_aqi_linear(_clean(spark, tables_dir), as_of, window, min_rows, steps, city)


_HOURS = f"(epoch_us(ds) - epoch_us({DEFAULT_AS_OF_SQL}))::DOUBLE / 3600000000.0"

FORECAST_AQI_LINEAR_SQL = f"""
WITH {_ELIGIBLE_SERIES},
  fits AS (
    SELECT city, regr_count(y, x) AS n, regr_avgx(y, x) AS xbar, regr_sxx(y, x) AS sxx,
           regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM (SELECT city, y, {_HOURS} AS x FROM series) GROUP BY city),
  joined AS (
    SELECT g.city, g.ds, {_HOURS.replace('ds', 'g.ds')} AS x, f.*,
           f.n >= 3 AND f.sxx > 0 AS ok,
           sqrt(greatest(f.syy - f.sxy * f.sxy / f.sxx, 0.0) / (f.n - 2)) AS s
    FROM grid g JOIN fits f ON f.city = g.city)
SELECT city, ds,
       CASE WHEN ok THEN a + b * x END AS yhat,
       CASE WHEN ok THEN a + b * x - 1.2816 * s * sqrt(1 + 1 / n + (x - xbar) * (x - xbar) / sxx) END AS yhat_lower,
       CASE WHEN ok THEN a + b * x + 1.2816 * s * sqrt(1 + 1 / n + (x - xbar) * (x - xbar) / sxx) END AS yhat_upper
FROM joined
"""


def forecast_aqi(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW,
                 min_rows: int = ops.MIN_ROWS, steps: int = ops.FORECAST_STEPS,
                 city: str | None = None) -> DataFrame:
    """Trend-model AQI prediction per eligible city for its history and six hours ahead."""
    return ops.forecast_trend(_clean(spark, tables_dir), as_of, window, min_rows, steps, city).select(
        "city", "ds", "yhat")


def forecast_interval(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW,
                      min_rows: int = ops.MIN_ROWS, steps: int = ops.FORECAST_STEPS,
                      city: str | None = None) -> DataFrame:
    """The 80% uncertainty band around each eligible city's trend-model prediction."""
    return ops.forecast_trend(_clean(spark, tables_dir), as_of, window, min_rows, steps, city).select(
        "city", "ds", "yhat", "yhat_lower", "yhat_upper")


def city_forecasts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=RECENT_WINDOW,
                   min_rows: int = ops.MIN_ROWS, steps: int = ops.FORECAST_STEPS,
                   city: str | None = None) -> DataFrame:
    """The whole forecast job: every eligible city's fit, prediction, band and fit status."""
    return ops.forecast_trend(_clean(spark, tables_dir), as_of, window, min_rows, steps, city)


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      min_rows: int = ops.MIN_ROWS) -> DataFrame:
    """Per city and hour ahead, how far the forecasts of all history were off."""
    return backtest.forecast_backtest(_clean(spark, tables_dir), as_of, min_rows)
