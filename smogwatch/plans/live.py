"""Dashboard views over the clean readings table: recent rows, trend, feed, map.

Every function takes a session and the folder holding the tables and
returns a DataFrame; ``as_of`` is the dashboard clock and ``window`` the
recent window.  The ``*_SQL`` constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import recent as ops
from smogwatch.plans.common import DEFAULT_AS_OF, DEFAULT_AS_OF_SQL, TEN_MINUTE_BUCKET_SQL, fill
from smogwatch.sources.tables import read_table

_RECENT = f"SELECT * FROM aqi_clean WHERE recorded_at >= {DEFAULT_AS_OF_SQL} - INTERVAL 6 HOURS"


def recent_clean_readings(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          window=ops.RECENT_WINDOW) -> DataFrame:
    """Clean readings of the last ``window`` before ``as_of`` (and after it), newest ranked 1."""
    return ops.recent_clean_readings(read_table(spark, tables_dir, "aqi_clean"), as_of, window)


RECENT_CLEAN_READINGS_SQL = f"""
SELECT city, recorded_at, aqi_value, pm25, co2_ppm, health_risk, latitude, longitude,
       CAST(dense_rank() OVER (ORDER BY recorded_at DESC) AS INTEGER) AS recency_rank
FROM ({_RECENT})
"""


def aqi_trend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=ops.RECENT_WINDOW) -> DataFrame:
    """Mean AQI per city and 10-minute bucket over the recent readings."""
    return ops.aqi_trend(read_table(spark, tables_dir, "aqi_clean"), as_of, window)


AQI_TREND_SQL = f"""
SELECT {fill(TEN_MINUTE_BUCKET_SQL, 'recorded_at')} AS time_bucket, city, avg(aqi_value) AS aqi_value
FROM ({_RECENT}) WHERE city IS NOT NULL
GROUP BY 1, 2
"""


def aqi_trend_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI per city and 10-minute bucket over all history."""
    return ops.aqi_trend_full_history(read_table(spark, tables_dir, "aqi_clean"))


AQI_TREND_FULL_HISTORY_SQL = f"""
SELECT {fill(TEN_MINUTE_BUCKET_SQL, 'recorded_at')} AS time_bucket, city, avg(aqi_value) AS aqi_value
FROM aqi_clean WHERE city IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY 1, 2
"""


def active_cities(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=ops.RECENT_WINDOW) -> DataFrame:
    """Recently seen cities, most recently seen first."""
    return ops.active_cities(read_table(spark, tables_dir, "aqi_clean"), as_of, window)


ACTIVE_CITIES_SQL = f"""
SELECT city, last_seen, CAST(dense_rank() OVER (ORDER BY last_seen DESC) AS INTEGER) AS city_order
FROM (SELECT city, max(recorded_at) AS last_seen FROM ({_RECENT}) GROUP BY city)
"""

_TIES = ("aqi_value DESC NULLS LAST, pm25 DESC NULLS LAST, co2_ppm DESC NULLS LAST, "
         "health_risk DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST")


def latest_per_city(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=ops.RECENT_WINDOW) -> DataFrame:
    """The newest recent reading of every city."""
    return ops.latest_per_city(read_table(spark, tables_dir, "aqi_clean"), as_of, window)


LATEST_PER_CITY_SQL = f"""
SELECT city, recorded_at, aqi_value, pm25, co2_ppm, health_risk, latitude, longitude
FROM ({_RECENT}) WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY recorded_at DESC, {_TIES}) = 1
"""

_RISK_COLOR_SQL = ("CASE WHEN health_risk = 'LOW' THEN 'green' WHEN health_risk = 'MEDIUM' THEN 'yellow' "
                   "WHEN health_risk = 'HIGH' THEN 'orange' ELSE 'red' END")
_AQI_COLOR_SQL = ("CASE WHEN isnan(aqi_value) THEN 'red' WHEN aqi_value < 50 THEN 'green' "
                  "WHEN aqi_value < 100 THEN 'yellow' WHEN aqi_value < 200 THEN 'orange' ELSE 'red' END")


def live_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=ops.RECENT_WINDOW,
                size: int = ops.ALERT_FEED_SIZE) -> DataFrame:
    """The 20 newest recent readings with their risk colour, whatever the risk."""
    return ops.live_alerts(read_table(spark, tables_dir, "aqi_clean"), as_of, window, size)


LIVE_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY recorded_at DESC, city ASC NULLS LAST, {_TIES}) AS INTEGER) AS alert_rank,
       city, recorded_at, aqi_value, pm25, co2_ppm, health_risk, latitude, longitude,
       {_RISK_COLOR_SQL} AS risk_color
FROM ({_RECENT})
ORDER BY alert_rank LIMIT 20
"""

_POSITION_SQL = """
  CASE city WHEN 'Karachi' THEN 24.8607 WHEN 'Lahore' THEN 31.5204 WHEN 'Islamabad' THEN 33.6844
            WHEN 'Peshawar' THEN 34.0151 WHEN 'Multan' THEN 30.1575 ELSE 30.0 END::DOUBLE AS latitude,
  CASE city WHEN 'Karachi' THEN 67.0011 WHEN 'Lahore' THEN 74.3587 WHEN 'Islamabad' THEN 73.0479
            WHEN 'Peshawar' THEN 71.5249 WHEN 'Multan' THEN 71.5249 ELSE 70.0 END::DOUBLE AS longitude"""


def city_positions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=ops.RECENT_WINDOW) -> DataFrame:
    """Fixed map position of every recently seen city."""
    return ops.city_positions(read_table(spark, tables_dir, "aqi_clean"), as_of, window)


CITY_POSITIONS_SQL = f"""
SELECT city, {_POSITION_SQL}
FROM (SELECT DISTINCT city FROM ({_RECENT}) WHERE city IS NOT NULL)
"""


def live_map_markers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window=ops.RECENT_WINDOW) -> DataFrame:
    """One map marker per city: fixed position, colour, rounded AQI, risk and tooltip."""
    return ops.live_map_markers(read_table(spark, tables_dir, "aqi_clean"), as_of, window)


LIVE_MAP_MARKERS_SQL = f"""
WITH latest AS ({LATEST_PER_CITY_SQL}),
labelled AS (
  SELECT *, CASE WHEN aqi_value IS NULL OR isnan(aqi_value) THEN 'nan' ELSE printf('%.0f', aqi_value) END AS aqi_label
  FROM latest)
SELECT city, {_POSITION_SQL}, aqi_value, health_risk, {_AQI_COLOR_SQL} AS marker_color, aqi_label,
       city || ' - ' || aqi_label AS tooltip
FROM labelled
"""


def risk_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each health-risk value with its feed colour and reading count."""
    return ops.risk_colors(read_table(spark, tables_dir, "aqi_clean"))


RISK_COLORS_SQL = f"""
SELECT health_risk, {_RISK_COLOR_SQL} AS risk_color, count(*) AS readings FROM aqi_clean GROUP BY health_risk
"""


def aqi_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean reading coloured by its AQI as the map does."""
    return ops.aqi_colors(read_table(spark, tables_dir, "aqi_clean"))


AQI_COLORS_SQL = f"""
SELECT city, recorded_at, aqi_value, {_AQI_COLOR_SQL} AS aqi_color FROM aqi_clean
"""
