"""Views over the recent clean readings: trend, alert feed, live map.

"Recent" means ``recorded_at >= as_of - window`` with no upper bound (a
station clock running ahead still shows up).  ``as_of`` is always an
explicit parameter, never the wall clock, so results are reproducible; the
bound is a literal, so it reaches the Parquet scan as a pushed filter and
prunes date partitions of a partitioned clean table.

The busiest city can hold a large share of all rows, so nothing here
partitions whole rows by city alone: trends aggregate with map-side
partials, the newest row per city uses a partial ``WindowGroupLimit``,
the feed is a per-task top-20 merged once, and ranks go through
``ranking.dense_rank_by_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.aqi import aqi_color, risk_color
from smogwatch.functions.labels import python_fixed
from smogwatch.functions.timefn import MICROS_PER_DAY, ten_minute_bucket, to_interval_micros, to_micros
from smogwatch.operators.ranking import dense_rank_by_time, dense_rank_small
from smogwatch.sources.schemas import CLEAN_COLUMNS

# The dashboard's recent window and feed length.
RECENT_WINDOW = "6 hours"
ALERT_FEED_SIZE = 20

# Fixed map positions of the five monitored cities (exact, case-sensitive
# names) and the position used for every other name.
CITY_POSITIONS = (
    ("Karachi", 24.8607, 67.0011),
    ("Lahore", 31.5204, 74.3587),
    ("Islamabad", 33.6844, 73.0479),
    ("Peshawar", 34.0151, 71.5249),
    ("Multan", 30.1575, 71.5249),
)
DEFAULT_POSITION = (30.0, 70.0)

# Tie-breaks after recorded_at: the remaining reading columns, descending, NULLs last.
TIE_COLUMNS = ("aqi_value", "pm25", "co2_ppm", "health_risk", "latitude", "longitude")


def recent_bound(as_of, window=RECENT_WINDOW):
    """The earliest ``recorded_at`` inside the recent window, as a literal."""
    return F.timestamp_micros(F.lit(to_micros(as_of) - to_interval_micros(window)))


def recent_readings(clean: DataFrame, as_of, window=RECENT_WINDOW) -> DataFrame:
    """Clean rows with ``recorded_at >= as_of - window``; rows after ``as_of`` are kept.

    On a clean table partitioned by ``recorded_date`` the same bound is also
    stated on the day, so whole older day folders are never listed or read.
    """
    bound_micros = to_micros(as_of) - to_interval_micros(window)
    recent = clean.where(F.col("recorded_at") >= recent_bound(as_of, window))
    if "recorded_date" in clean.columns:
        first_day = F.date_from_unix_date(F.lit(bound_micros // MICROS_PER_DAY))
        recent = recent.where(F.col("recorded_date") >= first_day)
    return recent


def recent_clean_readings(clean: DataFrame, as_of, window=RECENT_WINDOW) -> DataFrame:
    """Recent rows, copies kept, with ``recency_rank`` (dense rank of time, 1 = newest)."""
    recent = recent_readings(clean, as_of, window).select(*CLEAN_COLUMNS)
    return dense_rank_by_time(recent, "recorded_at", "recency_rank", descending=True).select(
        *CLEAN_COLUMNS, "recency_rank")


def city_trend(readings: DataFrame) -> DataFrame:
    """Mean AQI per (10-minute bucket, city) over rows with a city; no gap filling."""
    return (readings.where(F.col("city").isNotNull())
            .groupBy(ten_minute_bucket(F.col("recorded_at")).alias("time_bucket"), "city")
            .agg(F.avg("aqi_value").alias("aqi_value")))


def aqi_trend(clean: DataFrame, as_of, window=RECENT_WINDOW) -> DataFrame:
    """The home-page trend line over the recent window."""
    return city_trend(recent_readings(clean, as_of, window))


def aqi_trend_full_history(clean: DataFrame) -> DataFrame:
    """The 10-minute city trend over every timestamped clean reading."""
    return city_trend(clean.where(F.col("recorded_at").isNotNull()))


def active_cities(clean: DataFrame, as_of, window=RECENT_WINDOW) -> DataFrame:
    """Distinct recent cities (NULL included) with last-seen time, most recent first."""
    seen = recent_readings(clean, as_of, window).groupBy("city").agg(
        F.max("recorded_at").alias("last_seen"))
    return dense_rank_small(seen, "last_seen", "city_order", descending=True).select(
        "city", "last_seen", "city_order")


def newest_first_order():
    return [F.desc("recorded_at")] + [F.desc_nulls_last(c) for c in TIE_COLUMNS]


def latest_per_city(clean: DataFrame, as_of, window=RECENT_WINDOW) -> DataFrame:
    """The newest recent row of every non-null city, even when its AQI is NULL."""
    recent = recent_readings(clean, as_of, window).where(F.col("city").isNotNull())
    newest = Window.partitionBy("city").orderBy(*newest_first_order())
    return (recent.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .select(*CLEAN_COLUMNS))


def alert_order():
    return ([F.desc("recorded_at"), F.asc_nulls_last("city")]
            + [F.desc_nulls_last(c) for c in TIE_COLUMNS])


def top_alerts(readings: DataFrame, size: int = ALERT_FEED_SIZE) -> DataFrame:
    """The ``size`` first rows in feed order, ranked 1..size, with their risk colour."""
    top = readings.select(*CLEAN_COLUMNS).orderBy(*alert_order()).limit(size)
    ranked = top.withColumn("alert_rank", F.row_number().over(Window.orderBy(*alert_order())))
    return ranked.select("alert_rank", *CLEAN_COLUMNS, risk_color("health_risk").alias("risk_color"))


def live_alerts(clean: DataFrame, as_of, window=RECENT_WINDOW, size: int = ALERT_FEED_SIZE) -> DataFrame:
    """The alert feed: the newest recent rows whatever their risk, NULL city included."""
    return top_alerts(recent_readings(clean, as_of, window), size)


def city_latitude(city):
    expr = None
    for name, lat, _ in CITY_POSITIONS:
        expr = F.when(city == name, F.lit(lat)) if expr is None else expr.when(city == name, F.lit(lat))
    return expr.otherwise(F.lit(DEFAULT_POSITION[0]))


def city_longitude(city):
    expr = None
    for name, _, lon in CITY_POSITIONS:
        expr = F.when(city == name, F.lit(lon)) if expr is None else expr.when(city == name, F.lit(lon))
    return expr.otherwise(F.lit(DEFAULT_POSITION[1]))


def city_positions(clean: DataFrame, as_of, window=RECENT_WINDOW) -> DataFrame:
    """Fixed map position of every recently seen city; other names get the default."""
    cities = recent_readings(clean, as_of, window).where(F.col("city").isNotNull()).select("city").distinct()
    city = F.col("city")
    return cities.select("city", city_latitude(city).alias("latitude"), city_longitude(city).alias("longitude"))


def live_map_markers(clean: DataFrame, as_of, window=RECENT_WINDOW) -> DataFrame:
    """One marker per city: fixed position, AQI colour, rounded AQI, risk and tooltip.

    The reading's own coordinates are ignored, as on the dashboard map.
    """
    latest = latest_per_city(clean, as_of, window)
    city, aqi = F.col("city"), F.col("aqi_value")
    label = python_fixed(aqi, 0)
    return latest.select(
        "city", city_latitude(city).alias("latitude"), city_longitude(city).alias("longitude"),
        "aqi_value", "health_risk", aqi_color(aqi).alias("marker_color"),
        label.alias("aqi_label"), F.concat(city, F.lit(" - "), label).alias("tooltip"))


def risk_colors(clean: DataFrame) -> DataFrame:
    """Each distinct health risk (NULL included) with its feed colour and reading count."""
    return clean.groupBy("health_risk").agg(F.count("*").alias("readings")).select(
        "health_risk", risk_color("health_risk").alias("risk_color"), "readings")


def aqi_colors(clean: DataFrame) -> DataFrame:
    """Every clean reading with its map colour by AQI."""
    return clean.select("city", "recorded_at", "aqi_value", aqi_color("aqi_value").alias("aqi_color"))
