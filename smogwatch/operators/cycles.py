"""Each city's usual week, and how departures from it travel between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from smogwatch.functions.timefn import MICROS_PER_HOUR
from smogwatch.operators.episodes import hourly_aqi

# Hours that local time is ahead of UTC, all year.
LOCAL_OFFSET_HOURS = 5


def local_hours(clean: DataFrame) -> DataFrame:
    """Hourly AQI per city with its local weekday (1 is Monday) and hour; ``at`` counts hours since 1970."""
    at = F.expr(f"hour div {MICROS_PER_HOUR}")
    local = F.col("at") + LOCAL_OFFSET_HOURS
    # 1970 began on a Thursday.
    weekday = F.pmod(F.floor(local / 24) + 3, F.lit(7)) + 1
    return hourly_aqi(clean).select("city", at.alias("at"), "aqi").select(
        "city", "at", "aqi", weekday.cast("int").alias("weekday"), F.pmod(local, F.lit(24)).cast("int").alias("hour"))


def usual_week(hours: DataFrame) -> DataFrame:
    """Median of the hourly AQIs of each weekday and hour, one per week, so busy hours weigh no more."""
    return hours.groupBy("city", "weekday", "hour").agg(
        F.median("aqi").alias("usual_aqi"), F.count("*").alias("weeks"))


def daily_weekly_cycle(clean: DataFrame) -> DataFrame:
    """The AQI to expect per city, weekday and local hour."""
    return usual_week(local_hours(clean))


def smog_travel(clean: DataFrame, max_lag: int = 48, min_hours: int = 168) -> DataFrame:
    """For each ordered pair of cities, the lag at which one's deviations best foretell the other's.

    A deviation is an hour's AQI less the usual one, so rhythms that all cities
    share don't count.  Lags with fewer than ``min_hours`` common hours, or
    without any variation, are left out; of equal correlations the shortest lag
    counts.  Readings are reduced to one row per city and hour before cities meet.
    """
    hours = local_hours(clean.where(F.col("city") != "Unknown City"))
    off = hours.join(usual_week(hours), ["city", "weekday", "hour"]).select(
        "city", "at", (F.col("aqi") - F.col("usual_aqi")).alias("off"))
    sent = off.select(F.col("city").alias("from_city"), F.col("off").alias("sent"), "at",
                      F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag")).withColumn("at", F.col("at") + F.col("lag"))
    met = sent.join(off.select(F.col("city").alias("to_city"), F.col("off").alias("met"), "at"), "at").where(
        "from_city != to_city")
    lags = met.groupBy("from_city", "to_city", "lag").agg(
        F.count("*").alias("hours"), F.covar_pop("sent", "met").alias("together"),
        (F.stddev_pop("sent") * F.stddev_pop("met")).alias("apart"),
        ((F.min("sent") < F.max("sent")) & (F.min("met") < F.max("met"))).alias("varies")).where(
        F.col("varies") & (F.col("hours") >= min_hours))
    best = F.max(F.struct(F.try_divide("together", "apart").alias("correlation"), (-F.col("lag")).alias("lag"), "hours"))
    return lags.groupBy("from_city", "to_city").agg(best.alias("best")).select(
        "from_city", "to_city", (-F.col("best.lag")).alias("lag_hours"), "best.correlation", "best.hours")
