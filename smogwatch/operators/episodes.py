"""Episodes of unhealthy air: runs of hours with a high AQI in one city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.timefn import MICROS_PER_HOUR, floor_to_seconds
from smogwatch.sources.schemas import CLEAN_COLUMNS

# Risk HIGH begins above this AQI.
UNHEALTHY_AQI = 150.0
# Silent hours in a row that an episode outlasts.
LONGEST_SILENCE = 6


def hourly_aqi(clean: DataFrame) -> DataFrame:
    """Mean AQI per city and clock hour (``hour`` in microseconds since 1970); exact repeats count once."""
    aqi = F.col("aqi_value")
    return (clean.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull()
                        & aqi.isNotNull() & ~F.isnan(aqi))
            .select(*CLEAN_COLUMNS).distinct()
            .groupBy("city", F.unix_micros(floor_to_seconds(F.col("recorded_at"), 3_600)).alias("hour"))
            .agg(F.avg(aqi).alias("aqi")))


def pollution_episodes(clean: DataFrame, above: float = UNHEALTHY_AQI,
                       longest_silence: int = LONGEST_SILENCE) -> DataFrame:
    """One row per city and longest run of hours whose mean AQI is above ``above``.

    An hour at or below the limit ends an episode, and so do more than
    ``longest_silence`` hours in a row without an AQI.  Exact repeats count
    once.  Readings are averaged per city and hour first, so the windows see
    at most one row per hour of a city, however many readings it has.
    """
    hourly = hourly_aqi(clean)
    in_time = Window.partitionBy("city").orderBy("hour")
    unhealthy = F.col("aqi") > above
    goes_on = F.lag(unhealthy).over(in_time) & (
        F.col("hour") - F.lag("hour").over(in_time) <= (longest_silence + 1) * MICROS_PER_HOUR)
    begins = unhealthy & ~F.coalesce(goes_on, F.lit(False))
    numbered = hourly.withColumn("begins", begins.cast("int")).withColumn(
        "episode", F.sum("begins").over(in_time))
    return numbered.where(unhealthy).groupBy("city", "episode").agg(
        F.timestamp_micros(F.min("hour")).alias("started_at"),
        F.timestamp_micros(F.max("hour") + MICROS_PER_HOUR).alias("ended_at"),
        F.count("*").alias("unhealthy_hours"), F.max("aqi").alias("peak_aqi")).drop("episode")
