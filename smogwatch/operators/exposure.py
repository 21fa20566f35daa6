"""Hours that cities spend in each air-quality category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.aqi import aqi_category
from smogwatch.functions.timefn import MICROS_PER_DAY, MICROS_PER_HOUR, to_interval_micros, to_micros, utc_date


def city_exposure_hours(clean: DataFrame, as_of, max_gap="6 hours") -> DataFrame:
    """Hours per city, UTC day and AQI category, each reading holding until the city's next one.

    Readings of a city at one instant count once: the greatest PM2.5 inside a
    band decides, and without one the category is 'UNKNOWN'.  A category holds
    for at most ``max_gap`` and never past ``as_of``; time across midnight is
    split between the days.  Rows without a city are left out.

    The next reading is looked up within a city's day, and the day's last
    reading takes the first one of the next day that has any, so a busy city
    is spread over its days.
    """
    banded = F.when(aqi_category("pm25").isNotNull(), F.col("pm25"))
    instants = clean.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull()).groupBy(
        "city", F.unix_micros("recorded_at").alias("start")).agg(F.max(banded).alias("pm25")).select(
        "city", "start", F.floor(F.col("start") / MICROS_PER_DAY).alias("day"),
        F.coalesce(aqi_category("pm25"), F.lit("UNKNOWN")).alias("aqi_category"))
    days = instants.groupBy("city", "day").agg(F.min("start").alias("first")).select(
        "city", "day", F.lead("first").over(Window.partitionBy("city").orderBy("day")).alias("next_first"))
    in_day = F.lead("start").over(Window.partitionBy("city", "day").orderBy("start"))
    following = F.coalesce(in_day, F.col("next_first"))
    held = instants.join(days, ["city", "day"]).withColumn("end", F.least(
        following, F.col("start") + to_interval_micros(max_gap), F.lit(to_micros(as_of)))).where("end > start")
    pieces = held.withColumn("part", F.explode(F.sequence(
        F.col("day"), F.floor((F.col("end") - 1) / MICROS_PER_DAY))))
    spent = (F.least("end", (F.col("part") + 1) * MICROS_PER_DAY)
             - F.greatest("start", F.col("part") * MICROS_PER_DAY))
    return pieces.groupBy("city", utc_date(F.timestamp_micros(F.col("part") * MICROS_PER_DAY)).alias("report_date"),
                          "aqi_category").agg((F.sum(spent) / MICROS_PER_HOUR).alias("hours"))
