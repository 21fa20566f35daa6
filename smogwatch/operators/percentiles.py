"""Percentiles of the AQI from small daily summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from smogwatch.functions.timefn import utc_date

# Size of the quantile sketches.  The rank of an answer is off by about 0.3%, however many days are merged.
SKETCH_SIZE = 1024


def daily_summaries(clean: DataFrame) -> DataFrame:
    """One sketch of the AQI per city and UTC day, with the number of readings.

    Readings without a city or an AQI are left out; repeated ones count each time.
    """
    usable = F.col("city").isNotNull() & F.col("aqi_value").isNotNull() & ~F.isnan("aqi_value")
    return clean.where(usable).groupBy("city", utc_date(F.col("recorded_at")).alias("report_date")).agg(
        F.count("*").alias("readings"), F.expr(f"kll_sketch_agg_double(aqi_value, {SKETCH_SIZE})").alias("sketch"))


def city_percentiles(summaries: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Readings, median and 95th percentile of every city's AQI between two days, both included."""
    if first_day:
        summaries = summaries.where(F.col("report_date") >= F.lit(first_day).cast("date"))
    if last_day:
        summaries = summaries.where(F.col("report_date") <= F.lit(last_day).cast("date"))
    merged = summaries.groupBy("city").agg(
        F.sum("readings").alias("readings"), F.expr("kll_merge_agg_double(sketch)").alias("sketch"))
    quantile = lambda rank: F.expr(f"kll_sketch_get_quantile_double(sketch, {rank}D)")
    return merged.select("city", "readings", quantile(0.5).alias("median_aqi"), quantile(0.95).alias("p95_aqi"))
