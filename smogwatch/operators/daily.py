"""City-day summaries: clean readings -> one row per city and UTC day.

The roll-up is two hash aggregations.  The first groups by (city, day,
health risk) and is combined map-side, so even the busiest city ships only
a few partial rows per task; the second folds the risk groups of each
city-day together and picks the dominant risk.  Both shuffles carry partial
aggregates, never readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from smogwatch.functions.aqi import risk_severity
from smogwatch.functions.timefn import timestamp_lit, utc_date
from smogwatch.operators.ranking import dense_rank_small
from smogwatch.sources.schemas import CITY_DAILY_COLUMNS


def on_days(readings: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Readings recorded on one of the UTC ``dates``.

    The dates are literals, so the scan skips the partitions, or the row
    groups, of all other days.
    """
    if "recorded_date" in readings.columns:
        return readings.where(F.col("recorded_date").isin(dates))
    recorded = F.col("recorded_at")
    found = readings.where(utc_date(recorded).isin(dates))
    if dates:
        found = found.where((recorded >= timestamp_lit(f"{min(dates)} 00:00:00"))
                            & (recorded < timestamp_lit(f"{max(dates) + dt.timedelta(days=1)} 00:00:00")))
    return found


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def build_city_daily(clean: DataFrame, as_of, livability: Column | None = None,
                     advisory: Column | None = None) -> DataFrame:
    """One row per (city, UTC day) of clean readings; every stored row counts.

    avg/max/min AQI and mean CO2 skip NULLs; mean PM2.5 also skips NaN.
    ``dominant_risk`` is the most frequent risk, ties going to the more
    severe one (UNKNOWN < LOW < MEDIUM < HIGH < CRITICAL, other text lowest).
    ``livability`` and ``advisory`` are optional Column expressions over the
    summary columns; without them both columns are NULL.  ``as_of`` (a
    timestamp, text or Column) becomes ``created_at``.
    """
    aqi = F.col("aqi_value")
    pm25 = F.nanvl(F.col("pm25"), F.lit(None).cast("double"))
    co2 = F.col("co2_ppm")
    per_risk = (clean.withColumn("report_date", utc_date(F.col("recorded_at")))
                .groupBy("city", "report_date", "health_risk")
                .agg(F.count("*").alias("n"),
                     F.sum(aqi).alias("aqi_sum"), F.count(aqi).alias("aqi_n"),
                     F.max(aqi).alias("aqi_max"), F.min(aqi).alias("aqi_min"),
                     F.sum(pm25).alias("pm_sum"), F.count(pm25).alias("pm_n"),
                     F.sum(co2).alias("co2_sum"), F.count(co2).alias("co2_n")))
    daily = per_risk.groupBy("city", "report_date").agg(
        _mean(F.sum("aqi_sum"), F.sum("aqi_n")).alias("avg_aqi"),
        F.max("aqi_max").alias("max_aqi"),
        F.min("aqi_min").alias("min_aqi"),
        _mean(F.sum("pm_sum"), F.sum("pm_n")).alias("avg_pm25"),
        _mean(F.sum("co2_sum"), F.sum("co2_n")).alias("avg_co2"),
        F.max(F.struct(F.col("n"), risk_severity("health_risk").alias("s"),
                       F.col("health_risk").alias("risk")))["risk"].alias("dominant_risk"),
        F.sum("n").cast("long").alias("reading_count"),
    )
    daily = daily.withColumn("livability_score", livability if livability is not None
                             else F.lit(None).cast("double"))
    daily = daily.withColumn("health_advisory", advisory if advisory is not None
                             else F.lit(None).cast("string"))
    created = as_of if isinstance(as_of, Column) else timestamp_lit(as_of)
    return daily.withColumn("created_at", created).select(*CITY_DAILY_COLUMNS)


def current_city_daily(city_daily: DataFrame) -> DataFrame:
    """One row per (city, report_date): the one with the greatest ``created_at``.

    Re-runs republish a day with a later ``created_at``; exact copies are
    interchangeable.  The remaining columns only make the pick repeatable.
    """
    newest = Window.partitionBy("city", "report_date").orderBy(
        F.desc_nulls_last("created_at"),
        *[F.desc_nulls_last(c) for c in CITY_DAILY_COLUMNS if c not in ("city", "report_date", "created_at")])
    return (city_daily.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .select(*CITY_DAILY_COLUMNS))


def city_daily_snapshot(city_daily: DataFrame) -> DataFrame:
    """The city-day table as the dashboard loads it: lower-case names, newest day first.

    ``date_rank`` is the dense rank of ``report_date`` descending, a NULL
    date ranking first.
    """
    lowered = city_daily.toDF(*[c.lower() for c in city_daily.columns])
    return dense_rank_small(lowered, "report_date", "date_rank", descending=True, nulls_first=True)


# Averages within this distance count as equal when comparing a published day with a rebuild.
AQI_DRIFT_TOLERANCE = 0.01


def city_daily_drift(city_daily: DataFrame, clean: DataFrame, as_of) -> DataFrame:
    """Per city-day, the current published row against a rebuild from the clean readings.

    ``drift`` is 'only_published', 'only_rebuilt', 'changed' (reading count,
    dominant risk or average AQI differ; averages by more than 0.01) or
    'unchanged'.  Both sides have one row per (city, day), so the full outer
    join is one-to-one.
    """
    published = current_city_daily(city_daily).select(
        F.col("city").alias("_p_city"), F.col("report_date").alias("_p_date"),
        F.col("avg_aqi").alias("published_avg_aqi"), F.col("reading_count").alias("published_readings"),
        F.col("dominant_risk").alias("published_risk"))
    rebuilt = build_city_daily(clean, as_of).select(
        "city", "report_date", F.col("avg_aqi").alias("rebuilt_avg_aqi"),
        F.col("reading_count").alias("rebuilt_readings"), F.col("dominant_risk").alias("rebuilt_risk"))
    joined = rebuilt.join(
        published, F.col("city").eqNullSafe(F.col("_p_city")) & (F.col("report_date") == F.col("_p_date")), "full")
    p_avg, r_avg = F.col("published_avg_aqi"), F.col("rebuilt_avg_aqi")
    avg_differs = (p_avg.isNull() != r_avg.isNull()) | (F.abs(p_avg - r_avg) > AQI_DRIFT_TOLERANCE)
    changed = ((F.col("published_readings") != F.col("rebuilt_readings"))
               | ~F.col("published_risk").eqNullSafe(F.col("rebuilt_risk")) | F.coalesce(avg_differs, F.lit(False)))
    drift = (F.when(F.col("rebuilt_readings").isNull(), F.lit("only_published"))
             .when(F.col("published_readings").isNull(), F.lit("only_rebuilt"))
             .when(changed, F.lit("changed")).otherwise(F.lit("unchanged")))
    return joined.select(
        F.when(F.col("rebuilt_readings").isNull(), F.col("_p_city")).otherwise(F.col("city")).alias("city"),
        F.coalesce(F.col("report_date"), F.col("_p_date")).alias("report_date"),
        "published_avg_aqi", "rebuilt_avg_aqi", "published_readings", "rebuilt_readings",
        "published_risk", "rebuilt_risk", drift.alias("drift"))
