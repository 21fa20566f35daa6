"""Headline figures of the home page, computed from the published city-day table.

All of them are global aggregates (partial per task, one final row) or a
top-1, which Spark runs as a per-task top-k followed by a merge; none of
them moves whole rows to one task.  They follow the dashboard's definitions,
including the misleading ones: "highest AQI" ranks city-days by their
*average* AQI, and "% critical" weights whole city-days by their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from smogwatch.functions.labels import fixed, python_str, thousands

CRITICAL = "CRITICAL"


def _highest_order():
    return [F.desc("avg_aqi"), F.desc_nulls_last("report_date"), F.asc_nulls_last("city")]


def highest_aqi_city_day(city_daily: DataFrame) -> DataFrame:
    """The row with the greatest non-null ``avg_aqi``; ties go to the newest day, then the smaller city."""
    return (city_daily.where(F.col("avg_aqi").isNotNull()).orderBy(*_highest_order()).limit(1)
            .select("city", "report_date", "avg_aqi"))


def total_readings(city_daily: DataFrame) -> DataFrame:
    """Sum of ``reading_count`` over all stored rows; 0 when the table is empty."""
    return city_daily.agg(F.coalesce(F.sum("reading_count"), F.lit(0)).cast("long").alias("total"))


def _pct(critical, total):
    return F.when(total > 0, critical.cast("double") / total.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def pct_critical_readings(city_daily: DataFrame) -> DataFrame:
    """Readings on city-days whose dominant risk is CRITICAL, as a share of all readings."""
    n = F.col("reading_count")
    sums = city_daily.agg(
        F.coalesce(F.sum(F.when(F.col("dominant_risk") == CRITICAL, n).otherwise(0)), F.lit(0))
        .cast("long").alias("critical_readings"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_readings"))
    return sums.select("critical_readings", "total_readings",
                       _pct(F.col("critical_readings"), F.col("total_readings")).alias("pct_critical"))


def data_as_of(city_daily: DataFrame) -> DataFrame:
    """Latest ``report_date``; NULL for an empty table."""
    return city_daily.agg(F.max("report_date").alias("data_as_of"))


def dashboard_kpis(city_daily: DataFrame) -> DataFrame:
    """The four headline labels in one pass over the table.

    The highest city-day is picked with ``min`` over a struct whose fields
    sort the way the ranking wants (higher AQI, newer day, smaller city,
    NULL city last), so it shares the scan and the single aggregate.
    """
    aqi = F.col("avg_aqi")
    pick = F.when(aqi.isNotNull(), F.struct(
        (-aqi).alias("k1"), F.col("report_date").isNull().alias("k2"),
        (-F.unix_date("report_date")).alias("k2b"),
        F.col("city").isNull().alias("k3"), F.col("city").alias("k4"),
        aqi.alias("aqi"), F.col("city").alias("city")))
    n = F.col("reading_count")
    agg = city_daily.agg(
        F.count("*").alias("rows"),
        F.min(pick).alias("best"),
        F.coalesce(F.sum(n), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("dominant_risk") == CRITICAL, n).otherwise(0)), F.lit(0)).alias("critical"),
        F.max("report_date").alias("as_of"),
    )
    empty = F.col("rows") == 0
    best = F.col("best")
    return agg.select(
        F.when(best.isNull(), F.lit("N/A")).otherwise(F.concat(
            python_str(best["city"]), F.lit(" ("), fixed(best["aqi"], 0), F.lit(")"))).alias("highest_label"),
        F.when(empty, F.lit("0")).otherwise(thousands(F.col("total"))).alias("total_label"),
        F.when(empty, F.lit("0%")).otherwise(
            F.concat(fixed(_pct(F.col("critical"), F.col("total")), 1), F.lit("%"))).alias("critical_label"),
        F.when(empty | F.col("as_of").isNull(), F.lit("No Data"))
        .otherwise(F.date_format("as_of", "yyyy-MM-dd")).alias("as_of_label"),
    )


def city_aqi_livability(city_daily: DataFrame) -> DataFrame:
    """Each stored city-day with its AQI, livability and advisory, plus the city's bar total.

    The per-city total is a small aggregate broadcast back on the city (NULL
    city is its own group), so no city's rows are gathered in one task.
    """
    totals = city_daily.groupBy(F.col("city").alias("_city")).agg(
        F.sum("avg_aqi").alias("city_total_aqi"))
    # One total per city: bounded by the number of places.
    joined = city_daily.join(totals, F.col("city").eqNullSafe(F.col("_city")), "left")
    return joined.select("city", "report_date", "avg_aqi", "livability_score",
                         "health_advisory", "city_total_aqi")

