"""City-day summary queries: the build job and the dashboard's headline figures.

``build_city_daily`` writes the summary table; the other queries read the
published ``city_daily`` table as stored.  The ``*_SQL`` constants state the
same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogwatch.operators import cycles as cycle_ops, daily as daily_ops
from smogwatch.operators import episodes as episode_ops
from smogwatch.operators import exposure as exposure_ops
from smogwatch.operators import kpis as kpi_ops
from smogwatch.plans.common import DEFAULT_AS_OF, DEFAULT_AS_OF_SQL, UTC_DATE_SQL, fill
from smogwatch.session import run_dir
from smogwatch.sources.schemas import CITY_DAILY
from smogwatch.sources.tables import read_partitioned, read_table, write_partitioned


def write_city_daily(summary: DataFrame, path: str) -> None:
    """Write (or replace) a city-day table partitioned by ``report_date``.

    Rows are rebalanced by day first, so each day is written by one task
    (or a few, for a day larger than the target partition size).
    """
    write_partitioned(summary.hint("rebalance", "report_date"), path, "report_date")


def read_city_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read a city-day table written by ``write_city_daily``."""
    return read_partitioned(spark, path, _CITY_DAILY_FILE_COLUMNS, "report_date").select(
        *CITY_DAILY.fieldNames())


_CITY_DAILY_FILE_COLUMNS = StructType([f for f in CITY_DAILY.fields if f.name != "report_date"])


def build_city_daily_job(spark: SparkSession, clean: DataFrame, output_path: str, as_of=DEFAULT_AS_OF,
                         livability=None, advisory=None) -> DataFrame:
    """Roll ``clean`` up per city and UTC day and write it to ``output_path``.

    A re-run replaces the days it writes; the written table is returned.
    """
    write_city_daily(daily_ops.build_city_daily(clean, as_of, livability, advisory), output_path)
    return read_city_daily(spark, output_path)


def build_city_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the city-day table from ``aqi_clean`` into a new folder and return it."""
    clean = read_table(spark, tables_dir, "aqi_clean")
    return build_city_daily_job(spark, clean, run_dir(spark, "city_daily"), as_of)


BUILD_CITY_DAILY_SQL = f"""
WITH g AS (
  SELECT city, {fill(UTC_DATE_SQL, 'recorded_at')} AS report_date, aqi_value,
         CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25, co2_ppm, health_risk
  FROM aqi_clean),
per_risk AS (
  SELECT city, report_date, health_risk, count(*) AS n,
         CASE health_risk WHEN 'UNKNOWN' THEN 0 WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2
              WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 ELSE -1 END AS severity
  FROM g GROUP BY city, report_date, health_risk),
dominant AS (
  SELECT city, report_date, health_risk AS dominant_risk FROM per_risk
  QUALIFY row_number() OVER (PARTITION BY city, report_date
                             ORDER BY n DESC, severity DESC, health_risk DESC NULLS LAST) = 1)
SELECT g.city, g.report_date, avg(aqi_value) AS avg_aqi, max(aqi_value) AS max_aqi, min(aqi_value) AS min_aqi,
       avg(pm25) AS avg_pm25, avg(co2_ppm) AS avg_co2, d.dominant_risk, count(*) AS reading_count,
       NULL::DOUBLE AS livability_score, NULL::VARCHAR AS health_advisory, {DEFAULT_AS_OF_SQL} AS created_at
FROM g JOIN dominant d ON g.city IS NOT DISTINCT FROM d.city AND g.report_date = d.report_date
GROUP BY g.city, g.report_date, d.dominant_risk
"""


def current_city_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per city and day of the published table."""
    return daily_ops.current_city_daily(read_table(spark, tables_dir, "city_daily"))


CURRENT_CITY_DAILY_SQL = """
SELECT * FROM city_daily
QUALIFY row_number() OVER (
  PARTITION BY city, report_date
  ORDER BY created_at DESC NULLS LAST, avg_aqi DESC NULLS LAST, max_aqi DESC NULLS LAST,
           min_aqi DESC NULLS LAST, avg_pm25 DESC NULLS LAST, avg_co2 DESC NULLS LAST,
           dominant_risk DESC NULLS LAST, reading_count DESC NULLS LAST,
           livability_score DESC NULLS LAST, health_advisory DESC NULLS LAST) = 1
"""


def city_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table with lower-case names and newest-first date ranks."""
    return daily_ops.city_daily_snapshot(read_table(spark, tables_dir, "city_daily"))


CITY_DAILY_SNAPSHOT_SQL = """
SELECT *, CAST(dense_rank() OVER (ORDER BY report_date DESC NULLS FIRST) AS INTEGER) AS date_rank FROM city_daily
"""


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline labels of the home page."""
    return kpi_ops.dashboard_kpis(read_table(spark, tables_dir, "city_daily"))


_HIGHEST = """SELECT city, report_date, avg_aqi FROM city_daily WHERE avg_aqi IS NOT NULL
ORDER BY avg_aqi DESC, report_date DESC NULLS LAST, city ASC NULLS LAST LIMIT 1"""

DASHBOARD_KPIS_SQL = f"""
WITH best AS ({_HIGHEST}),
s AS (SELECT count(*) AS n, coalesce(sum(reading_count), 0) AS total,
             coalesce(sum(CASE WHEN dominant_risk = 'CRITICAL' THEN reading_count ELSE 0 END), 0) AS crit,
             max(report_date) AS latest
      FROM city_daily)
SELECT coalesce((SELECT coalesce(city, 'None') || ' (' || printf('%.0f', avg_aqi) || ')' FROM best), 'N/A')
         AS highest_label,
       CASE WHEN n = 0 THEN '0' ELSE format('{{:,}}', total) END AS total_label,
       CASE WHEN n = 0 THEN '0%'
            ELSE printf('%.1f', CASE WHEN total > 0 THEN crit::DOUBLE / total::DOUBLE * 100 ELSE 0.0 END) || '%'
       END AS critical_label,
       CASE WHEN n = 0 OR latest IS NULL THEN 'No Data' ELSE strftime(latest, '%Y-%m-%d') END AS as_of_label
FROM s
"""


def highest_aqi_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city-day with the highest average AQI."""
    return kpi_ops.highest_aqi_city_day(read_table(spark, tables_dir, "city_daily"))


HIGHEST_AQI_CITY_DAY_SQL = _HIGHEST


def total_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total readings behind the published city-day table."""
    return kpi_ops.total_readings(read_table(spark, tables_dir, "city_daily"))


TOTAL_READINGS_SQL = "SELECT CAST(coalesce(sum(reading_count), 0) AS BIGINT) AS total FROM city_daily"


def pct_critical_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings on city-days whose dominant risk is CRITICAL."""
    return kpi_ops.pct_critical_readings(read_table(spark, tables_dir, "city_daily"))


PCT_CRITICAL_READINGS_SQL = """
SELECT crit AS critical_readings, total AS total_readings,
       CASE WHEN total > 0 THEN crit::DOUBLE / total::DOUBLE * 100 ELSE 0.0 END AS pct_critical
FROM (SELECT CAST(coalesce(sum(CASE WHEN dominant_risk = 'CRITICAL' THEN reading_count ELSE 0 END), 0) AS BIGINT) AS crit,
             CAST(coalesce(sum(reading_count), 0) AS BIGINT) AS total FROM city_daily)
"""


def data_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest day of the published city-day table."""
    return kpi_ops.data_as_of(read_table(spark, tables_dir, "city_daily"))


DATA_AS_OF_SQL = "SELECT max(report_date) AS data_as_of FROM city_daily"


def city_aqi_livability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City bar-chart data: each city-day with the city's stacked total."""
    return kpi_ops.city_aqi_livability(read_table(spark, tables_dir, "city_daily"))


CITY_AQI_LIVABILITY_SQL = """
SELECT city, report_date, avg_aqi, livability_score, health_advisory,
       sum(avg_aqi) OVER (PARTITION BY city) AS city_total_aqi
FROM city_daily
"""


def city_exposure_hours(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        max_gap="6 hours") -> DataFrame:
    """Hours each city spent in every AQI category, by UTC day."""
    return exposure_ops.city_exposure_hours(read_table(spark, tables_dir, "aqi_clean"), as_of, max_gap)


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's episodes of unhealthy air: begin, end, unhealthy hours and peak."""
    return episode_ops.pollution_episodes(read_table(spark, tables_dir, "aqi_clean"))


def daily_weekly_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The AQI to expect in each city at every hour of every weekday."""
    return cycle_ops.daily_weekly_cycle(read_table(spark, tables_dir, "aqi_clean"))


_CYCLE_CTE = """
hourly AS (
  SELECT city, epoch_us(recorded_at) // 3600000000 AS hour, avg(aqi_value) AS aqi
  FROM (SELECT DISTINCT * FROM aqi_clean)
  WHERE city IS NOT NULL AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) GROUP BY ALL),
placed AS (
  SELECT *, isodow(make_timestamp((hour + 5) * 3600000000))::INT AS weekday, ((hour + 5) % 24)::INT AS local_hour
  FROM hourly),
usual AS (
  SELECT city, weekday, local_hour AS hour, median(aqi) AS usual_aqi, count(*) AS weeks FROM placed GROUP BY ALL)"""

DAILY_WEEKLY_CYCLE_SQL = f"WITH {_CYCLE_CTE} SELECT * FROM usual"


def smog_travel(spark: SparkSession, tables_dir: str, max_lag: int = 48, min_hours: int = 168) -> DataFrame:
    """Which city's bad air tends to reach which other city, and how many hours later."""
    return cycle_ops.smog_travel(read_table(spark, tables_dir, "aqi_clean"), max_lag, min_hours)


SMOG_TRAVEL_SQL = f"""
WITH {_CYCLE_CTE},
deviations AS (
  SELECT p.city, p.hour, p.aqi - u.usual_aqi AS off
  FROM placed p JOIN usual u ON p.city = u.city AND p.weekday = u.weekday AND p.local_hour = u.hour
  WHERE p.city <> 'Unknown City'),
lags AS (
  SELECT a.city AS from_city, b.city AS to_city, b.hour - a.hour AS lag, corr(a.off, b.off) AS correlation, count(*) AS hours
  FROM deviations a JOIN deviations b ON b.hour > a.hour AND b.hour <= a.hour + 48 AND a.city <> b.city
  GROUP BY ALL
  HAVING count(*) >= 168 AND min(a.off) < max(a.off) AND min(b.off) < max(b.off))
SELECT from_city, to_city, lag::INT AS lag_hours, correlation, hours FROM lags
QUALIFY row_number() OVER (PARTITION BY from_city, to_city ORDER BY correlation DESC, lag) = 1
"""


def city_daily_drift(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which published city-days a rebuild from the clean readings would change."""
    return daily_ops.city_daily_drift(read_table(spark, tables_dir, "city_daily"),
                                      read_table(spark, tables_dir, "aqi_clean"), as_of)


CITY_DAILY_DRIFT_SQL = f"""
WITH published AS ({CURRENT_CITY_DAILY_SQL}),
rebuilt AS ({BUILD_CITY_DAILY_SQL}),
joined AS (
  SELECT r.city AS r_city, p.city AS p_city, r.report_date AS r_date, p.report_date AS p_date,
         p.avg_aqi AS published_avg_aqi, r.avg_aqi AS rebuilt_avg_aqi,
         p.reading_count AS published_readings, r.reading_count AS rebuilt_readings,
         p.dominant_risk AS published_risk, r.dominant_risk AS rebuilt_risk
  FROM rebuilt r FULL OUTER JOIN published p
    ON r.city IS NOT DISTINCT FROM p.city AND r.report_date = p.report_date)
SELECT CASE WHEN rebuilt_readings IS NULL THEN p_city ELSE r_city END AS city,
       coalesce(r_date, p_date) AS report_date,
       published_avg_aqi, rebuilt_avg_aqi, published_readings, rebuilt_readings, published_risk, rebuilt_risk,
       CASE WHEN rebuilt_readings IS NULL THEN 'only_published'
            WHEN published_readings IS NULL THEN 'only_rebuilt'
            WHEN published_readings <> rebuilt_readings
              OR published_risk IS DISTINCT FROM rebuilt_risk
              OR (published_avg_aqi IS NULL) <> (rebuilt_avg_aqi IS NULL)
              OR abs(published_avg_aqi - rebuilt_avg_aqi) > 0.01 THEN 'changed'
            ELSE 'unchanged' END AS drift
FROM joined
"""
