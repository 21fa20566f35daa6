"""Ingestion queries over the landed API responses.

The flattened views (``latest_entries``, ``sensor_entries``,
``measurement_entries``), the lookup data (``station_directory``,
``pm_sensor_entries``), the raw rows of each fetch path, the whole
ingestion job that appends to the raw readings table, and the validation
outputs.  The ``*_SQL`` constants state the same results in DuckDB.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from smogwatch.functions.timefn import utc_date
from smogwatch.operators import ingest as ops
from smogwatch.operators import stations as station_ops
from smogwatch.plans.common import DEFAULT_AS_OF, DEFAULT_AS_OF_SQL, iso_instant_sql
from smogwatch.session import run_dir
from smogwatch.sources.schemas import QUARANTINE, RAW_OUTPUT_COLUMNS, RAW_READINGS
from smogwatch.sources.tables import read_partitioned, read_table

log = logging.getLogger(__name__)

LANDING_TABLES = ("location_pages", "latest_pages", "sensor_pages", "measurement_pages")


def _pages(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in LANDING_TABLES}


# ------------------------------------------------------------ flattened views

def latest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of usable latest-value responses."""
    return ops.latest_entries(read_table(spark, tables_dir, "latest_pages"))


# A usable response: status 200 and a body that is JSON holding a results array.
_USABLE_SQL = ("http_status = 200 AND CASE WHEN json_valid(body) "
               "THEN coalesce(json_type(body, '$.results') = 'ARRAY', false) ELSE false END")


def _elements_sql(table: str, keys: str) -> str:
    """Elements of the usable responses of ``table`` (copies once) with 1-based positions."""
    return f"""
  usable_{table} AS (
    SELECT DISTINCT {keys}, body FROM {table}
    WHERE {_USABLE_SQL}),
  arrays_{table} AS (SELECT {keys}, json_extract(body, '$.results[*]') AS els FROM usable_{table}),
  elements_{table} AS (
    SELECT {keys}, unnest(els) AS el, CAST(generate_subscripts(els, 1) AS INTEGER) AS position
    FROM arrays_{table})"""


_UNITS_SQL = """CASE WHEN json_type(el, '$.parameter') IS NULL OR json_type(el, '$.parameter') = 'NULL' THEN NULL
       WHEN NOT json_exists(el, '$.parameter.units') THEN ''
       ELSE el->>'$.parameter.units' END"""

_LATEST_CTE = _elements_sql("latest_pages", "response_id, location_id, fetched_at") + f""",
  latest AS (
    SELECT response_id, location_id, fetched_at, position,
           TRY_CAST(el->>'$.id' AS BIGINT) AS sensor_id,
           el->>'$.parameter.name' AS parameter_name,
           {_UNITS_SQL} AS units,
           TRY_CAST(el->>'$.latest.value' AS DOUBLE) AS value,
           el->>'$.latest.datetime' AS datetime_text,
           {iso_instant_sql("el->>'$.latest.datetime'")} AS recorded_at
    FROM elements_latest_pages)"""

LATEST_ENTRIES_SQL = f"""
WITH {_LATEST_CTE}
SELECT response_id, location_id, fetched_at, sensor_id, parameter_name, units, value, datetime_text, recorded_at
FROM latest
"""


def sensor_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sensor listed in usable sensor-list responses."""
    return ops.sensor_entries(read_table(spark, tables_dir, "sensor_pages"))


_SENSOR_CTE = _elements_sql("sensor_pages", "response_id, location_id, fetched_at") + f""",
  sensors AS (
    SELECT response_id, location_id, fetched_at, position,
           TRY_CAST(el->>'$.id' AS BIGINT) AS sensor_id,
           el->>'$.parameter.name' AS parameter_name,
           {_UNITS_SQL} AS units
    FROM elements_sensor_pages)"""

SENSOR_ENTRIES_SQL = f"""
WITH {_SENSOR_CTE}
SELECT response_id, location_id, fetched_at, sensor_id, parameter_name, units FROM sensors
"""


def measurement_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measurement of usable history responses."""
    return ops.measurement_entries(read_table(spark, tables_dir, "measurement_pages"))


_MEASUREMENT_CTE = _elements_sql("measurement_pages", "response_id, sensor_id, fetched_at") + f""",
  measurements AS (
    SELECT response_id, sensor_id, fetched_at, position,
           TRY_CAST(el->>'$.value' AS DOUBLE) AS value,
           el->>'$.datetime' AS datetime_text,
           {iso_instant_sql("el->>'$.datetime'")} AS recorded_at
    FROM elements_measurement_pages)"""

MEASUREMENT_ENTRIES_SQL = f"""
WITH {_MEASUREMENT_CTE}
SELECT response_id, sensor_id, fetched_at, position, value, datetime_text, recorded_at FROM measurements
"""


def history_window_measurements(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                lookback=ops.HISTORY_LOOKBACK) -> DataFrame:
    """Measurements inside [as_of - lookback, as_of]."""
    return ops.history_window_measurements(read_table(spark, tables_dir, "measurement_pages"), as_of, lookback)


HISTORY_WINDOW_MEASUREMENTS_SQL = f"""
WITH {_MEASUREMENT_CTE}
SELECT response_id, sensor_id, position, recorded_at, value FROM measurements
WHERE recorded_at >= {DEFAULT_AS_OF_SQL} - INTERVAL 24 HOURS AND recorded_at <= {DEFAULT_AS_OF_SQL}
"""


# ------------------------------------------------------------ lookup data

def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per monitoring location."""
    return ops.station_directory(read_table(spark, tables_dir, "location_pages"))


LOCATIONS_CTE = _elements_sql("location_pages", "crawl_id, page, fetched_at") + """,
  locations AS (
    SELECT crawl_id, page, fetched_at, position,
           TRY_CAST(el->>'$.id' AS BIGINT) AS location_id,
           CASE WHEN NOT json_exists(el, '$.name') THEN 'Unknown' ELSE el->>'$.name' END AS station_name,
           coalesce(nullif(el->>'$.locality', ''), nullif(el->>'$.city', ''), 'Unknown City') AS city,
           TRY_CAST(el->>'$.coordinates.latitude' AS DOUBLE) AS latitude,
           TRY_CAST(el->>'$.coordinates.longitude' AS DOUBLE) AS longitude
    FROM elements_location_pages)"""

_STATION_CTE = LOCATIONS_CTE + """,
  stations AS (
    SELECT location_id, station_name, city, latitude, longitude, crawl_id, fetched_at FROM locations
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id
                               ORDER BY fetched_at DESC, crawl_id DESC, page DESC, position ASC) = 1)"""

STATION_DIRECTORY_SQL = f"""
WITH {_STATION_CTE}
SELECT * FROM stations
"""


def pm_sensor_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Particulate sensors with a usable id and their newest listing."""
    return ops.pm_sensor_entries(read_table(spark, tables_dir, "sensor_pages"))


_PM_SENSOR_CTE = _SENSOR_CTE + """,
  pm_sensors AS (
    SELECT sensor_id, location_id, parameter_name AS pollutant_type, units, fetched_at FROM sensors
    WHERE parameter_name IN ('pm25', 'pm10') AND sensor_id IS NOT NULL AND sensor_id <> 0
    QUALIFY row_number() OVER (PARTITION BY sensor_id
                               ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1)"""

PM_SENSOR_ENTRIES_SQL = f"""
WITH {_PM_SENSOR_CTE}
SELECT * FROM pm_sensors
"""


# ------------------------------------------------------------ raw rows

def latest_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows from latest-value responses."""
    stations = ops.station_directory(read_table(spark, tables_dir, "location_pages"))
    return ops.latest_raw_rows(read_table(spark, tables_dir, "latest_pages"), stations)


_LATEST_RAW = """
  SELECT s.location_id, s.station_name, s.city, 'PK' AS country_code, s.latitude, s.longitude,
         l.parameter_name AS pollutant_type, l.value AS pollutant_value, l.units AS unit,
         l.recorded_at, l.fetched_at AS loaded_at
  FROM latest l JOIN stations s ON s.location_id = l.location_id
  WHERE l.parameter_name IN ('pm25', 'pm10')"""

LATEST_RAW_ROWS_SQL = f"""
WITH {_LATEST_CTE}, {_STATION_CTE}
{_LATEST_RAW}
"""


def history_raw_rows(spark: SparkSession, tables_dir: str, lookback=ops.HISTORY_LOOKBACK,
                     cap: int = ops.HISTORY_CAP) -> DataFrame:
    """Raw rows from history responses: last 24 hours per fetch, at most 50 per response."""
    stations = ops.station_directory(read_table(spark, tables_dir, "location_pages"))
    sensors = ops.pm_sensor_entries(read_table(spark, tables_dir, "sensor_pages"))
    return ops.history_raw_rows(read_table(spark, tables_dir, "measurement_pages"), sensors, stations,
                                lookback, cap)


_HISTORY_RAW = """
  SELECT s.location_id, s.station_name, s.city, 'PK' AS country_code, s.latitude, s.longitude,
         p.pollutant_type, k.value AS pollutant_value, p.units AS unit, k.recorded_at, k.fetched_at AS loaded_at
  FROM capped k JOIN pm_sensors p ON p.sensor_id = k.sensor_id JOIN stations s ON s.location_id = p.location_id"""

_CAPPED_CTE = """
  capped AS (
    SELECT * FROM measurements
    WHERE sensor_id IN (SELECT sensor_id FROM pm_sensors) AND recorded_at IS NOT NULL
      AND recorded_at >= fetched_at - INTERVAL 24 HOURS AND recorded_at <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY recorded_at DESC, position ASC) <= 50)"""

HISTORY_RAW_ROWS_SQL = f"""
WITH {_MEASUREMENT_CTE}, {_PM_SENSOR_CTE}, {_STATION_CTE}, {_CAPPED_CTE}
{_HISTORY_RAW}
"""


def append_raw_rows(rows: DataFrame, raw_path: str) -> int:
    """Append raw rows to the table at ``raw_path``, by load day; returns their number."""
    observation = Observation("appended_raw_rows")
    laid_out = rows.withColumn("load_date", utc_date(F.col("loaded_at"))).hint("rebalance", "load_date")
    observed = laid_out.observe(observation, F.count(F.lit(1)).alias("appended_rows"))
    observed.write.mode("append").partitionBy("load_date").parquet(raw_path)
    return int(observation.get.get("appended_rows", 0) or 0)


def ingest_raw_readings_job(spark: SparkSession, pages: dict[str, DataFrame], raw_path: str,
                            run_log_path: str | None = None, fetched_from=None, fetched_to=None) -> int:
    """Flatten landed responses and append the raw rows to the table at ``raw_path``.

    Rows are appended partitioned by the UTC day they were loaded.  The
    appended row count is observed during the write (no second pass),
    logged, and, with ``run_log_path``, appended to a run log table.  An
    empty run writes no data files.  Running twice over the same responses
    appends their rows twice: ingestion never deduplicates.
    """
    rows = ops.raw_rows(pages["location_pages"], pages["latest_pages"], pages["sensor_pages"],
                        pages["measurement_pages"], fetched_from, fetched_to)
    appended = append_raw_rows(rows, raw_path)
    log.info("ingest run appended %d raw rows to %s", appended, raw_path)
    if run_log_path:
        entry = spark.createDataFrame([(uuid.uuid4().hex, appended, raw_path)],
                                      "run_id string, appended_rows long, raw_path string")
        entry.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(run_log_path)
    return appended


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw readings columns of a table written by ``ingest_raw_readings_job``."""
    return read_partitioned(spark, raw_path, RAW_READINGS, "load_date").select(*RAW_OUTPUT_COLUMNS)


def ingest_raw_readings(spark: SparkSession, tables_dir: str, fetched_from=None, fetched_to=None) -> DataFrame:
    """Run the ingestion job into a new raw table folder and return the appended rows."""
    folder = run_dir(spark, "raw_readings")
    ingest_raw_readings_job(spark, _pages(spark, tables_dir), f"{folder}/table", f"{folder}/runs",
                            fetched_from, fetched_to)
    return read_raw_table(spark, f"{folder}/table")


INGEST_RAW_READINGS_SQL = f"""
WITH {_LATEST_CTE}, {_MEASUREMENT_CTE}, {_PM_SENSOR_CTE}, {_STATION_CTE}, {_CAPPED_CTE}
{_LATEST_RAW}
UNION ALL
{_HISTORY_RAW}
"""


def recover_lost_readings_job(pages: dict[str, DataFrame], raw: DataFrame, raw_path: str) -> int:
    """Append the landed readings that ``raw`` lacks to the table at ``raw_path``; returns their number.

    With ``raw`` read from that table, a second run appends nothing.
    """
    return append_raw_rows(ops.lost_readings(*(pages[name] for name in LANDING_TABLES), raw), raw_path)


def recover_lost_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append readings lost on the way to the raw table to a new folder beside it, and return them."""
    path = run_dir(spark, "recovered_readings")
    recover_lost_readings_job(_pages(spark, tables_dir), read_table(spark, tables_dir, "raw_readings"), path)
    return read_raw_table(spark, path)


RECOVER_LOST_READINGS_SQL = f"""
WITH {_LATEST_CTE}, {_MEASUREMENT_CTE}, {_PM_SENSOR_CTE}, {_STATION_CTE},
capped AS (SELECT * FROM measurements),
landed AS ({_LATEST_RAW} UNION ALL {_HISTORY_RAW})
SELECT * FROM landed l
WHERE recorded_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM raw_readings r
  WHERE r.location_id = l.location_id AND r.pollutant_type = l.pollutant_type AND r.recorded_at = l.recorded_at
    AND r.pollutant_value IS NOT DISTINCT FROM l.pollutant_value)
QUALIFY row_number() OVER (PARTITION BY location_id, pollutant_type, recorded_at, pollutant_value
                           ORDER BY loaded_at, unit NULLS LAST) = 1
"""


def repair_station_cities(spark: SparkSession, tables_dir: str, max_km: float = 25.0) -> DataFrame:
    """One proper city name for every listed station."""
    return station_ops.repair_station_cities(station_directory(spark, tables_dir), max_km)


# ------------------------------------------------------------ listing runs

def crawl_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing run: pages used under the paging rule, locations yielded, clean end."""
    return ops.crawl_page_coverage(read_table(spark, tables_dir, "location_pages"))


CRAWL_PAGE_COVERAGE_SQL = f"""
WITH RECURSIVE pages AS (
  SELECT DISTINCT crawl_id, page,
         CASE WHEN {_USABLE_SQL} THEN json_array_length(body, '$.results') END AS n
  FROM location_pages),
walk(crawl_id, next_page, pages_used, locations_used, stop) AS (
  SELECT DISTINCT crawl_id, 1, 0, 0::BIGINT, NULL::VARCHAR FROM location_pages
  UNION ALL
  SELECT w.crawl_id, w.next_page + 1,
         w.pages_used + CASE WHEN p.n > 0 THEN 1 ELSE 0 END,
         w.locations_used + CASE WHEN p.n > 0 THEN p.n ELSE 0 END,
         CASE WHEN p.page IS NULL THEN 'missing' WHEN p.n IS NULL THEN 'failed'
              WHEN p.n = 0 THEN 'empty' WHEN p.n < 100 THEN 'short' END
  FROM walk w LEFT JOIN pages p ON p.crawl_id = w.crawl_id AND p.page = w.next_page
  WHERE w.stop IS NULL)
SELECT crawl_id, CAST(pages_used AS INTEGER) AS pages_used, CAST(locations_used AS BIGINT) AS locations_used,
       stop IN ('empty', 'short') AS complete
FROM walk WHERE stop IS NOT NULL
"""


def crawl_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The locations each listing run yields under the paging rule."""
    return ops.crawl_locations(read_table(spark, tables_dir, "location_pages"))


CRAWL_LOCATIONS_SQL = f"""
WITH coverage AS ({CRAWL_PAGE_COVERAGE_SQL}),
{LOCATIONS_CTE}
SELECT l.crawl_id, l.page, l.position, l.location_id, l.station_name, l.city, l.latitude, l.longitude
FROM locations l JOIN coverage c ON c.crawl_id = l.crawl_id
WHERE l.page <= c.pages_used
"""


# ------------------------------------------------------------ validation

def payload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing table: responses, repeats, failures, unparsable, empty, elements."""
    pages = _pages(spark, tables_dir)
    return ops.payload_quality_report(*(pages[name] for name in LANDING_TABLES))


def _quality_sql(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, landed_rows, responses, landed_rows - responses AS repeated_rows,
       failed, unparsable, empty, results
FROM (
  SELECT (SELECT count(*) FROM {table}) AS landed_rows, count(*) AS responses,
         count(*) FILTER (WHERE http_status <> 200) AS failed,
         count(*) FILTER (WHERE http_status = 200 AND n IS NULL) AS unparsable,
         count(*) FILTER (WHERE n = 0) AS empty,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS results
  FROM (SELECT DISTINCT {keys}, http_status,
               CASE WHEN {_USABLE_SQL} THEN json_array_length(body, '$.results') END AS n
        FROM {table}))"""


PAYLOAD_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _quality_sql("location_pages", "crawl_id, page"),
    _quality_sql("latest_pages", "response_id"),
    _quality_sql("sensor_pages", "response_id"),
    _quality_sql("measurement_pages", "response_id"),
])


def quarantine_bad_payloads_job(pages: dict[str, DataFrame], output_path: str) -> None:
    """Write the quarantined responses and elements to their own table, by landing table."""
    bad = ops.quarantine_bad_payloads(pages["latest_pages"], pages["sensor_pages"], pages["measurement_pages"])
    (bad.hint("rebalance", "table_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table_name")
     .parquet(output_path))


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable responses and elements into a new table and return it."""
    path = run_dir(spark, "quarantine")
    quarantine_bad_payloads_job(_pages(spark, tables_dir), path)
    data = StructType([f for f in QUARANTINE.fields if f.name != "table_name"])
    return read_partitioned(spark, path, data, "table_name", "string").select(*QUARANTINE.fieldNames())


def _response_faults_sql(table: str) -> str:
    return f"""
  SELECT DISTINCT '{table}' AS table_name, response_id, NULL::INTEGER AS position,
         CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'unparsable' END AS reason
  FROM {table}
  WHERE NOT ({_USABLE_SQL})"""


_BAD_TIME = "(el->>'{path}') IS NOT NULL AND (" + "{iso}" + ") IS NULL"

QUARANTINE_BAD_PAYLOADS_SQL = f"""
WITH {_elements_sql("latest_pages", "response_id")}, {_elements_sql("sensor_pages", "response_id")},
     {_elements_sql("measurement_pages", "response_id")}
SELECT DISTINCT * FROM (
  {_response_faults_sql("latest_pages")}
  UNION ALL {_response_faults_sql("sensor_pages")}
  UNION ALL {_response_faults_sql("measurement_pages")}
  UNION ALL
  SELECT 'latest_pages', response_id, position, 'no_parameter' FROM elements_latest_pages
  WHERE json_type(el, '$.parameter') IS NULL OR json_type(el, '$.parameter') = 'NULL'
  UNION ALL
  SELECT 'latest_pages', response_id, position, 'bad_datetime' FROM elements_latest_pages
  WHERE {_BAD_TIME.format(path='$.latest.datetime', iso=iso_instant_sql("el->>'$.latest.datetime'"))}
  UNION ALL
  SELECT 'sensor_pages', response_id, position, 'no_parameter' FROM elements_sensor_pages
  WHERE json_type(el, '$.parameter') IS NULL OR json_type(el, '$.parameter') = 'NULL'
  UNION ALL
  SELECT 'sensor_pages', response_id, position, 'bad_sensor_id' FROM elements_sensor_pages
  WHERE TRY_CAST(el->>'$.id' AS BIGINT) IS NULL OR TRY_CAST(el->>'$.id' AS BIGINT) = 0
  UNION ALL
  SELECT 'measurement_pages', response_id, position, 'bad_datetime' FROM elements_measurement_pages
  WHERE {_BAD_TIME.format(path='$.datetime', iso=iso_instant_sql("el->>'$.datetime'"))}
)
"""

