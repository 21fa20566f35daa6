"""Ingestion operators: landed API responses -> flat raw reading rows.

The monitoring API is fetched per location (latest values, sensor list) and
per sensor (measurement history); each response lands as one row.  These
operators flatten the landed bodies, attach station attributes and produce
rows of the raw readings table.  All of them are narrow per-row parsing
followed by a few keyed steps:

* response copies (the same response landed twice) are removed with a
  ``distinct`` over compact element rows, which combines map-side and never
  moves the bodies;
* "newest occurrence per key" uses ``row_number() == 1``, which Spark plans
  as a partial ``WindowGroupLimit`` before the shuffle, so a hot key ships at
  most one row per map task;
* the per-response history cap is applied inside each response's array, so
  it needs no shuffle at all;
* readings are joined to the station directory and the particulate-sensor
  list without a broadcast hint, since both grow with the network: adaptive
  execution broadcasts them while they are small, and otherwise splits the
  partition of a very busy station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.timefn import parse_iso_instant, shift, timestamp_lit, to_interval_micros, to_micros
from smogwatch.sources.payloads import (
    LATEST_ELEMENT, LOCATION_ELEMENT, MEASUREMENT_ELEMENT, SENSOR_ELEMENT, explode_once, explode_results, field,
    is_present_value, measurement_structs, parameter_units, resolved_city, results_array,
    station_name, with_results,
)
from smogwatch.sources.schemas import RAW_OUTPUT_COLUMNS

# Pollutants the raw readings table keeps, compared exactly (case matters).
PM_POLLUTANTS = ("pm25", "pm10")
# Country code stamped on every raw row of this deployment.
COUNTRY_CODE = "PK"
# History requests ask for the last 24 hours and at most 50 results.
HISTORY_LOOKBACK = "24 hours"
HISTORY_CAP = 50
# A location listing page holds at most this many locations.
LOCATION_PAGE_SIZE = 100

RESPONSE_KEYS = ("response_id", "location_id", "fetched_at")


# ---------------------------------------------------------------- elements

def location_elements(location_pages: DataFrame) -> DataFrame:
    """One row per location element of a usable listing page, page copies removed."""
    parsed = with_results(location_pages.select("crawl_id", "page", "fetched_at", "http_status", "body"))
    el = explode_results(parsed, "crawl_id", "page", "fetched_at")
    e = F.col("element")
    return el.select(
        "crawl_id", "page", "fetched_at", "position",
        field(e, LOCATION_ELEMENT, "id").alias("location_id"),
        station_name(e).alias("station_name"),
        resolved_city(e).alias("city"),
        field(e, LOCATION_ELEMENT, "latitude").alias("latitude"),
        field(e, LOCATION_ELEMENT, "longitude").alias("longitude"),
    ).distinct()


def latest_elements(latest_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Latest-value elements with their 1-based ``position``.

    With ``dedupe`` the elements of response copies are removed here; a
    stream that already dropped repeated response ids passes False.
    """
    parsed = with_results(latest_pages.select(*RESPONSE_KEYS, "http_status", "body"))
    el = explode_results(parsed, *RESPONSE_KEYS)
    e = F.col("element")
    out = el.select(
        *RESPONSE_KEYS, "position",
        field(e, LATEST_ELEMENT, "sensor_id").alias("sensor_id"),
        field(e, LATEST_ELEMENT, "parameter_name").alias("parameter_name"),
        parameter_units(e).alias("units"),
        field(e, LATEST_ELEMENT, "value").alias("value"),
        field(e, LATEST_ELEMENT, "datetime_text").alias("datetime_text"),
    ).withColumn("recorded_at", parse_iso_instant(F.col("datetime_text")))
    return out.distinct() if dedupe else out


def sensor_elements(sensor_pages: DataFrame) -> DataFrame:
    """Sensor-list elements with their 1-based ``position``; response copies removed."""
    parsed = with_results(sensor_pages.select(*RESPONSE_KEYS, "http_status", "body"))
    el = explode_results(parsed, *RESPONSE_KEYS)
    e = F.col("element")
    return el.select(
        *RESPONSE_KEYS, "position",
        field(e, SENSOR_ELEMENT, "sensor_id").alias("sensor_id"),
        field(e, SENSOR_ELEMENT, "parameter_name").alias("parameter_name"),
        parameter_units(e).alias("units"),
    ).distinct()


def measurement_arrays(measurement_pages: DataFrame) -> DataFrame:
    """One row per landed measurement response with its typed ``entries`` array (NULL if unusable)."""
    return measurement_pages.select(
        "response_id", "sensor_id", "fetched_at", measurement_structs(results_array()).alias("entries"))


# ---------------------------------------------------------------- flattened views

def latest_entries(latest_pages: DataFrame) -> DataFrame:
    """One row per element of usable latest-value responses; absent and null kept apart."""
    return latest_elements(latest_pages).select(
        *RESPONSE_KEYS, "sensor_id", "parameter_name", "units", "value", "datetime_text", "recorded_at")


def sensor_entries(sensor_pages: DataFrame) -> DataFrame:
    """One row per listed sensor of usable sensor-list responses; no filtering."""
    return sensor_elements(sensor_pages).select(
        *RESPONSE_KEYS, "sensor_id", "parameter_name", "units")


def measurement_entries(measurement_pages: DataFrame) -> DataFrame:
    """One row per measurement of usable history responses, with parsed time; no cap."""
    parsed = with_results(measurement_pages.select("response_id", "sensor_id", "fetched_at", "http_status", "body"))
    el = explode_results(parsed, "response_id", "sensor_id", "fetched_at")
    e = F.col("element")
    return el.select(
        "response_id", "sensor_id", "fetched_at", "position",
        field(e, MEASUREMENT_ELEMENT, "value").alias("value"),
        field(e, MEASUREMENT_ELEMENT, "datetime_text").alias("datetime_text"),
    ).withColumn("recorded_at", parse_iso_instant(F.col("datetime_text"))).distinct()


def history_window_measurements(measurement_pages: DataFrame, as_of, lookback=HISTORY_LOOKBACK) -> DataFrame:
    """Measurements whose time lies in [as_of - lookback, as_of], both ends inclusive."""
    end = to_micros(as_of)
    start = end - to_interval_micros(lookback)
    t = F.col("recorded_at")
    return measurement_entries(measurement_pages).where(
        (t >= F.timestamp_micros(F.lit(start))) & (t <= timestamp_lit(as_of))
    ).select("response_id", "sensor_id", "position", "recorded_at", "value")


# ---------------------------------------------------------------- lookup data

def station_directory(location_pages: DataFrame) -> DataFrame:
    """One current row per location id: the occurrence on the newest fetched page wins."""
    elements = location_elements(location_pages).where(F.col("location_id").isNotNull())
    newest = Window.partitionBy("location_id").orderBy(
        F.desc("fetched_at"), F.desc("crawl_id"), F.desc("page"), F.asc("position"))
    return (elements.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .select("location_id", "station_name", "city", "latitude", "longitude", "crawl_id", "fetched_at"))


def pm_sensor_entries(sensor_pages: DataFrame) -> DataFrame:
    """Particulate sensors with a usable id; the entry from the newest response wins."""
    sid = F.col("sensor_id")
    sensors = sensor_elements(sensor_pages).where(
        F.col("parameter_name").isin(*PM_POLLUTANTS) & sid.isNotNull() & (sid != 0))
    newest = Window.partitionBy("sensor_id").orderBy(
        F.desc("fetched_at"), F.desc("response_id"), F.asc("position"))
    return (sensors.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .select("sensor_id", "location_id", F.col("parameter_name").alias("pollutant_type"),
                    "units", "fetched_at"))


# ---------------------------------------------------------------- raw rows

def latest_readings(latest_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Particulate readings of latest-value responses, still without station attributes."""
    return latest_elements(latest_pages, dedupe).where(F.col("parameter_name").isin(*PM_POLLUTANTS)).select(
        "location_id", F.col("parameter_name").alias("pollutant_type"), F.col("value").alias("pollutant_value"),
        F.col("units").alias("unit"), "recorded_at", F.col("fetched_at").alias("loaded_at"))


def with_sensors(measurements: DataFrame, pm_sensors: DataFrame) -> DataFrame:
    """Readings, as in ``latest_readings``, of the measurements of particulate sensors."""
    return measurements.join(pm_sensors.select("sensor_id", "location_id", "pollutant_type", "units"),
                             "sensor_id").select(
        "location_id", "pollutant_type", F.col("value").alias("pollutant_value"), F.col("units").alias("unit"),
        "recorded_at", F.col("fetched_at").alias("loaded_at"))


def with_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw rows: readings of listed stations with the station's attributes."""
    return readings.join(stations.select("location_id", "station_name", "city", "latitude", "longitude"),
                         "location_id").withColumn("country_code", F.lit(COUNTRY_CODE)).select(*RAW_OUTPUT_COLUMNS)


def latest_raw_rows(latest_pages: DataFrame, stations: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw rows from latest-value responses: pm25/pm10 entries with their station's attributes."""
    return with_stations(latest_readings(latest_pages, dedupe), stations)


def capped_history(measurement_pages: DataFrame, lookback=HISTORY_LOOKBACK, cap: int = HISTORY_CAP,
                   dedupe: bool = True) -> DataFrame:
    """Per history response, the ``cap`` newest measurements inside [fetched_at - lookback, fetched_at].

    Ties on time go to the smaller position.  The window and the cap are
    applied inside each response's array, so no shuffle is needed.
    """
    arrays = measurement_arrays(measurement_pages)
    fetched = F.col("fetched_at")
    low = shift(fetched, -to_interval_micros(lookback))
    kept = F.filter("entries", lambda m: m["recorded_at"].isNotNull()
                    & (m["recorded_at"] >= low) & (m["recorded_at"] <= fetched))
    keyed = F.transform(kept, lambda m: F.struct(
        m["recorded_at"].alias("t"), (-m["position"]).alias("p"), m.alias("m")))
    newest = F.slice(F.sort_array(keyed, asc=False), 1, cap)
    out = arrays.select("response_id", "sensor_id", "fetched_at", explode_once(newest, "k")).where(
        F.col("k").isNotNull()).select(
        "response_id", "sensor_id", "fetched_at",
        F.col("k.m.position").alias("position"), F.col("k.m.value").alias("value"),
        F.col("k.m.recorded_at").alias("recorded_at"),
    )
    return out.distinct() if dedupe else out


def history_raw_rows(measurement_pages: DataFrame, pm_sensors: DataFrame, stations: DataFrame,
                     lookback=HISTORY_LOOKBACK, cap: int = HISTORY_CAP, dedupe: bool = True) -> DataFrame:
    """Raw rows from history responses, with sensor pollutant/units and station attributes."""
    history = capped_history(measurement_pages, lookback, cap, dedupe)
    return with_stations(with_sensors(history, pm_sensors), stations)


def raw_rows(location_pages: DataFrame, latest_pages: DataFrame, sensor_pages: DataFrame,
             measurement_pages: DataFrame, fetched_from=None, fetched_to=None,
             lookback=HISTORY_LOOKBACK, cap: int = HISTORY_CAP) -> DataFrame:
    """Every latest row followed by every history row (UNION ALL, nothing deduplicated).

    ``fetched_from``/``fetched_to`` restrict the latest and history responses
    to ``fetched_at`` in [from, to); lookup data is always read whole.
    """
    latest, history = latest_pages, measurement_pages
    if fetched_from is not None:
        latest = latest.where(F.col("fetched_at") >= timestamp_lit(fetched_from))
        history = history.where(F.col("fetched_at") >= timestamp_lit(fetched_from))
    if fetched_to is not None:
        latest = latest.where(F.col("fetched_at") < timestamp_lit(fetched_to))
        history = history.where(F.col("fetched_at") < timestamp_lit(fetched_to))
    stations = station_directory(location_pages)
    sensors = pm_sensor_entries(sensor_pages)
    rows = latest_raw_rows(latest, stations).unionByName(
        history_raw_rows(history, sensors, stations, lookback, cap))
    return rows.select(*RAW_OUTPUT_COLUMNS)


def lost_readings(location_pages: DataFrame, latest_pages: DataFrame, sensor_pages: DataFrame,
                  measurement_pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed readings that ``raw`` lacks, one row each, without the history's window and cap.

    A reading is known by station, pollutant, time and value.  Of several
    landed rows the one loaded first is returned, then the one with the
    smallest unit; readings without a time are left out.
    """
    stations = station_directory(location_pages)
    landed = latest_readings(latest_pages).unionByName(
        with_sensors(measurement_entries(measurement_pages), pm_sensor_entries(sensor_pages)))
    first = F.min(F.struct("loaded_at", F.col("unit").isNull().alias("no_unit"), "unit")).alias("first")
    key = ["location_id", "pollutant_type", "recorded_at", "pollutant_value"]
    readings = landed.where(F.col("recorded_at").isNotNull()).groupBy(*key).agg(first).select(
        *key, "first.unit", "first.loaded_at")
    stored = raw.select(*(F.col(name).alias(f"stored_{name}") for name in key))
    same = [F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in key]
    return with_stations(readings.join(stored, same, "left_anti"), stations)


# ---------------------------------------------------------------- listing runs

def crawl_page_coverage(location_pages: DataFrame) -> DataFrame:
    """Per listing run, the pages the paging rule uses and whether the run ended cleanly.

    Pages are read 1, 2, 3, ...; reading stops at the first missing, failed,
    unparsable or empty page (not used), or after a used page with fewer than
    100 results.  Each run has a handful of pages, so the per-run window is small.
    """
    n = F.size(results_array())
    pages = (location_pages.select("crawl_id", "page", F.when(results_array().isNotNull(), n).alias("n"))
             .distinct().where(F.col("page") >= 1))
    run = Window.partitionBy("crawl_id")
    page, count = F.col("page"), F.col("n")
    ranked = pages.withColumn("_r", F.row_number().over(run.orderBy("page")))
    # The stop page: the first gap in 1, 2, 3, ... or the first page that is not a full page.
    beyond = F.count("*").over(run) + 1
    gap = F.min(F.when(page != F.col("_r"), F.col("_r"))).over(run)
    first_stop = F.min(F.when(count.isNull() | (count < LOCATION_PAGE_SIZE), page)).over(run)
    stop = F.least(F.coalesce(gap, beyond), F.coalesce(first_stop, beyond))
    with_stop = ranked.withColumn("_stop", stop)
    at_stop = page == F.col("_stop")
    short = at_stop & (count > 0) & (count < LOCATION_PAGE_SIZE)
    per_run = with_stop.groupBy("crawl_id").agg(
        F.max("_stop").alias("_stop"),
        F.sum(F.when(page < F.col("_stop"), count).otherwise(0)).alias("_before"),
        F.max(F.when(short, count)).alias("_short_n"),
        F.max(F.when(at_stop & (count == 0), True)).alias("_empty"),
    )
    used_short = F.col("_short_n").isNotNull()
    return per_run.select(
        "crawl_id",
        (F.col("_stop") - 1 + F.when(used_short, 1).otherwise(0)).cast("int").alias("pages_used"),
        (F.col("_before") + F.coalesce(F.col("_short_n"), F.lit(0))).cast("long").alias("locations_used"),
        (used_short | F.coalesce(F.col("_empty"), F.lit(False))).alias("complete"),
    )


def crawl_locations(location_pages: DataFrame) -> DataFrame:
    """Locations a listing run yields under the paging rule: elements of its used pages."""
    coverage = crawl_page_coverage(location_pages).select("crawl_id", "pages_used")
    elements = location_elements(location_pages)
    return elements.join(coverage, "crawl_id").where(F.col("page") <= F.col("pages_used")).select(
        "crawl_id", "page", "position", "location_id", "station_name", "city", "latitude", "longitude")


# ---------------------------------------------------------------- validation

LANDING_KEYS = {
    "location_pages": ("crawl_id", "page"),
    "latest_pages": ("response_id",),
    "sensor_pages": ("response_id",),
    "measurement_pages": ("response_id",),
}


def response_validation(pages: DataFrame, table_name: str) -> DataFrame:
    """One row per landed table: responses, repeats, failures, unparsable, empty, elements."""
    keys = LANDING_KEYS[table_name]
    results = results_array()
    flags = pages.select(
        *keys, "http_status",
        results.isNotNull().alias("parsable"),
        F.when(results.isNotNull(), F.size(results)).alias("n"))
    per_response = flags.groupBy(*keys).agg(
        F.count("*").alias("copies"), F.max("http_status").alias("http_status"),
        F.max("parsable").alias("parsable"), F.max("n").alias("n"))
    ok = F.col("http_status") == 200
    return per_response.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("landed_rows"),
        F.count("*").cast("long").alias("responses"),
        F.sum(F.when(~ok, 1).otherwise(0)).cast("long").alias("failed"),
        F.sum(F.when(ok & ~F.col("parsable"), 1).otherwise(0)).cast("long").alias("unparsable"),
        F.sum(F.when(F.col("parsable") & (F.col("n") == 0), 1).otherwise(0)).cast("long").alias("empty"),
        F.sum(F.when(F.col("parsable"), F.col("n")).otherwise(0)).cast("long").alias("results"),
    ).select(
        F.lit(table_name).alias("table_name"), "landed_rows", "responses",
        (F.col("landed_rows") - F.col("responses")).alias("repeated_rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("failed", "unparsable", "empty", "results")])


def payload_quality_report(location_pages: DataFrame, latest_pages: DataFrame,
                           sensor_pages: DataFrame, measurement_pages: DataFrame) -> DataFrame:
    """Validation summary of the four landing tables, one row each."""
    parts = [
        response_validation(location_pages, "location_pages"),
        response_validation(latest_pages, "latest_pages"),
        response_validation(sensor_pages, "sensor_pages"),
        response_validation(measurement_pages, "measurement_pages"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _faults(pages: DataFrame, table_name: str, rules: dict[str, object]) -> DataFrame:
    """Quarantine rows of one landing table from a single parse of each body.

    ``posexplode_outer`` yields one row without an index for a response that
    has no elements (failed, unparsable or empty) and one row per element
    otherwise; the first kind carries the response-level reason, the second
    the element rules.
    """
    parsed = with_results(pages.select("response_id", "http_status", "body"))
    rows = parsed.select(
        "response_id", "http_status", F.col("results").isNull().alias("_unusable"),
        F.posexplode_outer("results").alias("_index", "element"))
    e = F.col("element")
    whole = F.col("_index").isNull()
    response_reason = (F.when(whole & (F.col("http_status") != 200), F.lit("http_error"))
                       .when(whole & F.col("_unusable"), F.lit("unparsable")))
    element_reasons = [F.when(~whole & rule(e), F.lit(name)) for name, rule in rules.items()]
    position = F.when(~whole, (F.col("_index") + 1).cast("int"))
    return rows.select(
        F.lit(table_name).alias("table_name"), "response_id", position.alias("position"),
        F.explode(F.array_compact(F.array(response_reason, *element_reasons))).alias("reason"))


def _no_parameter(e):
    return ~is_present_value(e, "$.parameter")


def _bad_sensor_id(e):
    sid = F.try_variant_get(e, "$.id", "bigint")
    return sid.isNull() | (sid == 0)


def _bad_datetime(path: str):
    def rule(e):
        text = F.try_variant_get(e, path, "string")
        return text.isNotNull() & parse_iso_instant(text).isNull()
    return rule


def quarantine_bad_payloads(latest_pages: DataFrame, sensor_pages: DataFrame,
                            measurement_pages: DataFrame) -> DataFrame:
    """What ingestion cannot use: failed or unparsable responses, and faulty elements.

    Response-level rows have a NULL position; an element with several faults
    gives one row per reason.  Response copies count once.
    """
    parts = [
        _faults(latest_pages, "latest_pages", {
            "no_parameter": _no_parameter, "bad_datetime": _bad_datetime("$.latest.datetime")}),
        _faults(sensor_pages, "sensor_pages", {
            "no_parameter": _no_parameter, "bad_sensor_id": _bad_sensor_id}),
        _faults(measurement_pages, "measurement_pages", {
            "bad_datetime": _bad_datetime("$.datetime")}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
