"""Parsing of landed monitoring-API responses.

A landed response is one row: its request key, ``fetched_at``,
``http_status`` and the unparsed JSON ``body``.  A response is *usable* when
its status is 200 and its body parses as a JSON object holding a ``results``
array.  Bodies are parsed once per row into a VARIANT, so the difference
between an absent key and an explicit JSON null survives (a struct schema
would lose it), and fields are then read with declared types.  A bad body
never fails a job: every parse and cast is a ``try_`` form.

The declared payload schemas below list each field a job reads, its JSON
path inside one element of ``results`` and its Spark type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from smogwatch.functions.timefn import parse_iso_instant

# Element fields of each payload: output name -> (JSON path, Spark type).
LOCATION_ELEMENT = {
    "id": ("$.id", "bigint"),
    "name": ("$.name", "string"),
    "locality": ("$.locality", "string"),
    "city": ("$.city", "string"),
    "latitude": ("$.coordinates.latitude", "double"),
    "longitude": ("$.coordinates.longitude", "double"),
}
LATEST_ELEMENT = {
    "sensor_id": ("$.id", "bigint"),
    "parameter_name": ("$.parameter.name", "string"),
    "units": ("$.parameter.units", "string"),
    "value": ("$.latest.value", "double"),
    "datetime_text": ("$.latest.datetime", "string"),
}
SENSOR_ELEMENT = {
    "sensor_id": ("$.id", "bigint"),
    "parameter_name": ("$.parameter.name", "string"),
    "units": ("$.parameter.units", "string"),
}
MEASUREMENT_ELEMENT = {
    "value": ("$.value", "double"),
    "datetime_text": ("$.datetime", "string"),
}

RESULTS_TYPE = "array<variant>"


def results_array(http_status: Column | str = "http_status", body: Column | str = "body") -> Column:
    """The ``results`` array of a usable response as ``array<variant>``; NULL otherwise."""
    status = F.col(http_status) if isinstance(http_status, str) else http_status
    text = F.col(body) if isinstance(body, str) else body
    parsed = F.when(status == 200, F.try_parse_json(text))
    return F.try_variant_get(parsed, "$.results", RESULTS_TYPE)


def with_results(pages: DataFrame) -> DataFrame:
    """``pages`` with ``results`` (array<variant> or NULL) in place of ``body``."""
    return pages.withColumn("results", results_array()).drop("body")


def field(element: Column, spec: dict[str, tuple[str, str]], name: str) -> Column:
    """Typed value of a declared element field; NULL when absent, null or mistyped."""
    path, dtype = spec[name]
    return F.try_variant_get(element, path, dtype)


def has_key(element: Column, path: str) -> Column:
    """True when the JSON path exists in the element, even if its value is null."""
    return F.try_variant_get(element, path, "variant").isNotNull()


def is_present_value(element: Column, path: str) -> Column:
    """True when the path exists and its value is not JSON null."""
    value = F.try_variant_get(element, path, "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def parameter_units(element: Column) -> Column:
    """Units of an element's parameter: '' when the key is absent from a present
    parameter, NULL when explicitly null or when the parameter itself is absent or null."""
    parameter = F.try_variant_get(element, "$.parameter", "variant")
    present = parameter.isNotNull() & ~F.is_variant_null(parameter)
    units = F.try_variant_get(parameter, "$.units", "variant")
    return (F.when(~present, F.lit(None).cast("string"))
            .when(units.isNull(), F.lit(""))
            .otherwise(F.try_variant_get(parameter, "$.units", "string")))


def station_name(element: Column) -> Column:
    """Location name: 'Unknown' when the key is absent, NULL when explicitly null."""
    return F.when(~has_key(element, "$.name"), F.lit("Unknown")).otherwise(
        field(element, LOCATION_ELEMENT, "name"))


def resolved_city(element: Column) -> Column:
    """First of locality, city that is present, non-null and non-empty; else 'Unknown City'.

    Text is kept exactly as landed: no trimming and no case folding.
    """
    locality = field(element, LOCATION_ELEMENT, "locality")
    city = field(element, LOCATION_ELEMENT, "city")
    return F.coalesce(F.nullif(locality, F.lit("")), F.nullif(city, F.lit("")), F.lit("Unknown City"))


def explode_results(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``results``: the kept columns, 1-based ``position`` and ``element``.

    The outer form plus a filter on the generated index keeps Spark from
    inferring a not-null filter on ``results`` and pushing it, with the
    whole JSON parse, below the projection, which would parse every body twice.
    """
    return (parsed.select(*keep, F.posexplode_outer("results").alias("_index", "element"))
            .where(F.col("_index").isNotNull())
            .select(*keep, (F.col("_index") + 1).cast("int").alias("position"), "element"))


def explode_once(array: Column, alias: str) -> Column:
    """``explode_outer`` of a computed array; filter the result on ``alias`` being non-null.

    Used instead of ``explode`` for arrays computed from a parse, for the
    reason given in ``explode_results``.
    """
    return F.explode_outer(array).alias(alias)


def measurement_structs(results: Column) -> Column:
    """``results`` of a measurement response as typed structs, parsed time included.

    Each struct holds position (1-based), value, datetime_text and recorded_at.
    """
    typed = F.transform(results, lambda el, i: F.struct(
        (i + 1).cast("int").alias("position"),
        F.try_variant_get(el, "$.value", "double").alias("value"),
        F.try_variant_get(el, "$.datetime", "string").alias("datetime_text"),
    ))
    return F.transform(typed, lambda e: F.struct(
        e["position"].alias("position"), e["value"].alias("value"),
        e["datetime_text"].alias("datetime_text"),
        parse_iso_instant(e["datetime_text"]).alias("recorded_at"),
    ))
