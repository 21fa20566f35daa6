"""Shared defaults and SQL fragments of the query plans.

The SQL fragments are written for DuckDB over the same tables registered as
views under their table names; they restate what a query returns and serve
as its reference in the tests.
"""

from __future__ import annotations

# Dashboard clock: the queries read "now" as this explicit instant.
DEFAULT_AS_OF = "2025-06-01 00:00:00"
DEFAULT_AS_OF_SQL = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"

# AQI of a PM2.5 value {x}: linear inside its band, rounded half-even to 2 decimals
# on the exact binary value; NULL for NaN, NULL and values outside every band.
AQI_VALUE_SQL = """CASE
  WHEN isnan({x}) THEN NULL
  WHEN {x} >= 0.0::DOUBLE AND {x} <= 12.0::DOUBLE THEN CAST(printf('%.2f', (50.0::DOUBLE - 0.0::DOUBLE) / (12.0::DOUBLE - 0.0::DOUBLE) * ({x} - 0.0::DOUBLE) + 0.0::DOUBLE) AS DOUBLE)
  WHEN {x} >= 12.1::DOUBLE AND {x} <= 35.4::DOUBLE THEN CAST(printf('%.2f', (100.0::DOUBLE - 51.0::DOUBLE) / (35.4::DOUBLE - 12.1::DOUBLE) * ({x} - 12.1::DOUBLE) + 51.0::DOUBLE) AS DOUBLE)
  WHEN {x} >= 35.5::DOUBLE AND {x} <= 55.4::DOUBLE THEN CAST(printf('%.2f', (150.0::DOUBLE - 101.0::DOUBLE) / (55.4::DOUBLE - 35.5::DOUBLE) * ({x} - 35.5::DOUBLE) + 101.0::DOUBLE) AS DOUBLE)
  WHEN {x} >= 55.5::DOUBLE AND {x} <= 150.4::DOUBLE THEN CAST(printf('%.2f', (200.0::DOUBLE - 151.0::DOUBLE) / (150.4::DOUBLE - 55.5::DOUBLE) * ({x} - 55.5::DOUBLE) + 151.0::DOUBLE) AS DOUBLE)
  WHEN {x} >= 150.5::DOUBLE AND {x} <= 250.4::DOUBLE THEN CAST(printf('%.2f', (300.0::DOUBLE - 201.0::DOUBLE) / (250.4::DOUBLE - 150.5::DOUBLE) * ({x} - 150.5::DOUBLE) + 201.0::DOUBLE) AS DOUBLE)
  WHEN {x} >= 250.5::DOUBLE AND {x} <= 500.4::DOUBLE THEN CAST(printf('%.2f', (500.0::DOUBLE - 301.0::DOUBLE) / (500.4::DOUBLE - 250.5::DOUBLE) * ({x} - 250.5::DOUBLE) + 301.0::DOUBLE) AS DOUBLE)
END"""

# AQI category of a PM2.5 value {x}.
AQI_CATEGORY_SQL = """CASE
  WHEN isnan({x}) THEN NULL
  WHEN {x} >= 0.0::DOUBLE AND {x} <= 12.0::DOUBLE THEN 'GOOD'
  WHEN {x} >= 12.1::DOUBLE AND {x} <= 35.4::DOUBLE THEN 'MODERATE'
  WHEN {x} >= 35.5::DOUBLE AND {x} <= 55.4::DOUBLE THEN 'UNHEALTHY FOR SENSITIVE'
  WHEN {x} >= 55.5::DOUBLE AND {x} <= 150.4::DOUBLE THEN 'UNHEALTHY'
  WHEN {x} >= 150.5::DOUBLE AND {x} <= 250.4::DOUBLE THEN 'VERY UNHEALTHY'
  WHEN {x} >= 250.5::DOUBLE AND {x} <= 500.4::DOUBLE THEN 'HAZARDOUS'
END"""

# Health risk of a PM2.5 value {x}; UNKNOWN outside every band.
HEALTH_RISK_SQL = """CASE
  WHEN isnan({x}) THEN 'UNKNOWN'
  WHEN {x} >= 0.0::DOUBLE AND {x} <= 12.0::DOUBLE THEN 'LOW'
  WHEN {x} >= 12.1::DOUBLE AND {x} <= 35.4::DOUBLE THEN 'LOW'
  WHEN {x} >= 35.5::DOUBLE AND {x} <= 55.4::DOUBLE THEN 'MEDIUM'
  WHEN {x} >= 55.5::DOUBLE AND {x} <= 150.4::DOUBLE THEN 'HIGH'
  WHEN {x} >= 150.5::DOUBLE AND {x} <= 250.4::DOUBLE THEN 'HIGH'
  WHEN {x} >= 250.5::DOUBLE AND {x} <= 500.4::DOUBLE THEN 'CRITICAL'
  ELSE 'UNKNOWN'
END"""

# UTC calendar day of a timestamp {x}.
UTC_DATE_SQL = "CAST(timezone('UTC', {x}) AS DATE)"

# Start of the 10-minute bucket of a timestamp {x}.
TEN_MINUTE_BUCKET_SQL = "to_timestamp((epoch_us({x}) // 600000000) * 600)"

# Instant of an ISO 8601 text {x} with a 'Z' or +hh:mm zone; NULL for other text.
ISO_INSTANT_SQL = (r"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}"
                   r"(\.\d+)?)?(Z|[+-]\d{{2}}:\d{{2}})') THEN TRY_CAST({x} AS TIMESTAMPTZ) END")


def fill(template: str, x: str) -> str:
    """``template`` with its ``{x}`` placeholder replaced by the expression ``x``."""
    return template.replace("{x}", x)


def iso_instant_sql(x: str) -> str:
    return ISO_INSTANT_SQL.format(x=x)
