"""What was known of each station at any time, and the readings it applies to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.timefn import utc_date
from smogwatch.operators.ingest import location_elements
from smogwatch.sources.schemas import RAW_OUTPUT_COLUMNS

ATTRIBUTES = ["station_name", "city", "latitude", "longitude"]


def station_history(location_pages: DataFrame) -> DataFrame:
    """One row per station and listing, with the period [listed_at, valid_until) in which it held.

    The last listing of a station holds on (``valid_until`` is null).  Of several
    at one instant, that of the greatest run, page and position counts.
    ``is_first`` marks the earliest one, which also stands for the time before.
    """
    listed = location_elements(location_pages).where(F.col("location_id").isNotNull())
    latest = F.max(F.struct("crawl_id", "page", "position", *ATTRIBUTES)).alias("latest")
    versions = listed.groupBy("location_id", F.col("fetched_at").alias("listed_at")).agg(latest)
    station = Window.partitionBy("location_id").orderBy("listed_at")
    return versions.select(
        "location_id", *(f"latest.{name}" for name in ATTRIBUTES), "listed_at",
        F.lead("listed_at").over(station).alias("valid_until"), (F.row_number().over(station) == 1).alias("is_first"))


def with_station_history(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Every raw row with the name, city and position its station had when the reading was recorded.

    ``listed_at`` tells which listing that was.  Rows without a time, or of a
    station that was never listed, keep their own values.  Versions are spread
    over the days they hold, so rows meet them by station and day: a busy
    station is dealt over its days, and a reading only meets that day's versions.
    """
    day = lambda column: F.unix_date(utc_date(F.col(column)))
    first_day, last_day = history.agg(F.min(day("listed_at")), F.max(day("listed_at"))).first()
    # Nothing changes before the first or after the last listing of all.
    bounded = F.greatest(F.least(day("recorded_at"), F.lit(last_day)), F.lit(first_day))
    days = F.sequence(F.when(F.col("is_first"), F.lit(first_day)).otherwise(day("listed_at")),
                      F.coalesce(day("valid_until"), F.lit(last_day)))
    known = history.select(
        F.col("location_id").alias("listed_id"), *(F.col(name).alias(f"listed_{name}") for name in ATTRIBUTES),
        "listed_at", "valid_until", "is_first", F.explode(days).alias("day"))
    rows = raw.withColumn("recorded_day", F.when(F.col("recorded_at").isNotNull(), bounded))
    held = ((F.col("is_first") | (F.col("listed_at") <= F.col("recorded_at")))
            & (F.col("valid_until").isNull() | (F.col("recorded_at") < F.col("valid_until"))))
    joined = rows.join(known, (F.col("location_id") == F.col("listed_id")) & (F.col("recorded_day") == F.col("day"))
                       & held, "left")
    found = F.col("listed_at").isNotNull()
    return joined.select(*(
        F.when(found, F.col(f"listed_{name}")).otherwise(F.col(name)).alias(name) if name in ATTRIBUTES else name
        for name in RAW_OUTPUT_COLUMNS), "listed_at")
