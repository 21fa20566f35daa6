"""Single readings far off their surroundings, and the fine share of particulate matter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from smogwatch.functions.slices import Slices
from smogwatch.functions.timefn import MICROS_PER_DAY, floor_to_seconds, to_interval_micros, utc_date
from smogwatch.sources.schemas import RAW_KEY_COLUMNS

# Differences up to this are rounding.
TOLERANCE = 0.000001


def finite_readings(raw: DataFrame) -> DataFrame:
    """Raw rows with a time and a finite value of 0 or more."""
    value = F.col("pollutant_value")
    return raw.where(F.col("recorded_at").isNotNull() & (value >= 0) & (value < float("inf")))


def whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup the batches of a partition so that none cuts a series; each series begins at place 1."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        begins = np.flatnonzero(batch.column("place").to_numpy() == 1)
        if len(begins):
            yield pa.Table.from_batches([*held, batch[:begins[-1]]])
            held, batch = [], batch[begins[-1]:]
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def station_spikes(raw: DataFrame, window="3 hours", factor: float = 10, min_readings: int = 5) -> DataFrame:
    """Readings more than ``factor`` times the usual spread away from the median around them.

    The surroundings of a reading are those of its station and pollutant
    recorded at most ``window`` before or after it, itself included; their
    spread is the median distance from their median.  Equal readings count once.
    Stations are cut into days, each with the edges of its neighbours, so the
    busiest station spreads over many tasks.  The work for a reading hardly
    grows with the number of readings around it.
    """
    reach = to_interval_micros(window)
    width = max(MICROS_PER_DAY, reach)
    part = lambda shift: F.expr(f"floor((at + ({shift})) / {width})")
    key = ["location_id", "pollutant_type", "recorded_at", "pollutant_value"]
    readings = finite_readings(raw).select(*key).distinct().withColumn("at", F.unix_micros("recorded_at"))
    series = Window.partitionBy("location_id", "pollutant_type", "part").orderBy("at")
    spread_out = readings.withColumn("part", F.explode(F.array_distinct(F.array(part(-reach), part(0), part(reach))))).select(
        "location_id", "pollutant_type", "at", F.col("pollutant_value").cast("double").alias("pollutant_value"),
        (F.col("part") == part(0)).alias("own"), F.row_number().over(series).alias("place"))

    def far_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_series(batches):
            at, value, own, place = (table.column(name).to_numpy() for name in ("at", "pollutant_value", "own", "place"))
            low, high = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
            begins = np.flatnonzero(place == 1)
            for begin, end in zip(begins, [*begins[1:], len(at)]):
                times = at[begin:end]
                low[begin:end] = begin + np.searchsorted(times, times - reach)
                high[begin:end] = begin + np.searchsorted(times, times + reach, "right")
            rows = np.flatnonzero(own & (high - low >= min_readings))
            low, high, around = low[rows], high[rows], Slices(value)
            middle = around.median(low, high)
            off = np.abs(value[rows] - middle)
            # Half of the surroundings must be this near to the median, which is quicker to tell than their spread.
            near = off / factor * (1 + 1e-9) if factor > 0 else np.full(len(off), np.inf)
            inside = around.below(low, high, np.nextafter(middle + near, np.inf)) - around.below(low, high, middle - near)
            likely = np.flatnonzero(2 * inside >= high - low)
            rows, low, high, middle, off = (part[likely] for part in (rows, low, high, middle, off))
            far = off > factor * around.spread(low, high, middle) + TOLERANCE
            found = table.select(["location_id", "pollutant_type", "at", "pollutant_value"]).take(rows[far])
            yield from found.append_column("usual_value", pa.array(middle[far])).append_column(
                "surrounding_readings", pa.array((high - low)[far])).to_batches()

    schema = StructType([*spread_out.schema.fields[:4], *StructType.fromDDL(
        "usual_value double, surrounding_readings long").fields])
    return spread_out.mapInArrow(far_off, schema).select(
        "location_id", "pollutant_type", F.timestamp_micros("at").alias("recorded_at"), "pollutant_value",
        "usual_value", "surrounding_readings")


def fine_particle_share(raw: DataFrame) -> DataFrame:
    """Per city and UTC day, the mean PM2.5 and PM10 over station hours with both, and their ratio.

    A low share points to dust, a high one to smoke.  Repeated readings count
    once; the share is null where there is no PM10.
    """
    hour = floor_to_seconds(F.col("recorded_at"), 3_600).alias("hour")
    mean = lambda pollutant: F.avg(F.when(F.col("pollutant_type") == pollutant, F.col("pollutant_value"))).alias(pollutant)
    hours = (finite_readings(raw.where(F.col("pollutant_type").isin("pm25", "pm10"))).select(*RAW_KEY_COLUMNS).distinct()
             .groupBy("location_id", "city", hour).agg(mean("pm25"), mean("pm10")).dropna(subset=["pm25", "pm10"]))
    days = hours.groupBy("city", utc_date(F.col("hour")).alias("report_date")).agg(
        F.count("*").alias("station_hours"), F.avg("pm25").alias("pm25"), F.avg("pm10").alias("pm10"))
    return days.withColumn("fine_share", F.try_divide("pm25", "pm10"))
