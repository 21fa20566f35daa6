"""Streaming ingestion: flatten payload responses into raw rows as they land.

Latest-value and measurement-history responses are file streams.  A response
landed twice contributes once: each stream drops repeated ``response_id``
values (no watermark, so a late response is never dropped; the state is one
key per response).  Every micro-batch reads the station and sensor lists
anew.  Readings whose station or sensor is not listed yet wait in a table of
their own and are tried again by the next micro-batch.

A micro-batch writes its rows and what still waits to folders of its own and
replaces them when it is repeated after a failure, so no reading is lost or
appended twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from smogwatch.functions.timefn import utc_date
from smogwatch.operators import ingest as ops
from smogwatch.sources.schemas import LATEST_PAGES, MEASUREMENT_PAGES
from smogwatch.streaming.sinks import parquet_stream, run_until_caught_up, state_partitions

Lookups = Callable[[], tuple[DataFrame, DataFrame]]

# Readings of both kinds: history knows its sensor, latest values know the rest.
READING_SCHEMA = (StructType().add("sensor_id", "long").add("location_id", "long")
                  .add("pollutant_type", "string").add("value", "double").add("units", "string")
                  .add("recorded_at", "timestamp").add("fetched_at", "timestamp"))


def lookups_from_pages(location_pages: DataFrame, sensor_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The station directory and particulate-sensor lookups derived from landed listings."""
    return ops.station_directory(location_pages), ops.pm_sensor_entries(sensor_pages)


def reading_stream(latest_stream: DataFrame, measurement_stream: DataFrame,
                   lookback=ops.HISTORY_LOOKBACK, cap: int = ops.HISTORY_CAP) -> DataFrame:
    """Readings of the two response streams, before stations and sensors are looked up."""
    latest = ops.latest_readings(latest_stream.dropDuplicates(["response_id"]), dedupe=False).withColumnsRenamed(
        {"pollutant_value": "value", "unit": "units", "loaded_at": "fetched_at"})
    history = ops.capped_history(measurement_stream.dropDuplicates(["response_id"]), lookback, cap, dedupe=False)
    return latest.unionByName(history.drop("response_id", "position"), allowMissingColumns=True).select(
        *READING_SCHEMA.fieldNames())


def ingest_batch(spark: SparkSession, lookups: Lookups, raw_path: str, waiting_path: str):
    """A ``foreachBatch`` function adding readings of listed stations to the raw table.

    The waiting readings alternate between two folders, so their storage does
    not grow with the number of batches.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        stations, sensors = lookups()
        readings = batch
        if batch_id:
            readings = readings.unionByName(
                spark.read.schema(READING_SCHEMA).parquet(f"{waiting_path}/{(batch_id - 1) % 2}"))
        readings = readings.persist()
        latest, history = readings.where("sensor_id is null"), readings.where("sensor_id is not null")
        placed = latest.select("location_id", "pollutant_type", F.col("value").alias("pollutant_value"),
                               F.col("units").alias("unit"), "recorded_at", F.col("fetched_at").alias("loaded_at"))
        rows = ops.with_stations(
            placed.unionByName(ops.with_sensors(history.select("sensor_id", "value", "recorded_at", "fetched_at"),
                                                sensors)), stations)
        (rows.withColumn("load_date", utc_date(F.col("loaded_at"))).write.mode("overwrite")
         .partitionBy("load_date").parquet(f"{raw_path}/batch_id={batch_id}"))
        listed = sensors.join(stations, "location_id", "left_semi")
        waiting = latest.join(stations, "location_id", "left_anti").unionByName(
            history.join(listed, "sensor_id", "left_anti"))
        waiting.select(*READING_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            f"{waiting_path}/{batch_id % 2}")
        readings.unpersist()
    return append


def start_ingest_stream(spark: SparkSession, latest_path: str, measurement_path: str, lookups: Lookups,
                        raw_path: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, processing_time: str = "1 minute",
                        partitions: int | None = None):
    """Start adding raw rows, partitioned by batch and load day, to the table at ``raw_path``.

    ``lookups`` returns the current ``station_directory`` and
    ``pm_sensor_entries`` rows; it is called for every micro-batch, so reading
    compacted tables there keeps that cost flat.  Waiting readings are kept
    in ``<raw_path>_waiting``.
    """
    latest = parquet_stream(spark, latest_path, LATEST_PAGES, max_files_per_trigger)
    measurements = parquet_stream(spark, measurement_path, MEASUREMENT_PAGES, max_files_per_trigger)
    writer = (reading_stream(latest, measurements).writeStream.outputMode("append")
              .foreachBatch(ingest_batch(spark, lookups, raw_path, f"{raw_path}_waiting"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_partitions(spark, partitions):
        return writer.start()


def run_ingest_stream(spark: SparkSession, latest_path: str, measurement_path: str, lookups: Lookups,
                      raw_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      partitions: int | None = None) -> None:
    """Process every landed response available now, then stop."""
    run_until_caught_up(start_ingest_stream(
        spark, latest_path, measurement_path, lookups, raw_path, checkpoint, True, max_files_per_trigger,
        partitions=partitions))
