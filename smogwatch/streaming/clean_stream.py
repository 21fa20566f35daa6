"""Streaming cleaning job: keep the clean readings table current as readings arrive.

Raw readings (in load order) and device readings (in arrival order) are two
file streams.  Each drops its repeats with a streaming ``dropDuplicates`` on
the full reading key: a repeat can arrive days after its first copy and a
reading can be recorded long before it arrives, so no watermark can bound
the key state without losing exactness; the state lives in the state store
(RocksDB, on local disk and in the checkpoint), sharded by key hash over the
shuffle partitions, so it scales with the cluster.  The scored rows are
appended to the clean table through the file sink, whose commit log makes
the appends exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from smogwatch.operators.clean import DEVICE_KEY_COLUMNS, SCORED_POLLUTANT, score, with_recorded_date
from smogwatch.sources.schemas import CLEAN_COLUMNS, DEVICE_READINGS, RAW_KEY_COLUMNS, RAW_READINGS
from smogwatch.streaming.sinks import parquet_stream, run_until_caught_up, state_partitions


def _float_key(c: str):
    """A grouping-safe copy of a double: one NaN, and -0.0 equal to 0.0."""
    v = F.col(c)
    return F.when(F.isnan(v), F.lit(float("nan"))).when(v == 0, F.lit(0.0)).otherwise(v)


def _dedupe(stream: DataFrame, keys: list[str], doubles: set[str]) -> DataFrame:
    key_cols = []
    for c in keys:
        if c in doubles:
            stream = stream.withColumn(f"_k_{c}", _float_key(c))
            key_cols.append(f"_k_{c}")
        else:
            key_cols.append(c)
    return stream.dropDuplicates(key_cols).drop(*[k for k in key_cols if k.startswith("_k_")])


def clean_stream(raw_stream: DataFrame, device_stream: DataFrame | None) -> DataFrame:
    """Deduplicated, scored clean rows of the raw (and device) reading streams.

    Every reading key ever seen stays in the state, so a repeat is dropped
    however late it arrives.
    """
    raw = raw_stream.where((F.col("pollutant_type") == SCORED_POLLUTANT) & F.col("recorded_at").isNotNull())
    raw = _dedupe(raw.select(*RAW_KEY_COLUMNS), RAW_KEY_COLUMNS,
                  {"latitude", "longitude", "pollutant_value"})
    rows = raw.select(
        "city", "recorded_at",
        F.nanvl(F.col("pollutant_value"), F.lit(None).cast("double")).alias("pm25"),
        F.lit(None).cast("double").alias("co2_ppm"), "latitude", "longitude")
    if device_stream is not None:
        devices = device_stream.where(F.col("recorded_at").isNotNull()).select(*DEVICE_KEY_COLUMNS)
        devices = _dedupe(devices, DEVICE_KEY_COLUMNS, {"pm25", "co2_ppm", "latitude", "longitude"})
        rows = rows.unionByName(devices.select("city", "recorded_at", "pm25", "co2_ppm", "latitude", "longitude"))
    return score(rows).select(*CLEAN_COLUMNS)


def start_clean_stream(spark: SparkSession, raw_path: str, device_path: str | None, clean_path: str,
                       checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str = "1 minute", partitions: int | None = None):
    """Start the cleaning stream into the clean table at ``clean_path`` (partitioned by UTC day)."""
    raw = parquet_stream(spark, raw_path, RAW_READINGS, max_files_per_trigger)
    devices = (parquet_stream(spark, device_path, DEVICE_READINGS, max_files_per_trigger)
               if device_path else None)
    writer = (with_recorded_date(clean_stream(raw, devices)).writeStream.format("parquet")
              .option("path", clean_path).option("checkpointLocation", checkpoint)
              .partitionBy("recorded_date").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_partitions(spark, partitions):
        return writer.start()


def run_clean_stream(spark: SparkSession, raw_path: str, device_path: str | None, clean_path: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     partitions: int | None = None) -> None:
    """Process every reading available now, then stop."""
    run_until_caught_up(start_clean_stream(spark, raw_path, device_path, clean_path, checkpoint,
                                           True, max_files_per_trigger, partitions=partitions))
