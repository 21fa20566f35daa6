"""Alerts for stations that fall silent, and for their return.

A reading keeps its station alive from its arrival until ``max_age`` after the
time it was recorded.  The periods of one station are merged; the gaps between
them are its silences.  The end of a station's last period is known as soon as
its last reading has arrived, so a reader with a clock sees the alert when that
moment has passed, although nothing else arrives.

The stream stores the last period of every station, and the silences that ended
in a batch under that batch's number, so a repeated batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from smogwatch.functions.timefn import floor_to_seconds, shift, timestamp_lit, to_interval_micros
from smogwatch.sources.schemas import RAW_READINGS
from smogwatch.streaming.sinks import parquet_stream, read_state, state_partitions, state_writer


def _schema(*times: str) -> StructType:
    return StructType([StructField("location_id", LongType()), *(StructField(name, TimestampType()) for name in times)])


STATION_STATE = _schema("first_at", "first_known", "alive_from", "alive_until")
SILENCES = _schema("silent_from", "last_recorded_at", "back_at")


def merge_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Union of the periods (alive_from, alive_until) of each key; touching ones become one."""
    ordered = Window.partitionBy(*keys).orderBy("alive_from")
    so_far = F.max("alive_until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(so_far.isNull() | (F.col("alive_from") > so_far), 1).otherwise(0)
    return (periods.withColumn("begins", begins).withColumn("period", F.sum("begins").over(ordered))
            .groupBy(*keys, "period").agg(F.min("alive_from").alias("alive_from"), F.max("alive_until").alias("alive_until"))
            .drop("period"))


def station_periods(readings: DataFrame, age: int) -> DataFrame:
    """The periods in which the readings of a batch keep their stations alive."""
    # Merged by hour of arrival first, so a busy station's readings don't meet in one task.
    arrivals = readings.withColumn("alive_until", shift(F.col("known"), age)).where("alive_until > loaded_at").select(
        "location_id", F.col("loaded_at").alias("alive_from"), "alive_until",
        floor_to_seconds(F.col("loaded_at"), 3_600).alias("hour"))
    return merge_periods(arrivals, ["location_id", "hour"]).drop("hour")


def silence_batch(spark: SparkSession, sink_path: str, max_age):
    """A ``foreachBatch`` function that stores the silences each batch ends and every station's last period."""
    age = to_interval_micros(max_age)

    def update(batch: DataFrame, batch_id: int) -> None:
        _, prior = read_state(spark, sink_path, STATION_STATE, below=batch_id)
        readings = batch.where("recorded_at is not null and loaded_at is not null").groupBy("location_id", "loaded_at").agg(
            F.max(F.least("recorded_at", "loaded_at")).alias("known"))
        # The first arrival counts even if its readings are old: the station is silent from then on.
        first = readings.groupBy("location_id").agg(F.min("loaded_at").alias("first_at"), F.min_by(
            "known", "loaded_at").alias("first_known"))
        first = first.unionByName(prior.select(first.columns)).groupBy("location_id").agg(
            F.min(F.struct("first_at", (-F.unix_micros("first_known")).alias("newest_first"))).alias("first"))
        periods = merge_periods(station_periods(readings, age).unionByName(
            prior.where("alive_from is not null").select("location_id", "alive_from", "alive_until")), ["location_id"])
        station = Window.partitionBy("location_id").orderBy("alive_from")
        known = first.select("location_id", "first.first_at", F.timestamp_micros(-F.col("first.newest_first")).alias(
            "first_known")).join(periods, "location_id", "left").withColumn(
            "before", F.lag("alive_until").over(station)).withColumn("is_last", F.lead("alive_from").over(station).isNull())
        # A station that was stored with a period has had its first silence reported.
        known = known.join(prior.where("alive_from is not null").select("location_id", F.lit(True).alias("reported")),
                           "location_id", "left").persist()
        try:
            silent_from = F.coalesce("before", F.when(F.col("reported").isNull(), F.col("first_at")))
            known.withColumn("silent_from", silent_from).where("silent_from < alive_from").select(
                "location_id", "silent_from",
                F.when(F.col("before").isNull(), F.col("first_known")).otherwise(shift(F.col("before"), -age)).alias(
                    "last_recorded_at"), F.col("alive_from").alias("back_at")).write.mode("overwrite").parquet(
                f"{sink_path}/ended/batch_id={batch_id}")
            state_writer(sink_path)(known.where("is_last").select(*STATION_STATE.names), batch_id)
        finally:
            known.unpersist()
    return update


def start_silence_stream(spark: SparkSession, raw_path: str, sink_path: str, checkpoint: str, max_age="6 hours",
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str = "1 minute", partitions: int | None = None):
    """Start watching the raw readings, whose files must land in the order of ``loaded_at``."""
    stream = parquet_stream(spark, raw_path, RAW_READINGS, max_files_per_trigger).select(
        "location_id", "recorded_at", "loaded_at")
    writer = stream.writeStream.foreachBatch(silence_batch(spark, sink_path, max_age)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_partitions(spark, partitions):
        return writer.start()


def read_silences(spark: SparkSession, sink_path: str, as_of, max_age="6 hours") -> DataFrame:
    """All silences that began by ``as_of``; ``back_at`` is null while a station is still silent.

    The clock may be any moment, also one after the last reading.
    """
    try:
        ended = spark.read.schema(SILENCES).parquet(f"{sink_path}/ended").select(*SILENCES.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ended = spark.createDataFrame([], SILENCES)
    _, stations = read_state(spark, sink_path, STATION_STATE)
    going_on = stations.select(
        "location_id", F.coalesce("alive_until", "first_at").alias("silent_from"),
        F.coalesce(shift(F.col("alive_until"), -to_interval_micros(max_age)), "first_known").alias("last_recorded_at"),
        F.lit(None).cast("timestamp").alias("back_at"))
    clock = timestamp_lit(as_of)
    return ended.unionByName(going_on).where(F.col("silent_from") <= clock).withColumn(
        "back_at", F.when(F.col("back_at") <= clock, F.col("back_at")))
