"""Live dashboard state kept current from the clean readings stream.

* ``stream_aqi_trend``: a windowed streaming aggregation per (10-minute
  bucket, city), watermarked 24 hours behind the newest reading so late
  history still counts while old buckets leave the state.
* ``stream_latest_per_city``: per city, the greatest reading by
  (recorded_at, tie columns) as a streaming ``max`` over a struct; no
  watermark, because a city's newest reading may arrive at any time.
* ``stream_live_alerts``: the newest 20 readings overall.  Each micro-batch
  takes its own top 20 (a per-task top-k) and merges it with the previous
  batch's feed; the state is 20 rows, never the stream.

All three keep their state in restart-safe sinks (see ``sinks``) and are
read back at a dashboard clock ``as_of`` with the same recent window as the
batch views.  The newest-reading and feed sinks replace their whole (small)
state with every batch.  The trend sink stores the buckets each batch
changed plus, every ``TREND_SNAPSHOT_EVERY`` batches, a snapshot of all
buckets; changes older than the last two snapshots are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from smogwatch.functions.aqi import risk_color
from smogwatch.functions.timefn import MICROS_PER_SECOND, to_interval_micros, to_micros
from smogwatch.operators.recent import (
    ALERT_FEED_SIZE, RECENT_WINDOW, TIE_COLUMNS, alert_order, aqi_trend, recent_bound,
)
from smogwatch.sources.schemas import AQI_CLEAN, CLEAN_COLUMNS
from smogwatch.streaming.sinks import (
    changes_writer, latest_versions, parquet_stream, read_changes, read_state, run_until_caught_up,
    state_partitions, state_writer,
)

# Readings up to this much older than the newest one seen still update the trend.
TREND_WATERMARK = "24 hours"

TREND_SCHEMA = StructType([
    StructField("time_bucket", TimestampType()), StructField("city", StringType()),
    StructField("aqi_value", DoubleType()),
])


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, processing_time: str,
           partitions: int | None = None):
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


# ---------------------------------------------------------------- trend

def trend_updates(clean_stream: DataFrame, watermark: str = TREND_WATERMARK) -> DataFrame:
    """Mean AQI per (10-minute bucket, city), emitted for the buckets each batch changes."""
    readings = clean_stream.where(F.col("city").isNotNull()).withWatermark("recorded_at", watermark)
    return (readings.groupBy(F.window("recorded_at", "10 minutes").alias("w"), "city")
            .agg(F.avg("aqi_value").alias("aqi_value"))
            .select(F.col("w.start").alias("time_bucket"), "city", "aqi_value"))


# A snapshot of every bucket's current value is written every this many batches.
TREND_SNAPSHOT_EVERY = 50
TREND_KEYS = ["time_bucket", "city"]


def current_trend(spark: SparkSession, sink_path: str, before: int | None = None) -> DataFrame:
    """Every bucket's newest value: the newest snapshot plus the changes stored after it.

    ``before`` leaves out snapshots of that batch and later ones.
    """
    snapshot_id, snapshot = read_state(spark, f"{sink_path}/snapshots", TREND_SCHEMA, before)
    changes = read_changes(spark, f"{sink_path}/changes", TREND_SCHEMA)
    if snapshot_id is not None:
        changes = changes.where(F.col("batch_id") > F.lit(snapshot_id)).unionByName(
            snapshot.withColumn("batch_id", F.lit(snapshot_id).cast("long")))
    return latest_versions(changes, TREND_KEYS).select("time_bucket", "city", "aqi_value")


def trend_batch(spark: SparkSession, sink_path: str, snapshot_every: int = TREND_SNAPSHOT_EVERY):
    """A ``foreachBatch`` function storing changed buckets, with a periodic full snapshot."""
    # Changes since the last snapshot but one stay, so either snapshot can be completed.
    store_changes = changes_writer(f"{sink_path}/changes", 2 * snapshot_every)
    store_snapshot = state_writer(f"{sink_path}/snapshots", snapshot_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_changes(batch, batch_id)
        if batch_id % snapshot_every == snapshot_every - 1:
            store_snapshot(current_trend(spark, sink_path, before=batch_id), batch_id)
    return write


def start_trend_stream(spark: SparkSession, clean_path: str, sink_path: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str = "30 seconds", snapshot_every: int = TREND_SNAPSHOT_EVERY,
                       partitions: int | None = None):
    """Start keeping the 10-minute city trend current in ``sink_path``."""
    stream = parquet_stream(spark, clean_path, AQI_CLEAN, max_files_per_trigger)
    return _start(trend_updates(stream), trend_batch(spark, sink_path, snapshot_every), checkpoint, "update",
                  available_now, processing_time, partitions)


def read_trend(spark: SparkSession, sink_path: str, as_of, window=RECENT_WINDOW,
               clean: DataFrame | None = None) -> DataFrame:
    """The current trend: the newest value of each bucket starting inside the recent window.

    The window may begin inside a bucket.  With ``clean``, the clean readings,
    the part of that bucket inside the window is averaged from its readings.
    """
    trend = current_trend(spark, sink_path).where(F.col("time_bucket") >= recent_bound(as_of, window))
    begin = to_micros(as_of) - to_interval_micros(window)
    inside = -begin % (600 * MICROS_PER_SECOND)
    if clean is None or not inside:
        return trend
    cut = clean.where(F.col("recorded_at") < F.timestamp_micros(F.lit(begin + inside)))
    return trend.unionByName(aqi_trend(cut, as_of, window))


# ---------------------------------------------------------------- newest reading per city

NEWEST_FIELDS = ["recorded_at", *TIE_COLUMNS]
LATEST_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("newest", StructType([f for name in NEWEST_FIELDS for f in AQI_CLEAN.fields if f.name == name])),
])


def latest_updates(clean_stream: DataFrame) -> DataFrame:
    """Per non-null city, its greatest reading by time then the tie columns (NULLs lowest)."""
    readings = clean_stream.where(F.col("city").isNotNull())
    return readings.groupBy("city").agg(F.max(F.struct(*NEWEST_FIELDS)).alias("newest"))


def start_latest_stream(spark: SparkSession, clean_path: str, sink_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str = "30 seconds", partitions: int | None = None):
    """Start keeping each city's newest reading; every batch stores all cities (one row each)."""
    stream = parquet_stream(spark, clean_path, AQI_CLEAN, max_files_per_trigger)
    return _start(latest_updates(stream), state_writer(sink_path), checkpoint, "complete",
                  available_now, processing_time, partitions)


def read_latest(spark: SparkSession, sink_path: str, as_of, window=RECENT_WINDOW) -> DataFrame:
    """Each city's newest reading, for cities seen inside the recent window."""
    _, current = read_state(spark, sink_path, LATEST_SCHEMA)
    flat = current.select("city", *[F.col(f"newest.{c}").alias(c) for c in NEWEST_FIELDS])
    return flat.where(F.col("recorded_at") >= recent_bound(as_of, window)).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- alert feed

def alerts_batch(spark: SparkSession, sink_path: str, size: int = ALERT_FEED_SIZE):
    """A ``foreachBatch`` function merging each batch's newest rows into the stored feed."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        _, prior = read_state(spark, sink_path, AQI_CLEAN, below=batch_id)
        top = batch.select(*CLEAN_COLUMNS).orderBy(*alert_order()).limit(size)
        feed = top.unionByName(prior.select(*CLEAN_COLUMNS)).orderBy(*alert_order()).limit(size)
        state_writer(sink_path)(feed, batch_id)
    return merge


def start_alerts_stream(spark: SparkSession, clean_path: str, sink_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str = "30 seconds", partitions: int | None = None):
    """Start keeping the 20-row alert feed current in ``sink_path``."""
    stream = parquet_stream(spark, clean_path, AQI_CLEAN, max_files_per_trigger)
    return _start(stream, alerts_batch(spark, sink_path), checkpoint, "append", available_now, processing_time,
                  partitions)


def read_alerts(spark: SparkSession, sink_path: str, as_of, window=RECENT_WINDOW) -> DataFrame:
    """The current feed at ``as_of``: stored newest rows inside the window, ranked 1..n."""
    _, current = read_state(spark, sink_path, AQI_CLEAN)
    recent = current.select(*CLEAN_COLUMNS).where(F.col("recorded_at") >= recent_bound(as_of, window))
    ranked = recent.withColumn("alert_rank", F.row_number().over(Window.orderBy(*alert_order())).cast(
        IntegerType()))
    return ranked.select("alert_rank", *CLEAN_COLUMNS, risk_color("health_risk").alias("risk_color"))


def run(query) -> None:
    """Wait for an available-now dashboard stream to finish."""
    run_until_caught_up(query)
