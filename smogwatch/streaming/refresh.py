"""Incremental refresh of the published city-day table.

New clean readings arrive as a stream.  Each micro-batch finds the UTC days
it touches, recomputes those days from *all* clean readings of the day
(including ones that arrived in earlier batches), and replaces exactly
those ``report_date`` partitions of the city-day table with a dynamic
partition overwrite.  Untouched days keep their published rows.  A batch
that is re-run after a failure recomputes the same days from the same
data, so the refresh is idempotent; the checkpoint records which batches
are done.  The touched days of a batch are a handful of calendar dates,
so they are broadcast to prune the clean table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogwatch.functions.timefn import utc_date
from smogwatch.operators.daily import build_city_daily, on_days
from smogwatch.sources.schemas import AQI_CLEAN
from smogwatch.sources.tables import read_parquet, read_partitioned, write_partitioned
from smogwatch.streaming.sinks import parquet_stream, run_until_caught_up


def touched_days(readings: DataFrame) -> DataFrame:
    """Distinct UTC days of ``readings``."""
    return readings.select(utc_date(F.col("recorded_at")).alias("report_date")).distinct()


def recompute_days(clean: DataFrame, days: DataFrame, refreshed_at: Column | str) -> DataFrame:
    """City-day rows of the given days, rebuilt from every clean reading of those days.

    The days are calendar dates, so they are few; as literals they let the
    scan skip the partitions, or the row groups, of all other days.
    """
    dates = [row["report_date"] for row in days.where("report_date is not null").collect()]
    return build_city_daily(on_days(clean, dates).select(*AQI_CLEAN.fieldNames()), refreshed_at)


def read_clean_table(spark: SparkSession, clean_path: str, partitioned: bool) -> DataFrame:
    """The clean table; a table partitioned by ``recorded_date`` keeps that column for pruning."""
    if partitioned:
        return read_partitioned(spark, clean_path, AQI_CLEAN, "recorded_date")
    return read_parquet(spark, clean_path, AQI_CLEAN)


def refresh_batch(spark: SparkSession, clean_path: str, gold_path: str, refreshed_at=None,
                  partitioned: bool = False):
    """A ``foreachBatch`` function replacing the days each batch of new readings touches."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        days = touched_days(batch)
        clean = read_clean_table(spark, clean_path, partitioned)
        stamp = refreshed_at if refreshed_at is not None else F.current_timestamp()
        rebuilt = recompute_days(clean, days, stamp).hint("rebalance", "report_date")
        write_partitioned(rebuilt, gold_path, "report_date", keep_other_partitions=True)
    return refresh


def start_refresh_stream(spark: SparkSession, new_readings_path: str, clean_path: str, gold_path: str,
                         checkpoint: str, refreshed_at=None, available_now: bool = True,
                         max_files_per_trigger: int | None = None, processing_time: str = "15 minutes",
                         partitioned: bool = False):
    """Start refreshing ``gold_path`` from clean readings arriving under ``new_readings_path``.

    ``clean_path`` is the whole clean table the touched days are recomputed
    from; it usually is the table the new readings are appended to.  With
    ``partitioned`` it is read as a table partitioned by ``recorded_date``,
    so each batch reads only the partitions of its touched days.
    """
    readings = parquet_stream(spark, new_readings_path, AQI_CLEAN, max_files_per_trigger).select("recorded_at")
    writer = (readings.writeStream.foreachBatch(
        refresh_batch(spark, clean_path, gold_path, refreshed_at, partitioned))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_refresh_stream(spark: SparkSession, new_readings_path: str, clean_path: str, gold_path: str,
                       checkpoint: str, refreshed_at=None, max_files_per_trigger: int | None = None,
                       partitioned: bool = False) -> None:
    """Refresh every day touched by the readings available now, then stop."""
    run_until_caught_up(start_refresh_stream(spark, new_readings_path, clean_path, gold_path, checkpoint,
                                             refreshed_at, True, max_files_per_trigger,
                                             partitioned=partitioned))
