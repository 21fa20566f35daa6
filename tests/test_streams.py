"""Streaming jobs equal their batch forms, including after a stop and restart.

Each test lands a table in arrival-ordered chunks: the first chunks are
processed, the query stops, the rest land, and the query restarts from its
checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window, functions as F
from pyspark.sql.types import StructType

from conftest import assert_same_rows, spark_rows, tables_dir
from smogwatch.operators import clean as clean_ops
from smogwatch.operators import daily as daily_ops
from smogwatch.operators import ingest as ingest_ops
from smogwatch.operators import recent as recent_ops
from smogwatch.plans import live, streams
from smogwatch.plans.cleaning import read_clean
from smogwatch.plans.ingest import read_raw_table
from smogwatch.plans.summary import read_city_daily, write_city_daily
from smogwatch.sources.schemas import CITY_DAILY_COLUMNS
from smogwatch.sources.tables import read_table
from smogwatch.streaming import clean_stream, dashboard_stream, ingest_stream, refresh
from smogwatch.streaming.sinks import read_state, state_writer, stored_batch, table_stream_path

AS_OF = "2025-06-01 00:00:00"
FOLDER = "sf0.01"


def _land(df, order_column: str, folder: str, chunks: int):
    """Split ``df`` into ``chunks`` slices in ``order_column`` order; return a function landing slice i."""
    ordered = df.withColumn("_slice", F.ntile(chunks).over(Window.orderBy(order_column, *df.columns)))
    slices = [ordered.where(F.col("_slice") == i + 1).drop("_slice") for i in range(chunks)]

    def land(i: int) -> None:
        slices[i].coalesce(1).write.mode("append").parquet(folder)
    return land


def _run_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_clean_stream_equals_batch_after_restart(spark):
    base = _run_dir()
    raw = read_table(spark, tables_dir(FOLDER), "raw_readings")
    devices = read_table(spark, tables_dir(FOLDER), "device_readings")
    land_raw = _land(raw, "loaded_at", f"{base}/raw", 4)
    land_dev = _land(devices, "received_at", f"{base}/devices", 4)
    for i in range(2):
        land_raw(i)
        land_dev(i)
    args = (f"{base}/raw", f"{base}/devices", f"{base}/clean", f"{base}/checkpoint")
    clean_stream.run_clean_stream(spark, *args, max_files_per_trigger=1)
    for i in range(2, 4):
        land_raw(i)
        land_dev(i)
    clean_stream.run_clean_stream(spark, *args, max_files_per_trigger=1)
    streamed = read_clean(spark, f"{base}/clean")
    batch = clean_ops.build_aqi_clean(raw, devices)
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "stream_build_aqi_clean")


def test_ingest_stream_equals_batch_after_restart(spark):
    base = _run_dir()
    folder = tables_dir(FOLDER)
    latest = read_table(spark, folder, "latest_pages")
    history = read_table(spark, folder, "measurement_pages")
    locations = read_table(spark, folder, "location_pages")
    sensors = read_table(spark, folder, "sensor_pages")
    land_latest = _land(latest, "fetched_at", f"{base}/latest", 3)
    land_history = _land(history, "fetched_at", f"{base}/history", 3)
    land_latest(0)
    land_history(0)
    stations, pm_sensors = ingest_stream.lookups_from_pages(locations, sensors)
    args = (f"{base}/latest", f"{base}/history", lambda: (stations, pm_sensors), f"{base}/raw", f"{base}/checkpoint")
    ingest_stream.run_ingest_stream(spark, *args)
    land_latest(1)
    land_history(1)
    land_latest(2)
    land_history(2)
    ingest_stream.run_ingest_stream(spark, *args, max_files_per_trigger=1)
    streamed = read_raw_table(spark, f"{base}/raw")
    batch = ingest_ops.raw_rows(locations, latest, sensors, history)
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "stream_ingest_raw_readings")


def test_dashboard_streams_equal_batch_views(spark):
    base = _run_dir()
    clean = read_table(spark, tables_dir(FOLDER), "aqi_clean")
    land = _land(clean, "recorded_at", f"{base}/clean", 3)
    land(2)
    starts = {
        "trend": dashboard_stream.start_trend_stream,
        "latest": dashboard_stream.start_latest_stream,
        "alerts": dashboard_stream.start_alerts_stream,
    }
    for name, start in starts.items():
        dashboard_stream.run(start(spark, f"{base}/clean", f"{base}/{name}", f"{base}/{name}_ck",
                                   max_files_per_trigger=1))
    land(0)
    land(1)
    for name, start in starts.items():
        dashboard_stream.run(start(spark, f"{base}/clean", f"{base}/{name}", f"{base}/{name}_ck",
                                   max_files_per_trigger=1))
    trend = dashboard_stream.read_trend(spark, f"{base}/trend", AS_OF)
    assert_same_rows(spark_rows(trend), spark_rows(recent_ops.aqi_trend(clean, AS_OF)), "stream_aqi_trend")
    latest = dashboard_stream.read_latest(spark, f"{base}/latest", AS_OF)
    assert_same_rows(spark_rows(latest), spark_rows(recent_ops.latest_per_city(clean, AS_OF)),
                     "stream_latest_per_city")
    alerts = dashboard_stream.read_alerts(spark, f"{base}/alerts", AS_OF)
    expected = recent_ops.live_alerts(clean, AS_OF)
    assert alerts.columns == expected.columns
    assert_same_rows(spark_rows(alerts), spark_rows(expected), "stream_live_alerts")


def test_trend_snapshots_give_the_same_trend(spark):
    base = _run_dir()
    clean = read_table(spark, tables_dir(FOLDER), "aqi_clean")
    land = _land(clean, "recorded_at", f"{base}/clean", 7)
    for i in range(7):
        land(i)
    dashboard_stream.run(dashboard_stream.start_trend_stream(
        spark, f"{base}/clean", f"{base}/trend", f"{base}/ck", max_files_per_trigger=1, snapshot_every=2))
    # Storage stays flat: of eight batches (the last only closes buckets), two snapshots and four
    # batches' changes are left.
    assert {stored_batch(spark, f"{base}/trend/snapshots/place_{turn}") for turn in (0, 1)} == {5, 7}
    assert len([name for name in os.listdir(f"{base}/trend/changes") if name.startswith("turn=")]) == 4
    trend = dashboard_stream.read_trend(spark, f"{base}/trend", AS_OF)
    assert_same_rows(spark_rows(trend), spark_rows(recent_ops.aqi_trend(clean, AS_OF)), "snapshots")


def test_stored_state_survives_a_failed_write_and_reports_damage(spark):
    path = f"{_run_dir()}/state"
    write = state_writer(path)
    assert read_state(spark, path, StructType.fromDDL("n int"))[0] is None
    for batch_id in range(5):
        write(spark.createDataFrame([(batch_id,)], "n int"), batch_id)
    batch, state = read_state(spark, path, StructType.fromDDL("n int"))
    assert (batch, [row.n for row in state.collect()]) == (4, [4])
    assert sorted(os.listdir(path)) == ["place_0", "place_1"]

    # Made-up failure: batch 5 wrote its rows but did not name itself.
    spark.createDataFrame([(99,)], "n int").write.mode("overwrite").parquet(f"{path}/place_1/rows")
    assert read_state(spark, path, StructType.fromDDL("n int"))[0] == 4
    write(spark.createDataFrame([(5,)], "n int"), 5)
    assert [row.n for row in read_state(spark, path, StructType.fromDDL("n int"))[1].collect()] == [5]

    # Deliberately corrupted text in place of a Parquet file.
    for name in os.listdir(f"{path}/place_1/stored"):
        if name.endswith(".parquet"):
            with open(f"{path}/place_1/stored/{name}", "w") as file:
                file.write("not parquet")
    with pytest.raises(Exception):
        read_state(spark, path, StructType.fromDDL("n int"))


def test_refresh_replaces_only_touched_days(spark):
    base = _run_dir()
    folder = tables_dir(FOLDER)
    published = read_table(spark, folder, "city_daily")
    clean = read_table(spark, folder, "aqi_clean")
    days = [r[0] for r in clean.select(F.to_date("recorded_at").alias("d")).distinct().orderBy("d").collect()]
    touched_days = set(days[-5:-2]) | {days[0]}
    new = clean.where(F.to_date("recorded_at").isin(*touched_days))
    gold = f"{base}/gold"
    write_city_daily(published, gold)
    new.where(F.to_date("recorded_at") == days[0]).write.parquet(f"{base}/new")
    args = (f"{base}/new", table_stream_path(folder, "aqi_clean"), gold, f"{base}/checkpoint")
    refresh.run_refresh_stream(spark, *args)
    new.where(F.to_date("recorded_at") != days[0]).coalesce(2).write.mode("append").parquet(f"{base}/new")
    refresh.run_refresh_stream(spark, *args, max_files_per_trigger=1)
    result = read_city_daily(spark, gold)
    keep = [c for c in CITY_DAILY_COLUMNS if c != "created_at"]
    untouched = ~F.col("report_date").isin(*touched_days)
    assert_same_rows(spark_rows(result.where(untouched)), spark_rows(published.where(untouched)), "untouched")
    rebuilt = daily_ops.build_city_daily(clean, AS_OF).where(F.col("report_date").isin(*touched_days))
    assert_same_rows(spark_rows(result.where(~untouched).select(*keep)), spark_rows(rebuilt.select(*keep)),
                     "touched")
    assert os.path.isdir(f"{base}/checkpoint")


def test_refresh_reads_the_clean_stream_output(spark):
    base = _run_dir()
    folder = tables_dir("odd")
    clean_stream.run_clean_stream(spark, table_stream_path(folder, "raw_readings"),
                                  table_stream_path(folder, "device_readings"), f"{base}/clean", f"{base}/ck1")
    published = read_table(spark, folder, "city_daily")
    write_city_daily(published, f"{base}/gold")
    refresh.run_refresh_stream(spark, f"{base}/clean", f"{base}/clean", f"{base}/gold", f"{base}/ck2",
                               refreshed_at=AS_OF, partitioned=True)
    clean = read_clean(spark, f"{base}/clean")
    touched = [r[0] for r in clean.select(F.to_date("recorded_at")).distinct().collect()]
    result = read_city_daily(spark, f"{base}/gold")
    untouched = ~F.col("report_date").isin(*touched)
    assert_same_rows(spark_rows(result.where(untouched)), spark_rows(published.where(untouched)), "untouched")
    rebuilt = daily_ops.build_city_daily(clean, AS_OF)
    assert_same_rows(spark_rows(result.where(~untouched)), spark_rows(rebuilt), "rebuilt")


def test_feed_survives_a_batch_that_fails_after_writing(spark):
    from smogwatch.sources.schemas import AQI_CLEAN
    from smogwatch.streaming.sinks import parquet_stream

    base = _run_dir()
    clean = read_table(spark, tables_dir(FOLDER), "aqi_clean")
    land = _land(clean, "recorded_at", f"{base}/clean", 3)
    for i in range(3):
        land(i)
    merge = dashboard_stream.alerts_batch(spark, f"{base}/feed")
    failed = {"done": False}

    def flaky(batch, batch_id):
        merge(batch, batch_id)
        if batch_id == 1 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("made-up failure for the test, after the batch wrote its version")

    def start():
        stream = parquet_stream(spark, f"{base}/clean", AQI_CLEAN, max_files_per_trigger=1)
        return (stream.writeStream.foreachBatch(flaky).option("checkpointLocation", f"{base}/ck")
                .trigger(availableNow=True).start())

    with pytest.raises(Exception):
        dashboard_stream.run(start())
    dashboard_stream.run(start())
    feed = dashboard_stream.read_alerts(spark, f"{base}/feed", AS_OF)
    assert_same_rows(spark_rows(feed), spark_rows(recent_ops.live_alerts(clean, AS_OF)), "after retry")


def test_ingest_stream_accepts_responses_out_of_order(spark):
    base = _run_dir()
    folder = tables_dir("odd")
    latest = read_table(spark, folder, "latest_pages")
    history = read_table(spark, folder, "measurement_pages")
    stations, pm_sensors = ingest_stream.lookups_from_pages(
        read_table(spark, folder, "location_pages"), read_table(spark, folder, "sensor_pages"))
    land_latest = _land(latest, "fetched_at", f"{base}/latest", 3)
    land_history = _land(history, "fetched_at", f"{base}/history", 3)
    args = (f"{base}/latest", f"{base}/history", lambda: (stations, pm_sensors), f"{base}/raw", f"{base}/checkpoint")
    for i in (2, 0):
        land_latest(i)
        land_history(i)
        ingest_stream.run_ingest_stream(spark, *args)
    land_latest(1)
    land_history(1)
    ingest_stream.run_ingest_stream(spark, *args)
    streamed = read_raw_table(spark, f"{base}/raw")
    batch = ingest_ops.raw_rows(read_table(spark, folder, "location_pages"), latest,
                                read_table(spark, folder, "sensor_pages"), history)
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "out of order")


def test_a_late_reading_recomputes_its_day(spark):
    import datetime as dt

    from smogwatch.sources.schemas import AQI_CLEAN

    base = _run_dir()
    clean = read_table(spark, tables_dir(FOLDER), "aqi_clean")
    days = [r[0] for r in clean.select(F.to_date("recorded_at").alias("d")).distinct().orderBy("d").collect()]
    first, second = days[1], days[2]
    gold = f"{base}/gold"
    write_city_daily(read_table(spark, tables_dir(FOLDER), "city_daily"), gold)
    args = (f"{base}/clean", f"{base}/clean", gold, f"{base}/checkpoint")
    clean.where(F.to_date("recorded_at") == first).write.mode("append").parquet(f"{base}/clean")
    refresh.run_refresh_stream(spark, *args, refreshed_at=AS_OF)
    clean.where(F.to_date("recorded_at") == second).write.mode("append").parquet(f"{base}/clean")
    refresh.run_refresh_stream(spark, *args, refreshed_at=AS_OF)
    # A made-up reading for the first day that lands after the second day was processed.
    late = spark.createDataFrame(
        [("Lahore", dt.datetime.combine(first, dt.time(12, 0)), 499.0, 499.0, None, "CRITICAL", None, None)], AQI_CLEAN)
    late.write.mode("append").parquet(f"{base}/clean")
    refresh.run_refresh_stream(spark, *args, refreshed_at=AS_OF)
    everything = read_table(spark, tables_dir(FOLDER), "aqi_clean").where(
        F.to_date("recorded_at").isin(first, second)).unionByName(late)
    expected = daily_ops.build_city_daily(everything, AS_OF)
    result = read_city_daily(spark, gold).where(F.col("report_date").isin(first, second))
    assert_same_rows(spark_rows(result), spark_rows(expected), "late day")


def test_trend_counts_readings_up_to_a_day_late(spark):
    import datetime as dt

    from smogwatch.sources.schemas import AQI_CLEAN

    base = _run_dir()
    newest = dt.datetime(2025, 5, 31, 23, 0)

    def land(minutes_before: int, aqi: float) -> None:
        # Made-up reading for the test.
        row = [("Multan", newest - dt.timedelta(minutes=minutes_before), aqi, None, None, "LOW", None, None)]
        spark.createDataFrame(row, AQI_CLEAN).coalesce(1).write.mode("append").parquet(f"{base}/clean")

    def run() -> None:
        dashboard_stream.run(dashboard_stream.start_trend_stream(
            spark, f"{base}/clean", f"{base}/trend", f"{base}/ck", max_files_per_trigger=1))

    land(0, 100.0)
    run()
    land(23 * 60, 40.0)
    run()
    trend = {r.time_bucket: r.aqi_value for r in dashboard_stream.current_trend(spark, f"{base}/trend").collect()}
    assert trend == {newest: 100.0, newest - dt.timedelta(hours=23): 40.0}


def test_ingest_stream_waits_for_stations_listed_later(spark):
    base = _run_dir()
    pages = {name: read_table(spark, tables_dir("odd"), name)
             for name in ("latest_pages", "measurement_pages", "location_pages", "sensor_pages")}
    land = {name: _land(df, "fetched_at", f"{base}/{name}", 3) for name, df in pages.items()}

    def lookups():
        return ingest_stream.lookups_from_pages(*(
            spark.read.schema(pages[name].schema).parquet(f"{base}/{name}") for name in ("location_pages", "sensor_pages")))

    args = (f"{base}/latest_pages", f"{base}/measurement_pages", lookups, f"{base}/raw", f"{base}/checkpoint")
    os.makedirs(f"{base}/location_pages")
    land["sensor_pages"](0)
    land["latest_pages"](0)
    land["measurement_pages"](0)
    running = ingest_stream.start_ingest_stream(spark, *args, available_now=False, processing_time="1 second")
    try:
        running.processAllAvailable()
        assert read_raw_table(spark, f"{base}/raw").count() == 0
        for i in range(3):
            land["location_pages"](i)
        land["sensor_pages"](1)
        land["latest_pages"](1)
        running.processAllAvailable()
        assert read_raw_table(spark, f"{base}/raw").count() > 0
    finally:
        running.stop()
    land["sensor_pages"](2)
    land["latest_pages"](2)
    land["measurement_pages"](1)
    land["measurement_pages"](2)
    ingest_stream.run_ingest_stream(spark, *args)
    batch = ingest_ops.raw_rows(pages["location_pages"], pages["latest_pages"], pages["sensor_pages"],
                                pages["measurement_pages"])
    streamed = read_raw_table(spark, f"{base}/raw").drop("station_name", "city", "latitude", "longitude", "unit")
    assert_same_rows(spark_rows(streamed), spark_rows(batch.select(*streamed.columns)), "stations listed later")


def test_trend_cuts_the_bucket_where_its_window_begins(spark):
    trend = streams.stream_aqi_trend(spark, tables_dir(FOLDER), as_of="2025-05-31 23:55:00")
    batch = live.aqi_trend(spark, tables_dir(FOLDER), as_of="2025-05-31 23:55:00")
    assert_same_rows(spark_rows(trend), spark_rows(batch), "23:55")


def test_state_is_kept_in_rocksdb_in_any_session(spark, tmp_path):
    from smogwatch.streaming.sinks import state_partitions

    provider = "spark.sql.streaming.stateStore.providerClass"
    on_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session = spark.newSession()
    session.conf.set(provider, on_heap)
    session.range(5).selectExpr("id % 2 AS id").write.parquet(str(tmp_path / "in"))
    distinct = session.readStream.schema("id long").parquet(str(tmp_path / "in")).dropDuplicates(["id"])
    writer = (distinct.writeStream.format("parquet").trigger(availableNow=True)
              .option("checkpointLocation", str(tmp_path / "checkpoint")))
    with state_partitions(session, 2):
        query = writer.start(str(tmp_path / "out"))
    assert session.conf.get(provider) == on_heap
    query.awaitTermination()
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert session.read.parquet(str(tmp_path / "out")).count() == 2
