"""Table-writing jobs: reruns replace, appends add, empty runs succeed, layouts partition by day."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows, tables_dir
from smogwatch.plans import cleaning, ingest, summary
from smogwatch.sources.tables import read_table

FOLDER = "odd"


def _pages(spark):
    return {name: read_table(spark, tables_dir(FOLDER), name) for name in ingest.LANDING_TABLES}


def test_build_aqi_clean_rerun_replaces(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/clean"
    raw = read_table(spark, tables_dir(FOLDER), "raw_readings")
    devices = read_table(spark, tables_dir(FOLDER), "device_readings")
    first = spark_rows(cleaning.build_aqi_clean_job(spark, raw, devices, out))
    second = spark_rows(cleaning.build_aqi_clean_job(spark, raw, devices, out))
    assert_same_rows(second, first, "rerun")
    assert glob.glob(f"{out}/recorded_date=2025-*")


def test_build_city_daily_rerun_replaces(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/city_daily"
    clean = read_table(spark, tables_dir(FOLDER), "aqi_clean")
    n = summary.build_city_daily_job(spark, clean, out, "2025-06-01 00:00:00").count()
    again = summary.build_city_daily_job(spark, clean, out, "2025-06-01 00:00:00")
    assert again.count() == n
    assert again.groupBy("city", "report_date").count().where("count > 1").count() == 0
    total = clean.count()
    assert again.agg(F.sum("reading_count")).first()[0] == total


def test_ingest_appends_twice_and_logs_counts(spark):
    base = tempfile.mkdtemp(prefix="run-")
    pages = _pages(spark)
    first = ingest.ingest_raw_readings_job(spark, pages, f"{base}/raw", f"{base}/runs")
    second = ingest.ingest_raw_readings_job(spark, pages, f"{base}/raw", f"{base}/runs")
    assert first == second > 0
    assert ingest.read_raw_table(spark, f"{base}/raw").count() == 2 * first
    log = spark.read.parquet(f"{base}/runs").collect()
    assert sorted(r.appended_rows for r in log) == [first, first]


def test_empty_ingest_run_is_a_no_op(spark):
    base = tempfile.mkdtemp(prefix="run-")
    appended = ingest.ingest_raw_readings_job(spark, _pages(spark), f"{base}/raw", None,
                                              fetched_from="2030-01-01 00:00:00")
    assert appended == 0
    assert not glob.glob(f"{base}/raw/load_date=*")
    assert ingest.read_raw_table(spark, f"{base}/raw").count() == 0


def test_ingest_time_range_splits_responses(spark):
    pages = _pages(spark)
    cut = "2025-05-20 00:00:00"
    from smogwatch.operators.ingest import raw_rows
    whole = raw_rows(*(pages[n] for n in ingest.LANDING_TABLES)).count()
    before = raw_rows(*(pages[n] for n in ingest.LANDING_TABLES), fetched_to=cut).count()
    after = raw_rows(*(pages[n] for n in ingest.LANDING_TABLES), fetched_from=cut).count()
    assert before + after == whole


def test_quarantine_written_by_landing_table(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/quarantine"
    ingest.quarantine_bad_payloads_job(_pages(spark), out)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/table_name=*"))
    assert folders and all(f.split("=")[1] in ingest.LANDING_TABLES for f in folders)


def test_results_do_not_depend_on_partitioning(spark):
    clean = read_table(spark, tables_dir(FOLDER), "aqi_clean")
    from smogwatch.operators.daily import build_city_daily
    wide = spark_rows(build_city_daily(clean.repartition(13), "2025-06-01 00:00:00"))
    narrow = spark_rows(build_city_daily(clean.coalesce(1), "2025-06-01 00:00:00"))
    assert_same_rows(wide, narrow, "partitioning")
