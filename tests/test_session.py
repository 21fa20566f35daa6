"""Shared working folders."""

from __future__ import annotations

from smogwatch.session import run_dir, shared_dir


def test_jobs_write_under_the_configured_shared_folder(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(base + "/smogwatch/job/")
