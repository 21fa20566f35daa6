"""The silence stream on readings built here: one batch, many batches, a restart, and any clock."""

from __future__ import annotations

import datetime as dt
import os
import random

from conftest import assert_same_rows, spark_rows
from smogwatch.sources.schemas import RAW_READINGS
from smogwatch.streaming.silence_stream import read_silences, start_silence_stream
from smogwatch.streaming.sinks import run_until_caught_up

START = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def _row(station: int, recorded: float | None, loaded: float):
    return (station, "S", "Lahore", "PK", None, None, "pm25", None, None, None if recorded is None else _at(recorded),
            _at(loaded))


def _land(spark, folder, number: int, rows) -> None:
    """One file of readings; files are read in the order of their times."""
    spark.createDataFrame(rows, RAW_READINGS).coalesce(1).write.mode("append").parquet(f"{folder}/{number}")
    for name in os.listdir(f"{folder}/{number}"):
        os.utime(f"{folder}/{number}/{name}", (1_700_000_000 + number,) * 2)


def _watch(spark, folder, **options) -> None:
    run_until_caught_up(start_silence_stream(
        spark, f"{folder}/raw/*", f"{folder}/silences", f"{folder}/checkpoint", partitions=2, **options))


def _silences(spark, folder, hours: float):
    return spark_rows(read_silences(spark, f"{folder}/silences", _at(hours)))


def _plain(station: int, *hours: float | None):
    return station, *(None if hour is None else _at(hour).replace(tzinfo=None) for hour in hours)


def test_silences_begin_and_end_with_the_clock(spark, tmp_path):
    _land(spark, tmp_path / "raw", 0, [
        _row(1, 0, 1), _row(1, 5, 7),  # the second one arrives after the first one's six hours
        _row(1, 6, 20), _row(1, 19, 21), _row(1, None, 26),
        _row(2, 0, 9), _row(2, 1, 10),  # only old readings
        _row(3, 9, 2), _row(3, 8, 8)])  # a clock ahead, and an arrival at the very end of the period
    _watch(spark, tmp_path)
    assert_same_rows(_silences(spark, tmp_path, 30), [
        _plain(1, 6, 0, 7), _plain(1, 11, 5, 21), _plain(1, 25, 19, None), _plain(2, 9, 0, None), _plain(3, 14, 8, None)])
    assert_same_rows(_silences(spark, tmp_path, 12), [
        _plain(1, 6, 0, 7), _plain(1, 11, 5, None), _plain(2, 9, 0, None)])


def test_batches_and_a_restart_change_nothing(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for station in range(6):
        loaded = 0.0
        for _ in range(60):
            loaded += rng.choice((0, 1, 2, 8))
            rows.append(_row(station, loaded - rng.choice((0, 1, 5, 6, 9)), loaded))
    rows.sort(key=lambda row: row[-1])
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    _land(spark, whole / "raw", 0, rows)
    _watch(spark, whole)
    cuts = [0, 7, 50, 51, 120, 200, 201, 300, len(rows)]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        _land(spark, parts / "raw", number, rows[start:end])
        if number in (3, 7):
            _watch(spark, parts, max_files_per_trigger=1)
    assert _silences(spark, whole, 1000)
    for clock in (40, 150, 1000):
        assert_same_rows(_silences(spark, parts, clock), _silences(spark, whole, clock))
