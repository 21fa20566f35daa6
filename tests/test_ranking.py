"""The bucketed dense rank equals a plain window dense rank on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from smogwatch.operators.ranking import dense_rank_by_time, dense_rank_small

BASE = dt.datetime(2025, 5, 31, 18, 0, 0)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["Lahore", "Karachi", None]),
              st.integers(min_value=0, max_value=600).map(lambda s: BASE + dt.timedelta(seconds=s))),
    min_size=1, max_size=120)


def key(row):
    return (row.city or "", row.ts, row.r)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.booleans(), st.sampled_from([1, 7, 60]))
def test_bucketed_dense_rank_matches_window(spark, rows, descending, bucket_seconds):
    df = spark.createDataFrame(rows, "city string, ts timestamp")
    got = dense_rank_by_time(df, "ts", "r", partition_by=("city",), descending=descending,
                             bucket_seconds=bucket_seconds)
    order = F.desc("ts") if descending else F.asc("ts")
    expected = df.withColumn("r", F.dense_rank().over(Window.partitionBy("city").orderBy(order)).cast("int"))
    assert sorted(got.collect(), key=key) == sorted(expected.collect(), key=key)


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_global_bucketed_rank_and_small_rank(spark, rows):
    df = spark.createDataFrame(rows, "city string, ts timestamp")
    got = dense_rank_by_time(df, "ts", "r", descending=True, bucket_seconds=30)
    expected = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.desc("ts"))).cast("int"))
    assert sorted(got.collect(), key=key) == sorted(expected.collect(), key=key)
    small = dense_rank_small(df, "city", "c", descending=False, nulls_first=True)
    want = df.withColumn("c", F.dense_rank().over(Window.orderBy(F.asc_nulls_first("city"))).cast("int"))
    assert sorted(small.collect(), key=lambda r: (r.city or "", r.ts, r.c)) == sorted(
        want.collect(), key=lambda r: (r.city or "", r.ts, r.c))
