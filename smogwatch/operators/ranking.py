"""Dense ranks that do not funnel a whole table through one task.

A window with no PARTITION BY (or partitioned by a hot key such as the
busiest city) sorts every row in a single task.  These helpers rank the
*distinct* values instead, and split them further by time bucket: each
bucket ranks its own values, and a running count of distinct values per
bucket, over at most one row per bucket, gives every bucket its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from smogwatch.functions.timefn import MICROS_PER_SECOND


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL; the right side's keys are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for key in keys:
        part = F.col(key).eqNullSafe(F.col(f"_r_{key}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "left").drop(*[f"_r_{key}" for key in keys])


def dense_rank_by_time(df: DataFrame, ts: str, out: str, partition_by: tuple[str, ...] = (),
                       descending: bool = False, bucket_seconds: int = 60) -> DataFrame:
    """Add ``out``: dense rank of non-null ``ts`` within ``partition_by`` groups.

    Rank 1 is the oldest time (newest when ``descending``).  Rows with a NULL
    ``ts`` get a NULL rank.  Work is spread over (group, time bucket) pairs,
    and the only global step sees one row per bucket.
    """
    keys = list(partition_by)
    width = bucket_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts))
    values = (df.select(*keys, ts).where(F.col(ts).isNotNull()).distinct()
              .withColumn("_bucket", ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")))
    order = F.desc if descending else F.asc
    counts = values.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(order("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order(ts))
    ranked = _null_safe_join(values, offsets, keys + ["_bucket"]).select(
        *keys, ts, (F.col("_offset") + F.row_number().over(within)).cast("int").alias(out))
    return _null_safe_join(df, ranked, keys + [ts])


def dense_rank_small(df: DataFrame, column: str, out: str, descending: bool = True,
                     nulls_first: bool = False) -> DataFrame:
    """Add ``out``: dense rank of ``column`` over a column with few distinct values.

    The distinct values (calendar days, cities) are ranked in one small
    window and broadcast back; their count is bounded by the calendar or the
    number of places, not by the number of rows.
    """
    value = F.col("_value")
    if descending:
        order = value.desc_nulls_first() if nulls_first else value.desc_nulls_last()
    else:
        order = value.asc_nulls_first() if nulls_first else value.asc_nulls_last()
    ranks = df.select(F.col(column).alias("_value")).distinct().select(
        "_value", F.dense_rank().over(Window.orderBy(order)).cast("int").alias(out))
    return df.join(ranks, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
