"""Reading input tables and cutting lineage for the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smogwatch.session import run_dir


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table survives lost executors, is computed once however often
    it is read, and keeps later plans short.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(folder: str):
    """The file system and path of a shared folder, given as a path or URI."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer vocabulary; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def keyed_schema(df: DataFrame, key: str, columns: str) -> StructType:
    """Schema of column ``key`` of ``df`` followed by ``columns``, given as in SQL."""
    return StructType([df.schema[key], *StructType.fromDDL(columns).fields])


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``keys`` so that none cuts a group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(last[::-1].argmin() if not last.all() else len(batch))
        if cut or (held and not (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all()):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def small_frames(frame: pd.DataFrame, keys: list[str], sizes: np.ndarray, limit: int) -> Iterator[pd.DataFrame]:
    """Cut a frame of whole groups between groups, into parts of ``limit`` in size or of one larger group."""
    ends = np.append(np.flatnonzero((frame[keys] != frame[keys].shift(-1)).any(axis=1).to_numpy()[:-1]) + 1, len(frame))
    total = np.append(0, sizes.cumsum())
    start = 0
    for end, following in zip(ends, [*ends[1:], None]):
        if following is None or total[following] - total[start] > limit:
            yield frame.iloc[start:end]
            start = end


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A text that tells rows apart by id and text, also where ids are null or repeated; ids sort as numbers, null last."""
    number = F.coalesce(F.lpad(F.col(id_column).cast("string"), 20, "0"), F.lit("~"))
    return F.concat(number, F.lit(" "), F.md5(F.coalesce(text_column, F.lit(""))))


def deal_parts(rows: DataFrame, group: list[str], item: str, limit: int,
               least: int = 2, size: Column | None = None) -> DataFrame:
    """Split groups of more than ``limit`` rows so that any two rows still meet.

    The rows of such a group are dealt into parts by a hash of ``item``, and a
    row is repeated for each pair of parts that holds its own.  The columns
    ``low`` and ``high`` name the pair; groups of fewer than ``least`` rows are
    left out.  With ``size``, the limit is on the sum of that column.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("count"), F.sum(F.lit(1) if size is None else size).alias(
        "whole")).where(F.col("count") >= least)
    dealt = (rows.join(sizes, group).withColumn("parts", F.ceil(F.col("whole") / limit).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
             .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return dealt.withColumn("low", F.least("own", "met")).withColumn("high", F.greatest("own", "met")).drop(
        "count", "whole", "parts", "own", "met")
