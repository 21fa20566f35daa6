"""Stream sources and restart-safe sinks for Structured Streaming jobs.

File sinks give exactly-once appends through their own commit log.  For
aggregates emitted in ``update`` mode there is no transactional table
format here.  ``state_writer`` keeps a whole state in two places that take
turns; ``changes_writer`` keeps the changed rows of a fixed number of
batches, of which readers take the newest version of each key.  So the
number of files stays flat however long a stream runs, and a batch that
failed can be repeated.  The query's checkpoint records which batches
committed, so a restarted query resumes without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from smogwatch.session import ROCKSDB_STATE


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream source can list for table ``name`` of ``tables_dir``.

    A file stream source needs a folder or a pattern; the pattern matches the
    table whether it is stored as one ``<name>.parquet`` file or a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving under ``path``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a streaming query with its state in RocksDB, in ``partitions`` parts if given.

    A query copies the session's settings when it starts and records these two
    in the checkpoint on the first start, so they are needed only around
    ``start()`` and are restored right after.  The state of a stream that
    removes repeats grows with its readings, which the heap could not hold.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE}
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stored_batch(spark: SparkSession, place: str) -> int | None:
    """The batch whose state is stored whole in ``place``, if any."""
    try:
        return spark.read.schema("batch_id long").parquet(f"{place}/stored").first()["batch_id"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def state_writer(path: str, every: int = 1) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the whole state of the last two batches it stored.

    Two places take turns.  A place names its batch only after its rows are
    written, so a failure leaves the other one to read.  ``every`` is the
    number of batches from one stored state to the next.
    """
    def write(state: DataFrame, batch_id: int) -> None:
        spark, place = state.sparkSession, f"{path}/place_{batch_id // every % 2}"
        if stored_batch(spark, place) == batch_id:
            return  # a repeated batch holds the same rows
        state.write.mode("overwrite").parquet(f"{place}/rows")
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).coalesce(1).write.mode(
            "overwrite").parquet(f"{place}/stored")
    return write


def read_state(spark: SparkSession, path: str, schema: StructType, below: int | None = None
               ) -> tuple[int | None, DataFrame]:
    """The newest stored state and its batch, before batch ``below`` if given; empty if there is none."""
    places = [f"{path}/place_{turn}" for turn in (0, 1)]
    found = [(batch, place) for place in places if (batch := stored_batch(spark, place)) is not None
             and (below is None or batch < below)]
    if not found:
        return None, spark.createDataFrame([], schema)
    batch, place = max(found)
    return batch, spark.read.schema(schema).parquet(f"{place}/rows")


def changes_writer(path: str, kept: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing the changed rows of the last ``kept`` batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/turn={batch_id % kept}")
    return write


def read_changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored changes with their ``batch_id``; empty before the first batch.

    A running stream may replace the oldest changes during the read; those
    are part of a stored state, so their missing files are skipped.
    """
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).option("ignoreMissingFiles", "true").parquet(path).select(*full.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest ``batch_id`` for every key (NULL keys included)."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return versions.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")
