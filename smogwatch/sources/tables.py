"""Readers and writers for the library's tables.

Every read uses a declared schema.  Writes are Parquet, partitioned by a UTC
date column so that time filters prune whole folders; a full build replaces
its table, a refresh only the partitions it writes, and appends go through Spark's commit protocol so a failed task leaves no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogwatch.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``; only the declared columns are kept."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     partition_column: str, partition_type: str = "date") -> DataFrame:
    """Read a table written by ``write_partitioned``; the partition column is returned too."""
    full = StructType(list(schema.fields)).add(partition_column, partition_type)
    return spark.read.schema(full).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_column: str,
                      keep_other_partitions: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_column``, replacing the table.

    With ``keep_other_partitions`` only the partitions present in ``df`` are
    replaced.
    """
    overwrite = "dynamic" if keep_other_partitions else "static"
    (df.write.mode("overwrite").partitionBy(partition_column)
     .option("partitionOverwriteMode", overwrite).parquet(path))


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType,
              partition_column: str | None = None, lower_bound: str | None = None,
              upper_bound: str | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table over JDBC, split on ``partition_column`` when given.

    The split turns one sequential cursor into ``num_partitions`` parallel
    range queries; the declared schema fixes the column list and order.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", str(num_partitions)))
    return reader.load().select(*schema.fieldNames())


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table with batched inserts, one transaction per partition."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
