"""Parquet sinks for the silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread_over_cores(spark: SparkSession) -> AbstractContextManager[None]:
    """Let adaptive execution deal even few rows to all cores.

    Writes by partition key create a file for each key, which takes longer
    than writing its rows; by size alone one task would create them all.
    """
    return setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a task write the files of up to 100 partition keys side by side.

    Otherwise it sorts its rows by key first, which spills when they are
    many.  Rows of further keys are still sorted.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "100")


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally partitioned.

    With partition keys the rows are rebalanced by those keys first: each
    partition folder gets few files, and adaptive execution splits a key
    that holds a large share of the rows over several tasks.
    """
    keys = list(partition_by)
    if not keys:
        df.write.mode(mode).parquet(path)
        return
    with spread_over_cores(df.sparkSession):
        df.hint("rebalance", *keys).write.mode(mode).partitionBy(*keys).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet; with ``schema`` partition values are taken as given
    types (strings stay strings: '007' and '7' remain distinct).

    The folders of a table with many partitions are listed by a few tasks for
    each core.  By default every folder has a task of its own, which takes
    longer to start than to run.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    tasks = 4 * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)):
        return reader.parquet(path)


def write_archive(df: DataFrame, uri: str) -> None:
    """Copy a table to Parquet at any Hadoop file system URI, all rows and
    columns; an existing archive at ``uri`` is never overwritten."""
    df.write.mode("errorifexists").parquet(uri)


def write_keyed(df: DataFrame, path: str, keys: Iterable[str]) -> None:
    """Write a table clustered by its key, sorted within each file.

    Range partitioning gives every file a disjoint key range, so lookups by
    key skip files; it costs one sampling pass.
    """
    keys = list(keys)
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
