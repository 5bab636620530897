"""An exactly-once table sink for ``foreachBatch``.

Batch ``n`` of a query is written to ``<root>/epoch=<n>/`` and becomes
visible when ``<root>/_epochs/<n>`` exists.  When a restarted query
replays batch ``n``, an already committed epoch is skipped and an
uncommitted one is overwritten, so every batch lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kegline.sources import fs


def epoch_name(epoch_id: int) -> str:
    return f"{epoch_id:012d}"


def committed_epochs(spark: SparkSession, root: str) -> list[str]:
    return fs.list_names(spark, f"{root.rstrip('/')}/_epochs")


def epoch_path(root: str, epoch: str) -> str:
    return f"{root.rstrip('/')}/epoch={epoch}"


def write_epoch(df: DataFrame, root: str, epoch_id: int,
                write: Callable[[DataFrame, str], None] | None = None) -> bool:
    """Write one batch's rows exactly once; False if already committed."""
    spark = df.sparkSession
    name = epoch_name(epoch_id)
    if name in committed_epochs(spark, root):
        return False
    path = epoch_path(root, name)
    if write is None:
        df.write.mode("overwrite").parquet(path)
    else:
        write(df, path)
    fs.touch(spark, f"{root.rstrip('/')}/_epochs/{name}")
    return True


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all committed epochs (or of those before ``before``)."""
    names = committed_epochs(spark, root)
    if before is not None:
        names = [n for n in names if n < epoch_name(before)]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[epoch_path(root, n) for n in names])


def read_latest_epoch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the last committed epoch (for tables rewritten each batch)."""
    names = committed_epochs(spark, root)
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epoch_path(root, names[-1]))
