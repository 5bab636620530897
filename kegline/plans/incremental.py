"""Incremental layer refresh: process only bronze files not processed yet.

The files are read as a stream whose checkpoint remembers what was read.
Every run takes the files that arrived since the last one, appends their
curated rows to silver and adds their counts to gold.  A run that stopped
is finished by the next one from the same files, so no file is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.operators.curate import count_by, curate
from kegline.plans.layers import gold_schema, layer_schema
from kegline.sources.parquet import write_parquet
from kegline.streaming.layers import read_bronze_stream
from kegline.streaming.sinks import committed_epochs, epoch_path, read_latest_epoch, write_epoch
from kegline.tables import CURATED_COLUMNS, CURATED_SCHEMA


def read_silver(spark: SparkSession, silver_root: str, columns: Iterable[str] = CURATED_COLUMNS,
                partition_by: Iterable[str] = ("city",)) -> DataFrame:
    """Silver rows of every finished run."""
    schema = layer_schema(columns, partition_by)
    epochs = committed_epochs(spark, silver_root)
    if not epochs:
        return spark.createDataFrame([], schema)
    with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.StringType())])
    rows = spark.read.schema(with_epoch).option("basePath", silver_root).parquet(*(epoch_path(silver_root, e) for e in epochs))
    return rows.select(*schema.fieldNames())


def read_gold(spark: SparkSession, gold_root: str, group_by: Iterable[str] = ("type", "city")) -> DataFrame:
    """Gold after the last finished run."""
    return read_latest_epoch(spark, gold_root, gold_schema(group_by))


def refresh_new_files(spark: SparkSession, bronze_glob: str, silver_root: str, gold_root: str, checkpoint: str,
                      columns: Iterable[str] = CURATED_COLUMNS, required: Iterable[str] = ("city",),
                      partition_by: Iterable[str] = ("city",), group_by: Iterable[str] = ("type", "city"),
                      schema: T.StructType = CURATED_SCHEMA) -> None:
    """Process the files matching ``bronze_glob`` that no finished run has.

    Gold is updated by adding the new rows' counts to the last gold, a merge
    of two small aggregates.
    """
    group_by = list(group_by)

    def add(batch: DataFrame, epoch: int) -> None:
        rows = curate(batch, columns, required)
        write_epoch(rows, silver_root, epoch, lambda df, path: write_parquet(df, path, partition_by, mode="overwrite"))
        gold = (read_gold(batch.sparkSession, gold_root, group_by).unionByName(count_by(rows, group_by))
                .groupBy(*group_by).agg(F.sum("count").cast("bigint").alias("count")))
        write_epoch(gold, gold_root, epoch)

    query = (read_bronze_stream(spark, bronze_glob, schema).writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
