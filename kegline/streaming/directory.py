"""Streaming listing versions and the current directory.

Version de-duplication keeps its memory in the state store.  The current
directory keeps the preferred row of each id in the state store and
appends the ids that changed, exactly once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kegline.operators.versions import TIE_COLUMNS, preference_key
from kegline.streaming.layers import _run_with_state, read_bronze_stream
from kegline.streaming.sinks import read_epochs, write_epoch

VERSION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("snapshot", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("name", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
])


def stream_dedupe_versions(spark: SparkSession, bronze_folder: str, out_path: str, checkpoint: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Emit each listing version (id, update time) once, from its earliest
    row; repeats and re-listings in later files are dropped.

    The state store keeps the earliest row of each version and the time of
    the batch that brought the version.  Each batch appends only the versions
    that are new in it, exactly once.
    """
    stream = read_bronze_stream(spark, bronze_folder)
    # The order of the rows names all that is kept of them, so their minimum is the earliest row.
    order = ["landed_at", "snapshot", *(c for c in TIE_COLUMNS if c in stream.columns)]
    firsts = (stream.withColumn("_batch", F.current_timestamp()).groupBy("id", "updated_at")
              .agg(F.min(F.struct(*order)).alias("r"), F.min("_batch").alias("_since"))
              .where(F.col("_since") == F.current_timestamp())
              .select("id", "updated_at", *[f"r.{c}" for c in VERSION_SCHEMA.fieldNames()[2:]]))

    def append(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_path, epoch_id)

    writer = firsts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return _run_with_state(spark, writer, trigger_once)


def read_versions(spark: SparkSession, out_path: str) -> DataFrame:
    return read_epochs(spark, out_path, VERSION_SCHEMA)


CURRENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("last_snapshot", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    # Kept to order candidates exactly as the record preference does.
    T.StructField("landed_at", T.TimestampType()), T.StructField("street", T.StringType()),
    T.StructField("address_2", T.StringType()), T.StructField("postal_code", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("longitude", T.StringType()),
    T.StructField("latitude", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("website_url", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType())),
])


def _preferred_per_id(rows: DataFrame) -> DataFrame:
    """The preferred row of every id.

    Most fields are part of the preference key; only the others are kept
    beside it, so no field is moved or stored twice.
    """
    in_key = [c for c in TIE_COLUMNS if c in rows.columns]
    others = [c for c in rows.columns if c != "id" and c not in in_key]
    best = rows.groupBy("id").agg(
        F.min(F.struct(preference_key(rows.columns).alias("key"), F.struct(*others).alias("others"))).alias("r"))
    return best.select("id", "r.others.*", *[f"r.key.{c}" for c in in_key])


def stream_current_directory(spark: SparkSession, bronze_folder: str, table_root: str, checkpoint: str,
                             trigger_once: bool = True) -> StreamingQuery:
    """Keep the directory up to date as bronze files arrive; the kept row
    of an id comes from its greatest stamp, so a late page of an older
    snapshot never replaces newer data.

    The preferred row per id lives in the query's state store (one
    minimum per id, kept across restarts).  Each batch appends only the
    ids whose row changed, exactly once per batch; readers take the
    preferred row per id over all appended changes.
    """
    # The kept row carries the time of its batch, which tells if it is new.
    stream = read_bronze_stream(spark, bronze_folder).withColumn("_batch", F.current_timestamp())
    kept = _preferred_per_id(stream)
    changes = kept.where(F.col("_batch") == F.current_timestamp()).withColumnRenamed("snapshot", "last_snapshot")

    def append(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select(*CURRENT_SCHEMA.fieldNames()), table_root, epoch_id)

    writer = (changes.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return _run_with_state(spark, writer, trigger_once)


def read_current_directory(spark: SparkSession, table_root: str) -> DataFrame:
    """The directory: the preferred appended row of every id."""
    changes = read_epochs(spark, table_root, CURRENT_SCHEMA).withColumnRenamed("last_snapshot", "snapshot")
    return _preferred_per_id(changes).select(
        "id", F.col("snapshot").alias("last_snapshot"), "name", "type", "city", "state", "updated_at")
