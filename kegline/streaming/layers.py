"""Streaming bronze files into silver, gold and per-day counts.

Each query reads bronze JSON files as they land in a folder, keeps its
progress in a checkpoint folder and can be stopped and restarted at any
point: consumed files are never read twice and no file is skipped.
``trigger_once`` runs the query over what has landed so far and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kegline.functions.parse import stamp_to_timestamp
from kegline.operators.curate import count_by, curate
from kegline.plans.layers import gold_schema, layer_schema
from kegline.sources.parquet import setting, spread_over_cores
from kegline.sources.snapshots import JSON_TIMESTAMP_FORMAT
from kegline.streaming.sinks import read_latest_epoch, write_epoch
from kegline.tables import CURATED_COLUMNS, RECORD_SCHEMA


# The file source skips files this much older than the newest it has seen.  A
# delivery may be late by any time, so the limit is set beyond all of them.
MAX_FILE_AGE = "36500d"

STATE_PARTITIONS_PER_CORE = 2


def read_bronze_stream(spark: SparkSession, folder: str, schema: T.StructType = RECORD_SCHEMA,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze JSON files landing in ``folder`` as a stream, in arrival order."""
    reader = (spark.readStream.schema(schema).option("mode", "FAILFAST")
              .option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run_with_state(spark: SparkSession, writer, trigger_once: bool) -> StreamingQuery:
    """Run a query that keeps state, in a few partitions for each core.

    Every batch opens and commits every state partition, even those without
    rows, and writes a file for each.  A query keeps the number it was first
    started with.  A smaller number of shuffle partitions is left as it is.
    """
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.shuffle.partitions", str(min(most, int(spark.conf.get("spark.sql.shuffle.partitions"))))):
        return _run(writer, trigger_once)


def stream_bronze_to_silver(spark: SparkSession, bronze_folder: str, silver_path: str, checkpoint: str,
                            trigger_once: bool = True) -> StreamingQuery:
    """Append curated rows of each new bronze file to silver partitioned by
    city.  The file sink commits every batch in its log, so readers see a
    batch's rows all at once or not at all, and each file exactly once.

    Rows are rebalanced by city first: a batch adds few files to a city, and
    adaptive execution splits a city with very many rows."""
    rows = curate(read_bronze_stream(spark, bronze_folder)).hint("rebalance", "city")
    writer = (rows.writeStream.format("parquet").partitionBy("city")
              .option("checkpointLocation", checkpoint).option("path", silver_path).outputMode("append"))
    with spread_over_cores(spark):
        return _run(writer, trigger_once)


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver written by the stream, through its commit log, as strings."""
    return spark.read.schema(layer_schema(CURATED_COLUMNS, ["city"])).parquet(silver_path)


def stream_gold_counts(spark: SparkSession, bronze_folder: str, gold_root: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Maintain gold counts per (type, city) as files arrive.

    The running counts live in the query's state store (kept across
    restarts, never expired, however late a row arrives); after each batch
    the full table is published as that batch's epoch.
    """
    counts = count_by(curate(read_bronze_stream(spark, bronze_folder)), ["type", "city"])

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, gold_root, epoch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run_with_state(spark, writer, trigger_once)


def read_stream_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    return read_latest_epoch(spark, gold_root, gold_schema(["type", "city"]))


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n_on_time", T.LongType()),
    T.StructField("n_late", T.LongType()),
    T.StructField("last_landed_at", T.TimestampType()),
    T.StructField("final", T.BooleanType()),
])


def stream_late_windows(spark: SparkSession, bronze_folder: str, counts_root: str, late_path: str,
                        checkpoint: str, lateness_hours: int = 24, trigger_once: bool = True) -> list[StreamingQuery]:
    """Count rows per UTC day of their snapshot time, split into on-time
    rows (landed by the day's end plus ``lateness``) and late ones.

    Late rows go to a separate append-only output.  The counts are state
    that never drops a row; a window is marked final once rows landed after
    its end plus the lateness have been seen, since only late rows can
    follow then.
    """
    stream = read_bronze_stream(spark, bronze_folder)
    event = stamp_to_timestamp("snapshot")
    # UTC days whatever the session time zone: whole days since the epoch.
    start = F.timestamp_seconds(F.floor(F.unix_seconds(event) / 86400) * 86400)
    end = start + F.expr("INTERVAL 1 DAY")
    late_after = end + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    marked = stream.select("*", start.alias("window_start"), end.alias("window_end"),
                           (F.col("landed_at") > late_after).alias("late"))
    late_rows = (marked.where("late").drop("late").writeStream.format("parquet")
                 .option("checkpointLocation", f"{checkpoint}/late").option("path", late_path)
                 .outputMode("append"))
    counts = marked.groupBy("window_start", "window_end").agg(
        F.count(F.when(~F.col("late"), F.lit(1))).alias("n_on_time"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("n_late"),
        F.max("landed_at").alias("last_landed_at"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # One row per day, kept so that the state is updated once and fits one file.
        batch.persist()
        try:
            seen = batch.agg(F.max("last_landed_at")).first()[0]
            final = (F.col("window_end") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")) < F.lit(seen)
            write_epoch(batch.withColumn("final", F.coalesce(final, F.lit(False))).coalesce(1), counts_root, epoch_id)
        finally:
            batch.unpersist()

    count_writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
                    .option("checkpointLocation", f"{checkpoint}/counts"))
    return [_run(late_rows, trigger_once), _run_with_state(spark, count_writer, trigger_once)]


def read_window_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    return read_latest_epoch(spark, counts_root, WINDOW_SCHEMA).select(
        "window_start", "window_end", "n_on_time", "n_late")
