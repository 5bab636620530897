"""API answers to silver rows and gold counts while a run is still fetching.

Three queries share the work, each with its own checkpoint:

* ``stream_answers_to_silver`` takes the first page that arrives for each
  request and appends its curated records to silver,
* ``stream_silver_to_gold`` follows silver and publishes the counts that change,
* ``stream_bad_pages`` puts status-200 answers that are no page aside.

Silver and the quarantine are written by Spark's file sink, whose log makes
each batch visible as a whole and once, also for the stream that follows
silver.  Any of them can stop and start again at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from kegline.operators.curate import count_by
from kegline.operators.fetchlog import OK_STATUS, body_problem, decode_records, is_json_array
from kegline.streaming.alerts import LOG_SCHEMA
from kegline.streaming.layers import MAX_FILE_AGE, _run_with_state
from kegline.streaming.sinks import read_epochs, write_epoch
from kegline.tables import CURATED_SCHEMA

RUN_SILVER_SCHEMA = T.StructType([T.StructField("run_stamp", T.StringType()), *CURATED_SCHEMA.fields])
RUN_GOLD_KEYS = ["run_stamp", "type", "city"]
RUN_GOLD_SCHEMA = T.StructType([*(T.StructField(c, T.StringType()) for c in RUN_GOLD_KEYS), T.StructField("count", T.LongType())])
BAD_PAGE_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("reason", T.StringType())])


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 answers landing in ``folder`` as Parquet."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    return reader.parquet(folder).where(F.col("status") == OK_STATUS)


def first_pages(pages: DataFrame) -> DataFrame:
    """(request_id, run_stamp, body) of the first page of each request in a stream.

    The state store keeps only the ids of requests that have their page.
    Among the pages of one batch the earliest received counts, then the
    smallest response id; later batches can't replace it, so answers are
    expected in the order in which they were received.
    """
    def pick(key: tuple, batches: Iterator, state) -> Iterator:
        first = None
        for rows in batches:
            best = rows.sort_values(["received_at", "response_id"]).head(1)
            order = (best["received_at"].iloc[0], best["response_id"].iloc[0])
            if first is None or order < first[0]:
                first = order, best[["request_id", "run_stamp", "body"]]
        if first is not None and not state.exists:
            state.update((True,))
            yield first[1]

    columns = pages.select("request_id", "run_stamp", "body", "received_at", "response_id")
    return columns.groupBy("request_id").applyInPandasWithState(
        pick, "request_id bigint, run_stamp string, body string", "done boolean", "append", GroupStateTimeout.NoTimeout)


def stream_answers_to_silver(spark: SparkSession, answers_folder: str, requests: DataFrame, silver_path: str,
                             checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append the records with a city of each request's first page to silver, with the run they came from.

    A page is an answer with status 200 whose body is a JSON array.  Answers
    to requests that ``requests`` doesn't hold are ignored.
    """
    pages = _answers(spark, answers_folder).where(is_json_array("body")).join(
        requests.select("request_id", "run_stamp"), "request_id")
    rows = decode_records(first_pages(pages), ["run_stamp"], CURATED_SCHEMA).where("city IS NOT NULL")
    writer = (rows.select(RUN_SILVER_SCHEMA.fieldNames()).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", silver_path))
    return _run_with_state(spark, writer, trigger_once)


def read_run_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(RUN_SILVER_SCHEMA).parquet(silver_path)


def stream_silver_to_gold(spark: SparkSession, silver_path: str, gold_root: str, checkpoint: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Publish the new count of every (run, type, city) that a batch of silver rows changes."""
    silver = spark.readStream.schema(RUN_SILVER_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(silver_path)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select(RUN_GOLD_SCHEMA.fieldNames()), gold_root, epoch_id)

    writer = (count_by(silver, RUN_GOLD_KEYS).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run_with_state(spark, writer, trigger_once)


def read_run_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """The current counts.  Rows are only ever added, so the greatest published count of a group is its newest."""
    return read_epochs(spark, gold_root, RUN_GOLD_SCHEMA).groupBy(*RUN_GOLD_KEYS).agg(F.max("count").alias("count"))


def stream_bad_pages(spark: SparkSession, answers_folder: str, quarantine_path: str, checkpoint: str,
                     trigger_once: bool = True) -> StreamingQuery:
    """Keep every status-200 answer that is no page, whole and once, with the reason."""
    bad = _answers(spark, answers_folder).withColumn("reason", body_problem("body")).where("reason IS NOT NULL")
    writer = (bad.dropDuplicates(["response_id"]).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", quarantine_path))
    return _run_with_state(spark, writer, trigger_once)


def read_bad_pages(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(BAD_PAGE_SCHEMA).parquet(quarantine_path)
