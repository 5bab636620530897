"""Alerts for page requests that finally failed, from a stream of responses.

What each request has been answered so far lives in the query's state
store, without bodies, so a batch only touches the requests it carries.
A request that used all its attempts without a status 200 whose body is a
JSON array gets one alert, and so does one whose status 200 brought
anything else, unless such requests are sent again; the alert table is
the memory of what was raised, so no request is alerted twice, also
across restarts.  ``close_alerts`` ends a stream: requests still without
an accepted answer then fail too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kegline.operators.fetchlog import OK_STATUS, is_json_array
from kegline.streaming.layers import MAX_FILE_AGE, _run_with_state
from kegline.streaming.sinks import committed_epochs, epoch_name, epoch_path, read_epochs, write_epoch

ALERT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("run_stamp", T.StringType()),
    T.StructField("page", T.IntegerType()), T.StructField("attempts", T.IntegerType()),
    T.StructField("last_status", T.IntegerType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Closings are numbered from here on, after all batches of a stream.
FIRST_CLOSING = 10**11


def _outcome_schema(retries: int) -> T.StructType:
    """Of one request: whether a page was accepted, and the answer to each attempt."""
    answers = (f"r{k} struct<response_id: bigint, status: int>" for k in range(1, retries + 2))
    return T.StructType.fromDDL(", ".join(["request_id bigint", "accepted boolean", *answers]))


def _failed(requests: DataFrame, outcomes: DataFrame, retries: int, final: bool, retried_after_200: bool = False) -> DataFrame:
    """Requests without an accepted answer that used all attempts, or any of
    them if ``final``; attempts count up to the first that is missing."""
    numbers = range(1, retries + 2)
    attempts, status = F.lit(retries + 1), F.col(f"r{retries + 1}.status")
    for k in reversed(numbers):
        missing = F.col(f"r{k}").isNull()
        status = F.when(missing, F.col(f"r{k - 1}.status") if k > 1 else F.lit(None)).otherwise(status)
        attempts = F.when(missing, k - 1).otherwise(attempts)
    out = requests.join(outcomes, "request_id", "left" if final else "inner").where(~F.coalesce("accepted", F.lit(False))).withColumns({
        "attempts": attempts.cast("int"), "last_status": status.cast("int")})
    given_up = F.lit(False) if retried_after_200 else F.col("last_status").eqNullSafe(OK_STATUS)
    return (out if final else out.where((F.col("attempts") == retries + 1) | given_up)).select(ALERT_SCHEMA.fieldNames())


def stream_fetch_alerts(spark: SparkSession, responses_folder: str, requests: DataFrame, log_root: str,
                        alerts_root: str, checkpoint: str, retries: int = 3,
                        retried_after_200: bool = False, trigger_once: bool = True) -> StreamingQuery:
    """Watch response files landing in ``responses_folder`` (Parquet)."""
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(responses_folder)

    accepted = F.coalesce((F.col("status") == OK_STATUS) & is_json_array("body"), F.lit(False))
    answer = F.struct("response_id", "status")
    outcomes = stream.groupBy("request_id").agg(
        F.max(accepted).alias("accepted"),
        *(F.min(F.when(F.col("attempt") == k, answer)).alias(f"r{k}") for k in range(1, retries + 2)))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        write_epoch(batch, log_root, epoch_id)
        touched = session.read.schema(_outcome_schema(retries)).parquet(epoch_path(log_root, epoch_name(epoch_id)))
        raised = read_epochs(session, alerts_root, ALERT_SCHEMA).select("request_id")
        new = _failed(requests, touched, retries, final=False, retried_after_200=retried_after_200).join(raised, "request_id", "left_anti")
        write_epoch(new, alerts_root, epoch_id)

    writer = outcomes.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run_with_state(spark, writer, trigger_once)


def close_alerts(spark: SparkSession, requests: DataFrame, log_root: str, alerts_root: str,
                 retries: int = 3) -> None:
    """At the end of a stream: alert every request still without an
    accepted answer that has not been alerted yet."""
    # Outcomes only ever gain an accepted page or a smaller response id.
    log = read_epochs(spark, log_root, _outcome_schema(retries)).groupBy("request_id").agg(
        F.max("accepted").alias("accepted"), *(F.min(f"r{k}").alias(f"r{k}") for k in range(1, retries + 2)))
    raised = read_epochs(spark, alerts_root, ALERT_SCHEMA).select("request_id")
    new = _failed(requests, log, retries, final=True).join(raised, "request_id", "left_anti")
    closings = [e for e in committed_epochs(spark, alerts_root) if int(e) >= FIRST_CLOSING]
    write_epoch(new, alerts_root, FIRST_CLOSING + len(closings))


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    return read_epochs(spark, alerts_root, ALERT_SCHEMA)
