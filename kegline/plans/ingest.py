"""Ingestion: page responses to a bronze snapshot, and the daily run.

A run's responses (from ``kegline.sources.http`` or a recorded log) are
assessed per request with the retry rule of ``kegline.operators.fetchlog``.
Accepted bodies are decoded and landed as one bronze snapshot under the
run stamp; failed requests are reported, and a run with any failure is
marked failed.  The daily run refreshes silver and gold only after a fully
successful fetch.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.operators import fetchlog
from kegline.plans.layers import RefreshResult, refresh_layers
from kegline.operators.payload import SOURCE_FIELD, SOURCE_TYPE, sent_fields, to_lines
from kegline.sources.snapshots import land_snapshots, landed_snapshots, snapshot_folders, stamp_of_file, write_lines
from kegline.sources.http import RESPONSE_LOG_SCHEMA, fetch_pages
from kegline.streaming.sinks import committed_epochs, epoch_name, read_epochs, write_epoch
from kegline.tables import BODY_SCHEMA, CURATED_SCHEMA

log = logging.getLogger(__name__)

LANDED_FIELDS = ["request_id", "page"] + BODY_SCHEMA.fieldNames()
LANDED_SCHEMA = T.StructType([T.StructField(SOURCE_FIELD, SOURCE_TYPE), *BODY_SCHEMA.fields])


@dataclass
class FetchResult:
    stamps: list[str]
    failed_runs: list[str]
    failures: DataFrame
    report_path: str


def fetch_to_bronze(requests: DataFrame, responses: DataFrame, bronze_root: str, runs: Iterable[str] | None = None,
                    retries: int = 3, replace: bool = False, complete_only: bool = False, origin: str | None = None) -> FetchResult:
    """Assess, decode and land the responses of ``runs`` (default: every run).

    Each run lands as the snapshot of its stamp, with every field that the
    source sent.  A failed run's snapshot is marked as partial, or not landed
    at all with ``complete_only``.  All stamps appear together.  An existing
    stamp is refused, but for a partial one that is now complete, or any with
    ``replace``; landing from the same ``origin`` again changes nothing.  The
    per-run report (requests, failures, status) and the requests' outcomes
    are written under ``<bronze_root>/_runs``.
    """
    spark = requests.sparkSession
    if runs is not None:
        requests = requests.where(F.col("run_stamp").isin(list(runs)))
    stamps = sorted(r[0] for r in requests.select("run_stamp").distinct().collect())
    report_path = f"{bronze_root.rstrip('/')}/_runs/{stamps[-1] if stamps else 'none'}-{uuid.uuid4().hex[:12]}"
    (fetchlog.request_outcomes(requests, responses, retries, until_page=True)
     .select("request_id", "run_stamp", "page", "attempts", "succeeded", "n_records", "last_response_id", "n_logged",
             F.col("last_status").cast("int").alias("last_status"))
     .write.mode("errorifexists").parquet(f"{report_path}/outcomes"))
    outcomes = spark.read.parquet(f"{report_path}/outcomes")
    per_run = outcomes.groupBy("run_stamp").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~F.col("succeeded"), F.lit(1))).alias("n_failed"))
    per_run = per_run.withColumn("status", F.when(F.col("n_failed") > 0, "failed").otherwise("succeeded"))
    per_run.write.mode("errorifexists").parquet(f"{report_path}/runs")
    failed_runs = sorted(r[0] for r in spark.read.parquet(f"{report_path}/runs")
                         .where(F.col("status") == "failed").select("run_stamp").collect())

    wanted = [s for s in stamps if not complete_only or s not in failed_runs]
    if wanted:
        pages = fetchlog.with_bodies(outcomes.where(F.col("succeeded") & F.col("run_stamp").isin(wanted)), responses)
        land_snapshots(to_lines(pages), bronze_root, stamps=wanted, partial=failed_runs, replace=replace, origin=origin, write=write_lines)
    failures = outcomes.where(~F.col("succeeded")).select("request_id", "run_stamp", "page", "attempts", "last_status")
    return FetchResult(stamps, failed_runs, failures, report_path)


def read_landed(spark: SparkSession, bronze_root: str, stamps: Iterable[str]) -> DataFrame:
    """Landed fetch records of ``stamps`` with the fields of the known schema."""
    paths = snapshot_folders(spark, bronze_root, stamps)
    if not paths:
        return spark.createDataFrame([], T.StructType([
            T.StructField("run_stamp", T.StringType()), T.StructField("request_id", T.LongType()), T.StructField("page", T.IntegerType()),
            *BODY_SCHEMA.fields]))
    df = spark.read.schema(LANDED_SCHEMA).json(paths)
    return df.select(stamp_of_file().alias("run_stamp"), f"{SOURCE_FIELD}.request_id", f"{SOURCE_FIELD}.page", *BODY_SCHEMA.fieldNames())


def read_sent_fields(spark: SparkSession, bronze_root: str, stamps: Iterable[str]) -> DataFrame:
    """Every field of the landed fetch records of ``stamps``, whatever its name, with its kind and value as sent."""
    paths = snapshot_folders(spark, bronze_root, stamps)
    lines = spark.read.text(paths) if paths else spark.createDataFrame([], "value string")
    return sent_fields(lines.select((stamp_of_file() if paths else F.lit("")).alias("snapshot"), "value"))


# Sends requests (request_id, url) once, as their attempt of the given number,
# and returns the answers: request_id, received_at, status, content_type, body.
Send = Callable[[DataFrame, int], DataFrame]

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), *RESPONSE_LOG_SCHEMA.fields, T.StructField("accepted", T.BooleanType())])


def send_over_http(journal_root: str, per_host: int = 16, timeout_s: float = 30.0) -> Send:
    """Sends over HTTP, at most ``per_host`` requests to a host at once; answers
    are noted below ``journal_root``, so that a lost task repeats none of them."""
    def send(pending: DataFrame, attempt: int) -> DataFrame:
        return fetch_pages(pending, retries=0, timeout_s=timeout_s, per_host=per_host,
                           journal=f"{journal_root.rstrip('/')}/attempt={attempt}").drop("attempt")
    return send


def recorded_answers(responses: DataFrame) -> Send:
    """Answers from a recorded log instead of the API, by request and attempt."""
    def send(pending: DataFrame, attempt: int) -> DataFrame:
        row = F.struct("response_id", "received_at", "status", "content_type", "body")
        answers = responses.where(F.col("attempt") == attempt).groupBy("request_id").agg(F.min(row).alias("r"))
        return answers.join(pending.select("request_id"), "request_id", "left_semi").select("request_id", "r.*").drop("response_id")
    return send


def read_fetch_log(spark: SparkSession, log_root: str) -> DataFrame:
    return read_epochs(spark, log_root, FETCH_LOG_SCHEMA)


def fetch_pending(requests: DataFrame, send: Send, log_root: str, retries: int = 3, retry_delay_s: float = 300.0) -> DataFrame:
    """The log of sending all requests, then again those without an accepted page.

    All requests of an attempt are sent together, and there is one wait
    between attempts however many fail.  A logged attempt is never sent
    again: a restarted job goes on with the next one.
    """
    spark = requests.sparkSession
    for attempt in range(1, retries + 2):
        if epoch_name(attempt) in committed_epochs(spark, log_root):
            continue
        pending = requests.select("request_id", "url")
        if attempt > 1:
            log_so_far = read_fetch_log(spark, log_root)
            tried = log_so_far.where((F.col("attempt") == attempt - 1) & ~F.col("accepted")).select("request_id")
            pending = pending.join(tried, "request_id", "left_semi")
            if not pending.limit(1).count():
                break
            time.sleep(retry_delay_s)
        accepted = F.coalesce((F.col("status") == fetchlog.OK_STATUS) & fetchlog.is_json_array("body"), F.lit(False))
        answers = send(pending, attempt).withColumns({
            "attempt": F.lit(attempt), "accepted": accepted,
            "response_id": F.col("request_id") * (retries + 1) + attempt - 1})
        write_epoch(answers.select([F.col(f.name).cast(f.dataType) for f in FETCH_LOG_SCHEMA]), log_root, attempt)
    return read_fetch_log(spark, log_root)


def fetch_and_land(requests: DataFrame, send: Send, log_root: str, bronze_root: str, retries: int = 3,
                   retry_delay_s: float = 300.0) -> FetchResult:
    """Fetch all requests and land the accepted pages, one snapshot per run stamp.

    Started again after a stop, wherever that was, it goes on from its log.
    """
    return fetch_to_bronze(requests, fetch_pending(requests, send, log_root, retries, retry_delay_s), bronze_root,
                           retries=retries, origin=log_root)


def fetch_log_report(requests: DataFrame, log_rows: DataFrame) -> DataFrame:
    """One row per attempt: its status, whether its page was accepted and how many records that has."""
    return (log_rows.join(requests.select("request_id", "run_stamp"), "request_id")
            .select("request_id", "attempt", "run_stamp", "status", "accepted",
                    F.when(F.col("accepted"), F.array_size(fetchlog.body_elements("body"))).cast("long").alias("n_records")))


@dataclass
class ScheduledRunResult:
    run_stamp: str
    fetch: FetchResult | None  # None if the run had landed before
    refreshed: RefreshResult | None
    alert: str | None


def log_alert(message: str) -> None:
    log.error(message)


def scheduled_run(requests: DataFrame, responses: DataFrame, bronze_root: str, silver_root: str,
                  gold_root: str, run_stamp: str | None = None,
                  alert: Callable[[str], None] = log_alert) -> ScheduledRunResult:
    """The daily entry point: fetch and land one run, then refresh silver
    and gold only if every request of the run succeeded.  On failure an
    alert is emitted that says where all failed requests are listed, next to the
    run report, and the layers stay as they were.

    Started again, a run that misses pages is assessed anew, and one that had
    landed completely only refreshes the layers."""
    spark = requests.sparkSession
    run_stamp = run_stamp or requests.agg(F.max("run_stamp")).first()[0]
    before = landed_snapshots(spark, bronze_root).get(run_stamp)
    fetched = None
    if before is None or not before.complete:
        fetched = fetch_to_bronze(requests, responses, bronze_root, runs=[run_stamp], replace=True)
    if fetched and fetched.failed_runs:
        failed = fetched.failures
        alerts_path = f"{fetched.report_path}/alerts"
        message = (f"run {run_stamp} failed: {failed.count()} page request(s) without an accepted response, "
                   f"listed in {alerts_path}; silver and gold were not refreshed")
        failed.withColumn("alert", F.lit(message)).write.mode("errorifexists").parquet(alerts_path)
        alert(message)
        return ScheduledRunResult(run_stamp, fetched, None, message)
    refreshed = refresh_layers(spark, f"{bronze_root.rstrip('/')}/snapshot=*", silver_root, gold_root,
                               schema=CURATED_SCHEMA)
    return ScheduledRunResult(run_stamp, fetched, refreshed, None)


def resume_run(requests: DataFrame, responses: DataFrame, send: Send, log_root: str, bronze_root: str, silver_root: str,
               gold_root: str, run_stamp: str, retries: int = 3, retry_delay_s: float = 300.0,
               alert: Callable[[str], None] = log_alert) -> ScheduledRunResult:
    """Complete a run that misses pages: only requests without a page in its
    log ``responses`` are sent again; then it goes on like a daily run."""
    run = requests.where(F.col("run_stamp") == run_stamp)
    missing = (fetchlog.request_outcomes(run, responses, retries, until_page=True).where(~F.col("succeeded"))
               .select("request_id", "url"))
    fetched = fetch_pending(missing, send, log_root, retries, retry_delay_s).drop("accepted")
    kept = responses.join(missing, "request_id", "left_anti").select(fetched.columns)
    return scheduled_run(run, kept.unionByName(fetched), bronze_root, silver_root, gold_root, run_stamp, alert)
