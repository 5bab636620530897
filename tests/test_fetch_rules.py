"""Strict JSON, pages after bad answers, fetching with retries, alerts and text clean-up, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from kegline.functions.text import standardize
from kegline.operators.components import connected_components
from kegline.operators.fetchlog import body_elements, body_problem, decode_records, http_fetch_report
from kegline.plans import ingest
from kegline.streaming import alerts

REQUESTS = "request_id bigint, run_stamp string, page int, per_page int, url string"
LOG = "response_id bigint, request_id bigint, attempt int, received_at timestamp, status int, content_type string, body string"
PAGE = '[{"name":"New","type":"nano","city":"Y","state":"ST"}]'


@pytest.mark.parametrize("body, n, problem", [
    ("[]", 0, None), ('[{"id":"a"}, 1]', 2, None), ('\n[ {"id":"a"}\n]\n', 1, None), ("[{'id':'a'}]", None, "not_json"),
    ("[NaN]", None, "not_json"), ('[{"id":"a"}] junk ]', None, "not_json"), ('[{"id":"a"', None, "not_json"),
    ("{'a':1}", None, "not_json"), ('{"a":1}] x', None, "not_json"), ('{"a":1}', None, "not_array"), ("<html>", None, "not_json"),
    (" ", None, "empty"), (None, None, "empty")])
def test_only_valid_arrays_are_pages(spark, body, n, problem):
    row = spark.createDataFrame([(body,)], "body string").select(F.array_size(body_elements("body")), body_problem("body")).first()
    assert tuple(row) == (n, problem)


def test_a_text_that_holds_an_object_is_no_record(spark):
    body = '["{\\"name\\":\\"x\\"}", {"name":"y"}, 3, null]'
    rows = decode_records(spark.createDataFrame([(body,)], "body string"), []).orderBy("position").collect()
    assert [r.name for r in rows] == [None, "y", None, None]


def test_a_good_page_after_a_bad_200_is_landed(spark, scratch):
    requests = spark.createDataFrame([(1, "20250102000000", 1, 50, "u"), (2, "20250103000000", 1, 50, "u")], REQUESTS)
    log = spark.createDataFrame([(1, 1, 1, None, 200, None, "<html>"), (2, 1, 2, None, 200, None, PAGE), (3, 2, 1, None, 500, None, None)], LOG)
    result = ingest.fetch_to_bronze(requests, log, f"{scratch}/bronze")
    assert result.failed_runs == ["20250103000000"]
    assert [r.name for r in ingest.read_landed(spark, f"{scratch}/bronze", result.stamps).collect()] == ["New"]
    # The report keeps to the plain rule, which stops at the first status 200.
    assert http_fetch_report(requests, log).where("request_id = 1").first().attempts == 1
    with pytest.raises(FileExistsError):
        ingest.fetch_to_bronze(requests, log, f"{scratch}/bronze")


def test_fetching_goes_on_after_a_stop_without_repeating(spark, scratch):
    requests = spark.createDataFrame([(i, "20250102000000", i, 50, f"u{i}") for i in (1, 2, 3)], REQUESTS)
    answers = {(1, 1): (200, PAGE), (2, 1): (200, "<html>"), (2, 2): (200, "[]"), (3, 1): (500, None), (3, 2): (500, None), (3, 3): (500, None), (3, 4): (500, None)}
    sent = []

    def send(pending, attempt):
        if attempt == 3 and ("stop", 0) not in sent:
            sent.append(("stop", 0))
            raise RuntimeError("stopped")
        ids = sorted(r.request_id for r in pending.collect())
        sent.extend((i, attempt) for i in ids)
        return spark.createDataFrame([(i, None, answers[i, attempt][0], None, answers[i, attempt][1]) for i in ids],
                                     "request_id bigint, received_at timestamp, status int, content_type string, body string")

    run = (requests, send, f"{scratch}/log", f"{scratch}/bronze")
    with pytest.raises(RuntimeError):
        ingest.fetch_and_land(*run, retry_delay_s=0)
    result = ingest.fetch_and_land(*run, retry_delay_s=0)
    assert sorted(x for x in sent if x[0] != "stop") == sorted(answers)
    assert [r.request_id for r in result.failures.collect()] == [3]
    report = ingest.fetch_log_report(requests, ingest.read_fetch_log(spark, f"{scratch}/log"))
    assert sorted((r.request_id, r.attempt, r.n_records) for r in report.where("accepted").collect()) == [(1, 1, 1), (2, 2, 0)]


def test_one_alert_per_failed_request_across_closings(spark, scratch):
    requests = spark.createDataFrame([(i, "r", i, 50, "u") for i in (1, 2, 3, 4)], REQUESTS)
    folder, log, raised, checkpoint = (f"{scratch}/{n}" for n in ("in", "log", "alerts", "checkpoint"))

    def arrive(rows):
        spark.createDataFrame([(i, q, a, None, s, None, b) for i, q, a, s, b in rows], LOG).write.mode("append").parquet(folder)
        alerts.stream_fetch_alerts(spark, folder, requests, log, raised, checkpoint, retried_after_200=True).awaitTermination()
        return sorted((r.request_id, r.attempts) for r in alerts.read_alerts(spark, raised).collect())

    assert arrive([(1, 1, 1, 200, "<html>"), (2, 2, 1, 500, None), (3, 3, 1, 200, PAGE)]) == []
    assert arrive([(4, 1, 2, 200, PAGE), *((4 + a, 2, a, 500, None) for a in (2, 3, 4))]) == [(2, 4)]
    alerts.close_alerts(spark, requests.where("request_id < 4"), log, raised)
    assert arrive([(20, 4, 1, 500, None)]) == [(2, 4)]
    for _ in range(2):
        alerts.close_alerts(spark, requests, log, raised)
    assert sorted(r.request_id for r in alerts.read_alerts(spark, raised).collect()) == [2, 4]


def test_a_bad_page_is_alerted_at_once_where_nothing_is_sent_again(spark, scratch):
    requests = spark.createDataFrame([(i, "r", i, 50, "u") for i in (1, 2)], REQUESTS)
    spark.createDataFrame([(1, 1, 1, None, 200, None, "<html>"), (2, 2, 1, None, 500, None, None)], LOG).write.parquet(f"{scratch}/in")
    alerts.stream_fetch_alerts(spark, *(f"{scratch}/in", requests, *(f"{scratch}/{n}" for n in ("log", "alerts", "checkpoint")))).awaitTermination()
    assert [(r.request_id, r.last_status) for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect()] == [(1, 200)]


def test_every_letter_is_lower_cased_alone(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ",), ("  İzmir\t x ",), (" ",)], "t string").select(standardize("t")).collect()
    assert [r[0] for r in rows] == ["οδοσ", "izmir x", None]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(2000).selectExpr("id * 7 % 2003 AS a", "(id + 1) * 7 % 2003 AS b").repartition(4)
    assert {r.component for r in connected_components(chain.unionByName(spark.createDataFrame([(5000, 5001), (5002, 5002), (1, None)], "a long, b long"))).collect()} == {0, 5000}
