"""Fetching, the status gate, decoding and quarantine on made-up responses."""

import pytest
from pyspark.sql import functions as F

from kegline.operators import fetchlog
from kegline.plans.ingest import fetch_to_bronze, read_landed
from kegline.sources.http import fetch_pages

REQUESTS = "request_id bigint, run_stamp string, page int, per_page int, url string"
LOG = "response_id bigint, request_id bigint, attempt int, status int, content_type string, body string"


def make_transport(script):
    """A transport that answers each URL from a list of (status, body), in
    order; None raises like a failed connection."""
    calls = {}

    def transport(url, timeout):
        n = calls.get(url, 0)
        calls[url] = n + 1
        answer = script[url][min(n, len(script[url]) - 1)]
        if answer is None:
            raise ConnectionError("made-up connection failure")
        return answer[0], "application/json", answer[1]
    return transport


def test_retries_until_first_200(spark):
    # Made-up answers: two 503s then a page with one record.
    transport = make_transport({"u1": [(503, "busy"), (503, "busy"), (200, '[{"id":"a"}]')],
                                "u2": [None, None, None, None],
                                "u3": [(404, "gone")] * 4})
    requests = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3")], "request_id bigint, url string")
    log = fetch_pages(requests, transport=transport, retry_delay_s=0, parallelism=1)
    rows = sorted((r.request_id, r.attempt, r.status) for r in log.collect())
    assert rows == [(1, 1, 503), (1, 2, 503), (1, 3, 200),
                    (2, 1, None), (2, 2, None), (2, 3, None), (2, 4, None),
                    (3, 1, 404), (3, 2, 404), (3, 3, 404), (3, 4, 404)]


def request_table(spark):
    return spark.createDataFrame(
        [(i, "20250101000000", i, 2, f"https://api.example/v1?shard=0&page={i}") for i in range(1, 8)], REQUESTS)


def response_log(spark):
    # Made-up log: request 1 succeeds on try 3, 2 fails on every try, 3 gets
    # an HTML page with status 200, 4 an empty array, 5 a cut-off body,
    # 6 is logged twice, 7 has no response at all.
    rows = [
        (1, 1, 1, 503, None, None), (2, 1, 2, None, None, None), (3, 1, 3, 200, "application/json", '[{"id":"a"},{"id":"b"}]'),
        (4, 2, 1, 500, None, "x"), (5, 2, 2, 502, None, "x"), (6, 2, 3, 429, None, "x"), (7, 2, 4, 504, None, "x"),
        (8, 3, 1, 200, "text/html", "<html>down for maintenance</html>"),
        (9, 4, 1, 200, "application/json", "[]"),
        (10, 5, 1, 200, "application/json", '[{"id":"c","name":"Cut'),
        (11, 6, 1, 200, "application/json", '[\n  {"id": "d", "tags": ["x"]},\n  5\n]'),
        (11, 6, 1, 200, "application/json", '[\n  {"id": "d", "tags": ["x"]},\n  5\n]'),
    ]
    return spark.createDataFrame(rows, LOG)


def test_http_fetch_report(spark):
    out = {r.request_id: (r.attempts, r.status, r.n_records)
           for r in fetchlog.http_fetch_report(request_table(spark), response_log(spark)).collect()}
    assert out == {1: (3, 200, 2), 2: (4, 504, None), 3: (1, 200, None), 4: (1, 200, 0),
                   5: (1, 200, None), 6: (1, 200, 2), 7: (0, None, None)}


def test_failed_requests_with_reasons(spark):
    out = {r.request_id: (r.attempts, r.last_status, r.reason)
           for r in fetchlog.failed_requests(request_table(spark), response_log(spark)).collect()}
    assert out == {2: (4, 504, "status"), 3: (1, 200, "invalid_body"), 5: (1, 200, "invalid_body"),
                   7: (0, None, "no_response")}


def test_connection_failure_is_its_own_reason(spark):
    requests = spark.createDataFrame([(1, "r", 1, 2, "u?shard=0&page=1")], REQUESTS)
    log = spark.createDataFrame([(1, 1, 1, None, None, None)], LOG)
    out = fetchlog.failed_requests(requests, log).collect()
    assert [(r.attempts, r.last_status, r.reason) for r in out] == [(1, None, "connection")]


def test_decode_bodies_positions_and_non_objects(spark):
    decoded = fetchlog.decode_bodies(response_log(spark))
    rows = sorted((r.response_id, r.position, r.id, r.tags) for r in decoded.collect())
    assert rows == [(3, 0, "a", None), (3, 1, "b", None), (11, 0, "d", ["x"]), (11, 1, None, None)]


def test_quarantine_reasons(spark):
    extra = spark.createDataFrame(
        [(20, 8, 1, 200, None, '{"not": "an array"}'), (21, 8, 1, 200, None, "   "), (22, 8, 1, 200, None, None)], LOG)
    q = {r.response_id: (r.reason, r.body_chars)
         for r in fetchlog.quarantined_bodies(response_log(spark).unionByName(extra)).collect()}
    assert q == {8: ("not_json", 33), 10: ("not_json", 22), 20: ("not_array", 19), 21: ("empty", 3),
                 22: ("empty", None)}


def test_page_completeness(spark):
    out = fetchlog.page_completeness(request_table(spark), response_log(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.n_pages, r.n_succeeded, r.n_failed, r.n_records, r.last_full_page, r.first_empty_page) == (
        7, 3, 4, 4, 6, 4)
    # Page 1 has 2 records of 2 (full); page 4 is empty and below page 6.
    assert r.n_short == 1


def test_fetch_to_bronze_lands_accepted_records_and_marks_failed_run(spark, scratch):
    result = fetch_to_bronze(request_table(spark), response_log(spark), f"{scratch}/bronze")
    assert result.failed_runs == ["20250101000000"]
    landed = read_landed(spark, f"{scratch}/bronze", result.stamps)
    got = sorted(((r.request_id, r.page, r.id) for r in landed.collect()), key=repr)
    assert got == sorted([(1, 1, "a"), (1, 1, "b"), (6, 6, None), (6, 6, "d")], key=repr)
    assert sorted(r.request_id for r in result.failures.collect()) == [2, 3, 5, 7]
    status = spark.read.parquet(f"{result.report_path}/runs").first()
    assert (status.n_requests, status.n_failed, status.status) == (7, 4, "failed")


def test_fetch_to_bronze_refuses_an_existing_stamp(spark, scratch):
    fetch_to_bronze(request_table(spark), response_log(spark), f"{scratch}/bronze")
    try:
        fetch_to_bronze(request_table(spark), response_log(spark), f"{scratch}/bronze")
    except FileExistsError:
        return
    raise AssertionError("landing the same run twice must fail")


def test_attempt_stats_counts_copies_once(spark):
    stats = {(r.attempt, r.status): r.n_responses
             for r in fetchlog.attempt_stats(request_table(spark), response_log(spark)).collect()}
    assert stats[(1, 200)] == 4
    assert stats[(2, None)] == 1
    assert sum(stats.values()) == 11
    assert F is not None


def test_status_gate_sides_and_strict_mode(spark):
    accepted, rejected = fetchlog.status_gate(request_table(spark), response_log(spark), strict=False)
    assert sorted(r.request_id for r in accepted.collect()) == [1, 3, 4, 5, 6]
    assert sorted((r.request_id, r.status) for r in rejected.collect()) == [(2, 504), (7, None)]
    with pytest.raises(fetchlog.StatusGateFailed):
        fetchlog.status_gate(request_table(spark), response_log(spark), strict=True)
