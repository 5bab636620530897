"""Answers of the API streamed into silver, gold and the quarantine.  All answers are made up."""

import datetime as dt
import json

import pytest

from kegline.streaming import answers
from kegline.streaming.alerts import LOG_SCHEMA


def page(*cities, kind="micro"):
    return json.dumps([{"id": str(i), "name": "N", "type": kind, "city": c, "state": "S"} for i, c in enumerate(cities)])


def answer(response_id, request_id, second, body, status=200):
    return (response_id, request_id, 1, dt.datetime(2025, 1, 1, 0, 0, second), status, "application/json", body)


@pytest.fixture()
def run(spark, scratch):
    """Deliver some answers, run all queries over what has arrived, and stop them."""
    requests = spark.createDataFrame([(1, "run-a"), (2, "run-a"), (3, "run-b")], "request_id bigint, run_stamp string")
    landing, silver, gold, bad = (f"{scratch}/{name}" for name in ("landing", "silver", "gold", "bad"))

    def deliver(*rows):
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(landing)
        answers.stream_answers_to_silver(spark, landing, requests, silver, f"{scratch}/c1").awaitTermination()
        answers.stream_silver_to_gold(spark, silver, gold, f"{scratch}/c2").awaitTermination()
        answers.stream_bad_pages(spark, landing, bad, f"{scratch}/c3").awaitTermination()
        gold_counts = {(r.run_stamp, r.type, r.city): r["count"] for r in answers.read_run_gold(spark, gold).collect()}
        assert sum(gold_counts.values()) == answers.read_run_silver(spark, silver).count()
        return gold_counts, sorted((r.response_id, r.reason) for r in answers.read_bad_pages(spark, bad).collect())
    return deliver


def test_first_page_of_a_request_counts_across_restarts(run):
    # Two pages at one time: the smaller response id counts, wherever it stands in the file.
    gold, _ = run(answer(12, 1, 5, page("Late")), answer(11, 1, 5, page("Town", "Town", None, "")), answer(13, 1, 6, page("Later")))
    assert gold == {("run-a", "micro", "Town"): 2, ("run-a", "micro", ""): 1}
    # The same answer logged again, a later page, another request and an unknown one.
    gold, _ = run(answer(11, 1, 5, page("Town", "Town", None, "")), answer(14, 1, 9, page("Later")),
                  answer(15, 2, 9, page("Town", kind=None)), answer(16, 99, 9, page("Nowhere")))
    assert gold == {("run-a", "micro", "Town"): 2, ("run-a", "micro", ""): 1, ("run-a", None, "Town"): 1}
    # Counts already published grow with a later page.
    gold, _ = run(answer(17, 3, 10, page("Town")))
    assert gold[("run-b", "micro", "Town")] == 1 and len(gold) == 4


def test_bad_pages_are_kept_once_and_leave_room_for_a_good_one(run):
    cut = page("Town")[:-3]
    gold, bad = run(answer(1, 1, 1, cut), answer(2, 2, 1, page("Town") + " x"), answer(3, 3, 1, None), answer(4, 3, 2, "{}"),
                    answer(5, 3, 3, page("Town"), status=500))
    assert gold == {} and bad == [(1, "not_json"), (2, "not_json"), (3, "empty"), (4, "not_array")]
    gold, bad = run(answer(1, 1, 1, cut), answer(6, 1, 4, "[\n" + page("Town")[1:-1] + "\n]"))
    assert gold == {("run-a", "micro", "Town"): 1} and len(bad) == 4
