"""Requests dealt to tasks, hosts and lanes, with made-up hosts and answers."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kegline.sources import http

REQUESTS = "request_id bigint, url string"


def test_many_requests_use_all_tasks(spark):
    requests = spark.createDataFrame([(i, f"http://api.example/?page={i}") for i in range(10_000)], REQUESTS).coalesce(1)
    log = http.fetch_pages(requests, lambda url, timeout: (200, None, url), parallelism=8).withColumn("task", F.spark_partition_id())
    rows = log.select("request_id", "task", "body").collect()
    assert sorted(r.request_id for r in rows) == list(range(10_000)) and all(r.body.endswith(f"={r.request_id}") for r in rows)
    sizes = Counter(r.task for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) < 2 * min(sizes.values())


def test_a_host_gets_no_more_requests_at_once_than_allowed(spark):
    def transport(url, timeout):
        start = time.time_ns()
        time.sleep(0.005)
        return 200, None, f"{start} {time.time_ns()}"

    requests = spark.createDataFrame([(i, f"http://h{i % 2}.example/{i}") for i in range(400)], REQUESTS)
    rows = http.fetch_pages(requests, transport, parallelism=4, per_host=3).collect()
    most = {}
    for host in range(2):
        events = [e for r in rows if r.request_id % 2 == host for e in zip(map(int, r.body.split()), (1, -1), strict=True)]
        at_once = 0
        for _, change in sorted(events):
            at_once += change
            most[host] = max(most.get(host, 0), at_once)
    assert len(rows) == 400 and all(1 < n <= 3 for n in most.values())


def test_a_lost_task_sends_only_what_is_missing(spark, scratch):
    sent, lost = f"{scratch}/sent", f"{scratch}/lost"
    os.makedirs(sent)

    def transport(url, timeout):
        with open(f"{sent}/{url.rsplit('/', 1)[-1]}", "a", encoding="utf-8") as f:
            f.write("x")
        if not os.path.exists(lost) and len(os.listdir(sent)) > 300:
            open(lost, "w").close()
            os._exit(1)  # ends the worker like a lost machine
        time.sleep(0.002)
        return 200, None, "[]"

    requests = spark.createDataFrame([(i, f"http://api.example/{i}") for i in range(600)], REQUESTS)
    job = dict(transport=transport, parallelism=2, per_host=4, journal=f"{scratch}/journal")
    with pytest.raises(Exception, match="crashed|exited"):
        http.fetch_pages(requests, **job).collect()
    before = len(os.listdir(sent))
    rows = http.fetch_pages(requests, **job).collect()
    assert 100 < before < 600 and sorted(r.request_id for r in rows) == list(range(600))
    repeated = sum(os.path.getsize(f"{sent}/{i}") - 1 for i in range(600))
    assert repeated < 2 * (http._NOTED_ROWS + 4)  # what was in flight or not noted yet
