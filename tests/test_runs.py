"""Incremental refresh and the daily run on made-up inputs."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from kegline.plans import incremental
from kegline.plans.ingest import scheduled_run
from kegline.plans.layers import read_gold, refresh_layers
from kegline.sources import versioned
from kegline.sources.snapshots import land_snapshot
from kegline.tables import CURATED_SCHEMA


def drop(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def row(name, typ, city):
    return {"name": name, "type": typ, "city": city, "state": "ST"}


def gold_of(rows):
    return {(r["type"], r["city"]): r["count"] for r in rows}


def test_incremental_refresh_resumes_after_a_stop(spark, scratch, monkeypatch):
    bronze, silver, gold, checkpoint = (f"{scratch}/{n}" for n in ("bronze", "silver", "gold", "checkpoint"))
    refresh = (spark, f"{bronze}/*.json", silver, gold, checkpoint)
    drop(bronze, "f1.json", [row("A", "micro", "X"), row("A", "micro", "X"), row("B", None, None)])
    incremental.refresh_new_files(*refresh)
    drop(bronze, "f2.json", [row("C", "nano", ""), row("D", "micro", "X")])
    with monkeypatch.context() as m:
        m.setattr(incremental, "count_by", None)  # stops after the silver rows, before gold
        with pytest.raises(StreamingQueryException):
            incremental.refresh_new_files(*refresh)
    assert gold_of(incremental.read_gold(spark, gold).collect()) == {("micro", "X"): 2}
    incremental.refresh_new_files(*refresh)
    incremental.refresh_new_files(*refresh)
    assert gold_of(incremental.read_gold(spark, gold).collect()) == {("micro", "X"): 3, ("nano", ""): 1}
    assert incremental.read_silver(spark, silver).count() == 4
    # A file that was made long before the others and arrives late counts too.
    drop(bronze, "f3.json", [row("E", "micro", "X")])
    os.utime(os.path.join(bronze, "f3.json"), (1_000_000_000, 1_000_000_000))
    incremental.refresh_new_files(*refresh)
    assert gold_of(incremental.read_gold(spark, gold).collect())["micro", "X"] == 4


REQUESTS = "request_id bigint, run_stamp string, page int, per_page int, url string"
LOG = "response_id bigint, request_id bigint, attempt int, status int, content_type string, body string"


def layers_with_history(spark, scratch):
    bronze, silver, gold = f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/gold"
    earlier = spark.createDataFrame([("Old", "micro", "X", "ST")], CURATED_SCHEMA)
    land_snapshot(earlier, bronze, "20250101000000")
    refresh_layers(spark, f"{bronze}/snapshot=*", silver, gold, schema=CURATED_SCHEMA)
    return bronze, silver, gold


def test_successful_run_refreshes_the_layers(spark, scratch):
    bronze, silver, gold = layers_with_history(spark, scratch)
    requests = spark.createDataFrame([(1, "20250102000000", 1, 50, "u?shard=0&page=1")], REQUESTS)
    # Made-up answer: a 503, then one record.
    log = spark.createDataFrame([(1, 1, 1, 503, None, None),
                                 (2, 1, 2, 200, None, '[{"name":"New","type":"nano","city":"Y","state":"ST"}]')], LOG)
    result = scheduled_run(requests, log, bronze, silver, gold)
    assert result.alert is None and result.refreshed is not None
    assert gold_of(read_gold(spark, gold).collect()) == {("micro", "X"): 1, ("nano", "Y"): 1}


def test_failed_run_alerts_and_keeps_the_layers(spark, scratch):
    bronze, silver, gold = layers_with_history(spark, scratch)
    before = versioned.current_path(spark, gold)
    requests = spark.createDataFrame([(1, "20250102000000", 1, 50, "u?shard=0&page=1"),
                                      (2, "20250102000000", 2, 50, "u?shard=0&page=2")], REQUESTS)
    log = spark.createDataFrame([(1, 1, 1, 200, None, '[{"name":"New","type":"nano","city":"Y"}]'),
                                 (2, 2, 1, 200, "text/html", "<html>maintenance</html>")], LOG)
    alerts = []
    result = scheduled_run(requests, log, bronze, silver, gold, alert=alerts.append)
    assert result.refreshed is None and "1 page request(s)" in alerts[0]
    listed = alerts[0].split("listed in ")[1].split(";")[0]
    assert [r.request_id for r in spark.read.parquet(listed).collect()] == [2]
    assert versioned.current_path(spark, gold) == before
    assert gold_of(read_gold(spark, gold).collect()) == {("micro", "X"): 1}


def test_silver_file_stats_cover_every_row(spark, scratch):
    from pyspark.sql import functions as F
    from kegline.plans.layers import bronze_to_silver, silver_file_stats
    rows = spark.createDataFrame([(f"n{i}", "micro", ["A", "B", ""][i % 3], "S") for i in range(30)],
                                 "name string, type string, city string, state string")
    bronze_to_silver(rows.repartition(3), f"{scratch}/silver")
    stats = silver_file_stats(spark, f"{scratch}/silver")
    total = stats.agg(F.sum("n_rows"), F.min("n_files"), F.min("n_bytes")).first()
    assert total[0] == 30 and total[1] >= 1 and total[2] > 0
    assert {r[0] for r in stats.select("city").collect()} == {"A", "B", None}
