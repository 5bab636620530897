"""Streams over a few made-up bronze files, stopped and restarted."""

import json
import os

import pytest

from kegline.sources.parquet import setting
from kegline.streaming import directory, layers


def drop_file(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def rec(snapshot, landed, rid, name, typ, city, updated=None):
    return {"snapshot": snapshot, "landed_at": landed, "id": rid, "name": name, "type": typ, "city": city,
            "state": "ST", "updated_at": updated}


FIRST = [rec("20250101000000", "2025-01-01T00:00:05.000000Z", "a", "A", "micro", "Town"),
         rec("20250101000000", "2025-01-01T00:00:05.000000Z", "a", "A", "micro", "Town"),
         rec("20250101000000", "2025-01-01T00:00:05.000000Z", "b", "B", None, None)]
SECOND = [rec("20250102000000", "2025-01-02T00:00:05.000000Z", "a", "A2", "closed", ""),
          rec("20250101000000", "2025-01-03T00:00:00.000000Z", "c", "C", "nano", "Town")]


def test_silver_and_gold_streams_survive_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"
    drop_file(landing, "f1.json", FIRST)
    layers.stream_bronze_to_silver(spark, landing, silver, f"{scratch}/ck1").awaitTermination()
    layers.stream_gold_counts(spark, landing, gold, f"{scratch}/ck2").awaitTermination()
    drop_file(landing, "f2.json", SECOND)
    layers.stream_bronze_to_silver(spark, landing, silver, f"{scratch}/ck1").awaitTermination()
    layers.stream_gold_counts(spark, landing, gold, f"{scratch}/ck2").awaitTermination()
    rows = sorted(tuple(r) for r in layers.read_stream_silver(spark, silver).fillna("<null>").collect())
    assert rows == sorted([("A", "micro", "ST", "Town"), ("A", "micro", "ST", "Town"),
                           ("A2", "closed", "ST", "<null>"), ("C", "nano", "ST", "Town")])
    counts = {(r.type, r.city): r["count"] for r in layers.read_stream_gold(spark, gold).collect()}
    assert counts == {("micro", "Town"): 2, ("closed", ""): 1, ("nano", "Town"): 1}


def test_current_directory_ignores_late_pages_of_older_snapshots(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/directory"
    drop_file(landing, "f1.json", [rec("20250102000000", "2025-01-02T00:00:05.000000Z", "a", "New", "micro", "T")])
    directory.stream_current_directory(spark, landing, table, f"{scratch}/ck").awaitTermination()
    # A late page of the older snapshot arrives after the newer one.
    drop_file(landing, "f2.json", [rec("20250101000000", "2025-01-03T00:00:00.000000Z", "a", "Old", "bar", "T")])
    directory.stream_current_directory(spark, landing, table, f"{scratch}/ck").awaitTermination()
    rows = directory.read_current_directory(spark, table).collect()
    assert [(r.id, r.last_snapshot, r.name) for r in rows] == [("a", "20250102000000", "New")]


def test_versions_are_emitted_once_and_from_their_earliest_row(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/versions"
    drop_file(landing, "f1.json", [rec("20250101000000", "2025-01-01T00:00:07.000000Z", "a", "Second", "micro", "T"),
                                   rec("20250101000000", "2025-01-01T00:00:05.000000Z", "a", "First", "micro", "T")])
    directory.stream_dedupe_versions(spark, landing, out, f"{scratch}/ck").awaitTermination()
    drop_file(landing, "f2.json", [rec("20250102000000", "2025-01-02T00:00:05.000000Z", "a", "Again", "micro", "T"),
                                   rec("20250102000000", "2025-01-02T00:00:05.000000Z", "a", "New", "bar", "T", "2025-01-01T12:00:00.000000Z")])
    directory.stream_dedupe_versions(spark, landing, out, f"{scratch}/ck").awaitTermination()
    assert sorted(r.name for r in directory.read_versions(spark, out).collect()) == ["First", "New"]


def test_a_batch_adds_few_files_to_a_city(spark, scratch):
    for i in range(12):
        drop_file(f"{scratch}/landing", f"f{i}.json", [{**FIRST[0], "city": f"Town {c}"} for c in range(5)] * 20)
    layers.stream_bronze_to_silver(spark, f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ck").awaitTermination()
    files = [f for _, _, names in os.walk(f"{scratch}/silver") for f in names if f.endswith(".parquet")]
    assert len(files) == 5 and layers.read_stream_silver(spark, f"{scratch}/silver").count() == 1200


@pytest.mark.parametrize("start", [directory.stream_dedupe_versions, layers.stream_gold_counts, directory.stream_current_directory])
def test_state_has_few_partitions_for_each_core(spark, scratch, start):
    drop_file(f"{scratch}/landing", "f1.json", FIRST)
    with setting(spark, "spark.sql.shuffle.partitions", "40"):
        start(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    partitions = [name for name in os.listdir(f"{scratch}/ck/state/0") if name.isdigit()]
    assert len(partitions) == 2 * spark.sparkContext.defaultParallelism
