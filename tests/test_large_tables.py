"""What keeps the work on large tables in proportion to their rows."""

import os
import uuid

from kegline.plans.merge import pending_rows
from kegline.sources.parquet import read_parquet
from kegline.sources.snapshots import land_snapshots, scan_snapshots
from kegline.streaming import layers
from tests.test_streaming import drop_file, rec


def files(folder, suffix):
    """Data files below ``folder``."""
    return [f for _, _, names in os.walk(folder) for f in names if f.startswith("part-") and f.endswith(suffix)]


def tasks_of(spark, run):
    """The most tasks that a stage of ``run()`` has."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "count tasks")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max((tracker.getStageInfo(s).numTasks for s in stages), default=0)


def test_tasks_land_the_rows_they_read_without_a_shuffle(spark, scratch):
    rows = spark.range(0, 120, 1, 3).selectExpr("concat('2025010', id % 2 + 1, '000000') AS snapshot", "cast(id AS string) AS id")
    land_snapshots(rows, f"{scratch}/bronze", shuffle=False)
    assert len(files(f"{scratch}/bronze", ".json")) == 6
    landed = scan_snapshots(spark, f"{scratch}/bronze/snapshot=*").select("snapshot", "id")
    assert sorted(landed.collect()) == sorted(rows.collect())


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    spark.range(150).selectExpr("id", "id AS k").repartition(1).write.partitionBy("k").parquet(f"{scratch}/t")
    found = []
    assert 0 < tasks_of(spark, lambda: found.append(read_parquet(spark, f"{scratch}/t"))) <= 4 * spark.sparkContext.defaultParallelism
    assert found[0].count() == 150


def test_pending_snapshots_are_moved_once_and_keep_one_row_per_id(spark):
    row = {"street": None, "address_2": None, "postal_code": None, "country": None, "longitude": None, "latitude": None,
           "phone": None, "website_url": None, "tags": None}
    records = spark.createDataFrame(
        [{**row, **rec(s, "2025-01-01", i, n, "micro", "T", u)} for s, i, n, u in [
            ("1", "a", "old", "2024-01-01"), ("1", "a", "new", "2024-01-02"), ("1", "b", "b", None), ("2", "a", "a2", None)]],
        "snapshot string, landed_at string, id string, name string, type string, street string, address_2 string, city string, "
        "state string, postal_code string, country string, longitude string, latitude string, phone string, "
        "website_url string, updated_at string, tags array<string>")
    pending = pending_rows(records)
    assert sorted((r.snapshot, r.id, r.name) for r in pending.collect()) == [("1", "a", "new"), ("1", "b", "b"), ("2", "a", "a2")]
    plan = pending._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_window_counts_of_a_batch_fit_one_file(spark, scratch):
    landing, counts, late = (f"{scratch}/{name}" for name in ("landing", "counts", "late"))
    for day in range(1, 7):
        drop_file(landing, f"f{day}.json", [
            rec(f"2025010{day}000000", f"2025-01-0{day}T00:00:05.000000Z", "a", "A", "micro", "T"),
            rec(f"2025010{day}000000", "2025-02-01T00:00:00.000000Z", "b", "B", "micro", "T")])
    for query in layers.stream_late_windows(spark, landing, counts, late, f"{scratch}/ck"):
        query.awaitTermination()
    assert [(r.n_on_time, r.n_late) for r in layers.read_window_counts(spark, counts).collect()] == [(1, 1)] * 6
    assert spark.read.parquet(late).count() == 6 and len(files(counts, ".parquet")) == 1
