"""Versioned publishing, the per-snapshot merge and compaction."""

import datetime as dt

from pyspark.sql import functions as F

from kegline.plans.layers import compact_silver, files_per_partition, read_silver
from kegline.plans.merge import DIRECTORY_SCHEMA, last_merged, merge_all, merge_snapshot
from kegline.sources import versioned
from kegline.tables import RECORD_SCHEMA


def records(spark, rows):
    """Bronze records from (snapshot, id, name, type, updated_at day) tuples."""
    full = []
    for snap, rid, name, typ, day in rows:
        upd = None if day is None else dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
        landed = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
        full.append((snap, landed, rid, name, typ, None, None, "Town", "ST", None, None, None, None, None, None,
                     upd, None))
    return spark.createDataFrame(full, RECORD_SCHEMA)


def test_unmarked_versions_stay_invisible(spark, scratch):
    root = f"{scratch}/table"
    df = spark.createDataFrame([(1,)], "x int")
    first = versioned.publish(spark, root, lambda p: df.write.parquet(p))
    vid, path = versioned.new_version(root)
    spark.createDataFrame([(2,)], "x int").write.parquet(path)
    assert versioned.current_path(spark, root) == first
    versioned.commit(spark, root, vid)
    assert versioned.current_path(spark, root) == path


def test_merge_rules_reapply_and_resume(spark, scratch):
    rows = records(spark, [
        ("s1", "a", "A1", "micro", 5), ("s1", "b", "B1", "nano", None), ("s1", "c", "C1", "bar", 3),
        ("s2", "a", "A-old", "micro", 4), ("s2", "b", "B2", "nano", None),
        ("s3", "a", "A3", "closed", 5), ("s3", "c", "C3", "bar", None),
    ])
    root = f"{scratch}/directory"
    assert merge_snapshot(rows, root, "s1")
    assert merge_snapshot(rows, root, "s2")
    assert not merge_snapshot(rows, root, "s1")  # already merged: no-op
    assert last_merged(spark, root) == "s2"
    table = {r.id: r for r in merge_all(rows, root).collect()}  # resumes with s3
    assert last_merged(spark, root) == "s3"
    # a: s2 is older than stored, s3 is equal and newer in time: taken.
    assert (table["a"].name, table["a"].type, table["a"].deleted) == ("A3", "closed", False)
    # b: stored update time is NULL, so s2 replaced it; absent from s3.
    assert (table["b"].name, table["b"].deleted, table["b"].last_seen) == ("B2", True, "s2")
    # c: incoming NULL update time never replaces a known one.
    assert (table["c"].name, table["c"].first_seen, table["c"].last_seen) == ("C1", "s1", "s3")
    assert merge_all(rows, root).schema == DIRECTORY_SCHEMA


def test_compaction_keeps_rows_and_limits_files(spark, scratch):
    rows = spark.createDataFrame(
        [(f"n{i}", "micro", ["A", "B", "", "007"][i % 4], "S") for i in range(200)],
        "name string, type string, city string, state string")
    root = f"{scratch}/silver"
    versioned.publish(spark, root, lambda p: rows.repartition(10).write.partitionBy("city").parquet(p))
    before = sorted(map(tuple, read_silver(spark, root).collect()), key=repr)
    compact_silver(spark, root, files_per_city=1)
    after = sorted(map(tuple, read_silver(spark, root).collect()), key=repr)
    assert before == after
    files = files_per_partition(spark, versioned.current_path(spark, root)).agg(F.max("n_files")).first()[0]
    assert files == 1
