"""Bronze, silver and gold on small hand-made snapshots."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kegline.operators.curate import count_by, curate
from kegline.plans.layers import bronze_to_gold, bronze_to_silver, read_gold, read_silver, refresh_layers
from kegline.sources.parquet import write_parquet
from kegline.sources.snapshots import land_snapshot, land_text, scan_snapshots, snapshot_folders

# Three made-up snapshot files, one line each, in the layout of a plain
# fetch-and-dump job: repeats across snapshots, a NULL type, a missing and
# an empty city, case and space variants, a slash and an accent, an empty
# snapshot.
GOLDEN = {
    "snap_20250204000000.json": '[{"name":"Alder","type":"micro","city":"Austin","state":"Texas"},'
    '{"name":"Birch","type":"micro","city":"Austin","state":"Texas"},'
    '{"name":"Cedar","type":"brewpub","city":"Portland","state":"Oregon"},'
    '{"name":"Dogwood","type":"brewpub","city":"Portland","state":"Maine"},'
    '{"name":"Elm","type":"micro","city":null,"state":"Texas"},'
    '{"name":"Fir","type":"large","state":"Ohio"},'
    '{"name":"Ginkgo","type":null,"city":"Austin","state":"Texas"},'
    '{"name":"Hazel","type":"micro","city":"","state":null}]',
    "snap_20250205000000.json": '[{"name":"Alder","type":"micro","city":"Austin","state":"Texas"},'
    '{"name":"Ivy","type":"Micro ","city":" austin","state":"texas"},'
    '{"name":"Juniper","type":"nano","city":"São Paulo/SP","state":"SP","tags":["new"]}]',
    "snap_20250206000000.json": "[]",
}

GOLDEN_GOLD = {
    ("micro", "Austin"): 3, (None, "Austin"): 1, ("brewpub", "Portland"): 2,
    ("Micro ", " austin"): 1, ("micro", ""): 1, ("nano", "São Paulo/SP"): 1,
}


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text + "\n")
    return folder


def golden_bronze(scratch):
    return write_files(os.path.join(scratch, "bronze"), GOLDEN)


def test_golden_scan_schema_and_rows(spark, scratch):
    bronze = scan_snapshots(spark, f"{golden_bronze(scratch)}/snap_*.json")
    assert bronze.count() == 11
    fields = {f.name: f.dataType.simpleString() for f in bronze.schema.fields}
    assert fields == {"snapshot": "string", "city": "string", "name": "string", "state": "string",
                      "tags": "array<string>", "type": "string"}


def test_golden_refresh(spark, scratch):
    silver_root, gold_root = f"{scratch}/silver", f"{scratch}/gold"
    result = refresh_layers(spark, f"{golden_bronze(scratch)}/snap_*.json", silver_root, gold_root, schema=None)
    gold = {(r["type"], r["city"]): r["count"] for r in read_gold(spark, gold_root).collect()}
    assert gold == GOLDEN_GOLD
    silver = read_silver(spark, silver_root)
    assert silver.columns == ["name", "type", "state", "city"]
    assert silver.count() == 9
    assert {r[0] for r in silver.select("city").distinct().collect()} == {
        "Austin", "Portland", " austin", None, "São Paulo/SP"}
    assert result.reconciliation.passed
    assert (result.reconciliation.bronze_rows, result.reconciliation.rejected_rows) == (11, 2)


def test_rerun_gives_same_layers(spark, scratch):
    pattern = f"{golden_bronze(scratch)}/snap_*.json"
    silver_root, gold_root = f"{scratch}/silver", f"{scratch}/gold"
    refresh_layers(spark, pattern, silver_root, gold_root, schema=None)
    first = sorted(map(tuple, read_silver(spark, silver_root).collect()), key=repr)
    refresh_layers(spark, pattern, silver_root, gold_root, schema=None)
    assert sorted(map(tuple, read_silver(spark, silver_root).collect()), key=repr) == first
    assert {(r[0], r[1]): r[2] for r in read_gold(spark, gold_root).collect()} == GOLDEN_GOLD


def test_numeric_looking_cities_stay_distinct(spark, scratch):
    rows = spark.createDataFrame([("a", "micro", "007", "X"), ("b", "micro", "7", "X")],
                                 "name string, type string, city string, state string")
    root = f"{scratch}/silver"
    bronze_to_silver(rows, root)
    assert sorted(r[0] for r in read_silver(spark, root).select("city").collect()) == ["007", "7"]


def test_pattern_matching_nothing_fails(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_snapshots(spark, f"{scratch}/nothing/snapshot=*")


def test_corrupt_file_fails_by_default_and_is_kept_when_permissive(spark, scratch):
    # A made-up snapshot cut off mid-record.
    folder = write_files(f"{scratch}/bronze/snapshot=20250101000000", {"part.json": '[{"name":"A","city":"B"'})
    with pytest.raises(Exception):
        scan_snapshots(spark, f"{scratch}/bronze/snapshot=*").collect()
    kept = scan_snapshots(spark, f"{scratch}/bronze/snapshot=*", mode="PERMISSIVE")
    assert "_corrupt_record" in kept.columns and kept.count() == 1
    assert folder


def test_sink_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([("x",)], "v string")
    write_parquet(df, f"{scratch}/out")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(df, f"{scratch}/out")


def test_landing_refuses_existing_stamp_and_keeps_first(spark, scratch):
    root = f"{scratch}/bronze"
    first = spark.createDataFrame([("a", None)], "name string, city string")
    land_snapshot(first, root, "20250101000000")
    with pytest.raises(FileExistsError):
        land_snapshot(spark.createDataFrame([("b", "c")], "name string, city string"), root, "20250101000000")
    back = scan_snapshots(spark, f"{root}/snapshot=*")
    assert [tuple(r) for r in back.collect()] == [("20250101000000", None, "a")]


def test_all_null_column_survives_landing(spark, scratch):
    root = f"{scratch}/bronze"
    df = spark.createDataFrame([("a", None), ("b", None)], "name string, city string")
    land_snapshot(df, root, "20250101000000")
    back = scan_snapshots(spark, f"{root}/snapshot=*")
    assert "city" in back.columns and back.where(F.col("city").isNull()).count() == 2


def test_gold_sums_to_curated_rows_and_doubles_with_a_repeated_snapshot(spark, scratch):
    bronze = scan_snapshots(spark, f"{golden_bronze(scratch)}/snap_*.json")
    once = count_by(curate(bronze))
    twice = count_by(curate(bronze.unionByName(bronze)))
    assert once.agg(F.sum("count")).first()[0] == 9
    doubled = {(r[0], r[1]): r[2] for r in twice.collect()}
    assert doubled == {k: 2 * v for k, v in GOLDEN_GOLD.items()}


def test_raw_bodies_land_one_line_each(spark, scratch):
    # Made-up bodies, one pretty-printed over several lines.
    bodies = spark.createDataFrame([('[\n  {"id": "a"}\n]',), ("[]",)], "body string")
    stamp = land_text(bodies, f"{scratch}/raw", "20250101000000")
    lines = sorted(r.value for r in spark.read.text(snapshot_folders(spark, f"{scratch}/raw", [stamp])).collect())
    assert lines == ['[   {"id": "a"} ]', "[]"]
    with pytest.raises(FileExistsError):
        land_text(bodies, f"{scratch}/raw", "20250101000000")
