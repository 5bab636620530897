"""Physical plans: pruning, pushdown, partial aggregation, no Python."""

from kegline import tables
from kegline.operators import curate, history, profile, reports
from kegline.plans.layers import bronze_to_silver, read_silver
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_line(plan: str) -> str:
    return next(line for line in plan.splitlines() if "FileScan parquet" in line)


def test_latest_counts_read_three_columns_and_push_the_stamp(spark):
    df = reports.latest_snapshot_counts(tables.records(spark, data_dir()))
    scan = scan_line(plan_of(df))
    assert "ReadSchema: struct<snapshot:string,type:string,city:string>" in scan
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot," in scan


def test_gold_counts_aggregate_before_the_shuffle(spark):
    df = curate.count_by(curate.curate(tables.records(spark, data_dir())))
    plan = plan_of(df)
    assert "partial_count(1)" in plan
    assert plan.index("partial_count(1)") > plan.index("Exchange hashpartitioning(type")
    assert "IsNotNull(city)" in scan_line(plan)
    assert "ReadSchema: struct<type:string,city:string>" in scan_line(plan)


def test_city_lookup_prunes_partitions(spark, scratch):
    rows = spark.createDataFrame([("a", "micro", "X", "S"), ("b", "nano", "Y", "S")],
                                 "name string, type string, city string, state string")
    bronze_to_silver(rows, f"{scratch}/silver")
    df = read_silver(spark, f"{scratch}/silver").where("city = 'X'")
    assert "PartitionFilters: [isnotnull(city" in scan_line(plan_of(df))
    assert [r.name for r in df.collect()] == ["a"]


def test_reports_run_without_python(spark):
    records = tables.records(spark, data_dir())
    types = tables.brewery_types(spark, data_dir())
    for df in (reports.standardized_gold(records), reports.type_trend(records), history.current_directory(records),
               profile.validation_flags(records, types), profile.snapshot_counts(records)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_shuffle_for_the_current_directory(spark):
    plan = plan_of(history.current_directory(tables.records(spark, data_dir())))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
