"""The table that record validation writes."""

from pyspark.sql import functions as F

from kegline import jobs, tables
from tests.compare import data_dir, normalized


def test_the_quarantine_holds_invalid_records_whole(spark, scratch):
    folder = data_dir("odd")
    report = jobs.record_validation(spark, folder, f"{scratch}/checked")
    bad = report.where(~F.col("valid")).select("snapshot", "id").distinct()
    kept = spark.read.schema(tables.RECORD_SCHEMA).parquet(f"{scratch}/checked/valid=false")
    assert 0 < kept.count() == report.where(~F.col("valid")).count()
    # Every quarantined row is a record of the table, unchanged, and no invalid one is missing.
    columns = tables.RECORD_COLUMNS
    records = tables.records(spark, folder).select(columns).join(bad, ["snapshot", "id"], "left_semi").select(columns)
    quarantined = set(normalized(kept.select(columns).collect()))
    assert quarantined <= set(normalized(records.collect()))
    assert kept.select("snapshot", "id").distinct().count() == bad.count()
