"""Partitioned Parquet writes."""

import os

from pyspark.sql import functions as F

from kegline.plans.layers import dealt_to_files
from kegline.sources.parquet import write_parquet


def test_files_of_few_rows_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(20000).select(F.uuid().alias("name"), (F.col("id") % 40).cast("string").alias("city"))
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    write_parquet(rows, f"{tmp_path}/silver", ["city"])
    files = [f for _, _, names in os.walk(f"{tmp_path}/silver") for f in names if f.startswith("part-")]
    assert len(files) == 40 and len({f[:10] for f in files}) > 1
    assert spark.conf.get(setting) == before and spark.read.parquet(f"{tmp_path}/silver").count() == 20000


def test_one_file_per_city_needs_no_count_of_files(spark, tmp_path):
    spark.range(300).select(F.col("id"), (F.col("id") % 7).alias("city")).write.parquet(f"{tmp_path}/rows")
    silver = spark.read.parquet(f"{tmp_path}/rows")
    plans = {n: dealt_to_files(silver, ["city"], n)._jdf.queryExecution().optimizedPlan().toString() for n in (1, 2)}
    assert "Join" not in plans[1] and "Join" in plans[2]
    assert all(dealt_to_files(silver, ["city"], n).count() == 300 for n in (1, 2))
