"""The bronze, silver and gold layers.

* bronze: JSON snapshots as landed (see ``kegline.sources.snapshots``);
* silver: curated rows (name, type, city, state with a city) as Parquet
  partitioned by location;
* gold: rows per (type, location) as unpartitioned Parquet.

Silver and gold are published as versions (``kegline.sources.versioned``),
so a refresh replaces a layer in full and a stopped refresh leaves nothing
half written in view.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.operators.curate import cast_columns, count_by, curate, standardize_columns
from kegline.operators.quality import (
    QualityCheckFailed, Reconciliation, bronze_totals, differing_rows, reconcile, require_equal_rows, require_reconciled,
)
from kegline.sources import versioned
from kegline.sources.parquet import read_parquet, spread_over_cores, write_parquet
from kegline.sources.snapshots import scan_snapshots
from kegline.tables import CURATED_COLUMNS, RECORD_SCHEMA


def layer_schema(columns: Iterable[str], partition_by: Iterable[str] = (),
                 casts: Mapping[str, str] | None = None) -> T.StructType:
    """Schema of a layer as read back: partition columns come last, all are text but for ``casts``."""
    keys = list(partition_by)
    ordered = [c for c in columns if c not in keys] + keys
    return T.StructType([T.StructField(c, T.DataType.fromDDL((casts or {}).get(c, "string"))) for c in ordered])


def gold_schema(group_by: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in group_by]
                        + [T.StructField("count", T.LongType())])


def write_silver(curated: DataFrame, path: str, partition_by: Iterable[str] = ("city",)) -> None:
    write_parquet(curated, path, partition_by, mode="errorifexists")


def read_silver(spark: SparkSession, silver_root: str, columns: Iterable[str] = CURATED_COLUMNS,
                partition_by: Iterable[str] = ("city",), casts: Mapping[str, str] | None = None) -> DataFrame:
    """Current silver with an explicit schema (no partition type
    inference; an empty partition value reads back as NULL)."""
    return versioned.read_current(spark, silver_root, layer_schema(columns, partition_by, casts))


def read_gold(spark: SparkSession, gold_root: str, group_by: Iterable[str] = ("type", "city")) -> DataFrame:
    return versioned.read_current(spark, gold_root, gold_schema(group_by))


def bronze_to_silver(curated: DataFrame, silver_root: str, partition_by: Iterable[str] = ("city",)) -> str:
    """Publish curated rows as a new silver version; returns its path."""
    return versioned.publish(curated.sparkSession, silver_root,
                             lambda path: write_silver(curated, path, partition_by))


def bronze_to_gold(curated: DataFrame, gold_root: str, group_by: Iterable[str] = ("type", "city")) -> str:
    """Publish row counts per group as a new unpartitioned gold version."""
    gold = count_by(curated, group_by)
    return versioned.publish(curated.sparkSession, gold_root,
                             lambda path: gold.write.mode("errorifexists").parquet(path))


@dataclass(frozen=True)
class RefreshResult:
    silver_path: str
    gold_path: str
    reconciliation: Reconciliation


def refresh_layers(spark: SparkSession, bronze_pattern: str, silver_root: str, gold_root: str,
                   columns: Iterable[str] = CURATED_COLUMNS, required: Iterable[str] = ("city",),
                   partition_by: Iterable[str] = ("city",), group_by: Iterable[str] = ("type", "city"),
                   schema: T.StructType | None = RECORD_SCHEMA, minimum: int = 1,
                   casts: Mapping[str, str] | None = None, standardized: Iterable[str] = (),
                   audit: bool = False) -> RefreshResult:
    """Rebuild silver and gold from every complete bronze snapshot, rerunnably.

    Columns named in ``casts`` are converted and those in ``standardized``
    cleaned first, so silver, gold and the required columns follow from the
    cleaned values.  With ``audit`` the written silver is compared with bronze
    row by row, at the cost of another scan, before anything is published.

    1. One scan of bronze feeds the silver write; the bronze and rejected
       row counts are observed during that same scan.
    2. Gate: with fewer than ``minimum`` curated rows the job fails before
       anything is published, so earlier silver and gold stay current.
    3. Gold is counted from the silver files just written (only the
       non-partition key columns are read).  Silver loses the difference
       between an empty and a NULL partition value, but required columns
       are never NULL, so an empty value is restored as ''.  Keys that may
       be NULL are counted from bronze instead.
    4. Both versions are committed in one step, then the layers are reconciled from
       storage; a mismatch fails the job.
    """
    columns, required = list(columns), list(required)
    partition_by, group_by = list(partition_by), list(group_by)
    bronze = standardize_columns(cast_columns(scan_snapshots(spark, bronze_pattern, schema=schema, complete_only=True), casts or {}), standardized)
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    obs = Observation("bronze")
    observed = bronze.observe(obs, F.count(F.lit(1)).alias("bronze_rows"),
                              F.count(F.when(missing, F.lit(1))).alias("rejected_rows"))
    curated = curate(observed, columns, required)

    silver_vid, silver_path = versioned.new_version(silver_root)
    write_silver(curated, silver_path, partition_by)
    try:
        stats = obs.get
        bronze_rows, rejected_rows = int(stats["bronze_rows"]), int(stats["rejected_rows"])
    except Exception:
        # No metrics reach the driver when the write had nothing to observe;
        # count with one scan instead.
        bronze_rows, rejected_rows = bronze_totals(bronze, required)
    if bronze_rows - rejected_rows < minimum:
        raise QualityCheckFailed(
            f"{bronze_rows - rejected_rows} curated rows, at least {minimum} required; nothing published")

    if set(partition_by) <= set(required):
        written = read_parquet(spark, silver_path, layer_schema(columns, partition_by, casts))
        source = written.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in partition_by})
    else:
        source = curate(bronze, columns, required)
    if audit:
        written = read_parquet(spark, silver_path, layer_schema(columns, partition_by, casts))
        require_equal_rows(differing_rows(curate(bronze, columns, required), written, partition_by[0], columns))
    gold_vid, gold_path = versioned.new_version(gold_root)
    count_by(source, group_by).write.mode("errorifexists").parquet(gold_path)

    versioned.commit_together(spark, (silver_root, silver_vid), (gold_root, gold_vid))
    result = reconcile(bronze_rows, rejected_rows, read_silver(spark, silver_root, columns, partition_by, casts),
                       read_gold(spark, gold_root, group_by))
    require_reconciled(result)
    return RefreshResult(silver_path, gold_path, result)


# Silver as read back: curated rows with the partition column last; an empty
# city partition reads back as NULL.
SILVER_SQL = """
SELECT name, type, state, nullif(city, '') AS city FROM snapshot_records WHERE city IS NOT NULL"""


def dealt_to_files(silver: DataFrame, keys: list[str], files_per_city: int) -> DataFrame:
    """Silver rows with those of each future file in one place.

    Partitions keep their number of files if it is lower, which takes another
    look at all files to count them, unless one file is wanted anyway.
    """
    if files_per_city == 1:
        return silver.repartition(*keys)
    files_before = (silver.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_metadata.file_path").alias("_f"))
                    .groupBy(*[f"_k_{k}" for k in keys]).agg(F.count_distinct("_f").alias("_files")))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    salted = silver.join(files_before, cond, "left").drop(*[f"_k_{k}" for k in keys])
    buckets = F.least(F.lit(files_per_city), F.coalesce(F.col("_files"), F.lit(1)))
    salted = salted.withColumn("_bucket", F.pmod(F.xxhash64(*silver.columns), buckets))
    return salted.repartition(*keys, "_bucket").drop("_files", "_bucket")


def compact_silver(spark: SparkSession, silver_root: str, files_per_city: int = 1,
                   columns: Iterable[str] = CURATED_COLUMNS, partition_by: Iterable[str] = ("city",)) -> str:
    """Rewrite current silver so each partition has at most
    ``files_per_city`` files (and never more than it had), as a new
    version committed only when complete; readers never see a half
    compacted silver.  Rows are unchanged."""
    keys = list(partition_by)
    current = versioned.current_path(spark, silver_root)
    if current is None:
        raise FileNotFoundError(f"no silver at {silver_root}")
    out = dealt_to_files(read_parquet(spark, current, layer_schema(columns, keys)), keys, files_per_city)
    with spread_over_cores(spark):
        return versioned.publish(spark, silver_root,
                                 lambda path: out.write.mode("errorifexists").partitionBy(*keys).parquet(path))


def files_per_partition(spark: SparkSession, path: str, partition_by: Iterable[str] = ("city",)) -> DataFrame:
    """Data files per partition of a written silver version."""
    keys = list(partition_by)
    df = read_parquet(spark, path, layer_schema(CURATED_COLUMNS, keys))
    return (df.select(*keys, F.col("_metadata.file_path").alias("_f"))
            .groupBy(*keys).agg(F.count_distinct("_f").alias("n_files")))


def silver_file_stats(spark: SparkSession, silver_root: str, partition_by: Iterable[str] = ("city",)) -> DataFrame:
    """Files, rows and bytes per partition of the current silver, to decide
    when compaction is due.  Reads only file metadata columns and the
    partition values, never the row contents."""
    keys = list(partition_by)
    current = versioned.current_path(spark, silver_root)
    if current is None:
        raise FileNotFoundError(f"no silver at {silver_root}")
    df = read_parquet(spark, current, layer_schema(CURATED_COLUMNS, keys))
    per_file = (df.select(*keys, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_b"))
                .groupBy(*keys, "_f").agg(F.count(F.lit(1)).alias("_n"), F.max("_b").alias("_b")))
    return per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("_n").alias("n_rows"), F.sum("_b").alias("n_bytes"))
