"""Keep silver and gold in step with bronze, one snapshot at a time.

Silver remembers from what each of its snapshots was made.  Where bronze has
a new snapshot, or another one under an old stamp, only that snapshot is
curated again: its rows go into a new silver part, the rows it replaces stop
counting, and gold changes by the difference of their counts.  One manifest
names the parts of silver and the gold that belongs to them, so readers never
see one without the other, and a run that stops has changed nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.operators.curate import count_by, curate
from kegline.plans.ingest import FetchResult, Send, fetch_pending, fetch_to_bronze
from kegline.plans.layers import gold_schema
from kegline.sources.manifest import Manifest, Snapshot, change_manifest, read_manifest
from kegline.sources.parquet import write_parquet
from kegline.sources.snapshots import landed_snapshots, scan_snapshots
from kegline.tables import CURATED_COLUMNS, CURATED_SCHEMA


class ChangedMeanwhile(RuntimeError):
    """Another job has published layers since this one read them."""


@dataclass(frozen=True)
class SyncResult:
    added: list[str]
    replaced: list[str]
    removed: list[str]


def _rows_of(spark: SparkSession, root: str, manifest: Manifest, stamps: Iterable[str], columns: list[str], partition_by: str) -> DataFrame:
    """The silver rows of ``stamps``; a part can hold others that have been replaced."""
    parts = {s: manifest.snapshots[s].folder for s in stamps if manifest.snapshots[s].folder}
    stored = [c for c in columns if c != partition_by]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["snapshot", *stored, "part", partition_by]])
    if not parts:
        return spark.createDataFrame([], schema).select("snapshot", *columns)
    rows = spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/{p}" for p in sorted(set(parts.values()))))
    current = F.concat_ws("/", "part", "snapshot").isin([f"{p.removeprefix('part=')}/{s}" for s, p in parts.items()])
    # An empty value of the partition column is stored like a missing one, which curated rows never have.
    return rows.where(F.col("snapshot").isin(list(parts)) & current).withColumn(
        partition_by, F.coalesce(partition_by, F.lit(""))).select("snapshot", *columns)


def read_synced_silver(spark: SparkSession, root: str, columns: Iterable[str] = CURATED_COLUMNS, partition_by: str = "city") -> DataFrame:
    """Curated rows of every snapshot, with their stamp."""
    manifest = read_manifest(spark, root)
    return _rows_of(spark, root.rstrip("/"), manifest, manifest.snapshots, list(columns), partition_by)


def read_synced_gold(spark: SparkSession, root: str, group_by: Iterable[str] = ("type", "city")) -> DataFrame:
    gold = read_manifest(spark, root).tables.get("gold")
    schema = gold_schema(group_by)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{gold}") if gold else spark.createDataFrame([], schema)


def sync_layers(spark: SparkSession, bronze_root: str, root: str, columns: Iterable[str] = CURATED_COLUMNS,
                partition_by: str = "city", group_by: Iterable[str] = ("type", "city"), schema: T.StructType = CURATED_SCHEMA,
                rebuild: bool = False) -> SyncResult:
    """Bring the layers under ``root`` up to date with the complete snapshots of bronze.

    Rows without a value in ``partition_by`` are rejected.  Snapshots that
    are as they were are neither read nor written; ``rebuild`` does all of
    them again, which also joins the files of many small parts.
    """
    root, columns, group_by = root.rstrip("/"), list(columns), list(group_by)
    bronze = {s: p for s, p in landed_snapshots(spark, bronze_root).items() if p.complete}
    manifest = read_manifest(spark, root)
    known = manifest.snapshots
    fresh = sorted(s for s in bronze if rebuild or s not in known or known[s].origin != bronze[s].origin)
    outdated = [s for s in known if s in fresh or s not in bronze]
    result = SyncResult([s for s in fresh if s not in known], [s for s in fresh if s in known], [s for s in known if s not in bronze])
    if not fresh and not outdated:
        return result

    part, snapshots = f"part={uuid.uuid4().hex}", {s: p for s, p in known.items() if s in bronze}
    changes = _rows_of(spark, root, manifest, outdated, columns, partition_by).withColumn("_n", F.lit(-1))
    if fresh:
        landed = scan_snapshots(spark, f"{bronze_root.rstrip('/')}/snapshot={{{','.join(fresh)}}}", schema=schema)
        write_parquet(curate(landed, ["snapshot", *columns], [partition_by]), f"{root}/{part}", [partition_by])
        written = Manifest(snapshots={s: Snapshot(part, bronze[s].origin) for s in fresh})
        snapshots |= written.snapshots
        changes = changes.unionByName(_rows_of(spark, root, written, fresh, columns, partition_by).withColumn("_n", F.lit(1)))
    before = read_synced_gold(spark, root, group_by).withColumnRenamed("count", "_n")
    gold = before.unionByName(changes.select(*group_by, "_n")).groupBy(*group_by).agg(F.sum("_n").alias("count")).where("count <> 0")
    gold_folder = f"gold={uuid.uuid4().hex}"
    gold.write.parquet(f"{root}/{gold_folder}")

    def publish(newest: Manifest) -> Manifest:
        if newest.version != manifest.version:
            raise ChangedMeanwhile(f"{root} is at version {newest.version}, not {manifest.version}; start again")
        return Manifest(snapshots=snapshots, tables=manifest.tables | {"gold": gold_folder})

    change_manifest(spark, root, publish)
    return result


def correct_snapshots(requests: DataFrame, send: Send, log_root: str, bronze_root: str, layers_root: str, retries: int = 3,
                      retry_delay_s: float = 300.0) -> tuple[FetchResult, SyncResult]:
    """Fetch whole runs again and let them replace their snapshots in all layers.

    A run that still misses a page changes nothing; it is among the result's
    ``failed_runs``.  Started again after a stop, it goes on from its log and
    corrects nothing twice.
    """
    responses = fetch_pending(requests, send, log_root, retries, retry_delay_s)
    fetched = fetch_to_bronze(requests, responses, bronze_root, retries=retries, replace=True, complete_only=True, origin=log_root)
    return fetched, sync_layers(requests.sparkSession, bronze_root, layers_root)
