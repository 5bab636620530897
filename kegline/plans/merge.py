"""Upserting snapshots into a directory table keyed by id.

Each snapshot is merged once, in stamp order, into a table stored as
committed versions (``kegline.sources.versioned``) whose ids start with the
merged stamp.  The last committed version therefore names the last merged
snapshot: merging an already merged stamp changes nothing, and a run that
stopped resumes from the first unmerged stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.operators.versions import appearances, preference_key
from kegline.session import new_path
from kegline.sources import versioned
from kegline.sources.parquet import read_parquet

DIRECTORY_FIELDS = ["name", "type", "city", "state", "phone"]

DIRECTORY_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in DIRECTORY_FIELDS]
    + [T.StructField("updated_at", T.TimestampType()),
       T.StructField("first_seen", T.StringType()),
       T.StructField("last_seen", T.StringType()),
       T.StructField("deleted", T.BooleanType())])


def last_merged(spark: SparkSession, table_root: str) -> str | None:
    """Stamp of the last snapshot merged into the table, if any."""
    marks = versioned.committed(spark, table_root)
    return marks[-1].split("-")[0] if marks else None


def merge_rows(current: DataFrame, incoming: DataFrame, stamp: str) -> DataFrame:
    """The table after upserting one snapshot's rows, of which an id may have several.

    The incoming values replace the stored ones when the stored update time
    is NULL, or the incoming one is set and not earlier; ids absent from the
    snapshot are marked deleted, and present ones undeleted.

    Both sides are grouped together by id, so each row is shuffled once.
    """
    values = [*DIRECTORY_FIELDS, "updated_at"]
    nothing = F.lit(None)
    stored = F.struct(*values, "first_seen", "last_seen")
    new, key = F.struct(*values), preference_key(incoming.columns)
    old_rows = current.select("id", stored.alias("old"), nothing.alias("new"), nothing.alias("key"))
    new_rows = incoming.select("id", nothing.alias("old"), new.alias("new"), key.alias("key"))
    j = old_rows.unionByName(new_rows).groupBy("id").agg(
        F.first("old", ignorenulls=True).alias("old"), F.min_by("new", "key").alias("new"))
    present = F.col("new").isNotNull()
    replace = present & (F.col("old.updated_at").isNull() | F.coalesce(F.col("new.updated_at") >= F.col("old.updated_at"), F.lit(False)))
    return j.select(
        "id", *[F.when(replace, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in values],
        F.coalesce("old.first_seen", F.lit(stamp)).alias("first_seen"),
        F.when(present, F.lit(stamp)).otherwise(F.col("old.last_seen")).alias("last_seen"),
        (~present).alias("deleted"))


def merge_snapshot(records: DataFrame, table_root: str, stamp: str) -> bool:
    """Merge snapshot ``stamp`` of ``records``; False when already merged."""
    spark = records.sparkSession
    done = last_merged(spark, table_root)
    if done is not None and stamp <= done:
        return False
    current = versioned.read_current(spark, table_root, DIRECTORY_SCHEMA)
    merged = merge_rows(current, records.where(F.col("snapshot") == F.lit(stamp)), stamp)
    vid, path = versioned.new_version(table_root, prefix=stamp)
    # Grouping has already brought each id to one place.
    merged.sortWithinPartitions("id").write.parquet(path)
    versioned.commit(spark, table_root, vid)
    return True


def pending_rows(records: DataFrame) -> DataFrame:
    """The fields that the directory keeps, one row for each snapshot and id.

    Dealing the rows by id serves both this choice and a write by snapshot:
    they are moved once, and sorted once by snapshot and id.
    """
    return appearances(records.repartition("id")).select("id", "landed_at", "updated_at", *DIRECTORY_FIELDS, "snapshot")


def merge_all(records: DataFrame, table_root: str) -> DataFrame:
    """Merge every snapshot not merged yet, in stamp order; returns the table.

    The fields that the directory keeps of these snapshots are first written
    by snapshot, so that each merge reads its own rows only.
    """
    spark = records.sparkSession
    done = last_merged(spark, table_root)
    pending = records if done is None else records.where(F.col("snapshot") > F.lit(done))
    rows = pending_rows(pending)
    path = new_path(spark, "pending-snapshots")
    rows.write.partitionBy("snapshot").parquet(path)
    by_snapshot = read_parquet(spark, path, rows.schema)
    for stamp in sorted(r[0] for r in by_snapshot.select("snapshot").distinct().collect()):
        merge_snapshot(by_snapshot, table_root, stamp)
    return versioned.read_current(spark, table_root, DIRECTORY_SCHEMA)


# The same table in closed form: the kept values are those of the last
# appearance carrying the greatest update time (or of the last appearance
# when no update time is known).
DIRECTORY_MERGE_SQL = """
WITH a AS (SELECT * FROM snapshot_records
  QUALIFY row_number() OVER (PARTITION BY snapshot, id ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST,
    name ASC NULLS FIRST, type ASC NULLS FIRST, street ASC NULLS FIRST, address_2 ASC NULLS FIRST, city ASC NULLS FIRST,
    state ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST,
    latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, tags ASC NULLS FIRST) = 1),
k AS (SELECT *, min(snapshot) OVER (PARTITION BY id) AS first_seen, max(snapshot) OVER (PARTITION BY id) AS last_seen,
             row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, snapshot DESC) AS rn FROM a)
SELECT id, name, type, city, state, phone, updated_at, first_seen, last_seen,
       last_seen <> (SELECT max(snapshot) FROM snapshot_records) AS deleted
FROM k WHERE rn = 1"""
