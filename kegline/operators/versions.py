"""Choosing one record per listing.

A listing can appear several times in one snapshot (page overlap) and once
per snapshot over time.  Wherever one record must stand for a listing, the
preferred record is the one with the latest ``updated_at`` (NULL counts as
oldest), then the latest ``landed_at``, then the smallest values of the
remaining fields in table order, NULL first.  This makes every choice
deterministic, so reruns and different partitionings agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.session import stored
from kegline.tables import RECORD_COLUMNS

# Fields that break ties after the two timestamps, in table order.
TIE_COLUMNS = [c for c in RECORD_COLUMNS if c not in ("snapshot", "landed_at", "id", "updated_at")]

# Sorts after every negated number.
_WORST = (1 << 63) - 1


def record_preference(columns: list[str]) -> list[Column]:
    """Sort expressions putting the preferred record first."""
    order = []
    if "updated_at" in columns:
        order.append(F.col("updated_at").desc_nulls_last())
    if "landed_at" in columns:
        order.append(F.col("landed_at").desc_nulls_last())
    order += [F.col(c).asc_nulls_first() for c in TIE_COLUMNS if c in columns]
    return order


def preference_key(columns: list[str]) -> Column:
    """A key whose smallest value is the preferred row of an id: the
    greatest stamp (stamps are %Y%m%d%H%M%S digits), then the latest update
    time (NULL oldest), then the latest landing time, then the smallest
    remaining fields, NULL first."""
    def newest_first(col: Column) -> Column:
        return F.coalesce(-col, F.lit(_WORST))
    parts = [newest_first(F.col("snapshot").try_cast("long")).alias("s"),
             newest_first(F.unix_micros("updated_at")).alias("u"),
             newest_first(F.unix_micros("landed_at")).alias("l")]
    parts += [F.col(c).alias(c) for c in TIE_COLUMNS if c in columns]
    return F.struct(*parts)


def one_row_per(df: DataFrame, keys: list[str], first: list[Column] | None = None) -> DataFrame:
    """Keep the preferred record of every group of ``keys``.

    ``first`` puts extra sort expressions ahead of the record preference,
    e.g. the newest snapshot first.  Planned as a rank-1 window filter, which
    Spark turns into a group limit ahead of the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*(first or []), *record_preference(df.columns))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def appearances(records: DataFrame) -> DataFrame:
    """One preferred record per (snapshot, id): a listing's appearance in a snapshot."""
    return one_row_per(records, ["snapshot", "id"])


def latest_stamp(records: DataFrame) -> str | None:
    """Greatest snapshot stamp (a one-value aggregate over one column)."""
    return records.agg(F.max("snapshot")).first()[0]


def top_stamps(records: DataFrame, n: int) -> list[str]:
    """The ``n`` greatest distinct stamps, newest first (bounded by ``n``)."""
    rows = records.select("snapshot").distinct().orderBy(F.col("snapshot").desc()).limit(n).collect()
    return [r[0] for r in rows]


def snapshot_listings(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """One preferred record per id of one snapshot, by default the latest.

    The stamp becomes a literal filter, so the scan skips other snapshots'
    row groups.
    """
    stamp = stamp if stamp is not None else latest_stamp(records)
    return one_row_per(records.where(F.col("snapshot") == F.lit(stamp)), ["id"])


def latest_per_id(records: DataFrame) -> DataFrame:
    """One record per id: the preferred record of its greatest snapshot.

    Most ids are in the latest snapshot.  Where the others were last listed is
    found from two columns, so whole records are shuffled for one snapshot of
    each id, not for all.
    """
    newest = F.col("snapshot").eqNullSafe(latest_stamp(records))
    ended = stored(records.groupBy("id").agg(F.max("snapshot").alias("snapshot")).where(~newest)
                   .select(F.col("id").alias("_id"), F.col("snapshot").alias("_last")), "ended-listings")
    older = records.where(~newest).join(
        ended, F.col("id").eqNullSafe(F.col("_id")) & F.col("snapshot").eqNullSafe(F.col("_last")), "left_semi")
    return one_row_per(records.where(newest).unionByName(older), ["id"], first=[F.col("snapshot").desc()])


def stamp_index(records: DataFrame) -> DataFrame:
    """Distinct stamps with their 1-based position in time order.

    One row per snapshot, so the table is as small as the number of fetch
    runs; the window runs over that small table only.
    """
    stamps = records.select("snapshot").distinct()
    return stamps.withColumn("stamp_idx", F.row_number().over(Window.orderBy("snapshot")))


# SQL (DuckDB) forms of the same choice, for tests that state results in SQL.
RECORD_ORDER_SQL = ", ".join(
    ["updated_at DESC NULLS LAST", "landed_at DESC NULLS LAST"]
    + [f"{c} ASC NULLS FIRST" for c in TIE_COLUMNS])

LATEST_LISTINGS_SQL = f"""latest_listings AS (
  SELECT * FROM snapshot_records
  WHERE snapshot = (SELECT max(snapshot) FROM snapshot_records)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {RECORD_ORDER_SQL}) = 1)"""

APPEARANCES_SQL = f"""appearances AS (
  SELECT * FROM snapshot_records
  QUALIFY row_number() OVER (PARTITION BY snapshot, id ORDER BY {RECORD_ORDER_SQL}) = 1)"""

LATEST_PER_ID_SQL = f"""latest_per_id AS (
  SELECT * FROM snapshot_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot DESC, {RECORD_ORDER_SQL}) = 1)"""


def std_sql(column: str) -> str:
    """SQL form of ``standardize``."""
    return f"nullif(lower(trim(regexp_replace({column}, '\\s+', ' ', 'g'))), '')"


def std_nfc_sql(column: str) -> str:
    """SQL form of ``standardize_nfc``."""
    return std_sql(f"nfc_normalize({column})")


def decimal_sql(column: str) -> str:
    """SQL form of ``decimal_or_null``."""
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) END")
