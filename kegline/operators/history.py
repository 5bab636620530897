"""How listings change over snapshots.

All of these work on *appearances*: one preferred record per (snapshot,
id).  Per-id windows hold one row per snapshot of that id, so their size
is bounded by the number of fetch runs, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.parse import stamp_to_timestamp
from kegline.functions.text import standardize
from kegline.operators.versions import (
    APPEARANCES_SQL, LATEST_LISTINGS_SQL, RECORD_ORDER_SQL, appearances, latest_stamp,
    snapshot_listings, stamp_index, std_sql, one_row_per,
)
from kegline.tables import VERSION_COLUMNS


DIRECTORY_COLUMNS = ["name", "type", "street", "city", "state", "postal_code", "country",
                     "longitude", "latitude", "phone", "website_url", "updated_at"]


def _differs(columns: list[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def current_directory(records: DataFrame) -> DataFrame:
    """One row per id: its first and last snapshot, whether the latest
    snapshot still lists it, and its preferred record of the last snapshot."""
    newest = latest_stamp(records)
    w_id = Window.partitionBy("id")
    with_first = records.withColumn("first_snapshot", F.min("snapshot").over(w_id))
    rows = one_row_per(with_first, ["id"], first=[F.col("snapshot").desc()])
    return rows.select(
        "id", "first_snapshot", F.col("snapshot").alias("last_snapshot"),
        (F.col("snapshot") == F.lit(newest)).alias("listed"), *DIRECTORY_COLUMNS)


CURRENT_DIRECTORY_SQL = f"""
WITH p AS (SELECT *, min(snapshot) OVER (PARTITION BY id) AS first_snapshot,
                  row_number() OVER (PARTITION BY id ORDER BY snapshot DESC, {RECORD_ORDER_SQL}) AS rn
           FROM snapshot_records)
SELECT id, first_snapshot, snapshot AS last_snapshot,
       snapshot = (SELECT max(snapshot) FROM snapshot_records) AS listed,
       {", ".join(DIRECTORY_COLUMNS)}
FROM p WHERE rn = 1"""


def first_last_seen(records: DataFrame) -> DataFrame:
    """Per id: first and last stamp, stamps listed, rows, and the stamps of
    the table it skipped between its first and last one."""
    per = records.groupBy("id").agg(
        F.min("snapshot").alias("first_snapshot"), F.max("snapshot").alias("last_snapshot"),
        F.count_distinct("snapshot").cast("int").alias("n_snapshots"), F.count(F.lit(1)).alias("n_rows"))
    idx = stamp_index(records)
    first = idx.select(F.col("snapshot").alias("first_snapshot"), F.col("stamp_idx").alias("_fi"))
    last = idx.select(F.col("snapshot").alias("last_snapshot"), F.col("stamp_idx").alias("_li"))
    joined = per.join(first, "first_snapshot").join(last, "last_snapshot")
    gaps = (F.col("_li") - F.col("_fi") + 1 - F.col("n_snapshots")).cast("int")
    return joined.select("id", "first_snapshot", "last_snapshot", "n_snapshots", "n_rows", gaps.alias("n_gaps"))


FIRST_LAST_SEEN_SQL = """
WITH s AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS idx FROM (SELECT DISTINCT snapshot FROM snapshot_records)),
i AS (SELECT id, min(snapshot) AS f, max(snapshot) AS l, count(DISTINCT snapshot) AS n, count(*) AS n_rows
      FROM snapshot_records GROUP BY id)
SELECT id, f AS first_snapshot, l AS last_snapshot, CAST(n AS INTEGER) AS n_snapshots, n_rows,
       CAST(sl.idx - sf.idx + 1 - n AS INTEGER) AS n_gaps
FROM i JOIN s sf ON sf.snapshot = i.f JOIN s sl ON sl.snapshot = i.l"""


def listing_churn(records: DataFrame) -> DataFrame:
    """Per stamp: listings listed, newly added, returning after an absence,
    and removed since the previous stamp.

    Each (id, stamp) presence contributes to its own stamp and, when the id
    is missing from the next stamp, a removal to that next stamp; one
    aggregation sums all contributions.
    """
    idx = stamp_index(records)
    present = records.select("snapshot", "id").distinct().join(idx, "snapshot")
    w = Window.partitionBy("id").orderBy("stamp_idx")
    prev, nxt = F.lag("stamp_idx").over(w), F.lead("stamp_idx").over(w)
    marked = present.select("id", "stamp_idx", prev.alias("_prev"), nxt.alias("_next"))
    here = F.struct(F.col("stamp_idx").alias("i"), F.lit(1).alias("listed"),
                    F.col("_prev").isNull().cast("int").alias("added"),
                    F.coalesce(F.col("_prev") < F.col("stamp_idx") - 1, F.lit(False)).cast("int").alias("returned"),
                    F.lit(0).alias("removed"))
    gone = F.col("_next").isNull() | (F.col("_next") > F.col("stamp_idx") + 1)
    after = F.struct((F.col("stamp_idx") + 1).alias("i"), F.lit(0).alias("listed"), F.lit(0).alias("added"),
                     F.lit(0).alias("returned"), gone.cast("int").alias("removed"))
    parts = marked.select(F.explode(F.array(here, after)).alias("e")).select("e.*")
    sums = parts.groupBy(F.col("i").alias("stamp_idx")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("listed", "added", "returned", "removed")])
    out = idx.join(sums, "stamp_idx", "left")
    return out.select("snapshot",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("listed", "added", "returned", "removed")])


LISTING_CHURN_SQL = """
WITH s AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS idx FROM (SELECT DISTINCT snapshot FROM snapshot_records)),
p AS (SELECT DISTINCT r.id, s.idx FROM snapshot_records r JOIN s USING (snapshot)),
m AS (SELECT id, idx, lag(idx) OVER (PARTITION BY id ORDER BY idx) AS prev,
             lead(idx) OVER (PARTITION BY id ORDER BY idx) AS nxt FROM p),
a AS (SELECT idx, count(*) AS listed, count(*) FILTER (WHERE prev IS NULL) AS added,
             count(*) FILTER (WHERE prev < idx - 1) AS returned FROM m GROUP BY idx),
r AS (SELECT idx + 1 AS idx, count(*) AS removed FROM m WHERE nxt IS NULL OR nxt > idx + 1 GROUP BY idx + 1)
SELECT s.snapshot, coalesce(a.listed, 0) AS listed, coalesce(a.added, 0) AS added,
       coalesce(a.returned, 0) AS returned, coalesce(r.removed, 0) AS removed
FROM s LEFT JOIN a USING (idx) LEFT JOIN r USING (idx)"""


def _with_previous(records: DataFrame, columns: list[str]) -> DataFrame:
    w = Window.partitionBy("id").orderBy("snapshot")
    app = appearances(records)
    return app.select("*", F.lag("snapshot").over(w).alias("_prev_snapshot"),
                      *[F.lag(c).over(w).alias(f"_prev_{c}") for c in columns])


def type_transitions(records: DataFrame) -> DataFrame:
    """Counts of moves between types over consecutive appearances of an id."""
    app = _with_previous(records, ["type"])
    moves = app.where(F.col("_prev_snapshot").isNotNull() & ~F.col("type").eqNullSafe(F.col("_prev_type")))
    return (moves.groupBy(F.col("_prev_type").alias("from_type"), F.col("type").alias("to_type"))
            .agg(F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("id").alias("n_listings")))


TYPE_TRANSITIONS_SQL = f"""
WITH {APPEARANCES_SQL},
m AS (SELECT id, type, lag(type) OVER w AS prev_type, lag(snapshot) OVER w AS prev_snapshot
      FROM appearances WINDOW w AS (PARTITION BY id ORDER BY snapshot))
SELECT prev_type AS from_type, type AS to_type, count(*) AS n_transitions, count(DISTINCT id) AS n_listings
FROM m WHERE prev_snapshot IS NOT NULL AND type IS DISTINCT FROM prev_type GROUP BY 1, 2"""


def closures(records: DataFrame) -> DataFrame:
    """Appearances whose type turned 'closed', with the previous type."""
    app = _with_previous(records, ["type"])
    closing = app.where(F.col("_prev_snapshot").isNotNull() & (F.col("type") == "closed")
                        & ~F.col("_prev_type").eqNullSafe(F.lit("closed")))
    return closing.select("snapshot", "id", F.col("_prev_type").alias("previous_type"), "name", "city", "state")


CLOSURES_SQL = f"""
WITH {APPEARANCES_SQL},
m AS (SELECT *, lag(type) OVER w AS previous_type, lag(snapshot) OVER w AS prev_snapshot
      FROM appearances WINDOW w AS (PARTITION BY id ORDER BY snapshot))
SELECT snapshot, id, previous_type, name, city, state FROM m
WHERE prev_snapshot IS NOT NULL AND type = 'closed' AND previous_type IS DISTINCT FROM 'closed'"""


def closure_survival(records: DataFrame) -> DataFrame:
    """(type, days, n_at_risk, n_closed, survival): the Kaplan-Meier estimate of
    how long listings stay open, by the cleaned type they start with.

    A listing is followed from its first snapshot in which it isn't closed to
    its first closed one after that.  One that never closes counts as at risk
    up to its last snapshot, which says that it lasted at least so long.
    """
    seen = appearances(records).groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct("snapshot", standardize("type").alias("type")))).alias("seen"))  # one entry per snapshot at most
    opened = F.get(F.filter("seen", lambda x: ~x["type"].eqNullSafe("closed")), F.lit(0))
    closed = F.get(F.filter("seen", lambda x: x["type"].eqNullSafe("closed") & (x["snapshot"] > F.col("opened.snapshot"))), F.lit(0))
    lives = seen.withColumn("opened", opened).where("opened IS NOT NULL").withColumn("closed", closed["snapshot"])
    end = F.to_date(stamp_to_timestamp(F.coalesce("closed", F.element_at("seen", -1)["snapshot"])))
    days = F.datediff(end, F.to_date(stamp_to_timestamp("opened.snapshot")))
    spans = lives.select("opened.type", days.alias("days"), "closed").groupBy("type", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count("closed").alias("n_closed"))
    longer = Window.partitionBy("type").orderBy(F.desc("days"))
    so_far = Window.partitionBy("type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = spans.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_closed > 0")
    return at_risk.select("type", "days", "n_at_risk", "n_closed", F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(so_far).alias("survival"))


CLOSURE_SURVIVAL_SQL = f"""
WITH {APPEARANCES_SQL},
a AS (SELECT id, snapshot, {std_sql('type')} AS type, CAST(strptime(snapshot, '%Y%m%d%H%M%S') AS DATE) AS day FROM appearances),
o AS (SELECT * FROM a WHERE type IS DISTINCT FROM 'closed' QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot) = 1),
l AS (SELECT o.type, min(a.day) FILTER (WHERE a.type = 'closed' AND a.snapshot > o.snapshot) AS closed, max(a.day) AS last, o.day
      FROM o JOIN a USING (id) GROUP BY o.id, o.type, o.day),
d AS (SELECT type, date_diff('day', day, coalesce(closed, last)) AS days, closed IS NOT NULL AS closed FROM l),
g AS (SELECT type, days, count(*) AS n, count(*) FILTER (WHERE closed) AS n_closed FROM d GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY type ORDER BY days DESC) AS n_at_risk FROM g)
SELECT type, CAST(days AS INTEGER) AS days, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_closed,
       product(1 - n_closed / n_at_risk) OVER (PARTITION BY type ORDER BY days) AS survival
FROM r WHERE n_closed > 0"""


def stale_listings(records: DataFrame, days: int = 365, stamp: str | None = None) -> DataFrame:
    """Listings of the latest snapshot not updated for more than ``days``."""
    stamp = stamp if stamp is not None else latest_stamp(records)
    ref = stamp_to_timestamp(F.lit(stamp))
    listings = snapshot_listings(records, stamp)
    age_us = F.unix_micros(ref) - F.unix_micros("updated_at")
    day_us = 86_400 * 1_000_000
    stale = listings.where(F.col("updated_at").isNotNull() & (age_us > days * day_us))
    whole_days = ((age_us - F.pmod(age_us, F.lit(day_us))) / day_us).cast("int")
    return stale.select("id", "name", "city", "state", "updated_at", whole_days.alias("days_since_update"))


STALE_LISTINGS_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
r AS (SELECT max(snapshot) AS s FROM snapshot_records),
a AS (SELECT l.*, epoch_us(strptime(r.s || '+0000', '%Y%m%d%H%M%S%z')) - epoch_us(updated_at) AS age
      FROM latest_listings l, r)
SELECT id, name, city, state, updated_at, CAST(floor(age / 86400000000.0) AS INTEGER) AS days_since_update
FROM a WHERE updated_at IS NOT NULL AND age > 365 * 86400000000"""


def snapshot_diff(records: DataFrame) -> DataFrame:
    """For every stamp after the first: ids added, removed or changed since
    the previous stamp.

    Each id's appearances are paired with the stamps before and after them
    in one per-id window, and every appearance emits its events (added or
    changed at its stamp, removed at the next stamp) in the same pass.
    """
    idx = stamp_index(records)
    app = appearances(records).join(idx, "snapshot")
    w = Window.partitionBy("id").orderBy("stamp_idx")
    m = app.select("id", "stamp_idx",
                   F.lag("stamp_idx").over(w).alias("_prev_idx"),
                   F.lead("stamp_idx").over(w).alias("_next_idx"),
                   *[F.col(c).alias(f"_cur_{c}") for c in VERSION_COLUMNS],
                   *[F.lag(c).over(w).alias(f"_prev_{c}") for c in VERSION_COLUMNS])
    consecutive = F.coalesce(F.col("_prev_idx") == F.col("stamp_idx") - 1, F.lit(False))
    gone = F.col("_next_idx").isNull() | (F.col("_next_idx") > F.col("stamp_idx") + 1)

    def event(cond, at, change):
        return F.when(cond, F.struct(at.alias("_si"), F.lit(change).alias("change")))

    events = F.array(
        event((F.col("stamp_idx") > 1) & ~consecutive, F.col("stamp_idx"), "added"),
        event(consecutive & _differs(VERSION_COLUMNS, "_cur_", "_prev_"), F.col("stamp_idx"), "changed"),
        event(gone, F.col("stamp_idx") + 1, "removed"))
    flat = (m.select("id", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
            .select("id", "e._si", "e.change"))
    names = idx.select(F.col("stamp_idx").alias("_si"), F.col("snapshot"),
                       F.lag("snapshot").over(Window.orderBy("stamp_idx")).alias("previous_snapshot"))
    # A removal after the last stamp has no stamp to report in: the inner join drops it.
    return flat.join(names, "_si").select("snapshot", "previous_snapshot", "id", "change")


SNAPSHOT_DIFF_SQL = f"""
WITH s AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS idx FROM (SELECT DISTINCT snapshot FROM snapshot_records)),
{APPEARANCES_SQL},
a AS (SELECT ap.*, s.idx FROM appearances ap JOIN s USING (snapshot)),
pairs AS (SELECT s.idx AS si, s.snapshot AS snapshot, p.snapshot AS previous_snapshot FROM s JOIN s p ON p.idx = s.idx - 1),
cur AS (SELECT pr.si, pr.snapshot, pr.previous_snapshot, a.* EXCLUDE (snapshot, idx) FROM pairs pr JOIN a ON a.idx = pr.si),
prv AS (SELECT pr.si, pr.snapshot, pr.previous_snapshot, a.* EXCLUDE (snapshot, idx) FROM pairs pr JOIN a ON a.idx = pr.si - 1)
SELECT c.snapshot, c.previous_snapshot, c.id, 'added' AS change FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM prv p WHERE p.si = c.si AND p.id = c.id)
UNION ALL
SELECT p.snapshot, p.previous_snapshot, p.id, 'removed' FROM prv p
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.si = p.si AND c.id = p.id)
UNION ALL
SELECT c.snapshot, c.previous_snapshot, c.id, 'changed' FROM cur c JOIN prv p ON p.si = c.si AND p.id = c.id
  WHERE {" OR ".join(f"c.{col} IS DISTINCT FROM p.{col}" for col in VERSION_COLUMNS)}"""


def directory_history(records: DataFrame) -> DataFrame:
    """Slowly changing dimension (type 2): one row per version of a listing
    with its validity range; absent stamps do not split a version."""
    newest = latest_stamp(records)
    w = Window.partitionBy("id").orderBy("snapshot")
    app = appearances(records)
    marked = app.select("id", "snapshot", *VERSION_COLUMNS,
                        F.max("snapshot").over(Window.partitionBy("id")).alias("_last"),
                        F.lag("snapshot").over(w).alias("_prev_snapshot"),
                        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in VERSION_COLUMNS])
    starts = F.col("_prev_snapshot").isNull() | _differs(VERSION_COLUMNS, "", "_prev_")
    versions = marked.where(starts)
    wv = Window.partitionBy("id").orderBy("snapshot")
    out = versions.select(
        "id",
        F.row_number().over(wv).alias("version"),
        F.col("snapshot").alias("valid_from"),
        F.lead("snapshot").over(wv).alias("valid_to"),
        "name", "type", "city", "state", "phone", "_last")
    current = F.col("valid_to").isNull() & (F.col("_last") == F.lit(newest))
    return out.select("id", F.col("version").cast("int"), "valid_from", "valid_to",
                      current.alias("is_current"), "name", "type", "city", "state", "phone")


DIRECTORY_HISTORY_SQL = f"""
WITH {APPEARANCES_SQL},
m AS (SELECT *, lag(snapshot) OVER w AS prev_snapshot,
  {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in VERSION_COLUMNS)}
  FROM appearances WINDOW w AS (PARTITION BY id ORDER BY snapshot)),
v AS (SELECT * FROM m WHERE prev_snapshot IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in VERSION_COLUMNS)}),
l AS (SELECT id, max(snapshot) AS last_snapshot FROM snapshot_records GROUP BY id),
o AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY snapshot) AS INTEGER) AS version,
             snapshot AS valid_from, lead(snapshot) OVER (PARTITION BY id ORDER BY snapshot) AS valid_to,
             name, type, city, state, phone FROM v)
SELECT o.id, version, valid_from, valid_to,
       valid_to IS NULL AND l.last_snapshot = (SELECT max(snapshot) FROM snapshot_records) AS is_current,
       name, type, city, state, phone
FROM o JOIN l USING (id)"""
