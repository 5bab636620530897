"""Grouped counts and summaries of the directory.

Each report is a function of DataFrames; the ``*_SQL`` constants state the
same result in DuckDB SQL over tables named like the inputs, and the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.parse import decimal_or_null, stamp_to_timestamp, website_host
from kegline.functions.text import standardize, words
from kegline.operators.curate import count_by, require_not_null
from kegline.operators.versions import (
    LATEST_LISTINGS_SQL, latest_stamp, snapshot_listings, std_sql, top_stamps, decimal_sql,
)



def latest_snapshot_counts(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Gold counts per exact (type, city) over one snapshot, by default the latest."""
    stamp = stamp if stamp is not None else latest_stamp(records)
    rows = require_not_null(records.where(F.col("snapshot") == F.lit(stamp)), ["city"])
    return count_by(rows, ["type", "city"])


LATEST_SNAPSHOT_COUNTS_SQL = """
SELECT type, city, count(*) AS count FROM snapshot_records
WHERE snapshot = (SELECT max(snapshot) FROM snapshot_records) AND city IS NOT NULL
GROUP BY type, city"""


def daily_type_city_counts(records: DataFrame) -> DataFrame:
    """Gold counts per (snapshot, type, city): the directory as a time series."""
    return count_by(require_not_null(records, ["city"]), ["snapshot", "type", "city"])


DAILY_TYPE_CITY_COUNTS_SQL = """
SELECT snapshot, type, city, count(*) AS count FROM snapshot_records
WHERE city IS NOT NULL GROUP BY snapshot, type, city"""


def distinct_listing_counts(records: DataFrame) -> DataFrame:
    """Distinct listings and rows per exact (type, city) over all snapshots."""
    return (require_not_null(records, ["city"]).groupBy("type", "city")
            .agg(F.count_distinct("id").alias("n_listings"), F.count(F.lit(1)).alias("n_rows")))


DISTINCT_LISTING_COUNTS_SQL = """
SELECT type, city, count(DISTINCT id) AS n_listings, count(*) AS n_rows
FROM snapshot_records WHERE city IS NOT NULL GROUP BY type, city"""


def standardized_gold(records: DataFrame) -> DataFrame:
    """Gold counts after cleaning type and city, so spelling variants merge.

    Rows whose cleaned city is NULL (missing, empty or blank) drop out.
    """
    cleaned = records.select(standardize("type").alias("type"), standardize("city").alias("city"))
    return count_by(cleaned.where(F.col("city").isNotNull()), ["type", "city"])


STANDARDIZED_GOLD_SQL = f"""
SELECT type, city, count(*) AS count FROM (
  SELECT {std_sql('type')} AS type, {std_sql('city')} AS city FROM snapshot_records)
WHERE city IS NOT NULL GROUP BY type, city"""


def city_state_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct listings per exact (state, city)."""
    return (require_not_null(records, ["city"]).groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_listings")))


CITY_STATE_COUNTS_SQL = """
SELECT state, city, count(*) AS n_rows, count(DISTINCT id) AS n_listings
FROM snapshot_records WHERE city IS NOT NULL GROUP BY state, city"""


# Gold keyed by state.
GOLD_TYPE_STATE_COUNTS_SQL = """
SELECT type, state, count(*) AS count FROM snapshot_records
WHERE city IS NOT NULL GROUP BY type, state"""


_LEVELS = {0: "state_city_type", 1: "state_city", 3: "state", 7: "total"}


def type_rollup(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Distinct listings of one snapshot by (state, city, type) with subtotals
    per city, per state and a grand total; ``level`` names the grouping."""
    stamp = stamp if stamp is not None else latest_stamp(records)
    rows = require_not_null(records.where(F.col("snapshot") == F.lit(stamp)), ["city"])
    rolled = rows.rollup("state", "city", "type").agg(
        F.count_distinct("id").alias("n_listings"), F.grouping_id().alias("_gid"))
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "state", "city", "type", "n_listings")


TYPE_ROLLUP_SQL = """
WITH r AS (SELECT * FROM snapshot_records
           WHERE snapshot = (SELECT max(snapshot) FROM snapshot_records) AND city IS NOT NULL)
SELECT 'state_city_type' AS level, state, city, type, count(DISTINCT id) AS n_listings
FROM r GROUP BY state, city, type
UNION ALL SELECT 'state_city', state, city, NULL, count(DISTINCT id) FROM r GROUP BY state, city
UNION ALL SELECT 'state', state, NULL, NULL, count(DISTINCT id) FROM r GROUP BY state
UNION ALL SELECT 'total', NULL, NULL, NULL, count(DISTINCT id) FROM r"""


def _latest_std(records: DataFrame, stamp: str | None, columns: list[str]) -> DataFrame:
    listings = snapshot_listings(records, stamp)
    return listings.withColumns({c: standardize(c) for c in columns})


def top_cities_per_state(records: DataFrame, k: int = 5, stamp: str | None = None) -> DataFrame:
    """The ``k`` cities with most distinct listings per state, ties kept.

    Uses all rows of the snapshot (cleaned state and city), not one per id.
    """
    stamp = stamp if stamp is not None else latest_stamp(records)
    rows = records.where(F.col("snapshot") == F.lit(stamp)).select(
        "id", standardize("state").alias("state"), standardize("city").alias("city"))
    counts = (rows.where(F.col("state").isNotNull() & F.col("city").isNotNull())
              .groupBy("state", "city").agg(F.count_distinct("id").alias("n_listings")))
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("state").orderBy(F.col("n_listings").desc())))
    return ranked.where(F.col("rank") <= k)


TOP_CITIES_PER_STATE_SQL = f"""
WITH r AS (SELECT id, {std_sql('state')} AS state, {std_sql('city')} AS city FROM snapshot_records
           WHERE snapshot = (SELECT max(snapshot) FROM snapshot_records)),
c AS (SELECT state, city, count(DISTINCT id) AS n_listings FROM r
      WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY n_listings DESC) AS INTEGER) AS rank FROM c)
SELECT state, city, n_listings, rank FROM k WHERE rank <= 5"""


def type_share_by_state(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Share of each cleaned type among the listings of each cleaned state."""
    listings = _latest_std(records, stamp, ["state", "type"]).where(F.col("state").isNotNull())
    counts = listings.groupBy("state", "type").agg(F.count(F.lit(1)).alias("n_listings"))
    total = F.sum("n_listings").over(Window.partitionBy("state"))
    return counts.withColumn("share", F.col("n_listings") / total)


TYPE_SHARE_BY_STATE_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
s AS (SELECT {std_sql('state')} AS state, {std_sql('type')} AS type FROM latest_listings),
c AS (SELECT state, type, count(*) AS n_listings FROM s WHERE state IS NOT NULL GROUP BY state, type)
SELECT state, type, n_listings,
       CAST(n_listings AS DOUBLE) / sum(n_listings) OVER (PARTITION BY state) AS share FROM c"""


def type_trend(records: DataFrame) -> DataFrame:
    """Distinct listings per snapshot and cleaned type."""
    return (records.select("snapshot", "id", standardize("type").alias("type"))
            .groupBy("snapshot", "type").agg(F.count_distinct("id").alias("n_listings")))


TYPE_TREND_SQL = f"""
SELECT snapshot, {std_sql('type')} AS type, count(DISTINCT id) AS n_listings
FROM snapshot_records GROUP BY 1, 2"""


def state_summary(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Listings, cities, types and closed share per cleaned state."""
    listings = _latest_std(records, stamp, ["state", "city", "type"]).where(F.col("state").isNotNull())
    return listings.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("type").alias("n_types"),
        F.avg(F.when(F.col("type") == "closed", 1.0).otherwise(0.0)).alias("closed_share"))


STATE_SUMMARY_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
s AS (SELECT {std_sql('state')} AS state, {std_sql('city')} AS city, {std_sql('type')} AS type
      FROM latest_listings)
SELECT state, count(*) AS n_listings, count(DISTINCT city) AS n_cities, count(DISTINCT type) AS n_types,
       avg(CASE WHEN type = 'closed' THEN 1.0 ELSE 0.0 END)::DOUBLE AS closed_share
FROM s WHERE state IS NOT NULL GROUP BY state"""


def gold_run_diff(records: DataFrame, before: str | None = None, after: str | None = None) -> DataFrame:
    """Groups whose (type, city) count differs between two snapshots.

    One pass over both snapshots with two conditional counts, no join.
    """
    if before is None or after is None:
        newest = top_stamps(records, 2)
        after = after if after is not None else newest[0]
        before = before if before is not None else newest[-1]
    rows = require_not_null(records.where(F.col("snapshot").isin(before, after)), ["city"])
    counts = rows.groupBy("type", "city").agg(
        F.count(F.when(F.col("snapshot") == before, F.lit(1))).alias("count_before"),
        F.count(F.when(F.col("snapshot") == after, F.lit(1))).alias("count_after"))
    return (counts.withColumn("delta", F.col("count_after") - F.col("count_before"))
            .where(F.col("delta") != 0))


GOLD_RUN_DIFF_SQL = """
WITH s AS (SELECT DISTINCT snapshot FROM snapshot_records ORDER BY snapshot DESC LIMIT 2),
b AS (SELECT min(snapshot) AS before, max(snapshot) AS after FROM s),
c AS (SELECT type, city,
             count(*) FILTER (WHERE snapshot = (SELECT before FROM b)) AS count_before,
             count(*) FILTER (WHERE snapshot = (SELECT after FROM b)) AS count_after
      FROM snapshot_records WHERE city IS NOT NULL
        AND snapshot IN (SELECT before FROM b UNION SELECT after FROM b)
      GROUP BY type, city)
SELECT type, city, count_before, count_after, count_after - count_before AS delta
FROM c WHERE count_after <> count_before"""


def grid_cell_counts(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Listings per one-degree latitude/longitude cell, for a density map."""
    listings = snapshot_listings(records, stamp).select(
        "id", decimal_or_null("latitude").alias("lat"), decimal_or_null("longitude").alias("lon"))
    valid = listings.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return (valid.groupBy(F.floor("lat").cast("int").alias("lat_cell"),
                          F.floor("lon").cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("n_listings")))


GRID_CELL_COUNTS_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
p AS (SELECT id, {decimal_sql('latitude')} AS lat, {decimal_sql('longitude')} AS lon FROM latest_listings)
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell, count(*) AS n_listings
FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2"""


def website_host_counts(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Listings per website host, to spot shared or placeholder sites."""
    hosts = snapshot_listings(records, stamp).select(website_host("website_url").alias("host"))
    return hosts.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("n_listings"))


WEBSITE_HOST_COUNTS_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
h AS (SELECT nullif(regexp_replace(regexp_extract(regexp_replace(
          lower(regexp_replace(website_url, '^\\s+|\\s+$', '', 'g')), '^https?://', ''),
          '^([^/?#:]*)', 1), '^www\\.', ''), '') AS host FROM latest_listings)
SELECT host, count(*) AS n_listings FROM h WHERE host IS NOT NULL GROUP BY host"""


def name_word_counts(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Listings whose name contains each word (letters and digits only)."""
    listings = snapshot_listings(records, stamp).where(F.col("name").isNotNull())
    exploded = listings.select(F.explode(words("name")).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n_listings"))


NAME_WORD_COUNTS_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
w AS (SELECT id, unnest(list_distinct(string_split_regex(lower(name), '[^\\p{{L}}\\p{{Nd}}]+'))) AS word
      FROM latest_listings WHERE name IS NOT NULL)
SELECT word, count(DISTINCT id) AS n_listings FROM w WHERE word <> '' GROUP BY word"""


def late_landings(records: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per snapshot: rows, rows landed later than the stamp plus ``lateness``,
    and the worst delay in whole seconds (rounded down)."""
    stamp_us = F.unix_micros(stamp_to_timestamp("snapshot"))
    delay_us = F.unix_micros("landed_at") - stamp_us
    per = records.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay_us > lateness_seconds * 1_000_000, F.lit(1))).alias("n_late"),
        F.max(delay_us).alias("_max_us"))
    seconds = (F.col("_max_us") - F.pmod(F.col("_max_us"), F.lit(1_000_000))) / 1_000_000
    return per.select("snapshot", "n_rows", "n_late", seconds.cast("bigint").alias("max_delay_seconds"))


LATE_LANDINGS_SQL = """
WITH r AS (SELECT snapshot, epoch_us(landed_at) - epoch_us(strptime(snapshot || '+0000', '%Y%m%d%H%M%S%z')) AS d
           FROM snapshot_records)
SELECT snapshot, count(*) AS n_rows, count(*) FILTER (WHERE d > CAST(3600 AS BIGINT) * 1000000) AS n_late,
       CAST(floor(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY snapshot"""


def volume_anomalies(records: DataFrame, window: int = 7, min_baseline: int = 3,
                     threshold: float = 3.0) -> DataFrame:
    """Flag snapshots whose distinct-listing count departs from the preceding
    ``window`` snapshots by more than ``threshold`` standard deviations.

    The window runs over one row per snapshot, a table as small as the
    number of fetch runs.
    """
    per = records.groupBy("snapshot").agg(F.count_distinct("id").alias("n_ids"))
    w = Window.orderBy("snapshot").rowsBetween(-window, -1)
    base = per.select(
        "snapshot", "n_ids",
        F.count("n_ids").over(w).alias("_n"),
        F.avg("n_ids").over(w).alias("_mean"),
        F.stddev_pop("n_ids").over(w).alias("_std"))
    enough = F.col("_n") >= min_baseline
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    z = F.when(std.isNotNull() & (std != 0), (F.col("n_ids") - mean) / std)
    out = base.select("snapshot", "n_ids", mean.alias("baseline_mean"), std.alias("baseline_std"), z.alias("z"))
    return out.withColumn("anomaly", F.col("z").isNotNull() & (F.abs("z") > threshold))


VOLUME_ANOMALIES_SQL = """
WITH p AS (SELECT snapshot, count(DISTINCT id) AS n_ids FROM snapshot_records GROUP BY snapshot),
b AS (SELECT snapshot, n_ids,
             count(n_ids) OVER w AS n, avg(n_ids) OVER w AS m, stddev_pop(n_ids) OVER w AS s
      FROM p WINDOW w AS (ORDER BY snapshot ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
c AS (SELECT snapshot, n_ids, CASE WHEN n >= 3 THEN m END AS baseline_mean,
             CASE WHEN n >= 3 THEN s END AS baseline_std FROM b)
SELECT snapshot, n_ids, baseline_mean, baseline_std,
       CASE WHEN baseline_std <> 0 THEN (n_ids - baseline_mean) / baseline_std END AS z,
       coalesce(abs(CASE WHEN baseline_std <> 0 THEN (n_ids - baseline_mean) / baseline_std END) > 3, false) AS anomaly
FROM c"""


# Gold keyed by exact (type, city) over all curated rows.
BRONZE_GOLD_SQL = """
SELECT type, city, count(*) AS count FROM snapshot_records WHERE city IS NOT NULL GROUP BY type, city"""
