"""Where listings are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.parse import decimal_or_null
from kegline.functions.text import standardize
from kegline.operators.versions import LATEST_LISTINGS_SQL, decimal_sql, snapshot_listings, std_sql
from kegline.session import stored


# Values of a group are first counted in cells of this width, in degrees.
_CELL = 0.01


def exact_medians(points: DataFrame) -> DataFrame:
    """(group, lat, lon): the medians of the coordinates of every ``group`` of ``points``.

    Counts per cell tell in which cells the middle values lie; only the
    distinct values of these are put in order.  What one task sorts is thus
    bounded by the cells between -180 and 180 and by the values in two of
    them, not by the size of a group.
    """
    axes = F.explode(F.create_map(F.lit("lat"), F.col("lat"), F.lit("lon"), F.col("lon"))).alias("axis", "value")
    cell = F.floor(F.col("value") / _CELL)
    values = stored(points.select("group", axes).groupBy("group", "axis", cell.alias("cell"), "value")
                    .agg(F.count(F.lit(1)).alias("n")), "coordinate-counts")
    keys = ["group", "axis"]

    def covering(counts: DataFrame, order: str, start: Column) -> DataFrame:
        """Adds the places from ``first`` to ``last`` that each row of counts takes in its group."""
        last = start + F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        return counts.withColumn("last", last).withColumn("first", F.col("last") - F.col("n") + 1)

    cells = covering(values.groupBy(*keys, "cell").agg(F.sum("n").alias("n")), "cell", F.lit(0))
    total = F.max("last").over(Window.partitionBy(*keys))
    middle = (cells.withColumn("lower", F.floor((total + 1) / 2)).withColumn("upper", F.floor((total + 2) / 2))
              .where("first <= upper AND last >= lower"))
    before = F.min("first").over(Window.partitionBy(*keys)) - 1
    chosen = values.join(middle.select(*keys, "cell", "lower", "upper", before.alias("before")), [*keys, "cell"])
    placed = covering(chosen, "value", F.col("before"))
    at = {end: F.max(F.when(F.col(end).between(F.col("first"), F.col("last")), F.col("value"))) for end in ("lower", "upper")}
    medians = placed.groupBy(*keys).agg((at["lower"] * 0.5 + at["upper"] * 0.5).alias("median"))
    return medians.groupBy("group").agg(*(F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a) for a in ("lat", "lon")))


def coordinate_fill(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """(id, latitude, longitude, source) of every current listing.

    A listing without usable coordinates of its own gets the median of those
    in its city, else in its state; ``source`` tells which.  Medians keep a
    few misplaced listings from moving the middle.
    """
    lat, lon = decimal_or_null("latitude"), decimal_or_null("longitude")
    usable = lat.between(-90, 90) & lon.between(-180, 180)
    listings = stored(snapshot_listings(records, stamp).select(
        "id", standardize("state").alias("state"), standardize("city").alias("city"),
        F.when(usable, F.struct(lat.alias("lat"), lon.alias("lon"))).alias("own")), "located")
    # Names of groups: a state, and a city within its state.
    state = F.when(F.col("state").isNotNull(), F.to_json(F.array("state")))
    city = F.when(F.col("state").isNotNull() & F.col("city").isNotNull(), F.to_json(F.array("state", "city")))
    groups = F.explode(F.array_compact(F.array(state, city))).alias("group")
    medians = stored(exact_medians(listings.where("own IS NOT NULL").select(groups, "own.*")), "medians")
    in_city, in_state = (medians.select(F.col("group").alias(f"_{name}"), F.struct("lat", "lon").alias(name)) for name in ("in_city", "in_state"))
    point = F.coalesce("own", "in_city", "in_state")
    return (listings.join(in_city, city == F.col("_in_city"), "left").join(in_state, state == F.col("_in_state"), "left")
            .select("id", point["lat"].alias("latitude"), point["lon"].alias("longitude"),
                    F.when(F.col("own").isNotNull(), "own").when(F.col("in_city").isNotNull(), "city")
                    .when(F.col("in_state").isNotNull(), "state").alias("source")))


COORDINATE_FILL_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
l AS (SELECT id, {std_sql('state')} AS state, {std_sql('city')} AS city,
             {decimal_sql('latitude')} AS lat, {decimal_sql('longitude')} AS lon FROM latest_listings),
o AS (SELECT * FROM l WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
c AS (SELECT state, city, median(lat) AS lat, median(lon) AS lon FROM o GROUP BY state, city),
s AS (SELECT state, median(lat) AS lat, median(lon) AS lon FROM o GROUP BY state)
SELECT l.id, coalesce(o.lat, c.lat, s.lat) AS latitude, coalesce(o.lon, c.lon, s.lon) AS longitude,
       CASE WHEN o.id IS NOT NULL THEN 'own' WHEN c.lat IS NOT NULL THEN 'city' WHEN s.lat IS NOT NULL THEN 'state' END AS source
FROM l LEFT JOIN o ON o.id = l.id LEFT JOIN c ON c.state = l.state AND c.city = l.city LEFT JOIN s ON s.state = l.state"""


def state_repair(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """(id, state, full_state, source) of every current listing.

    A cleaned state of more than two characters is a full name.  Otherwise
    the listing gets the full state that most listings of its city have; an
    abbreviation only one that starts with its first character.  Where the
    city tells nothing, an abbreviation stands for what cities most often
    made of it.  ``source`` says which, and ties go to the smallest name.
    """
    def most_common(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
        counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
        return counts.groupBy(*keys).agg(F.min(F.struct(-F.col("_n"), value))[value].alias(name))

    cleaned = standardize("state")
    full = F.length(cleaned) > 2
    listings = stored(snapshot_listings(records, stamp).select(
        "id", "state", F.when(full, cleaned).alias("own"), F.when(~full, cleaned).alias("short"),
        F.substring(cleaned, 1, 1).alias("initial"), standardize("city").alias("city")), "listings")
    known = listings.where("own IS NOT NULL AND city IS NOT NULL")
    placed = stored(
        listings.join(most_common(known, ["city"], "own", "of_city"), "city", "left")
        .join(most_common(known, ["city", "initial"], "own", "of_initial"), ["city", "initial"], "left")
        .withColumn("by_city", F.when(F.col("short").isNotNull(), F.col("of_initial")).otherwise(F.col("of_city"))), "placed")
    usual = most_common(placed.where("short IS NOT NULL AND by_city IS NOT NULL"), ["short"], "by_city", "by_short")
    source = (F.when(F.col("own").isNotNull(), "own").when(F.col("by_city").isNotNull(), "city")
              .when(F.col("by_short").isNotNull(), "abbreviation"))
    return placed.join(usual, "short", "left").select(
        "id", "state", F.coalesce("own", "by_city", "by_short").alias("full_state"), source.alias("source"))


STATE_REPAIR_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
l AS (SELECT id, state AS raw, {std_sql('state')} AS state, {std_sql('city')} AS city FROM latest_listings),
n AS (SELECT city, state, count(*) AS n FROM l WHERE length(state) > 2 AND city IS NOT NULL GROUP BY ALL),
p AS (SELECT l.*, CASE WHEN length(l.state) > 2 THEN l.state END AS own,
             (SELECT n.state FROM n WHERE n.city = l.city AND (l.state IS NULL OR left(n.state, 1) = left(l.state, 1))
              ORDER BY n.n DESC, n.state LIMIT 1) AS by_city FROM l),
u AS (SELECT state, by_city AS by_short FROM p WHERE length(state) <= 2 AND by_city IS NOT NULL GROUP BY state, by_city
      QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, by_city) = 1)
SELECT id, raw AS state, coalesce(own, by_city, by_short) AS full_state,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN by_city IS NOT NULL THEN 'city' WHEN by_short IS NOT NULL THEN 'abbreviation' END AS source
FROM p LEFT JOIN u USING (state)"""
