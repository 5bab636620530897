"""Approximate counts, quantiles, heavy hitters and reproducible samples.

These trade exactness for bounded memory per group: HyperLogLog++ for
distinct counts, a quantile summary for percentiles.  Samples are drawn by
hashing the id with a seed, so the same seed and data give the same sample
whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.functions.text import standardize
from kegline.operators.curate import require_not_null
from kegline.operators.versions import latest_stamp, snapshot_listings, std_sql
from kegline.session import stored


def approx_distinct_by_state(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listings ever seen per cleaned state (NULL a group).

    HyperLogLog++ sketches are merged map-side, so a state holding most rows
    costs one small sketch per task, not a shuffle of its ids.
    """
    return (records.groupBy(standardize("state").alias("state"))
            .agg(F.approx_count_distinct("id", rsd).alias("n_listings_est")))


APPROX_DISTINCT_BY_STATE_EXACT_SQL = f"""
SELECT {std_sql('state')} AS state, count(DISTINCT id) AS n_listings_est FROM snapshot_records GROUP BY 1"""


def approx_city_quantiles(records: DataFrame, stamp: str | None = None,
                          quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Per cleaned state: cities, and approximate quantiles of distinct
    listings per city in one snapshot (default the latest)."""
    stamp = stamp if stamp is not None else latest_stamp(records)
    rows = records.where(F.col("snapshot") == F.lit(stamp)).select(
        "id", standardize("state").alias("state"), standardize("city").alias("city"))
    per_city = (rows.where(F.col("state").isNotNull() & F.col("city").isNotNull())
                .groupBy("state", "city").agg(F.count_distinct("id").alias("c")))
    q = F.percentile_approx("c", list(quantiles), accuracy)
    per_state = per_city.groupBy("state").agg(F.count(F.lit(1)).alias("n_cities"), q.alias("_q"))
    return per_state.select("state", "n_cities", *[F.col("_q")[i].cast("bigint").alias(f"p{round(p * 100)}")
                                                   for i, p in enumerate(quantiles)])


def heavy_hitter_cities(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of all curated records.

    Counts are exact: a partial (map-side) count per city followed by a
    final count is one pass over the records.  The total comes from the
    stored city table, which is small next to them.
    """
    per_city = stored(require_not_null(records, ["city"]).groupBy("city").agg(F.count(F.lit(1)).alias("est_count")), "city-counts")
    total = per_city.agg(F.coalesce(F.sum("est_count"), F.lit(0))).first()[0]
    return per_city.where(F.col("est_count") >= F.lit(float(total) * share))


HEAVY_HITTER_CITIES_SQL = """
WITH c AS (SELECT city, count(*) AS est_count FROM snapshot_records WHERE city IS NOT NULL GROUP BY city)
SELECT city, est_count FROM c WHERE est_count >= 0.01 * (SELECT sum(est_count) FROM c)"""


def keep_with_probability(key, fraction: float, seed: int) -> F.Column:
    """True for a key with probability ``fraction``, the same on every run
    with the same seed (a 53-bit hash of seed and key compared with the
    fraction)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), k)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < F.lit(fraction)


def stratified_sample(records: DataFrame, fraction: float = 0.1, seed: int = 42,
                      stamp: str | None = None) -> DataFrame:
    """Reproducible sample of the current listings, the same fraction from
    every cleaned state (each id kept independently, so every stratum gets
    that fraction in expectation)."""
    listings = snapshot_listings(records, stamp)
    sampled = listings.where(keep_with_probability("id", fraction, seed))
    return sampled.select(standardize("state").alias("state"), "id", "name", "type", "city")
