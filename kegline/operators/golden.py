"""One clean record per place, settled from all listings that describe it.

Listings with the same cleaned name and postal code are one place.  Each
field of a place comes from its most recently updated listing that has a
usable value, so an empty or invalid value never hides an older good one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.functions.parse import phone_e164
from kegline.functions.text import clean, standardize, standardize_nfc
from kegline.operators.matching import five_digit_zip
from kegline.operators.versions import LATEST_LISTINGS_SQL, snapshot_listings, std_nfc_sql, std_sql

# Fields that keep their case.
_CLEANED = ["name", "street", "city", "state", "website_url"]

PLACE_FIELDS = ["name", "type", "street", "city", "state", "phone", "website_url"]


def usable_listings(records: DataFrame, types: DataFrame, stamp: str | None = None) -> DataFrame:
    """Every current listing with the ``place`` it belongs to and its fields, NULL where not usable.

    ``place`` is a key that listings of one place share; a listing without a
    name or a five-digit postal code has one of its own.
    """
    name, code = standardize_nfc("name"), five_digit_zip("postal_code")
    listings = snapshot_listings(records, stamp).select(
        "id", "updated_at", name.alias("_name"), code.alias("_zip"), standardize("type").alias("_type"),
        phone_e164("phone").alias("phone"), *(clean(c).alias(c) for c in _CLEANED))
    shared = F.when(F.col("_name").isNotNull() & F.col("_zip").isNotNull(), F.to_json(F.array("_name", "_zip")))
    codes = types.select(F.col("type_code").alias("type")).distinct()
    return listings.join(codes, listings["_type"] == codes["type"], "left").select(
        "id", "updated_at", F.coalesce(shared, F.to_json(F.array("id"))).alias("place"), *PLACE_FIELDS)


def golden_records(listings: DataFrame) -> DataFrame:
    """One row per ``place`` of ``usable_listings``: its smallest id as ``place_id``, its number of listings and its fields.

    A field is its newest usable value; of listings updated at the same time
    the one with the smallest id counts.  All are plain aggregates, combined
    before the shuffle, so a place with very many listings costs no more.
    """
    age = F.struct(F.col("updated_at").isNull(), -F.unix_micros("updated_at"), "id")
    return listings.groupBy("place").agg(
        F.min("id").alias("place_id"), F.count(F.lit(1)).alias("n_listings"),
        *(F.min_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in PLACE_FIELDS))


def place_members(listings: DataFrame, places: DataFrame) -> DataFrame:
    """(id, place_id): the place of every listing."""
    return listings.select("id", "place").join(places.select("place", "place_id"), "place").select("id", "place_id")


def _clean_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace({column}, '\\s+', ' ', 'g')), '')"


def _newest_sql(column: str) -> str:
    return f"first({column} ORDER BY updated_at DESC NULLS LAST, id) FILTER (WHERE {column} IS NOT NULL) AS {column}"


GOLDEN_DIRECTORY_SQL = f"""
WITH {LATEST_LISTINGS_SQL},
c AS (SELECT id, updated_at, {std_nfc_sql('name')} AS n, substr(regexp_replace(postal_code, '^\\s+|\\s+$', '', 'g'), 1, 5) AS z,
             CASE WHEN {std_sql('type')} IN (SELECT type_code FROM brewery_types) THEN {std_sql('type')} END AS type,
             regexp_replace(phone, '[^0-9]', '', 'g') AS d, {", ".join(f"{_clean_sql(c)} AS {c}" for c in _CLEANED)}
      FROM latest_listings),
l AS (SELECT *, CASE WHEN regexp_full_match(d, '1?[0-9]{{10}}') THEN '+1' || right(d, 10) END AS phone,
             CASE WHEN n IS NOT NULL AND regexp_full_match(z, '[0-9]{{5}}') THEN [n, z] ELSE [id] END AS place FROM c)
SELECT min(id) AS place_id, count(*) AS n_listings, {", ".join(_newest_sql(c) for c in PLACE_FIELDS)}
FROM l GROUP BY place"""
