"""Profiles and row-level checks of bronze records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.functions.parse import decimal_or_null, phone_digits, phone_e164
from kegline.functions.text import collapse_whitespace, nfc, standardize, standardize_nfc, trim_whitespace
from kegline.operators.versions import decimal_sql, std_nfc_sql, std_sql
from kegline.tables import FIELD_COLUMNS, RECORD_COLUMNS



def snapshot_counts(records: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct ids, rows without city, repeated rows
    (rows minus distinct rows over all columns) and the landing time range.

    Rows are first collapsed to distinct rows with their multiplicity, so
    every later aggregate reads the smaller table.  One shuffle by
    (snapshot, id) serves both the distinct-row grouping and the distinct-id
    count; only the per-snapshot partials cross a second shuffle.
    """
    by_pair = records.repartition("snapshot", "id")
    distinct_rows = by_pair.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("snapshot").agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.coalesce(F.sum(F.when(F.col("city").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null_city"),
        (F.sum("_n") - F.count(F.lit(1))).alias("n_repeats"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


SNAPSHOT_COUNTS_SQL = """
WITH d AS (SELECT snapshot, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM snapshot_records) GROUP BY snapshot)
SELECT r.snapshot, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE city IS NULL) AS n_null_city,
       count(*) - any_value(d.n_distinct) AS n_repeats,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM snapshot_records r JOIN d USING (snapshot) GROUP BY r.snapshot"""


def repeated_records(records: DataFrame) -> DataFrame:
    """(snapshot, id) pairs with more than one row, and whether the repeats
    are identical over all columns.

    One shuffle on (snapshot, id) serves both the distinct-row count and the
    per-pair count, since the finer grouping is co-partitioned.
    """
    by_pair = records.repartition("snapshot", "id")
    distinct_rows = by_pair.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    pairs = distinct_rows.groupBy("snapshot", "id").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (pairs.where(F.col("n_rows") > 1)
            .withColumn("identical", F.col("n_distinct") == 1))


REPEATED_RECORDS_SQL = f"""
WITH d AS (SELECT snapshot, id, count(*) AS n FROM snapshot_records GROUP BY {", ".join(RECORD_COLUMNS)}),
p AS (SELECT snapshot, id, sum(n) AS n_rows, count(*) AS n_distinct FROM d GROUP BY snapshot, id)
SELECT snapshot, id, CAST(n_rows AS BIGINT) AS n_rows, n_distinct, n_distinct = 1 AS identical
FROM p WHERE n_rows > 1"""


def _blank_test(name: str, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return trim_whitespace(F.col(name)) == ""
    if isinstance(dtype, T.ArrayType):
        return F.size(F.col(name)) == 0
    return F.lit(False)


def _as_text(field: T.StructField):
    """A text form of a value that keeps distinct values distinct."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")  # text would depend on the session's time zone
    return c.cast("string")


def null_profile(records: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank values and distinct non-NULL values.

    Counts of NULL and blank values come from one global aggregate.  For
    the distinct counts every row is unpivoted into (column, value) pairs
    that are de-duplicated with a map-side partial aggregate, so the shuffle
    carries each distinct value once per task instead of one widened copy
    of the row per column.
    """
    fields = records.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, field in enumerate(fields):
        c = F.col(field.name)
        aggs += [F.count(F.when(c.isNull(), F.lit(1))).alias(f"n_null_{i}"),
                 F.count(F.when(_blank_test(field.name, field.dataType), F.lit(1))).alias(f"n_blank_{i}")]
    wide = records.agg(*aggs)
    counts = wide.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col("n_rows").alias("n_rows"),
                 F.col(f"n_null_{i}").alias("n_null"), F.col(f"n_blank_{i}").alias("n_blank"))
        for i, f in enumerate(fields)])))
    pairs = records.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), _as_text(f).alias("value")) for f in fields])).alias("p"))
    distinct = (pairs.select("p.column", "p.value").where(F.col("value").isNotNull())
                .distinct().groupBy("column")
                .agg(F.count(F.lit(1)).alias("n_distinct")))
    out = counts.join(distinct, "column", "left")
    return out.select("column", "n_rows", "n_null", "n_blank",
                      F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"))


def _null_profile_sql() -> str:
    parts = []
    for c in RECORD_COLUMNS:
        if c == "tags":
            blank = "len(tags) = 0"
        elif c in ("landed_at", "updated_at"):
            blank = "false"
        else:
            blank = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = ''"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {blank}) AS n_blank, count(DISTINCT {c}) AS n_distinct FROM snapshot_records")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def field_coverage(records: DataFrame, fields: list[str] = FIELD_COLUMNS) -> DataFrame:
    """Per (snapshot, field): rows of the snapshot and rows carrying the field."""
    present = [c for c in fields if c in records.columns]
    wide = records.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"_p{i}") for i, c in enumerate(present)])
    # Fields absent from the input altogether are present in no row.
    rows = [F.struct(F.lit(c).alias("field"),
                     (F.col(f"_p{present.index(c)}") if c in present else F.lit(0).cast("bigint")).alias("n_present"))
            for c in fields]
    return wide.select("snapshot", "n_rows", F.inline(F.array(*rows))).select(
        "snapshot", "field", "n_rows", "n_present")


FIELD_COVERAGE_SQL = "\nUNION ALL ".join(
    f"SELECT snapshot, '{c}' AS field, count(*) AS n_rows, count({c}) AS n_present "
    f"FROM snapshot_records GROUP BY snapshot" for c in FIELD_COLUMNS)


def city_variants(records: DataFrame) -> DataFrame:
    """Raw city spellings that share one cleaned (NFC) form.

    Cities are first reduced to distinct spellings with their row counts, so
    the Unicode normalization runs once per spelling, not once per row.
    """
    spellings = records.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    keyed = spellings.withColumn("std_city", standardize_nfc("city")).where(F.col("std_city").isNotNull())
    groups = keyed.groupBy("std_city").agg(
        F.sort_array(F.collect_list("city")).alias("variants"),
        F.sum("_n").alias("n_rows"))
    return (groups.withColumn("n_variants", F.size("variants"))
            .where(F.col("n_variants") >= 2)
            .select("std_city", "variants", "n_variants", "n_rows"))


CITY_VARIANTS_SQL = f"""
WITH s AS (SELECT city, count(*) AS n FROM snapshot_records WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT {std_nfc_sql('city')} AS std_city, city, n FROM s)
SELECT std_city, list_sort(list(city)) AS variants, CAST(count(*) AS INTEGER) AS n_variants,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM k WHERE std_city IS NOT NULL GROUP BY std_city HAVING count(*) >= 2"""


# Reasons a city would not round-trip as a partition folder name, in
# alphabetical order.
PARTITION_KEY_REASONS = ["blank", "edge_space", "empty", "non_nfc", "numeric", "special"]


def partition_key_audit(records: DataFrame, column: str = "city") -> DataFrame:
    """Distinct values of ``column`` that would not survive unchanged and
    distinct as partition folder names, with the reasons."""
    values = (records.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    c = F.col(column)
    blank = (c != "") & (trim_whitespace(c) == "")
    tests = {
        "blank": blank,
        "edge_space": ~blank & (c != "") & c.rlike(r"^\s|\s$"),
        "empty": c == "",
        "non_nfc": nfc(c) != c,
        "numeric": c.rlike(r"^[0-9]+\z"),
        "special": c.rlike(r"[/%=:\x00-\x1F\x7F]"),
    }
    reasons = F.filter(F.array(*[F.when(tests[r], F.lit(r)) for r in PARTITION_KEY_REASONS]),
                       lambda r: r.isNotNull())
    return (values.withColumn("reasons", reasons).where(F.size("reasons") > 0)
            .select(c.alias("city"), "n_rows", "reasons"))


PARTITION_KEY_AUDIT_SQL = """
WITH s AS (SELECT city, count(*) AS n_rows FROM snapshot_records WHERE city IS NOT NULL GROUP BY city),
f AS (SELECT city, n_rows,
        city <> '' AND regexp_replace(city, '^\\s+|\\s+$', '', 'g') = '' AS is_blank FROM s),
r AS (SELECT city, n_rows, list_filter([
        CASE WHEN is_blank THEN 'blank' END,
        CASE WHEN NOT is_blank AND city <> '' AND regexp_matches(city, '^\\s|\\s$') THEN 'edge_space' END,
        CASE WHEN city = '' THEN 'empty' END,
        CASE WHEN nfc_normalize(city) <> city THEN 'non_nfc' END,
        CASE WHEN regexp_full_match(city, '[0-9]+') THEN 'numeric' END,
        CASE WHEN regexp_matches(city, '[/%=:\\x00-\\x1F\\x7F]') THEN 'special' END], lambda x: x IS NOT NULL) AS reasons
      FROM f)
SELECT city, n_rows, reasons FROM r WHERE len(reasons) > 0"""


def invalid_types(records: DataFrame, types: DataFrame) -> DataFrame:
    """Raw type values that are not exactly a valid code, with frequency and
    the code their clean-up gives, if any.

    ``types`` is the small fixed code list; Spark broadcasts it on its own
    size estimate.
    """
    codes = types.select(F.col("type_code").alias("_code")).distinct()
    invalid = records.join(codes, records["type"] == codes["_code"], "left_anti")
    per = invalid.groupBy("type").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_listings"))
    cleaned = per.withColumn("_clean", F.lower(F.trim(collapse_whitespace("type"))))
    joined = cleaned.join(codes, cleaned["_clean"] == codes["_code"], "left")
    return joined.select("type", "n_rows", "n_listings", F.col("_code").alias("suggested"))


INVALID_TYPES_SQL = """
WITH c AS (SELECT type_code FROM brewery_types),
i AS (SELECT type, count(*) AS n_rows, count(DISTINCT id) AS n_listings FROM snapshot_records
      WHERE type IS NULL OR type NOT IN (SELECT type_code FROM c) GROUP BY type)
SELECT type, n_rows, n_listings,
       CASE WHEN lower(trim(regexp_replace(type, '\\s+', ' ', 'g'))) IN (SELECT type_code FROM c)
            THEN lower(trim(regexp_replace(type, '\\s+', ' ', 'g'))) END AS suggested
FROM i"""

POSTAL_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"
VALIDATION_FLAGS = ["missing_name", "missing_city", "bad_type", "bad_coordinates", "bad_postal", "bad_phone"]


def validation_flags(records: DataFrame, types: DataFrame) -> DataFrame:
    """Every record with one true-means-problem flag per check and ``valid``.

    All input columns are kept so invalid rows can be quarantined whole.
    """
    codes = types.select(F.col("type_code").alias("_code")).distinct()
    flagged = records.join(codes, records["type"] == codes["_code"], "left")
    lon_text, lat_text = F.col("longitude"), F.col("latitude")
    lon, lat = decimal_or_null("longitude"), decimal_or_null("latitude")
    digits = phone_digits("phone")
    flags = {
        "missing_name": F.col("name").isNull() | (trim_whitespace("name") == ""),
        "missing_city": F.col("city").isNull() | (trim_whitespace("city") == ""),
        "bad_type": F.col("_code").isNull(),
        "bad_coordinates": (
            (lon_text.isNull() != lat_text.isNull())
            | (lon_text.isNotNull() & lon.isNull()) | (lat_text.isNotNull() & lat.isNull())
            | F.coalesce(~lat.between(-90, 90), F.lit(False))
            | F.coalesce(~lon.between(-180, 180), F.lit(False))),
        "bad_postal": F.col("postal_code").isNotNull() & ~F.col("postal_code").rlike(POSTAL_PATTERN),
        "bad_phone": F.col("phone").isNotNull() & phone_e164("phone").isNull(),
    }
    out = flagged.withColumns(flags).drop("_code")
    valid = None
    for name in VALIDATION_FLAGS:
        valid = ~F.col(name) if valid is None else valid & ~F.col(name)
    return out.withColumn("valid", valid)


RECORD_VALIDATION_SQL = f"""
WITH f AS (SELECT snapshot, id,
  name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' AS missing_name,
  city IS NULL OR regexp_replace(city, '^\\s+|\\s+$', '', 'g') = '' AS missing_city,
  type IS NULL OR type NOT IN (SELECT type_code FROM brewery_types) AS bad_type,
  ((longitude IS NULL) <> (latitude IS NULL))
    OR (longitude IS NOT NULL AND {decimal_sql('longitude')} IS NULL)
    OR (latitude IS NOT NULL AND {decimal_sql('latitude')} IS NULL)
    OR coalesce(NOT ({decimal_sql('latitude')} BETWEEN -90 AND 90), false)
    OR coalesce(NOT ({decimal_sql('longitude')} BETWEEN -180 AND 180), false) AS bad_coordinates,
  postal_code IS NOT NULL AND NOT regexp_full_match(postal_code, '[0-9]{{5}}(-[0-9]{{4}})?') AS bad_postal,
  phone IS NOT NULL AND NOT (length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
    OR (length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11
        AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '1'))) AS bad_phone
  FROM snapshot_records)
SELECT *, NOT (missing_name OR missing_city OR bad_type OR bad_coordinates OR bad_postal OR bad_phone) AS valid FROM f"""


def phone_normalize(records: DataFrame) -> DataFrame:
    """Distinct (id, phone) pairs with the digits and a '+1' international form."""
    pairs = records.where(F.col("phone").isNotNull()).select("id", "phone").distinct()
    return pairs.select("id", "phone", phone_digits("phone").alias("digits"),
                        phone_e164("phone").alias("normalized"))


PHONE_NORMALIZE_SQL = """
WITH p AS (SELECT DISTINCT id, phone FROM snapshot_records WHERE phone IS NOT NULL),
d AS (SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM p)
SELECT id, phone, digits,
       CASE WHEN length(digits) = 10 THEN '+1' || digits
            WHEN length(digits) = 11 AND starts_with(digits, '1') THEN '+1' || substr(digits, 2) END AS normalized
FROM d"""


def cast_coordinates(records: DataFrame) -> DataFrame:
    """Text coordinates to doubles; text that is not a plain decimal is NULL."""
    return records.select("snapshot", "id", decimal_or_null("longitude").alias("longitude"),
                          decimal_or_null("latitude").alias("latitude"))


CAST_COORDINATES_SQL = f"""
SELECT snapshot, id, {decimal_sql('longitude')} AS longitude, {decimal_sql('latitude')} AS latitude
FROM snapshot_records"""


def standardize_locations(records: DataFrame) -> DataFrame:
    """City, state and type text cleaned with ``standardize``."""
    return records.select("snapshot", "id", standardize("city").alias("city"),
                          standardize("state").alias("state"), standardize("type").alias("type"))


STANDARDIZE_LOCATIONS_SQL = f"""
SELECT snapshot, id, {std_sql('city')} AS city, {std_sql('state')} AS state, {std_sql('type')} AS type
FROM snapshot_records"""

CURATE_RECORDS_SQL = """
SELECT name, type, city, state FROM snapshot_records WHERE city IS NOT NULL"""
