"""Named jobs over a data folder.

Every job takes a session and the folder holding the directory's Parquet
tables (``snapshot_records``, ``brewery_types``, ``fetch_requests``,
``api_responses``) and returns a DataFrame.  Jobs that write tables put
them under the session's work folder (``spark.checkpoint.dir``) and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline import tables
from kegline.operators import (
    curate, fetchlog, golden, history, learning, matching, nearest, places, profile, quality, reports, sketches,
)
from kegline.plans import ingest, layers, merge
from kegline.session import new_path, stored
from kegline.sources import versioned
from kegline.sources.parquet import read_parquet, write_archive, write_keyed, write_parquet
from kegline.sources.snapshots import land_snapshots, scan_snapshots


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.records(spark, data_dir)


def curate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, type, city, state of every record with a city."""
    return curate.curate(_records(spark, data_dir))


def snapshot_counts(spark, data_dir):
    """Volume per snapshot."""
    return profile.snapshot_counts(_records(spark, data_dir))


def latest_snapshot_counts(spark, data_dir):
    """Gold counts of the latest snapshot only."""
    return reports.latest_snapshot_counts(_records(spark, data_dir))


def distinct_listing_counts(spark, data_dir):
    """Distinct listings per (type, city)."""
    return reports.distinct_listing_counts(_records(spark, data_dir))


def standardized_gold(spark, data_dir):
    """Gold counts over cleaned keys."""
    return reports.standardized_gold(_records(spark, data_dir))


def city_state_counts(spark, data_dir):
    """Rows and listings per (state, city)."""
    return reports.city_state_counts(_records(spark, data_dir))


def type_rollup(spark, data_dir):
    """Listings by state, city and type with subtotals."""
    return reports.type_rollup(_records(spark, data_dir))


def top_cities_per_state(spark, data_dir):
    """Top five cities per state in the latest snapshot."""
    return reports.top_cities_per_state(_records(spark, data_dir))


def type_share_by_state(spark, data_dir):
    """Type shares per state in the latest snapshot."""
    return reports.type_share_by_state(_records(spark, data_dir))


def type_trend(spark, data_dir):
    """Listings per type and snapshot."""
    return reports.type_trend(_records(spark, data_dir))


def state_summary(spark, data_dir):
    """Summary per state of the latest snapshot."""
    return reports.state_summary(_records(spark, data_dir))


def gold_run_diff(spark, data_dir):
    """Changed (type, city) counts between the two newest snapshots."""
    return reports.gold_run_diff(_records(spark, data_dir))


def grid_cell_counts(spark, data_dir):
    """Listings per one-degree cell."""
    return reports.grid_cell_counts(_records(spark, data_dir))


def website_host_counts(spark, data_dir):
    """Listings per website host."""
    return reports.website_host_counts(_records(spark, data_dir))


def name_word_counts(spark, data_dir):
    """Word frequencies of listing names."""
    return reports.name_word_counts(_records(spark, data_dir))


def late_landings(spark, data_dir):
    """Late landing per snapshot."""
    return reports.late_landings(_records(spark, data_dir))


def volume_anomalies(spark, data_dir):
    """Snapshots whose listing count departs from the recent ones."""
    return reports.volume_anomalies(_records(spark, data_dir))


def null_profile(spark, data_dir):
    """Missing, blank and distinct values per column."""
    return profile.null_profile(_records(spark, data_dir))


def field_coverage(spark, data_dir):
    """Records carrying each field, per snapshot."""
    return profile.field_coverage(_records(spark, data_dir))


def city_variants(spark, data_dir):
    """City spellings that merge after clean-up."""
    return profile.city_variants(_records(spark, data_dir))


def partition_key_audit(spark, data_dir):
    """City values unsafe as partition folder names."""
    return profile.partition_key_audit(_records(spark, data_dir))


def repeated_records(spark, data_dir):
    """Listings repeated within one snapshot."""
    return profile.repeated_records(_records(spark, data_dir))


def invalid_types(spark, data_dir):
    """Raw types that are not valid codes."""
    return profile.invalid_types(_records(spark, data_dir), tables.brewery_types(spark, data_dir))


def phone_normalize(spark, data_dir):
    """Phone numbers in one international format."""
    return profile.phone_normalize(_records(spark, data_dir))


def cast_coordinates(spark, data_dir):
    """Coordinates as numbers."""
    return profile.cast_coordinates(_records(spark, data_dir))


def standardize_locations(spark, data_dir):
    """Cleaned city, state and type."""
    return profile.standardize_locations(_records(spark, data_dir))


def first_last_seen(spark, data_dir):
    """First and last listing of each id."""
    return history.first_last_seen(_records(spark, data_dir))


def listing_churn(spark, data_dir):
    """Listings added, returning and removed per snapshot."""
    return history.listing_churn(_records(spark, data_dir))


def type_transitions(spark, data_dir):
    """Moves between types."""
    return history.type_transitions(_records(spark, data_dir))


def closures(spark, data_dir):
    """Listings that turned closed."""
    return history.closures(_records(spark, data_dir))


def stale_listings(spark, data_dir):
    """Listings not updated for a year."""
    return history.stale_listings(_records(spark, data_dir))


def snapshot_diff(spark, data_dir):
    """Listings added, removed or changed per snapshot."""
    return history.snapshot_diff(_records(spark, data_dir))


# Fetch log --------------------------------------------------------------


def http_fetch(spark, data_dir):
    """Final status and record count per page request, from the response log."""
    return fetchlog.http_fetch_report(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir))


def failed_fetch_report(spark, data_dir):
    """Page requests that never got an acceptable answer, with the reason."""
    return fetchlog.failed_requests(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir))


def page_completeness(spark, data_dir):
    """Paging completeness per run and shard."""
    return fetchlog.page_completeness(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir))


def fetch_attempt_stats(spark, data_dir):
    """Responses per run, attempt and status."""
    return fetchlog.attempt_stats(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir))


def landing_audit(spark, data_dir):
    """Listings lost, unexplained or altered between the source's answers and the landed snapshots."""
    return fetchlog.landing_audit(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir),
                                  _records(spark, data_dir))


def decode_bodies(spark, data_dir):
    """Accepted response bodies as listing records."""
    return fetchlog.decode_bodies(tables.api_responses(spark, data_dir))


# Jobs that write tables ---------------------------------------------------


def bronze_to_gold(spark, data_dir):
    """Gold: curated rows per exact (type, city), written as unpartitioned Parquet."""
    gold_root = new_path(spark, "gold")
    layers.bronze_to_gold(curate.curate(_records(spark, data_dir)), gold_root, ["type", "city"])
    return layers.read_gold(spark, gold_root, ["type", "city"])


def gold_type_state_counts(spark, data_dir):
    """Gold keyed by state: curated rows per exact (type, state)."""
    gold_root = new_path(spark, "gold-state")
    layers.bronze_to_gold(curate.curate(_records(spark, data_dir)), gold_root, ["type", "state"])
    return layers.read_gold(spark, gold_root, ["type", "state"])


def silver_by_state(spark, data_dir):
    """Silver partitioned by state instead of city, read back as strings."""
    silver_root = new_path(spark, "silver-state")
    layers.bronze_to_silver(curate.curate(_records(spark, data_dir)), silver_root, ["state"])
    return layers.read_silver(spark, silver_root, partition_by=["state"]).select("name", "type", "city", "state")


def city_lookup(spark, data_dir, city: str = "Port Adley"):
    """Silver rows of one city; only that city's partition folder is read."""
    silver_root = new_path(spark, "silver")
    layers.bronze_to_silver(curate.curate(_records(spark, data_dir)), silver_root, ["city"])
    # An empty city is stored in the partition of missing values; curated rows have none of these.
    stored = F.col("city").isNull() if city == "" else F.col("city") == F.lit(city)
    return layers.read_silver(spark, silver_root).where(stored).withColumn("city", F.lit(city))


def check_row_count(spark, data_dir, minimum: int = 1):
    """Quality gate report over the curated rows."""
    return quality.check_row_count(curate.curate(_records(spark, data_dir)), minimum)


def daily_type_city_counts(spark, data_dir):
    """Gold counts per snapshot, type and city, written partitioned by snapshot."""
    root = new_path(spark, "daily-gold")
    counts = reports.daily_type_city_counts(_records(spark, data_dir))
    versioned.publish(spark, root, lambda path: write_parquet(counts, path, ["snapshot"]))
    schema = layers.layer_schema(["snapshot", "type", "city"], ["snapshot"])
    schema = T.StructType(schema.fields[:-1] + [T.StructField("count", T.LongType()), schema.fields[-1]])
    return versioned.read_current(spark, root, schema).select("snapshot", "type", "city", "count")


def current_directory(spark, data_dir):
    """The current directory, written as a table keyed by id."""
    path = new_path(spark, "directory")
    directory = history.current_directory(_records(spark, data_dir))
    write_keyed(directory, path, ["id"])
    return read_parquet(spark, path)


def directory_history(spark, data_dir):
    """Versions of every listing with validity ranges, keyed by (id, version)."""
    path = new_path(spark, "directory-history")
    write_keyed(history.directory_history(_records(spark, data_dir)), path, ["id", "version"])
    return read_parquet(spark, path)


def record_validation(spark, data_dir, checked: str | None = None):
    """Problem flags per record, written in one pass over the records to
    ``checked`` (by default under the work folder).

    Its folder ``valid=false`` is the quarantine: it holds the invalid records
    whole, with their flags.  Of valid records only the flags are kept.
    """
    flagged = profile.validation_flags(_records(spark, data_dir), tables.brewery_types(spark, data_dir))
    report = ["snapshot", "id", *profile.VALIDATION_FLAGS, "valid"]
    whole = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in flagged.columns if c not in report]
    path = checked or new_path(spark, "checked-records")
    flagged.select(*report, *whole).write.partitionBy("valid").parquet(path)
    return read_parquet(spark, path, flagged.schema).select(*report)


def decode_quarantine(spark, data_dir):
    """Status-200 responses whose body is not a JSON array, written with the raw body."""
    path = new_path(spark, "decode-quarantine")
    write_parquet(fetchlog.quarantined_bodies(tables.api_responses(spark, data_dir)), path)
    return read_parquet(spark, path).drop("body")


def raw_archive(spark, data_dir, uri: str | None = None):
    """Every bronze record copied to Parquet at ``uri`` and read back."""
    uri = uri or new_path(spark, "archive")
    write_archive(_records(spark, data_dir), uri)
    return read_parquet(spark, uri)


def snapshot_landing(spark, data_dir):
    """Every snapshot landed as a bronze JSON folder and read back."""
    root = new_path(spark, "bronze")
    land_snapshots(_records(spark, data_dir), root, shuffle=False)
    return scan_snapshots(spark, f"{root}/snapshot=*", schema=tables.RECORD_SCHEMA).select(*tables.RECORD_COLUMNS)


# Equivalent SQL of the written-and-read-back jobs above.
RAW_ARCHIVE_SQL = "SELECT * FROM snapshot_records"
SNAPSHOT_LANDING_SQL = "SELECT * FROM snapshot_records"
SILVER_BY_STATE_SQL = """
SELECT name, type, city, nullif(state, '') AS state FROM snapshot_records WHERE city IS NOT NULL"""
CITY_LOOKUP_SQL = """
SELECT name, type, state, city FROM snapshot_records WHERE city = 'Port Adley'"""


# Sketches and samples -----------------------------------------------------


def approx_distinct_by_state(spark, data_dir):
    """Estimated distinct listings per state across all snapshots."""
    return sketches.approx_distinct_by_state(_records(spark, data_dir))


def approx_city_quantiles(spark, data_dir):
    """Approximate quantiles of listings per city within each state."""
    return sketches.approx_city_quantiles(_records(spark, data_dir))


def heavy_hitter_cities(spark, data_dir):
    """Cities with at least one percent of curated records."""
    return sketches.heavy_hitter_cities(_records(spark, data_dir))


def stratified_sample(spark, data_dir):
    """Ten-percent reproducible sample of current listings, per state."""
    return sketches.stratified_sample(_records(spark, data_dir))


# Matching -------------------------------------------------------------------


def duplicate_listing_clusters(spark, data_dir):
    """Clusters of listing ids linked by shared keys, written as an id-to-cluster table."""
    path = new_path(spark, "duplicate-clusters")
    write_keyed(matching.duplicate_clusters(_records(spark, data_dir)), path, ["id"])
    return read_parquet(spark, path)


def golden_directory(spark, data_dir, members: str | None = None):
    """One clean record per place, written as a table keyed by place; which
    listing belongs to which place is written to ``members`` (by default under
    the work folder)."""
    listings = stored(golden.usable_listings(_records(spark, data_dir), tables.brewery_types(spark, data_dir)), "usable-listings")
    path = new_path(spark, "golden-directory")
    places = stored(golden.golden_records(listings), "places")
    write_keyed(golden.place_members(listings, places), members or new_path(spark, "place-members"), ["id"])
    write_keyed(places.drop("place"), path, ["place_id"])
    return read_parquet(spark, path)


def fuzzy_name_matches(spark, data_dir):
    """Near-identical listing names within one town."""
    return matching.fuzzy_name_pairs(_records(spark, data_dir))


# Places ---------------------------------------------------------------------


def coordinate_fill(spark, data_dir):
    """Coordinates for every current listing, its own or the middle of its city or state."""
    return places.coordinate_fill(_records(spark, data_dir))


def state_repair(spark, data_dir):
    """The full state name of every current listing, also where it is missing or abbreviated."""
    return places.state_repair(_records(spark, data_dir))


def closure_survival(spark, data_dir):
    """How long listings of each type stay open."""
    return history.closure_survival(_records(spark, data_dir))


def nearest_listings(spark, data_dir):
    """The five nearest other listings of every current listing."""
    return nearest.nearest_listings(_records(spark, data_dir), k=5)


# Learning -------------------------------------------------------------------


def type_classifier(spark, data_dir):
    """Held-out listings with their type predicted from the name."""
    return learning.type_classifier(_records(spark, data_dir), tables.brewery_types(spark, data_dir))


def missing_type_fill(spark, data_dir):
    """Current directory with invalid types filled by a model, written with the imputed flag."""
    path = new_path(spark, "filled-directory")
    filled = learning.missing_type_fill(_records(spark, data_dir), tables.brewery_types(spark, data_dir))
    write_keyed(filled.drop("predicted"), path, ["id"])
    return read_parquet(spark, path)


def location_clusters(spark, data_dir):
    """Twenty k-means clusters of current listings by coordinates."""
    return learning.location_clusters(_records(spark, data_dir), k=20)


def directory_merge(spark, data_dir):
    """Directory table upserted once per snapshot in stamp order."""
    return merge.merge_all(_records(spark, data_dir), new_path(spark, "directory-merge"))


def fetch_to_bronze(spark, data_dir):
    """Every run's accepted pages decoded and landed under the run stamp,
    read back; the response log serves as the transport."""
    root = new_path(spark, "bronze-fetch")
    result = ingest.fetch_to_bronze(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir), root)
    return ingest.read_landed(spark, root, result.stamps)


def listing_entity_resolution(spark, data_dir):
    """Every listing id mapped to the business it belongs to, from exact and
    fuzzy evidence; written as an id-to-entity table."""
    path = new_path(spark, "entities")
    write_keyed(matching.entity_resolution(_records(spark, data_dir)), path, ["id"])
    return read_parquet(spark, path)


def silver_file_stats(spark, data_dir):
    """Files, rows and bytes per city partition of freshly written silver."""
    silver_root = new_path(spark, "silver")
    layers.bronze_to_silver(curate.curate(_records(spark, data_dir)), silver_root, ["city"])
    return layers.silver_file_stats(spark, silver_root)


def fetch_latency_report(spark, data_dir):
    """Per run and shard: schedule-to-answer times and first-try share."""
    return fetchlog.fetch_latency(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir))


def status_gate(spark, data_dir):
    """The accepted side of the status gate (final status 200), strict mode off."""
    accepted, _ = fetchlog.status_gate(tables.fetch_requests(spark, data_dir), tables.api_responses(spark, data_dir),
                                       strict=False)
    return accepted


def project_columns(spark, data_dir):
    """name, type, city and state of every bronze record, nothing filtered."""
    return curate.project(_records(spark, data_dir))


PROJECT_COLUMNS_SQL = "SELECT name, type, city, state FROM snapshot_records"
