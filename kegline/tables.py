"""Schemas and readers of the directory tables.

The raw tables are Parquet files named after the table inside one data
folder; readers take that folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a bronze record, in table order.
RECORD_COLUMNS = [
    "snapshot", "landed_at", "id", "name", "type", "street", "address_2",
    "city", "state", "postal_code", "country", "longitude", "latitude",
    "phone", "website_url", "updated_at", "tags",
]

# The fields a record carries itself (all but the snapshot bookkeeping).
FIELD_COLUMNS = RECORD_COLUMNS[2:]

# The four columns kept by curation, in output order.
CURATED_COLUMNS = ["name", "type", "city", "state"]

# Fields whose change makes a new version of a listing.
VERSION_COLUMNS = ["name", "type", "street", "city", "state", "postal_code",
                   "phone", "website_url"]

_TIMESTAMP_FIELDS = {"landed_at", "updated_at"}

RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.ArrayType(T.StringType()) if c == "tags"
                   else T.TimestampType() if c in _TIMESTAMP_FIELDS
                   else T.StringType()) for c in RECORD_COLUMNS])

# Fields of one listing object inside an API response body.  The API sends
# every value as text, lists excepted.
BODY_FIELDS = [c for c in FIELD_COLUMNS]
BODY_SCHEMA = T.StructType(
    [T.StructField(c, T.ArrayType(T.StringType()) if c == "tags" else T.StringType())
     for c in BODY_FIELDS])

CURATED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CURATED_COLUMNS])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet data folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze record of every snapshot."""
    return read_table(spark, data_dir, "snapshot_records")


def brewery_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory's fixed list of listing type codes."""
    return read_table(spark, data_dir, "brewery_types")


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests issued by fetch runs."""
    return read_table(spark, data_dir, "fetch_requests")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded HTTP attempts answering the page requests."""
    return read_table(spark, data_dir, "api_responses")
