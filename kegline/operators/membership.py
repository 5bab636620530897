"""Keep the rows whose key is in another table, without moving the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys that are sent to every executor as they are.
MAX_BROADCAST_KEYS = 1_000_000
# Bits of the filter for more keys, 32 MB; with 30 million keys it lets through a tenth of the other rows.
FILTER_BITS = 1 << 28


def _bit(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1


def may_be_in(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``keys``, by a broadcast filter of fixed size.

    Every key sets one bit of a large bitmap by its hash.  A row whose bit is
    not set can't match; what is left needs an exact join.
    """
    key = keys.columns[0]
    bitmap = keys.groupBy(F.bitmap_bucket_number(_bit(key)).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_bit(key))).alias("_bits"))
    place = F.bitmap_bit_position(_bit(column))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(_bit(column)) == F.col("_bucket"))
            .where(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1).select(*rows.columns))


def join_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Inner join of large ``rows`` with stored ``keys``, whose first column holds the keys, each once.

    Few keys are broadcast, so ``rows`` stay where they are.  For many, rows
    without a match are filtered out before the rest is shuffled.
    """
    key = keys.columns[0]
    if keys.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), rows[column] == keys[key])
    found = may_be_in(rows, column, keys.select(key))
    return found.join(keys, found[column] == keys[key])
