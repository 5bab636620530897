"""Duplicate clusters and fuzzy name pairs against brute force."""

import datetime as dt
import itertools

from kegline.operators import versions
from kegline.tables import RECORD_SCHEMA


def listing_rows(spark, rows):
    """Made-up listings from (id, name, city, state, postal_code, phone)."""
    landed = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("s1", landed, i, n, "micro", None, None, c, s, z, None, None, None, p, None, None, None)
         for i, n, c, s, z, p in rows], RECORD_SCHEMA)


def grams(text):
    return {text} if len(text) < 3 else {text[i:i + 3] for i in range(len(text) - 2)}


def test_only_the_last_snapshot_of_each_listing_is_ranked(spark, monkeypatch):
    ranked, rank = [], versions.one_row_per

    def spy(rows, keys, first=None):
        ranked.extend((r.id, r.snapshot, r.name) for r in rows.collect())
        return rank(rows, keys, first)

    monkeypatch.setattr(versions, "one_row_per", spy)
    landed = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(snapshot, landed, i, name, *[None] * 13) for snapshot, i, name in [
            ("s1", "a", "old"), ("s2", "a", "new"), ("s2", "a", "next"), ("s1", "gone", "last"), ("s0", "gone", "old"),
            ("s1", None, "last"), ("s0", None, "old"), (None, "unknown", "last"), (None, "a", "old")]], RECORD_SCHEMA)
    got = {(r.id, r.snapshot, r.name) for r in versions.latest_per_id(records).collect()}
    last = {("gone", "s1", "last"), (None, "s1", "last"), ("unknown", None, "last")}
    assert got == last | {("a", "s2", "new")}
    assert set(ranked) == last | {("a", "s2", "new"), ("a", "s2", "next")}
