"""Spans found in texts: their Spark type, and counts and digests over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]), containsNull=False)


def as_rows(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in spans]


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def n_of(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans in their order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
