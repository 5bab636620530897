"""Remove long byte strings that occur more than once in a collection.

Repeats are found by sorting suffixes with bucket pointers: suffixes are put
into buckets by their first bytes, and each bucket is refined by the buckets
that its suffixes reach some bytes later.  As every refinement reuses the
updated buckets, the sorted length doubles each time.

A whole collection can't be sorted in one place.  So every string is first
assigned to an anchor, the piece of it with the smallest hash.  Equal strings
have equal anchors, which gathers the texts to sort in small groups, and
text whose anchor occurs once needs no sorting at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.llm.texts import batches_of, broadcast_if_small
from kegline.session import stored

# A longer text is searched in pieces of this many starts.
_PIECE = 1 << 20
# Different texts of one anchor that are sorted together; the strings of
# anchors with more are told apart by hashes, which spread over all tasks.
_CROWD = 2000
# Bytes sorted at once, unless one anchor has more; sorting takes about 90 times as much memory.
_SORTED_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each string of ``size`` bytes, from sums over a running polynomial."""
    n = 1 << max(len(data), 1024).bit_length()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(int(_BASE), n)[:len(data)], out=total[1:])
    h = (total[size:] - total[:-size]) * _powers(int(_INVERSE), n)[:len(data) - size + 1]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchored_runs(text: bytes, length: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, n, anchor, body) of runs of ``n`` neighbouring strings of ``length`` bytes with one anchor.

    The anchor is the hash of the piece of ``size`` bytes that hashes lowest
    within the string; ``body`` is a hash of all bytes of the run.
    """
    width = length - size + 1
    for first in range(0, len(text) - length + 1, _PIECE):
        part = text[first:first + _PIECE + length - 1]
        hashes = piece_hashes(np.frombuffer(part, np.uint8), size)
        n = len(hashes) - width + 1
        # Smallest key within each window of ``width``, the leftmost of equals.
        low = np.uint64((1 << 21) - 1)
        keys = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
        keys[:len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        blocks = keys.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        at = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & low).astype(np.int64)
        starts = np.append(0, np.flatnonzero(np.diff(at)) + 1)
        anchors = hashes[at[starts]].view(np.int64).tolist()
        ends = [*starts[1:].tolist(), n]
        view = memoryview(part)
        for s, e, anchor in zip(starts.tolist(), ends, anchors, strict=True):
            yield first + s, e - s, anchor, xxhash.xxh3_64_intdigest(view[s:e - 1 + length]) - (1 << 63)


def sort_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket pointer of every suffix after sorting by its first ``length`` bytes.

    Two suffixes have one pointer if and only if these bytes are equal, and
    pointers are ordered like the bytes.  Suffixes shorter than ``length``
    are in buckets of their own.
    """
    n, depth = len(data), min(8, length)
    code = np.zeros(n, np.uint64)
    for i in range(depth):
        code[:n - i] |= data[i:].astype(np.uint64) << np.uint64(8 * (7 - i))
    bucket = np.zeros(n, np.int64)
    active, key, old = np.arange(n), code, np.zeros(n, np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        active, key, old = active[order], key[order], old[order]
        place = np.arange(len(active))
        # A bucket's pointer is the place of its first suffix.
        head = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), place, 0))
        parent = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        bucket[active] = old + head - parent
        # Only buckets with several suffixes need to be refined.
        active = active[np.bincount(head, minlength=len(head))[head] > 1]
        if depth == length or not len(active):
            short = np.arange(max(n - length + 1, 0), n)
            bucket[short] = n + short
            return bucket
        step = min(depth, length - depth)
        old, later = bucket[active], active + step
        key = old * (n + 1) + np.where(later < n, bucket[np.minimum(later, n - 1)], -1) + 1
        depth += step


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Joined (start, end) of the strings at sorted ``starts``."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + length).tolist(), strict=True))


_SPAN = "array<struct<lo:long,hi:long>>"


def find_repeats(docs: DataFrame, length: int, piece: int) -> DataFrame:
    """(row, n_bytes, spans) of the repeated strings of ``docs`` (row, n_bytes, data)."""
    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            out: list[list[int]] = [[], [], [], [], [], []]
            for row, size, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for run in anchored_runs(text, length, piece):
                    for column, value in zip(out, (row, size, *run), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["row", "n_bytes", "start", "n", "anchor", "body"])

    runs = stored(docs.where(F.col("n_bytes") >= length).select("row", "n_bytes", "data").mapInArrow(
        anchor, "row long, n_bytes long, start long, n long, anchor long, body long"), "runs")
    anchors = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("seen"), (F.min("body") == F.max("body")).alias("alike"))
                      .where("seen > 1").select("anchor", "alike"), "anchors")
    shared = stored(runs.join(anchors, "anchor"), "shared")

    # Runs that are equal as a whole repeat in full.  Of the others one of
    # each kind is sorted, to find the strings that different runs share.
    bodies = stored(shared.where("NOT alike").groupBy("anchor", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "n_bytes", "start", "n")).alias("at")), "bodies")
    crowds = stored(bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > _CROWD).select("anchor"), "crowds")
    whole = shared.where("alike").select("row", "n_bytes", "start", "n").unionByName(
        shared.where("NOT alike").join(broadcast_if_small(bodies.where("copies > 1").select("anchor", "body")), ["anchor", "body"])
        .select("row", "n_bytes", "start", "n"))

    wanted = (bodies.join(crowds.withColumn("crowd", F.lit(True)), "anchor", "left")
              .groupBy("at.row", "at.n_bytes").agg(F.collect_list(F.struct(
                  "anchor", "copies", "at.start", "at.n", F.coalesce("crowd", F.lit(False)).alias("crowd"))).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each wanted run, or for crowded anchors a hash of each of its strings."""
        names = ["key", "row", "n_bytes", "start", "copies", "data"]
        kinds = [pa.int64()] * 5 + [pa.binary()]
        for batch in batches_of(batches):
            out: list[list] = [[] for _ in names]
            for row, size, text, runs_of in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for r in runs_of:
                    start, end = r["start"], r["start"] + r["n"]
                    if r["crowd"]:
                        strings = ((xxhash.xxh3_64_intdigest(text[i:i + length]) - (1 << 63), i, None) for i in range(start, end))
                    else:
                        strings = [(r["anchor"], start, text[start:end - 1 + length])]
                    for key, at, data in strings:
                        for column, value in zip(out, (key, row, size, at, r["copies"], data), strict=True):
                            column.append(value)
                if len(out[0]) >= 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names)
                    out = [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names)

    texts = stored(docs.join(wanted, ["row", "n_bytes"]).select("row", "n_bytes", "data", "runs").mapInArrow(
        cut, "key long, row long, n_bytes long, start long, copies long, data binary"), "texts")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(t: pa.Table) -> pa.RecordBatch:
            data, copies, start = t["data"].to_pylist(), t["copies"].to_pylist(), t["start"].to_pylist()
            ends = np.cumsum([len(d) for d in data])
            bucket = sort_buckets(np.frombuffer(b"".join(data), np.uint8), length)
            places = [np.arange(e - len(d), e - length + 1) for d, e in zip(data, ends.tolist(), strict=True)]
            seen = np.bincount(bucket[np.concatenate(places)], minlength=int(bucket.max()) + 1)
            spans = [_spans(np.flatnonzero(seen[bucket[p]] > 1) + s, length) if c == 1 else [] for p, s, c in zip(places, start, copies, strict=True)]
            held = [i for i, s in enumerate(spans) if s]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(t[c].to_pylist(), pa.int64()).take(pa.array(held, pa.int64())) for c in ("row", "n_bytes")),
                 pa.array([[{"lo": a, "hi": b} for a, b in spans[i]] for i in held],
                          pa.list_(pa.struct([("lo", pa.int64()), ("hi", pa.int64())])))], ["row", "n_bytes", "spans"])

        held = None
        for batch in batches:
            held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            # The last anchor may go on in the next batch; the others are sorted a few at a time.
            ends = np.flatnonzero(np.diff(held["key"].to_numpy())) + 1
            size = np.append(0, np.cumsum(pc.binary_length(held["data"]).to_numpy()))
            start = 0
            while start < (ends[-1] if len(ends) else 0):
                full = ends[(ends > start) & (size[ends] - size[start] <= _SORTED_BYTES)]
                end = int(full[-1] if len(full) else ends[ends > start][0])
                yield repeated(held.slice(start, end - start))
                start = end
            held = held.slice(start)
        if held is not None and held.num_rows:
            yield repeated(held)

    sorted_ = (texts.where("data IS NOT NULL").repartition("key").sortWithinPartitions("key", "row", "start")
               .mapInArrow(sort, f"row long, n_bytes long, spans {_SPAN}"))
    strings = texts.where("data IS NULL")
    twice = stored(strings.groupBy("key").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1").select("key"), "strings")
    one = F.array(F.struct(F.col("start").alias("lo"), (F.col("start") + F.lit(length)).alias("hi")))
    return (whole.select("row", "n_bytes", F.array(F.struct(F.col("start").alias("lo"), (F.col("start") + F.col("n") - 1 + length).alias("hi"))).alias("spans"))
            .unionByName(sorted_).unionByName(strings.where("copies = 1").join(broadcast_if_small(twice), "key").select("row", "n_bytes", one.alias("spans")))
            .groupBy("row", "n_bytes").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400, piece: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept) of every row.

    Every byte is removed that lies in a string of ``length`` bytes which
    also starts anywhere else, in the same text or another; strings may
    overlap.  ``spans`` are the removed runs, ``kept`` the bytes that are
    left.  Every row gives one row; of repeated rows all are copies of each
    other.  A null or empty text keeps its no bytes.  ``piece`` is the
    length of the pieces that strings are gathered by.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[id_col], text).alias("row"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.cast("binary").alias("data"))
    found = find_repeats(rows.drop("doc_id"), length, piece)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                           found.schema["spans"], T.StructField("kept", T.BinaryType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches_of(batches):
            removed, spans, kept = [], [], []
            for data, found_in in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                joined: list[dict] = []
                for s in sorted(found_in or [], key=lambda s: s["lo"]):
                    if joined and s["lo"] <= joined[-1]["hi"]:
                        joined[-1]["hi"] = max(joined[-1]["hi"], s["hi"])
                    else:
                        joined.append(dict(s))
                edges = [0, *(x for s in joined for x in (s["lo"], s["hi"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(data) - len(kept[-1]))
                spans.append(joined)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), batch.column(1),
                                              *(pa.array(c, f.type) for c, f in zip((removed, spans, kept), list(arrow)[2:], strict=True))], schema=arrow)

    return rows.join(found, ["row", "n_bytes"], "left").select("doc_id", "n_bytes", "data", "spans").mapInArrow(remove, schema)
