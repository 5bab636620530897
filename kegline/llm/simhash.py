"""Group near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on one of a few parts of their
bits.  These shared patterns are the upper nodes of an index: each gets its
fingerprints in Gray order, where neighbours differ in few bits, and below it
nodes hold the bits that all their fingerprints share.  Two nodes are set
aside together once these bits differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.llm.texts import broadcast_if_small, map_texts, without_rows
from kegline.operators.components import connected_components
from kegline.session import ensure_checkpoint_dir

_BITS = 64
# Fingerprints under one upper node that one task compares; larger nodes are
# divided into blocks and every pair of blocks is compared in a task of its own.
BLOCK = 4096
_FAN = 8  # children of a node
_DIRECT = 32  # fingerprints that are compared without nodes below them


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles.

    Words are divided by ASCII white space and A to Z count as lower case.  A
    text of fewer words than a shingle is one shingle, one of none gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends][:max(len(words) - shingle + 1, 1)]
    h = xxhash.xxh64_intdigest
    hashes = np.array([h(joined[s:e - 1], 42) for s, e in zip(starts, ends[min(shingle, len(words)) - 1:], strict=True)], "<u8")
    set_in = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        set_in += np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, code) of every row, the fingerprint as a signed number."""
    return map_texts(docs, id_col, text_col, [T.StructField("code", T.LongType(), False)],
                     lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64).tolist()], binary=True)


def upper_masks(distance: int) -> list[int]:
    """Bit masks of which two fingerprints within ``distance`` agree on at least one.

    The bits are cut into one part more than may differ, then the rest of
    each part's bits again, so that a mask holds enough of them.
    """
    def parts(bits: list[int]) -> list[list[int]]:
        n = distance + 1
        return [bits[len(bits) * i // n:len(bits) * (i + 1) // n] for i in range(n)]

    every = list(range(_BITS))
    return [sum(1 << b for b in [*first, *second]) for first in parts(every)
            for second in parts([b for b in every if b not in first])]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking nodes a and b; a label is the first node of its group."""
    while len(apart := np.flatnonzero(label[a] != label[b])):
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while not np.array_equal(label, above := label[label]):
            label = above
    return label


def link_groups(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each of the fingerprints, which must be in Gray order, the first one of its group."""
    n, label = len(codes), np.arange(len(codes))
    for step in range(1, min(n, _DIRECT)):
        near = np.flatnonzero(np.bitwise_count(codes[step:] ^ codes[:-step]) <= distance)
        label = _join(label, near, near + step)
    if n <= _DIRECT:
        return label
    # Levels of the index: the bits set in all and in any fingerprint of a node.
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), _FAN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(levels[-1][1], starts)))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        every, some = levels[level]
        # Bits that all of one node have and none of the other differ for every pair.
        apart = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a]))
        a, b = a[apart <= distance], b[apart <= distance]
        if level == 0:
            label = _join(label, a, b)
            continue
        # Nodes whose fingerprints are all in one group already need no look.
        size = _FAN ** level
        low, high = (f.reduceat(label, np.arange(0, n, size)) for f in (np.minimum, np.maximum))
        open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[open_], b[open_]
        child = np.arange(_FAN)
        left = np.repeat(a * _FAN, _FAN * _FAN) + np.tile(np.repeat(child, _FAN), len(a))
        right = np.repeat(b * _FAN, _FAN * _FAN) + np.tile(child, _FAN * len(b))
        fits = (left <= right) & (right < len(levels[level - 1][0]))
        left, right = left[fits], right[fits]
        todo += [(level - 1, left[i:i + 100_000], right[i:i + 100_000]) for i in range(0, len(left), 100_000)]
    return label


def near_links(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all ids of ``codes`` (id, code) within ``distance`` bits of each other.

    Codes must be distinct.  Not every pair is linked, but all that are near
    each other are connected.
    """
    masks = [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in upper_masks(distance)]
    nodes = codes.select("id", "code", F.posexplode(F.array(*(F.col("code").bitwiseAND(F.lit(m)) for m in masks))).alias("part", "shared"))
    large = nodes.groupBy("part", "shared").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1").checkpoint()
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    # Each fingerprint of a large node goes to every pair of blocks that holds its own.
    block = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.least(i, own) * F.col("blocks") + F.greatest(i, own))))
    dealt = nodes.join(broadcast_if_small(large), ["part", "shared"], "left")
    keys = ["part", "shared", "block"]
    dealt = dealt.select("id", "code", "part", "shared", block.alias("block")).repartition(*keys).sortWithinPartitions(*keys)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: pa.Table) -> pa.RecordBatch:
            ids, code = held["id"].to_numpy(), held["code"].to_numpy().view(np.uint64)
            group = np.cumsum(np.append(0, _changes(held)))
            order = np.lexsort((gray_rank(code), group))
            ids, code, group = ids[order], code[order], group[order]
            a, b = [], []
            # Small groups are compared all at once, each with its next members.
            size = np.bincount(group)[group]
            for step in range(1, _DIRECT):
                same = np.flatnonzero((group[step:] == group[:-step]) & (size[step:] <= _DIRECT))
                if not len(same):
                    break
                near = same[np.bitwise_count(code[same] ^ code[same + step]) <= distance]
                a.append(ids[near])
                b.append(ids[near + step])
            for g in np.unique(group[size > _DIRECT]):
                lo, hi = np.searchsorted(group, [g, g + 1])
                first = link_groups(code[lo:hi], distance)
                linked = np.flatnonzero(first != np.arange(hi - lo))
                a.append(ids[lo:hi][linked])
                b.append(ids[lo:hi][first[linked]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (a, b)], ["a", "b"])

        def _changes(t: pa.Table) -> np.ndarray:
            return np.logical_or.reduce([np.diff(t[c].to_numpy()) != 0 for c in keys])

        held = None
        for batch in batches:
            held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            if held.num_rows >= 200_000 and len(ends := np.flatnonzero(_changes(held))):
                yield links(held.slice(0, int(ends[-1]) + 1))  # the last group may go on
                held = held.slice(int(ends[-1]) + 1)
        if held is not None and held.num_rows:
            yield links(held)

    return dealt.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, code, component_id) of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the row's
    own included.  Ids must be whole numbers.  A row with a null id gets the
    group of its fingerprint, if that has other rows, and links no others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    copies = found.groupBy("code").agg(F.min("doc_id").cast("long").alias("id")).checkpoint()
    groups = connected_components(near_links(copies.where("id IS NOT NULL"), distance))
    named = copies.join(groups, "id", "left").select("code", F.coalesce("component", "id").alias("component_id")).checkpoint()
    return found.join(broadcast_if_small(named), "code").select("doc_id", "code", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with the first row of each group of near duplicates; see ``without_rows`` for what ``docs`` may be."""
    return without_rows(docs, lambda rows, number: near_duplicates(rows, shingle, distance, number, text_col)
                        .where("doc_id <> component_id").select("doc_id"))
