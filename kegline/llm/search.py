"""Exact search for the nearest vectors by tiled matrix products.

Queries and candidates are cut into tiles.  Candidates are dealt to shards
of bounded size, and the queries pass by every shard, one tile at a time.
Each shard keeps the best scores of each query; the short lists are then
merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lists merged into one at each level of the tree.
FAN_IN = 16
# Components of the candidates that a task holds, on average.
SHARD_COMPONENTS = 1 << 24
_EXACT_SINGLE, _EXACT_FLOAT, _EXACT_LONG = 2.0 ** 24, 2.0 ** 53, 2.0 ** 63
_LEAST = np.iinfo(np.int64).min


def _packed(cells: np.ndarray) -> bytes:
    """Whole numbers as the narrowest of three types that holds them all."""
    most = np.abs(cells).max(initial=0)
    return cells.astype(np.int16 if most < 2 ** 15 else np.int32 if most < 2 ** 31 else np.float64).tobytes()


def _unpacked(cells: bytes, rows: int, dim: int) -> np.ndarray:
    width = len(cells) // (rows * dim) if dim else 8
    return np.frombuffer(cells, {2: np.int16, 4: np.int32, 8: np.float64}[width]).reshape(rows, dim)


def _tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """(dim, ids, cells) with the ids and components of up to ``rows`` vectors of one length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def tile(dim: int) -> pa.RecordBatch:
            part = held.pop(dim)
            return pa.RecordBatch.from_pydict({
                "dim": pa.array([dim], pa.int32()), "ids": [np.array([i for i, _ in part], np.int64).tobytes()],
                "cells": [_packed(np.array([v for _, v in part], np.float64))]})

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                v = vector.values.to_numpy(zero_copy_only=False)
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == rows:
                    yield tile(len(v))
        for dim in list(held):
            yield tile(dim)

    return vectors.mapInArrow(pack, "dim int, ids binary, cells binary")


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, as integers.

    Floating-point products are exact while every sum stays below 2**53;
    larger ones are computed with 64-bit or, beyond these, unbounded integers.
    """
    dim = queries.shape[1]
    most = max(dim, 1) * np.prod([max(float(m.max(initial=0)), -float(m.min(initial=0))) for m in (queries, candidates)])
    if most < _EXACT_FLOAT:
        exact = np.float32 if most < _EXACT_SINGLE else np.float64
        return (queries.astype(exact) @ candidates.astype(exact).T).astype(np.int64)
    if most < _EXACT_LONG:
        return queries.astype(np.int64) @ candidates.astype(np.int64).T
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (queries, candidates)]
    return whole[0] @ whole[1].T


def best_in_shard(asked: np.ndarray, queries: np.ndarray, tiles: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[np.ndarray]:
    """Places of the queries, ids and scores of the ``k`` highest scores of each, ties to smaller ids.

    ``asked`` are the ids of the queries and ``tiles`` the ids and components
    of the candidates.  Once a query has ``k`` scores, only those that are no
    lower than its least one are looked at.
    """
    least = np.full(len(asked), _LEAST)
    best = [np.empty(0, np.int64) for _ in range(3)]
    for ids, cells in tiles:
        scores = products(queries, cells).astype(np.int64, copy=False)
        if len(ids) > k and (least == _LEAST).any():
            others = np.where(ids == asked[:, None], _LEAST, scores)
            least = np.maximum(least, np.partition(others, len(ids) - k, axis=1)[:, len(ids) - k])
        at, column = np.nonzero(scores >= least[:, None])
        other = ids[column] != asked[at]
        at, column = at[other], column[other]
        if not len(at):
            continue
        place, i, score = (np.concatenate(x) for x in zip(best, (at, ids[column], scores[at, column]), strict=True))
        order = np.lexsort((i, -score, place))
        place, i, score = place[order], i[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        full = rank == k - 1
        least[place[full]] = score[full]
        best = [x[rank < k] for x in (place, i, score)]
    return best


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    query_tile: int = 2048, candidate_tile: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` highest inner products.

    ``is_query`` picks the queries among the rows; a row is no candidate for
    its own id.  Components must be whole numbers.  Rows with a null id,
    vector or component, or one that is not finite, take no part; vectors of
    different lengths aren't compared.  Of several rows with one id each is
    a candidate, and an id with several vectors asks with all of them.  Scores must fit 64 bits.
    """
    vector = vectors[vector_col].cast("array<double>")
    sound = vectors[id_col].isNotNull() & vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    kept = vectors.where(sound)
    rows = kept.select(kept[id_col].cast("long").alias("id"), vector.alias("v"))
    # A shard's candidates are held by one task, so there are more shards for more candidates.
    components = kept.agg(F.sum(F.size(vector).cast("long"))).first()[0] or 0
    n_shards = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-components // SHARD_COMPONENTS))
    asked = _tiles(vectors.where(sound & is_query).select(vectors[id_col].cast("long").alias("id"), vector.alias("v"))
                   .distinct(), query_tile)
    queries = asked.select("*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    candidates = _tiles(rows, candidate_tile).select(
        "*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("ids"), F.lit(n_shards)).cast("int").alias("shard"))
    shards = candidates.unionByName(queries).repartitionById(n_shards, "shard").sortWithinPartitions("shard", "asks")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        shard = None
        for batch in batches:
            for n in range(batch.num_rows):
                r = batch.slice(n, 1).to_pylist()[0]
                if r["shard"] != shard:
                    shard, held = r["shard"], {}
                ids = np.frombuffer(r["ids"], np.int64)
                cells = _unpacked(r["cells"], len(ids), r["dim"])
                if not r["asks"]:
                    held.setdefault(r["dim"], []).append((ids, cells))
                    continue
                for at in range(0, len(ids), 256):
                    asked = ids[at:at + 256]
                    place, found, scores = best_in_shard(asked, cells[at:at + 256], held.get(r["dim"], []), k)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (asked[place], found, scores)],
                                                     ["query_id", "vec_id", "score"])

    found = shards.mapInArrow(select, "query_id long, vec_id long, score long")
    order = F.struct((-F.col("score")).alias("_s"), "vec_id")
    best = F.slice(F.array_sort(F.collect_list(order)), 1, k)
    lists = found.groupBy("query_id", F.pmod(F.xxhash64("vec_id"), F.lit(FAN_IN)).alias("_part")).agg(best.alias("top"))
    merged = lists.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return merged.select("query_id", F.posexplode("top")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.vec_id").alias("vec_id"),
        (-F.col("col._s")).alias("score"))
