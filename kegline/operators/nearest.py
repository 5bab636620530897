"""The nearest other listings of every listing.

Coordinates become points on a sphere in space, where a straight line is the
shorter the nearer two places are.  Planes cut space into cells of about
equally many points, small ones where listings are dense.  A place first looks
around in its own cell; the distance found there limits the cells that can
hold anything nearer, and only these are searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.parse import decimal_or_null
from kegline.operators.versions import snapshot_listings
from kegline.session import stored

EARTH_KM = 6371.0
# Points in a cell, which one task compares with each other.  There are at most
# 2**MAX_DEPTH cells, as every task holds their planes; beyond that they grow.
CELL = 4000
MAX_DEPTH = 16
# Points per cell that the planes are fitted on; all points are then placed.
_SAMPLED = 32
_XYZ = ["x", "y", "z"]


@dataclass(frozen=True)
class Cells:
    """A full binary tree: node i is cut at ``at[i]`` of ``axis[i]`` into nodes 2i + 1 and 2i + 2.

    ``low`` and ``high`` are the corners of every node; the last nodes are the cells.
    """

    depth: int
    axis: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``points``, cell) of every cell no farther from a point than its squared ``reach``."""
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            row, node = np.repeat(row, 2), np.repeat(2 * node + 1, 2)
            node[1::2] += 1
            p = points[row]
            gap = np.maximum(np.maximum(self.low[node] - p, p - self.high[node]), 0)
            near = (gap ** 2).sum(1) <= reach[row]
            row, node = row[near], node[near]
        return row, node


def fit_cells(sample: np.ndarray, depth: int) -> Cells:
    """Cut the sample in half along its longest side, ``depth`` times."""
    inner = 2 ** depth - 1
    axis, at = np.zeros(inner, np.int64), np.zeros(inner)
    low, high = np.full((2 * inner + 1, 3), -np.inf), np.full((2 * inner + 1, 3), np.inf)
    held = {0: sample}
    for i in range(inner):
        points = held.pop(i)
        if len(points):
            axis[i] = np.ptp(points, axis=0).argmax()
            at[i] = np.median(points[:, axis[i]])
        above = points[:, axis[i]] > at[i]
        for child, part in ((2 * i + 1, points[~above]), (2 * i + 2, points[above])):
            low[child], high[child], held[child] = low[i], high[i], part
        high[2 * i + 1, axis[i]] = low[2 * i + 2, axis[i]] = at[i]
    return Cells(depth, axis, at, low, high)


def closest(places: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places in ``points``, squared distances) of the ``k`` points nearest to each place, in any order."""
    k = min(k, len(points))
    index, square = np.empty((len(places), k), np.int64), np.empty((len(places), k))
    for i in range(0, len(places), 256):
        d = ((places[i:i + 256, None] - points[None]) ** 2).sum(2)
        index[i:i + 256] = np.argpartition(d, k - 1, axis=1)[:, :k] if k else 0
        square[i:i + 256] = np.take_along_axis(d, index[i:i + 256], axis=1)
    return index, square


def nearest_listings(records: DataFrame, k: int = 5, stamp: str | None = None) -> DataFrame:
    """(id, rank, neighbor_id, distance_km) of the ``k`` nearest others of every current listing.

    Listings without usable coordinates take no part.  Of equally near
    listings any may be given.
    """
    lon, lat = decimal_or_null("longitude"), decimal_or_null("latitude")
    listings = stored(snapshot_listings(records, stamp).select("id", lon.alias("lon"), lat.alias("lat"))
                      .where("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"), "located")
    # One place needs no more than k others of its own, however many it has.
    turn = F.row_number().over(Window.partitionBy("lon", "lat").orderBy("id"))
    across = F.cos(F.radians("lat"))
    points = stored(listings.withColumn("turn", turn).where(F.col("turn") <= k + 1).select(
        "id", "lon", "lat", "turn", (across * F.cos(F.radians("lon"))).alias("x"), (across * F.sin(F.radians("lon"))).alias("y"),
        F.sin(F.radians("lat")).alias("z")), "points")
    n = points.count()
    depth = min(max(int(np.ceil(np.log2(max(n, 1) / CELL))), 0), MAX_DEPTH)
    sample = points.sample(min(1.0, _SAMPLED * 2 ** depth / max(n, 1)), seed=1) if depth else points.limit(0)
    cells = fit_cells(sample.select(*_XYZ).toPandas().to_numpy(float).reshape(-1, 3), depth)

    @F.pandas_udf("long")
    def cell_of(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        return pd.Series(cells.cell_of(np.column_stack([x, y, z])))

    def look_around(own: pd.DataFrame) -> pd.DataFrame:
        places = own[own["turn"] == 1]
        _, square = closest(places[_XYZ].to_numpy(), own[_XYZ].to_numpy(), k + 1)
        reach = square.max(1) if len(own) > k else np.full(len(places), np.inf)
        row, cell = cells.within(places[_XYZ].to_numpy(), reach)
        return places.iloc[row][["lon", "lat", *_XYZ]].assign(reach=reach[row], cell=cell)

    def search(places: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        index, square = closest(places[_XYZ].to_numpy(), inside[_XYZ].to_numpy(), k + 1)
        row, column = np.nonzero(square <= places["reach"].to_numpy()[:, None])
        return places.iloc[row][["lon", "lat"]].assign(
            neighbor_id=inside["id"].to_numpy()[index[row, column]], square=square[row, column])

    placed = stored(points.withColumn("cell", cell_of(*_XYZ)), "placed")
    asked = placed.groupBy("cell").applyInPandas(look_around, "lon double, lat double, x double, y double, z double, reach double, cell long")
    found = asked.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(
        search, "lon double, lat double, neighbor_id string, square double")
    near = found.groupBy("lon", "lat").agg(F.slice(F.array_sort(F.collect_list(F.struct("square", "neighbor_id"))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda o: ~o["neighbor_id"].eqNullSafe(F.col("id"))), 1, k)
    return listings.join(near, ["lon", "lat"]).select("id", F.posexplode(others).alias("rank", "o")).select(
        "id", (F.col("rank") + 1).alias("rank"), "o.neighbor_id",
        (2 * EARTH_KM * F.asin(F.least(F.sqrt("o.square") / 2, F.lit(1.0)))).alias("distance_km"))
