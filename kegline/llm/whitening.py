"""Whiten vectors with eigenvectors that are exact to double precision.

Sums and products of whole-number vectors are gathered by Spark without any
rounding.  The eigenvectors of their covariance are first computed with
32-bit numbers and then corrected by matrix products in extended precision,
each of which doubles the correct digits.  Vectors of eigenvalues that are
too close to be told apart are turned by solving the small problem that their
common space leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.session import stored

_EXACT_FLOAT, _EXACT_LONG = 2.0 ** 53, 2.0 ** 63
_ROUNDS = 40


def refine_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of the symmetric ``a``, from approximate vectors ``x`` in rising order."""
    a, x = a.astype(np.longdouble), x.astype(np.longdouble)
    one, size = np.eye(len(a), dtype=np.longdouble), np.sqrt((a * a).sum())
    values, moved, shape = np.diag(a), np.inf, None
    for _ in range(_ROUNDS):
        apart = one - x.T @ x  # how far the vectors are from being orthogonal units
        seen = x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(apart))
        unsure = 2 * (np.sqrt(((seen - np.diag(values)) ** 2).sum()) + size * np.sqrt((apart * apart).sum()))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= unsure
        # Half of what is missing keeps the vectors orthogonal, the other term turns them.
        turn = (seen + (values[None, :] + values[:, None]) / 2 * apart) / np.where(close, 1, gap)
        step = apart / 2 + np.where(close, 0, turn)
        x = x + x @ step
        order = np.argsort(values, kind="stable")
        groups = [g for g in np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1) if len(g) > 1]
        for group in groups:
            part = x[:, group]
            rest = part.T @ a @ part - np.diag(np.full(len(group), values[group].mean()))
            scale = np.abs(rest).max()
            if scale > 0:
                x[:, group] = part @ np.linalg.eigh((rest / scale).astype(np.float64))[1].astype(np.longdouble)
        last, before = moved, shape
        moved, shape = np.abs(step).max(initial=0), [g.tolist() for g in groups]
        if shape == before and moved >= last / 2:
            break  # only rounding is left
    x = x + x @ (one - x.T @ x) / 2
    order = np.argsort(values, kind="stable")
    return values[order], x[:, order]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers without rounding."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if most < _EXACT_FLOAT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b if most < _EXACT_LONG / 2 else a.astype(object) @ b.astype(object)


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each length in a batch."""
    lengths = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        cells = batch.column(column).take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
        yield places, cells.reshape(len(places), length)


@dataclass
class Whitening:
    """What whitens the vectors of one length."""

    n: int
    sums: list[int]
    centre: np.ndarray  # whole numbers next to the mean, so that the rest stays small
    components: np.ndarray  # a column each, by falling eigenvalue
    values: np.ndarray
    total: float

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact sums of (n * x - sums)**2 and the whitened vectors."""
        near = x - self.centre
        left = np.array([s - self.n * int(c) for s, c in zip(self.sums, self.centre, strict=True)], dtype=object)
        most = self.n * float(np.abs(near).max(initial=0)) + self.n
        if most ** 2 * max(x.shape[1], 1) < _EXACT_LONG / 2:
            deviation = ((near * self.n - left.astype(np.int64)) ** 2).sum(axis=1)
        else:
            deviation = ((near.astype(object) * self.n - left) ** 2).sum(axis=1)
        mean = np.array([float(v) / self.n for v in left])
        return deviation, (near - mean) @ self.components / np.sqrt(self.values)


def _summed(vectors: DataFrame, centres: dict[int, np.ndarray] | None) -> DataFrame:
    """(dim, i, j, n, total): the exact sums of all components i, or with ``centres`` of the products of i and j about them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            for places, x in _by_length(batch, 0):
                dim = x.shape[1]
                if centres is None:
                    found = exact_product(np.ones((1, len(x)), np.int64), x)
                else:
                    near = x - centres[dim]
                    found = exact_product(near.T, near)
                held[dim] = held.get(dim, 0) + found.astype(object)
                counts[dim] = counts.get(dim, 0) + len(places)
        for dim, total in held.items():
            i, j = np.triu_indices(dim) if centres is not None else (np.arange(dim), np.zeros(dim, np.int64))
            cells = total[i, j] if centres is not None else total[0]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(i), dim), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                pa.array(np.full(len(i), counts[dim]), pa.int64()), pa.array([Decimal(int(c)) for c in cells], pa.decimal128(38, 0))],
                ["dim", "i", "j", "n", "total"])

    parts = vectors.select("v").mapInArrow(add, "dim int, i int, j int, n long, total decimal(38,0)")
    return parts.groupBy("dim", "i", "j").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def fit_whitening(vectors: DataFrame, n_components: int = 8) -> dict[int, Whitening]:
    """The whitening for each length of the whole-number vectors in column ``v``.

    The driver gets the sums and products of components, whose number depends
    on the vectors' length alone.
    """
    sums: dict[int, list[int]] = {}
    counts: dict[int, int] = {}
    for r in _summed(vectors, None).orderBy("dim", "i").collect():
        sums.setdefault(r.dim, []).append(int(r.total))
        counts[r.dim] = r.n
    centres = {d: np.array([(2 * t + counts[d]) // (2 * counts[d]) for t in s], np.int64) for d, s in sums.items()}
    products = {d: np.zeros((d, d)) for d in sums}
    for r in _summed(vectors, centres).collect():
        n, left = r.n, [sums[r.dim][k] - r.n * int(centres[r.dim][k]) for k in (r.i, r.j)]
        products[r.dim][r.i, r.j] = products[r.dim][r.j, r.i] = (n * int(r.total) - left[0] * left[1]) / (n * n)
    found = {}
    for dim, covariance in products.items():
        start = np.linalg.eigh((covariance / max(np.abs(covariance).max(), 1e-300)).astype(np.float32))[1]
        values, vectors_ = refine_eigenvectors(covariance, start)
        total = float(np.trace(covariance))
        # Rounding leaves tiny eigenvalues where the vectors don't vary at all.
        keep = [k for k in range(dim - 1, max(dim - 1 - n_components, -1), -1) if values[k] > 1e-13 * max(total, 1e-300)]
        components = vectors_[:, keep].astype(np.float64)
        lead = np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(keep))])
        found[dim] = Whitening(counts[dim], sums[dim], centres[dim], components * lead, values[keep].astype(np.float64), total)
    return found


def whiten(vectors: DataFrame, n_components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) of every vector of whole numbers.

    ``whitened`` has one number per component: the vector less the mean,
    projected on a unit eigenvector of the covariance and divided by the root
    of its eigenvalue; ``explained`` are the eigenvalues' shares of the total
    variance.  ``deviation`` is the exact sum of ``(n * x - sum)**2``.
    ``identity_error`` says how far the covariance of all whitened vectors is
    from the identity.

    Rows with a null or empty vector or a null component take no part.  Vectors of different
    lengths are whitened apart.  Directions without variance give no
    component, so equal vectors have none.  Repeated rows each count.
    """
    v = vectors[vector_col].cast("array<long>")
    rows = stored(vectors.where((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull()))
                  .select(vectors[id_col].alias("id"), v.alias("v")), "vectors")
    models = fit_whitening(rows, n_components)
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(
        "dim int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>")])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _by_length(batch, 1):
                model = models[x.shape[1]]
                deviation, white = model.apply(x)
                k, m = len(places), white.shape[1]
                ends = pa.array(np.arange(0, (k + 1) * m, m) if m else np.zeros(k + 1), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(places)), pa.array(np.full(k, x.shape[1]), pa.int32()), pa.array(np.full(k, model.n), pa.int64()),
                    pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(model.values / model.total if m else model.values, k)))], schema.names)

    white = stored(rows.mapInArrow(apply, schema), "whitened")
    pairs = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j))
             for i, j in combinations_with_replacement(range(n_components), 2)]
    error = white.groupBy("dim").agg(F.greatest(F.lit(0.0), *pairs).alias("e")).agg(F.max("e")).first()[0]
    return white.select("id", "n", "deviation", "whitened", "explained", F.lit(error).cast("double").alias("identity_error"))
