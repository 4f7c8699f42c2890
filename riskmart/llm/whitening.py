"""Whitening of embeddings from exact covariances.

The covariance of two dimensions follows from three variances, as
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. So the tasks only add up squares: of every
centred dimension and of every sum of two. Vectors are whole numbers (fixed point), which makes
these totals exact whatever the order in which tasks deliver them, and near-constant dimensions
far from zero lose no digits. The totals grow with the square of the dimensions, never with the
rows, and one small eigendecomposition on them gives the components.

Values are centred on the whole number next to their mean; the remaining fraction is taken
off the totals, again exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Components with less than this share of the largest eigenvalue are rounding noise.
NOISE = 1e-12
_INT64 = 2**63 - 1


class Fit(NamedTuple):
    """What whitening needs to know of all vectors of one length."""

    n: int
    sums: list[int]
    centre: list[int]
    projection: np.ndarray
    explained: np.ndarray


def fixed_point(vector: Column, scale: int) -> Column:
    """``floor(scale * c)`` of each component; null if the vector or any component is null or not finite."""
    x = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(x, lambda c: F.floor(c * scale).cast("long")))


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length of vectors with its rows and their values."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


def _exact(values: np.ndarray, bound: int) -> np.ndarray:
    """``values`` as they are if results up to ``bound`` fit 64 bits, else as Python's unbounded integers."""
    return values if bound <= _INT64 else values.astype(object)


def _peak(values: np.ndarray) -> int:
    return max(abs(int(values.min())), abs(int(values.max())))


def _column_sums(x: np.ndarray) -> np.ndarray:
    return _exact(x, _peak(x) * len(x)).sum(axis=0)


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension ``i`` and of each sum ``i + j``, for ``i <= j`` in row order.

    The place of ``i, i`` holds the dimension's own squares.
    """
    centred = _exact(centred, 4 * _peak(centred) ** 2 * len(centred))
    parts = []
    for i in range(centred.shape[1]):
        pairs = centred[:, i:] + centred[:, i : i + 1]
        pairs[:, 0] = centred[:, i]
        parts.append((pairs * pairs).sum(axis=0))
    return np.concatenate(parts)


def _totals(vectors: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, tuple[int, list[int]]]:
    """Per length of vectors, the number of rows and the exact totals of what ``measure`` gives per batch."""

    def run(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for length, _, x in _by_length(batch.column(0)):
                counted = found.setdefault(length, [0, 0])
                counted[0] += len(x)
                counted[1] = counted[1] + measure(length, x).astype(object)
        for length, (n, totals) in found.items():
            values = pa.array([Decimal(n), *(Decimal(int(v)) for v in totals)], pa.decimal128(38, 0))
            places = np.arange(len(values))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), length)), pa.array(places), values], ["length", "place", "total"])

    parts = vectors.select("x").mapInArrow(run, "length long, place long, total decimal(38,0)")
    out: dict[int, tuple[int, list[int]]] = {}
    for row in parts.groupBy("length", "place").agg(F.sum("total").alias("total")).orderBy("length", "place").collect():
        if row.place == 0:
            out[row.length] = (int(row.total), [])
        else:
            out[row.length][1].append(int(row.total))
    return out


def _fit(n: int, sums: list[int], centre: list[int], squares: list[int], components: int) -> Fit:
    """Recover covariances from the variances of dimensions and pair sums, and decompose them."""
    size = len(sums)
    rest = [s - n * c for s, c in zip(sums, centre)]
    first, second = np.triu_indices(size)
    # n times n times each variance: a whole number.
    spread = np.zeros((size, size), object)
    for i, j, total in zip(first, second, squares):
        shift = rest[i] if i == j else rest[i] + rest[j]
        spread[i, j] = n * total - shift * shift
    covariance = np.zeros((size, size))
    for i, j in zip(first, second):
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = float(Fraction(int(twice), 2 * n * n))
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])] < 0, -1.0, 1.0)
    real = values > NOISE * max(values[0], 0.0)
    scaled = np.where(real, vectors / np.sqrt(np.where(real, values, 1.0)), np.nan)
    trace = np.trace(covariance)
    return Fit(n, sums, centre, scaled, np.where(real, values, 0.0) / trace if trace > 0 else np.zeros(len(values)))


def _from_mean(x: np.ndarray, fit: Fit) -> np.ndarray:
    """``n * x - sums``, exactly: each value's distance from the mean, times ``n``."""
    near = x - np.array(fit.centre, np.int64)
    rest = [s - fit.n * c for s, c in zip(fit.sums, fit.centre)]
    near = _exact(near, (_peak(near) + 1) * fit.n)
    return near * fit.n - np.array(rest, near.dtype)


def _deviation(distances: np.ndarray) -> list[int | None]:
    """Each row's sum of squares; null where it does not fit a long."""
    distances = _exact(distances, _peak(distances) ** 2 * distances.shape[1])
    return [int(v) if v <= _INT64 else None for v in (distances * distances).sum(axis=1)]


def _whitened(distances: np.ndarray, fit: Fit) -> np.ndarray:
    return (distances.astype(np.float64) / fit.n) @ fit.projection


def _identity_errors(vectors: DataFrame, fits: dict[int, Fit]) -> dict[int, float]:
    """How far the covariance of the whitened rows is from the identity, measured on all rows."""

    def run(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, x in _by_length(batch.column(0)):
                white = np.column_stack([_whitened(_from_mean(x, fits[length]), fits[length]), np.ones(len(x))])
                found[length] = found.get(length, 0) + white.T @ white
        for length, products in found.items():
            flat = products.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(flat), length)), pa.array(np.arange(len(flat))), pa.array(flat)], ["length", "place", "total"])

    parts = vectors.select("x").mapInArrow(run, "length long, place long, total double")
    totals: dict[int, list[float]] = {}
    for row in parts.groupBy("length", "place").agg(F.sum("total").alias("total")).orderBy("length", "place").collect():
        totals.setdefault(row.length, []).append(row.total)
    errors = {}
    for length, flat in totals.items():
        products = np.array(flat).reshape(int(len(flat) ** 0.5), -1) / fits[length].n
        means, real = products[-1, :-1], ~np.isnan(fits[length].projection[0])
        gap = np.abs(products[:-1, :-1] - np.outer(means, means) - np.eye(len(means)))[np.ix_(real, real)]
        errors[length] = float(gap.max()) if gap.size else 0.0
    return errors


def whitened_vectors(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their strongest components, each scaled to variance 1.

    Takes ``vec_id`` and ``x``, an array of longs (see ``fixed_point``), and returns for each row
    and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (rows fitted on),
    ``deviation`` (sum over dimensions of ``(n * x - sum)`` squared; null if no long can hold it),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (largest entry of the whitened rows' covariance minus the identity).

    Rows whose ``x`` is null, empty or holds nulls are left out. Rows that repeat count as often
    as they occur. Vectors of each length are fitted by themselves. Where rows are too few or too
    alike for a component to have any variance, its ``whitened`` is null and ``explained`` 0.
    """
    vectors = table.where(F.col("x").isNotNull() & (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull())).select("vec_id", F.col("x").cast("array<bigint>").alias("x"))
    sums = _totals(vectors.select("x"), lambda length, x: _column_sums(x))
    centres = {length: [round(Fraction(s, n)) for s in totals] for length, (n, totals) in sums.items()}
    squares = _totals(vectors.select("x"), lambda length, x: _squares(x - np.array(centres[length], np.int64)))
    fits = {length: _fit(n, totals, centres[length], squares[length][1], components) for length, (n, totals) in sums.items()}
    errors = _identity_errors(vectors, fits)

    def project(batches):
        for batch in batches:
            for length, rows, x in _by_length(batch.column(1)):
                fit = fits[length]
                distances, count = _from_mean(x, fit), len(fit.explained)
                white, each = _whitened(distances, fit).ravel(), np.repeat(np.arange(len(rows)), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows[each])),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(len(each), fit.n)),
                        pa.array(_deviation(distances), pa.int64()).take(pa.array(each)),
                        pa.array(white, mask=np.isnan(white)),
                        pa.array(np.tile(fit.explained, len(rows))),
                        pa.array(np.full(len(each), errors[length])),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
