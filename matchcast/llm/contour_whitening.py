"""Whiten embeddings on their principal components, found by contour integration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Eigenvalues that one contour encloses at most, if they can be told apart, and quadrature nodes on its upper half.
IN_CONTOUR, NODES = 12, 8
#: Grid steps per unit, and the grid's zero.
STEPS, ZERO = 64, 1_000_000
#: Entries beyond this many steps count as this many; sums of them still fit.
FURTHEST = 1e12
#: Integers whose squares add up to less than this are squared as 64-bit integers, others exactly at any size.
SAFE = 2.0**62


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``axes`` has one unit eigenvector per column, by falling eigenvalue."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance if len(self.variances) else self.variances

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Grid values less their mean, to full precision: the whole part of the mean goes first, as an integer."""
        whole, rest = self._mean
        return (grid - whole) - rest / self.n

    def transform(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.axes / np.sqrt(self.variances)

    def deviation(self, grid: np.ndarray) -> list[Decimal]:
        """Sum over dimensions of (n * value - sum) squared, exactly."""
        whole, rest = self._mean
        small = grid - whole
        furthest = float(np.abs(small).max(initial=0)) * self.n + self.n
        if furthest * furthest * len(self.sums) < SAFE:
            return [Decimal(int(d)) for d in ((small * self.n - rest) ** 2).sum(axis=1)]
        return [Decimal(sum((int(x) * self.n - int(r)) ** 2 for x, r in zip(row, rest, strict=True))) for row in small]

    @property
    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        parts = [divmod(s, self.n) for s in self.sums]
        return np.array([p[0] for p in parts], np.int64), np.array([p[1] for p in parts], np.int64)


def on_grid(vector: str) -> Column:
    """The vector's entries as integers, or null if the vector or an entry is null or not finite.

    On integers sums are exact, so a fit gives the same result however its
    tasks are cut or repeated.
    """
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = lambda x: F.floor(F.greatest(F.least(x * STEPS, F.lit(FURTHEST)), F.lit(-FURTHEST))) + ZERO
    return F.when(sound, F.transform(value, steps))


def same_length(vectors: DataFrame, vector: str = "grid") -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length above 0 (of several, the largest), and that length."""
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.max(F.struct("n", "size")).alias("top")).first()["top"]
    size = found["size"] if found else 0
    return vectors.where(F.size(vector) == size) if size else vectors.where("false"), size


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``grid``, an array<long> of one length.

    Tasks add up sums and centred products; only these, d and d * d numbers
    for d dimensions, reach the driver, where the eigenvectors are found.
    Components without variance beyond rounding don't count.
    """
    totals = vectors.select("grid").mapInArrow(_sums, "i int, n long, total long").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    if not totals:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
    blank = Whitening(totals[0]["n"], tuple(int(r["total"]) for r in totals), np.zeros((0, 0)), np.zeros(0), 0.0)
    matrix = covariance(vectors, blank.centred, blank.n, len(totals))
    variances, axes = largest_eigenpairs(matrix, components)
    return Whitening(blank.n, blank.sums, axes, variances, float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation (decimal, exact) and whitened (array<double>, one entry per component) of each row."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, grid in _grids(batches):
            out = model.transform(grid)
            ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(model.deviation(grid), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, out.ravel())], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "grid").mapInArrow(
        whitened, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every embedding on up to ``components`` whitened principal components, one row each.

    Takes rows with vec_id and embedding, an array of numbers. Returns vec_id,
    component (from 1, by falling variance), n (vectors fitted on), deviation
    (sum over dimensions of (n * x - sum of x) squared, for x on an integer
    grid), whitened (unit variance, no correlation), explained (the
    component's share of all variance) and identity_error (the largest entry
    by which the covariance of the whitened rows, measured over all of them,
    differs from the identity).

    Rows are left out if their vector is null, empty, of another length than
    most, or holds a null or non-finite entry. Repeated rows count as often as
    they occur. If no vector differs from another, or there is none, the
    result is empty. Other columns are left out.
    """
    vectors, _ = same_length(embeddings.select("vec_id", on_grid("embedding").alias("grid")))
    model = fit_whitening(vectors, components)
    found = len(model.variances)
    error = np.abs(covariance(vectors, model.transform, model.n, found) - np.eye(found)).max() if found else 0.0
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whiten(vectors if found else vectors.where("false"), model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def _grids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors as the rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["grid"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, grid in _grids(batches):
        total = grid.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(np.full(len(total), len(grid))), pa.array(total)],
            ["i", "n", "total"])


def covariance(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> np.ndarray:
    """Mean product of each two columns of ``centred``, over all rows. Each task sends one matrix of sums."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, grid in _grids(batches):
            rows = centred(grid)
            total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "total"])

    matrix = np.zeros((size, size))
    for r in vectors.select("grid").mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(
            F.sum("total").alias("total")).collect():
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = r["total"] / n
    return matrix


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and unit eigenvectors as columns.

    The spectrum is cut into intervals with few eigenvalues each, from the top
    down; inertia counts say how many each holds, and a contour around it
    must find just as many.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-12)  # no eigenvalue lies beyond a largest row sum
    low = top * len(matrix) * np.finfo(float).eps * 4  # rounding
    values, axes = [np.zeros(0)], [np.zeros((len(matrix), 0))]
    open_ = [(low, top, eigenvalues_above(matrix, low))] if top else []
    while open_ and sum(map(len, values)) < wanted:
        low, high, count = open_.pop()
        cut = _cut(matrix, low, high, top) if count > IN_CONTOUR else None
        if cut is not None:
            middle, above = cut
            above -= eigenvalues_above(matrix, high)
            open_ += [(low, middle, count - above), (middle, high, above)]
        elif count:
            found, vectors = eigenpairs_within(matrix, low, high, count)
            values.append(found)
            axes.append(vectors)
    return np.concatenate(values)[:wanted], np.concatenate(axes, axis=1)[:, :wanted]


def _cut(matrix: np.ndarray, low: float, high: float, top: float) -> tuple[float, int] | None:
    """A place between the two that is clear of eigenvalues, and how many lie above it."""
    clear = 1e-9 * top
    if high - low < 8 * clear:
        return None
    for part in (0.5, 0.4, 0.6, 0.3, 0.7, 0.45, 0.55):
        middle = low + part * (high - low)
        above = eigenvalues_above(matrix, middle - clear)
        if above == eigenvalues_above(matrix, middle + clear):
            return middle, above
    return None


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as the shifted matrix has positive pivots (Sylvester).

    Pivots are the largest entry left: one on the diagonal, or two rows at
    once, of which one counts as positive.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i = int(np.diag(size).argmax())
        p, q = np.unravel_index(size.argmax(), size.shape)
        if size[p, q] == 0:
            break
        pivot = [i] if size[i, i] >= 0.64 * size[p, q] else [int(p), int(q)]
        above += 1 if len(pivot) == 2 else int(rest[i, i] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        cross = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - cross @ np.linalg.solve(rest[np.ix_(pivot, pivot)], cross.T)
    return above


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``count`` eigenpairs of a symmetric matrix with low < eigenvalue <= high, falling.

    The integral of (z - matrix)^-1 around the interval projects any vectors
    onto the eigenvectors within. Gauss-Legendre quadrature turns it into a
    few complex solves; the Rayleigh-Ritz method then takes the eigenpairs out
    of the projected space. Both repeat until the residuals are down to
    rounding. The space grows if it can't hold all, at last to the whole one,
    where the pairs are exact.
    """
    size = len(matrix)
    at, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (at + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    enough = 8 * np.finfo(float).eps * np.sqrt(size) * np.abs(matrix).sum(axis=1).max()
    width = min(size, count + max(4, count // 2))
    space = np.random.default_rng(size).standard_normal((size, width))
    while True:
        for _ in range(12):
            if width < size:
                space = sum(
                    w / 2 * (radius * z * np.linalg.solve((centre + radius * z) * np.eye(size) - matrix, space)).real
                    for z, w in zip(turn, weights, strict=True))
            basis = np.linalg.qr(space)[0]
            values, small = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ small
            # In the whole space all pairs are exact, and the inertia counts say which belong here.
            within = np.flatnonzero((values > low) & (values <= high)) if width < size else np.argsort(
                np.abs(values - centre), kind="stable")[:count]
            pairs = values[within], space[:, within]
            residual = np.abs(matrix @ pairs[1] - pairs[1] * pairs[0]).max(initial=0)
            if width == size or (len(within) == count and residual <= enough):
                order = np.argsort(-pairs[0], kind="stable")
                return pairs[0][order], pairs[1][:, order]
        width = min(size, 2 * width)
        space = np.random.default_rng(width).standard_normal((size, width))
