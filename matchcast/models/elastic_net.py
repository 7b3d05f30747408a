"""Multinomial logistic regression with an elastic-net penalty, fitted in few passes over the rows.

It finds the minimum that MLlib's ``LogisticRegression`` looks for. Each pass
also adds up the curvature of the loss, so a handful of steps is enough where
inputs are nearly collinear, as the odds of several bookmakers are. All
penalties are fitted in the same passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The fit ends with a step that lowers the loss per row by less than this, and fails after so many steps.
LEAST_GAIN, MOST_STEPS = 1e-8, 100


@dataclass(frozen=True)
class Moments:
    """Rows per class, the inputs' means per class, and their scatter around the overall mean."""

    counts: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.counts @ self.means / self.counts.sum()

    def with_(self, other: Moments) -> Moments:
        counts = self.counts + other.counts
        means = (self.counts[:, None] * self.means + other.counts[:, None] * other.means) / np.maximum(counts, 1)[:, None]
        apart = self.mean - other.mean
        weight = self.counts.sum() * other.counts.sum() / counts.sum()
        return Moments(counts, means, self.scatter + other.scatter + weight * np.outer(apart, apart))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inputs and class numbers; the class is the last column."""
    for batch in batches:
        if batch.num_rows:
            *inputs, number = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            x = np.column_stack(inputs).astype(float, copy=False)
            if np.isnan(x).any():
                raise ValueError("a classifier's inputs must not be null or NaN")
            yield x, number.astype(int)


def _sums(rows: DataFrame, of) -> list[list[np.ndarray]]:
    """What ``of`` adds up in each task, as flat arrays; their size doesn't depend on the number of rows."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = of(_matrices(batches))
        if found is not None:
            yield pa.RecordBatch.from_pydict({"sums": [[np.ravel(part).astype(float).tobytes() for part in found]]})

    return [[np.frombuffer(part) for part in row[0]] for row in rows.mapInArrow(task, "sums array<binary>").collect()]


def moments(rows: DataFrame, classes: int) -> Moments:
    width = len(rows.columns) - 1

    def of(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple | None:
        total = None
        for x, y in parts:
            counts = np.bincount(y, minlength=classes).astype(float)
            means = np.array([x[y == k].mean(axis=0) if counts[k] else np.zeros(width) for k in range(classes)])
            centred = x - x.mean(axis=0)
            part = Moments(counts, means, centred.T @ centred)
            total = total.with_(part) if total else part
        return total and (total.counts, total.means, total.scatter)

    found = [Moments(c, m.reshape(classes, width), s.reshape(width, width)) for c, m, s in _sums(rows, of)]
    total = found[0]
    for part in found[1:]:
        total = total.with_(part)
    return total


def _blocks(products: np.ndarray) -> np.ndarray:
    """The loss's second derivatives, from sums of inputs' products weighted by both classes' probabilities.

    ``products`` is indexed by two different classes and two inputs. A class's
    own block is what makes each row of blocks sum to zero.
    """
    classes, _, width, _ = products.shape
    blocks = -products
    for k in range(classes):
        blocks[k, k] = products[k].sum(axis=0)
    return blocks.transpose(0, 2, 1, 3).reshape(classes * width, classes * width)


def _derivatives(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, at: Sequence[np.ndarray]) -> list[tuple]:
    """Loss, slope and curvature at each of some coefficients (classes x inputs and intercept), summed over all rows."""
    classes, width = at[0].shape
    pairs = [(k, other) for k in range(classes) for other in range(k)]

    def of(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray] | None:
        total = None
        for x, y in parts:
            z = np.column_stack([(x - mean) * scale, np.ones(len(x))])
            found = []
            for coefficients in at:
                score = z @ coefficients.T
                score -= score.max(axis=1, keepdims=True)
                chance = np.exp(score)
                whole = chance.sum(axis=1)
                chance /= whole[:, None]
                loss = (np.log(whole) - score[np.arange(len(y)), y]).sum()
                products = []
                for k, other in pairs:
                    weighted = z * np.sqrt(chance[:, k] * chance[:, other])[:, None]
                    products.append(weighted.T @ weighted)
                chance[np.arange(len(y)), y] -= 1
                found += [np.array([loss]), chance.T @ z, np.array(products)]
            total = [a + b for a, b in zip(total, found, strict=True)] if total else found
        return total

    sums = [sum(parts) for parts in zip(*_sums(rows, of), strict=True)]
    out = []
    for loss, slope, flat in zip(sums[::3], sums[1::3], sums[2::3], strict=True):
        products = np.zeros((classes, classes, width, width))
        for (k, other), block in zip(pairs, flat.reshape(len(pairs), width, width), strict=True):
            products[k, other] = products[other, k] = block
        out.append((float(loss[0]), slope, _blocks(products)))
    return out


def least(curvature: np.ndarray, slope: np.ndarray, weight: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where ``x @ curvature @ x / 2 + slope @ x + weight @ abs(x)`` is least, searched from ``at``.

    Among coefficients of known signs the least value solves linear equations.
    Signs change one at a time, each time to a lower value (feature-sign search).
    """
    value = lambda x: x @ curvature @ x / 2 + slope @ x + weight @ np.abs(x)
    x, sign = at.copy(), np.sign(at)
    slack = 1e-10 * (1 + np.abs(slope).max())
    for _ in range(100 * len(x)):
        used = (sign != 0) | (weight == 0)
        best = np.zeros_like(x)
        best[used] = np.linalg.solve(curvature[np.ix_(used, used)], -(slope + weight * sign)[used])
        turning = used & (weight > 0) & (best * sign < 0)
        if turning.any():
            # Towards the best point, stop at the lowest of the places where a coefficient becomes zero.
            stops = []
            for j in np.flatnonzero(turning):
                stop = x + (best - x) * (x[j] / (x[j] - best[j]))
                stop[j] = 0
                stops.append(stop)
            x = min([best, *stops], key=value)
            sign = np.sign(x)
            continue
        x = best
        sign = np.where(weight > 0, np.sign(x), 0)
        rise = np.where(used, 0, np.abs(curvature @ x + slope) - weight)
        new = int(np.argmax(rise))
        if rise[new] <= slack:
            return x
        sign[new] = -np.sign(curvature[new] @ x + slope[new])
    raise ArithmeticError("the signs of the coefficients did not settle")


def fit(rows: DataFrame, classes: int, penalties: Sequence[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Coefficients (classes x inputs) and intercepts for each penalty, a pair of its L1 and L2 strength.

    ``rows`` has numeric inputs without nulls and, as its last column, the
    number of the row's class. Every class has rows. Penalties are on inputs
    divided by their standard deviation; an input that never varies has no
    influence. The L2 strength must be above zero.
    """
    seen = moments(rows, classes)
    n, width = seen.counts.sum(), len(seen.mean)
    deviation = np.sqrt(np.diag(seen.scatter) / max(n - 1, 1))
    scale = np.divide(1.0, deviation, out=np.zeros(width), where=deviation > 0)

    # The first step starts at the classes' shares, where the moments give slope and curvature.
    share = seen.counts / n
    start = np.column_stack([np.zeros((classes, width)), np.log(share) - np.log(share).mean()])
    slope = np.column_stack([-share[:, None] * (seen.means - seen.mean) * scale, np.zeros(classes)])
    spread = np.zeros((width + 1, width + 1))
    spread[:width, :width], spread[width, width] = seen.scatter / n * np.outer(scale, scale), 1
    first = (-share @ np.log(share), slope.ravel(), _blocks(np.einsum("k,l,ij->klij", share, share, spread) * (
        1 - np.eye(classes))[:, :, None, None]))

    inputs = np.column_stack([np.ones((classes, width)), np.zeros(classes)]).ravel()
    # Equal intercepts for all classes change no probability; this keeps their sum at zero.
    level = np.outer(1 - inputs, 1 - inputs)
    goal = lambda loss, at, l1, l2: loss + l1 * np.abs(at * inputs).sum() + l2 / 2 * (at * inputs) @ at
    at = [start.ravel() for _ in penalties]
    known = [first for _ in penalties]
    value = [goal(first[0], a, *p) for a, p in zip(at, penalties, strict=True)]
    step, gain, open_ = [None] * len(at), [0.0] * len(at), list(range(len(at)))
    for _ in range(MOST_STEPS):
        for i in list(open_):
            if step[i] is None:
                (l1, l2), (loss, slope, curvature) = penalties[i], known[i]
                there = least(curvature + np.diag(l2 * inputs) + level, slope - curvature @ at[i], l1 * inputs, at[i])
                step[i] = there - at[i]
                gain[i] = value[i] - goal(loss + slope @ step[i] + step[i] @ curvature @ step[i] / 2, there, l1, l2)
                if gain[i] < LEAST_GAIN:
                    at[i] = there
                    open_.remove(i)
        if not open_:
            break
        tried = [at[i] + step[i] for i in open_]
        found = _derivatives(rows, seen.mean, scale, [t.reshape(classes, width + 1) for t in tried])
        for i, there, (loss, slope, curvature) in zip(list(open_), tried, found, strict=True):
            new = goal(loss / n, there, *penalties[i])
            if new <= value[i] - gain[i] / 10000:
                at[i], value[i], known[i], step[i] = there, new, (loss / n, slope / n, curvature / n), None
            else:  # too far: the curvature changes on the way
                step[i], gain[i] = step[i] / 4, gain[i] / 4
    else:
        raise ArithmeticError(f"the fit did not end after {MOST_STEPS} steps")
    out = []
    for a in at:
        a = a.reshape(classes, width + 1)
        coefficients = a[:, :width] * scale
        intercepts = a[:, width] - coefficients @ seen.mean
        out.append((coefficients, intercepts - intercepts.mean()))
    return out
