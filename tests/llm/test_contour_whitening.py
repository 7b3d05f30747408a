"""Whitened components against a plain eigendecomposition, and the solver on awkward spectra."""

import numpy as np
import pytest

from matchcast.llm import jobs
from matchcast.llm.contour_whitening import eigenvalues_above, largest_eigenpairs, whitened_embeddings
from matchcast.sources.tables import read_table

RANDOM = np.random.default_rng(1).standard_normal((400, 40))
SPECTRA = {
    "spread": np.cov(RANDOM.T),
    "many sizes": np.cov((RANDOM * np.geomspace(1, 1e-4, 40)).T),
    "low rank": np.cov((RANDOM[:, :5] @ RANDOM[:5]).T),
    "all equal": np.eye(40),
    "two clusters": np.diag([2.0] * 20 + [1.0] * 20),
    "nearly equal": np.diag(np.linspace(1, 1 + 1e-9, 40)),
    "one": np.array([[3.0]]),
    "nothing": np.zeros((4, 4)),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_every_largest_eigenpair(name):
    matrix = SPECTRA[name]
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > 1e-12 * max(want.max(), 1e-300)][:32]
    values, axes = largest_eigenpairs(matrix, 32)
    assert len(values) == len(want)
    if len(want):
        assert np.abs(values - want).max() <= 1e-13 * want[0]
        assert np.abs(axes.T @ axes - np.eye(len(want))).max() < 1e-9
        assert np.abs(matrix @ axes - axes * values).max() <= 1e-13 * want[0]


def test_inertia_counts_eigenvalues():
    matrix = SPECTRA["spread"]
    values = np.linalg.eigvalsh(matrix)
    for shift in (values[0] - 1, (values[3] + values[4]) / 2, (values[-2] + values[-1]) / 2, values[-1] + 1):
        assert eigenvalues_above(matrix, shift) == (values > shift).sum()


def _deviation(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    return x, ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)


def _plain(vectors):
    x, deviation = _deviation(vectors)
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return n, deviation, centred @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_all_embeddings_match_plain_whitening(spark, folder):
    rows = sorted(read_table(spark, folder, "embeddings").collect(), key=lambda r: r.vec_id)
    n, deviation, whitened, explained = _plain([r.embedding for r in rows])
    found = {}
    for r in jobs.whitened_vectors(spark, folder).collect():
        found[r.vec_id, r.component] = r
    assert len(found) == 32 * n
    for k in range(32):
        column = [found[r.vec_id, k + 1] for r in rows]
        assert {r.n for r in column} == {n} and [r.deviation for r in column] == deviation.tolist()
        got = np.array([r.whitened for r in column])
        assert min(np.abs(got - s * whitened[:, k]).max() for s in (1, -1)) < 1e-6
        assert abs(column[0].explained - explained[k]) < 1e-9 and column[0].identity_error < 1e-9


def test_odd_vectors(spark):
    sound = [(i, [float(i % 3), float(i % 5), 1.0]) for i in range(20)]
    odd = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [float("nan"), 0.0, 0.0]), (94, [float("inf"), 0.0, 0.0]), (95, [1.0])]
    schema = "vec_id long, embedding array<double>"
    rows = spark.createDataFrame([*sound, *odd, sound[3]], schema).selectExpr("*", "1 AS grid", "2 AS component")
    found = whitened_embeddings(rows).collect()
    assert {r.vec_id for r in found} == set(range(20)) and {r.n for r in found} == {21}
    assert {r.component for r in found} == {1, 2}  # the third dimension never varies
    assert sum(r.vec_id == 3 for r in found) == 4  # a repeated row stays repeated
    _, deviation = _deviation([v for _, v in [*sound, sound[3]]])
    assert {r.vec_id: int(r.deviation) for r in found} == dict(zip(range(20), deviation.tolist(), strict=False))
    assert whitened_embeddings(rows.where("false")).count() == 0
    assert whitened_embeddings(spark.createDataFrame([sound[0]] * 4, schema)).count() == 0  # nothing varies


def test_deviation_is_exact_beyond_64_bits(spark):
    rows = [(i, [1e9 * i, 1.0]) for i in range(6)]
    found = whitened_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    total = sum(int(64e9) * i for i in range(6))
    assert {r.vec_id: int(r.deviation) for r in found} == {i: (6 * int(64e9) * i - total) ** 2 for i in range(6)}
