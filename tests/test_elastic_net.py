"""The classifier's fit: at the minimum, in few passes, whatever the partitions."""

import os

import numpy as np
import pytest
from matchcast.models import elastic_net


def _slopes(x, y, coefficients, intercepts):
    """Of the loss per row, on inputs divided by their standard deviation."""
    score = x @ coefficients.T + intercepts
    chance = np.exp(score - score.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    chance[np.arange(len(y)), y] -= 1
    return chance.T @ x / len(y) / x.std(axis=0, ddof=1), chance.mean(axis=0)


def test_coefficients_are_at_the_minimum(spark):
    # Made-up inputs, nearly collinear, in uneven partitions.
    draw = np.random.default_rng(5)
    base = draw.normal(size=(600, 2))
    x = np.column_stack([base, base[:, 0] + 0.01 * draw.normal(size=600), 50 + 9 * draw.normal(size=600)])
    y = np.argmax(x[:, :3] @ draw.normal(size=(3, 3)) + draw.gumbel(size=(600, 3)), axis=1)
    rows = spark.createDataFrame([(*map(float, r), 7.0, float(k)) for r, k in zip(x, y, strict=True)], "a double, b double, c double, d double, same double, label double")
    penalties = [(0.02, 0.005), (0.0004, 0.0001)]
    for (l1, l2), (found, intercepts) in zip(penalties, elastic_net.fit(rows.repartition(7, "a"), 3, penalties), strict=True):
        assert not found[:, 4].any() and abs(intercepts.sum()) < 1e-9
        slopes, level = _slopes(x, y, found[:, :4], intercepts)
        scaled = found[:, :4] * x.std(axis=0, ddof=1)
        rest = np.where(scaled != 0, slopes + l2 * scaled + l1 * np.sign(scaled), np.maximum(np.abs(slopes) - l1, 0))
        assert np.abs(rest).max() < 1e-5 and np.abs(level).max() < 1e-5


def test_inputs_must_be_known(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (None, 1.0)], "a double, label double")
    with pytest.raises(Exception, match="must not be null"):
        elastic_net.fit(rows, 2, [(0.1, 0.1)])
