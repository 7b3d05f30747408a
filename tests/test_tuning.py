"""Penalty and calibration chosen on past seasons."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from matchcast import schema as S
from matchcast.models import calibration
from matchcast.models import classifier as M
from matchcast.plans import modeling


def _isotonic(p, y):
    """Least squares under the order of p, by its min-max formula over all stretches."""
    at = np.unique(p)
    mean = lambda i, j: y[(p >= at[i]) & (p <= at[j])].mean()
    return at, [max(min(mean(i, j) for j in range(k, len(at))) for i in range(k + 1)) for k in range(len(at))]


def test_calibration_is_the_best_rising_function(spark, scratch):
    draw = np.random.default_rng(2)
    p = draw.choice(np.linspace(0.1, 0.6, 11).round(2), 300)
    result = np.where(draw.random(300) < p**2 * 2, "H", np.where(draw.random(300) < 0.5, "D", "A"))
    rows = [(float(x), float(x) / 2, 1 - 1.5 * float(x), str(r)) for x, r in zip(p, result, strict=True)]
    frame = spark.createDataFrame(rows, "p_H double, p_D double, p_A double, FTR string")
    by = calibration.fit(frame)
    asked = spark.createDataFrame([(0.01, 0.2, 0.79, "H"), (0.33, 0.17, 0.5, "D"), (None, None, None, "A")], frame.schema)
    found = calibration.calibrated(asked, by).collect()
    columns = {o: (np.array([r[i] for r in rows]).round(4), (result == o).astype(float)) for i, o in enumerate("HDA")}
    for r in found[:2]:
        want = {o: max(0.001, np.interp(round(r["p_" + o], 4), *_isotonic(*columns[o]))) for o in "HDA"}
        assert all(abs(r["c_" + o] - want[o] / sum(want.values())) < 1e-9 for o in "HDA")
    assert found[2]["c_H"] is None


def test_calibration_makes_each_forecast_once(spark):
    made = spark.sparkContext.accumulator(0)

    def forecasts(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(0.5, 0.2, 0.3, "H"), (0.4, 0.3, 0.3, "A"), (0.2, 0.3, 0.5, "A")], "p_H double, p_D double, p_A double, FTR string")
    assert set(calibration.fit(rows.mapInPandas(forecasts, rows.schema))) == {"H", "D", "A"}
    assert made.value == 3


def test_training_takes_features_and_penalty(spark, scratch):
    d = sf_dir("sf0.001")
    row = modeling.train_result_model(spark, d, "Weak", scratch, features="pre_match", penalty=0.01).first()
    terms = {r.term for r in M.coefficients(spark, M.load(scratch, "Weak")).collect()}
    assert terms == {*S.PRE_MATCH_NUMERIC, *S.PRE_MATCH_CATEGORICAL, "intercept"}
    balance = {r.split: r.n for r in modeling.split_class_balance(spark, d).groupBy("split").agg(F.sum("n").alias("n")).collect()}
    scored = M.score(M.load(scratch, "Weak"), modeling.test_rows(modeling.split_rows(spark, d)), [S.LABEL]).collect()
    assert (row.train_rows, row.test_rows) == (balance["train"], balance["test"])
    assert abs(row.accuracy - sum(r.predicted == r[S.LABEL] for r in scored) / len(scored)) < 1e-12
    with pytest.raises(ValueError):
        modeling.train_result_model(spark, d, features="some")
