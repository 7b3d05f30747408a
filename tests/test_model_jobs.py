"""Model jobs: reference SQL where results are exact, closed forms and
independent re-computation where they are not."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from compare import duckdb_result, sf_dir
from matchcast import schema as S
from matchcast.models import classifier as M
from matchcast.models import features as FE
from matchcast.plans import forecasting, modeling

EXACT = [
    "train_test_split", "split_class_balance", "fit_category_index", "index_label",
    "apply_category_index", "assemble_features", "majority_baseline_accuracy",
    "pair_mode_baseline_accuracy",
]


def test_stock_indexer_vocabulary_equals_table(spark):
    comp = modeling.complete_history(spark, sf_dir("odd"))
    model = FE.fit_category_index(comp)
    table = {(r.column_name, r.value): r.idx for r in FE.vocabulary_table(comp).collect()}
    for name, labels in zip(S.CATEGORICAL_COLUMNS, model.labelsArray):
        assert {(name, v): float(i) for i, v in enumerate(labels)} == {
            k: v for k, v in table.items() if k[0] == name}


def test_split_ignores_partitioning(spark):
    d = sf_dir("sf0.001")
    a = modeling.train_test_split(spark, d)
    b = modeling.train_test_split(spark, d).repartition(7).sortWithinPartitions("Date")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where(F.col("split") == "train").count() / a.count()
    assert 0.7 < share < 0.9


@pytest.fixture(scope="module")
def fitted(spark):
    d = sf_dir("sf0.01")
    model, rows = modeling.fit_result_model(spark, d)
    return d, model, rows


def test_probabilities_are_softmax_of_coefficients(spark, fitted):
    _, model, rows = fitted
    scored = model.transform(modeling.test_rows(rows)).select(
        vector_to_array("features").alias("x"), vector_to_array("probability").alias("p"), "predictedLabel")
    data = scored.limit(200).collect()
    lr = M.logistic_stage(model)
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    labels = M.labels_of(model)
    for r in data:
        z = w @ np.array(r.x) + b
        p = np.exp(z - z.max())
        p /= p.sum()
        assert np.allclose(p, r.p, atol=1e-9)
        assert abs(sum(r.p) - 1) < 1e-9
        assert labels[int(np.argmax(r.p))] == r.predictedLabel


def test_save_twice_load_scores_identically(spark, fitted, scratch):
    d, model, _ = fitted
    rows = modeling.split_rows(spark, d)
    before = M.score(model, modeling.test_rows(rows), ["Div", "Date", S.HOME, S.AWAY, S.LABEL])
    M.save(model, scratch, "My model 5.0")
    M.save(model, scratch, "My model 5.0")
    loaded = M.load(scratch, "My model 5.0")
    assert M.labels_of(loaded) == M.labels_of(model)
    after = M.score(loaded, modeling.test_rows(rows), ["Div", "Date", S.HOME, S.AWAY, S.LABEL])
    a = sorted(before.collect(), key=repr)
    b = sorted(after.collect(), key=repr)
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and x.predicted == y.predicted
        assert all(abs(x[k] - y[k]) < 1e-9 for k in ("p_H", "p_D", "p_A"))


def test_missing_model_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        M.load(scratch, "no such model")


def test_weak_penalty_beats_majority(spark):
    d = sf_dir("sf0.01")
    weak = modeling.weakly_regularized_model_accuracy(spark, d).first().accuracy
    base = modeling.majority_baseline_accuracy(spark, d).first().accuracy
    assert weak > base


def _elastic_net_optimum(x, y, k, reg, alpha, iters=20000):
    """Independent solver for the model's objective: mean multinomial
    log-loss plus reg * (alpha * L1 + (1 - alpha) / 2 * L2^2) on coefficients of
    features scaled to unit sample deviation; intercepts unpenalised.
    Accelerated proximal gradient descent."""
    n, d = x.shape
    sd = x.std(axis=0, ddof=1)
    sd[sd == 0] = np.inf
    z = x / sd
    yk = np.eye(k)[y]
    w = np.zeros((k, d)); b = np.zeros(k)
    vw, vb, t = w.copy(), b.copy(), 1.0
    step = 1.0 / (0.5 * (np.linalg.norm(z, 2) ** 2 / n + 1) + reg * (1 - alpha))
    for _ in range(iters):
        m = z @ vw.T + vb
        m -= m.max(axis=1, keepdims=True)
        p = np.exp(m); p /= p.sum(axis=1, keepdims=True)
        g = (p - yk) / n
        gw = g.T @ z + reg * (1 - alpha) * vw
        gb = g.sum(axis=0)
        nw = vw - step * gw
        nw = np.sign(nw) * np.maximum(np.abs(nw) - step * reg * alpha, 0)
        nb = vb - step * gb
        t2 = (1 + np.sqrt(1 + 4 * t * t)) / 2
        vw = nw + (t - 1) / t2 * (nw - w); vb = nb + (t - 1) / t2 * (nb - b)
        w, b, t = nw, nb, t2
    return w / sd, b


def test_coefficients_reach_the_optimum(spark):
    d = sf_dir("sf0.001")
    model = modeling.result_model(spark, d)
    coef = {(r.class_label, r.term): r.coefficient for r in modeling.fit_classifier_coefficients(spark, d).collect()}
    rows = modeling.split_rows(spark, d)
    feats = model.transform(modeling.train_rows(rows)).select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r.x for r in feats]); y = np.array([int(r.label) for r in feats])
    labels = M.labels_of(model)
    w, b = _elastic_net_optimum(x, y, len(labels), 0.3, 0.8)
    names = FE.FULL.feature_names
    for k, lab in enumerate(labels):
        for j, name in enumerate(names):
            got, want = coef[(lab, name)], w[k, j]
            assert abs(got - want) <= max(1e-3, 0.02 * abs(want)), (lab, name, got, want)


def test_forecasts_cover_every_request(spark):
    d = sf_dir("odd")
    out = forecasting.forecast_requested_pairs(spark, d)
    reqs = duckdb_result(d, "SELECT count(DISTINCT request_id) AS n FROM fixture_requests").n[0]
    rows = out.collect()
    assert len(rows) == reqs
    for r in rows:
        if r.history_rows == 0 or r.AwayTeam is None:
            assert r.p_H is None and r.p_D is None and r.p_A is None
        if r.p_H is not None:
            assert abs(r.p_H + r.p_D + r.p_A - 1) < 1e-9


def test_single_pair_without_history_is_an_error(spark):
    d = sf_dir("sf0.001")
    with pytest.raises(ValueError):
        forecasting.forecast_single_pair(spark, d, "No Such Club", "Nobody FC").collect()


def test_single_pair_equals_batch_forecast(spark):
    d = sf_dir("sf0.001")
    single = {r.outcome: r.probability for r in forecasting.forecast_single_pair(spark, d).collect()}
    assert abs(sum(single.values()) - 1) < 1e-5
    pair = modeling.complete_history(spark, d).groupBy(*S.PAIR).count().orderBy(
        F.desc("count"), *S.PAIR).first()
    batch = forecasting.outcome_probabilities_all_pairs(spark, d).where(
        (F.col(S.HOME) == pair[0]) & (F.col(S.AWAY) == pair[1])).first()
    assert all(abs(single[o] - batch["p_" + o]) < 1e-6 for o in S.OUTCOMES)


def test_probability_map_matches_columns(spark, fitted):
    _, model, rows = fitted
    scored = model.transform(modeling.test_rows(rows).limit(20))
    for r in scored.select(M.probability_map(model).alias("m"), *M.probability_columns(model)).collect():
        assert set(r.m) == set(M.labels_of(model))
        assert all(abs(r.m[o] - r["p_" + o]) < 1e-6 for o in S.OUTCOMES)


def test_command_line_lists_jobs():
    from matchcast.__main__ import jobs

    names = jobs()
    assert {"pair_profile_all_pairs", "train_result_model", "ingest_season_files", "forecast_requested_pairs"} <= set(names)


def test_feature_leakage_gap_is_consistent(spark):
    d = sf_dir("sf0.01")
    rows = {r.Div: r for r in modeling.feature_leakage_gap(spark, d).collect()}
    full = {r.Div: r for r in modeling.accuracy_by_league(spark, d).collect()}
    assert set(rows) == set(full)
    for div, r in rows.items():
        assert r.test_rows == full[div].test_rows
        assert abs(r.full_accuracy - full[div].accuracy) < 1e-12
        assert abs(r.gap - (r.full_accuracy - r.pre_match_accuracy)) < 1e-12


def test_score_all_equals_strict_scoring_and_keeps_unknown_rows(spark, fitted):
    from matchcast.operators import profiles as P

    d, model, rows = fitted
    prof = P.pair_profiles(modeling.complete_history(spark, d), with_count="history_rows")
    strangers = prof.limit(3).withColumn("HomeTeam", F.concat(F.lit("Nobody "), F.col("HomeTeam")))
    both = prof.unionByName(strangers)
    lenient = {(r.HomeTeam, r.AwayTeam): r for r in M.score_all(model, both, S.PAIR, F.lit(True)).collect()}
    strict = {(r.HomeTeam, r.AwayTeam): r for r in M.score(model, prof, S.PAIR).collect()}
    assert len(lenient) == both.count()
    for key, r in strict.items():
        assert all(abs(lenient[key]["p_" + o] - r["p_" + o]) < 1e-12 for o in S.OUTCOMES)
    unknown = [r for k, r in lenient.items() if k[0].startswith("Nobody ")]
    assert len(unknown) == 3 and all(r.p_H is None and r.p_D is None and r.p_A is None for r in unknown)


def test_evaluations_agree_with_each_other(spark):
    d = sf_dir("sf0.001")
    confusion = modeling.confusion_counts(spark, d).collect()
    balance = {r.FTR: r.n for r in modeling.split_class_balance(spark, d).collect() if r.split == "test"}
    per_result = {}
    for r in confusion:
        per_result[r.FTR] = per_result.get(r.FTR, 0) + r.n
    assert per_result == balance
    overall = modeling.holdout_accuracy(spark, d).first()
    assert overall.correct == sum(r.n for r in confusion if r.FTR == r.predicted)
    assert overall.test_rows == sum(balance.values())
    leagues = modeling.accuracy_by_league(spark, d).collect()
    assert sum(r.test_rows for r in leagues) == overall.test_rows
    weighted = sum(r.accuracy * r.test_rows for r in leagues) / overall.test_rows
    assert abs(weighted - overall.accuracy) < 1e-12
    scored = modeling.score_test_rows(spark, d).collect()
    assert len(scored) == overall.test_rows
    assert all(abs(r.p_H + r.p_D + r.p_A - 1) < 1e-9 for r in scored)
    assert sum(r.predicted == r.FTR for r in scored) == overall.correct
