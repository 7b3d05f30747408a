"""Clubs' strengths and score forecasts, against a dense local fit and plain sums."""

import math
from collections import defaultdict

import numpy as np
import pytest

from compare import sf_dir
from matchcast.models import goals
from matchcast.plans import score_lines
from matchcast.sources import tables


def _local_fit(meetings):
    """Newton's method on the whole matrix of second derivatives."""
    clubs = sorted({m.host for m in meetings} | {m.guest for m in meetings})
    number = {c: i for i, c in enumerate(clubs)}
    n = len(clubs)
    rows, seen, matches = [], [], []
    for m in meetings:
        for home, (us, them, scored) in enumerate([(m.guest, m.host, m.guest_goals), (m.host, m.guest, m.host_goals)]):
            x = np.zeros(2 * n + 2)
            x[:2] = 1, home
            x[2 + number[us]] += 1
            x[2 + n + number[them]] -= 1
            rows.append(x)
            seen.append(scored)
            matches.append(m.matches)
    x, seen, matches = np.array(rows), np.array(seen, float), np.array(matches, float)
    penalty = np.array([0, 0] + [1] * 2 * n)
    at = np.zeros(2 * n + 2)
    for _ in range(50):
        mean = matches * np.exp(x @ at)
        at = at - np.linalg.solve(x.T @ (x * mean[:, None]) + np.diag(penalty), x.T @ (mean - seen) + penalty * at)
    return {c: (at[2 + i], at[2 + n + i]) for c, i in number.items()}, at[0], at[1]


def test_strengths_equal_a_dense_local_fit(spark):
    meetings = score_lines.meetings(tables.match_history(spark, sf_dir("sf0.001")))
    found = goals.fit_strengths(meetings).collect()
    clubs, base, home_gain = _local_fit(meetings.collect())
    assert {r.club for r in found} == set(clubs)
    for r in found:
        assert (r.attack, r.defence, r.base, r.home_gain) == pytest.approx((*clubs[r.club], base, home_gain), abs=1e-5)


def test_steps_do_not_grow_with_leagues_that_never_meet(spark, monkeypatch):
    # Made-up leagues of different sizes, whose clubs only meet each other.
    draw = np.random.default_rng(3)
    played = [(f"{league} {i}", f"{league} {j}", 9, int(draw.poisson(14)), int(draw.poisson(10)))
              for league in range(24) for i in range(3 + league % 8) for j in range(3 + league % 8) if i != j]
    meetings = spark.createDataFrame(played, "host string, guest string, matches long, host_goals long, guest_goals long")
    steps = []
    minimum = goals.minimum
    monkeypatch.setattr(goals, "minimum", lambda slope, *rest: minimum(lambda at: steps.append(1) or slope(at), *rest))
    found = goals.fit_strengths(meetings).collect()
    clubs, base, home_gain = _local_fit(meetings.collect())
    for r in found:
        assert (r.attack, r.defence, r.base, r.home_gain) == pytest.approx((*clubs[r.club], base, home_gain), abs=1e-5)
    assert len(steps) < 35


def test_chances_add_up_over_all_scores(spark):
    means = [(1.4, 1.1), (0.02, 0.01), (3.7, 0.4), (60.5, 41.2)]
    frame = spark.createDataFrame(means, "home double, away double")
    for r in frame.select("home", "away", goals.score_chances(frame["home"], frame["away"]).alias("of")).select("home", "away", "of.*").collect():
        chance = lambda mean, k: math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        scores = {(h, a): chance(r.home, h) * chance(r.away, a) for h in range(150) for a in range(150)}
        want = defaultdict(float)
        for (h, a), p in scores.items():
            want["H" if h > a else "A" if a > h else "D"] += p
            want["over"] += p * (h + a > 2)
        assert (r.p_H, r.p_D, r.p_A, r.p_over25) == pytest.approx([want[o] for o in ("H", "D", "A", "over")], abs=1e-12)
        assert r.p_H + r.p_D + r.p_A == pytest.approx(1, abs=1e-12)
        assert r.likely_score == "{}-{}".format(*max(scores, key=scores.get))


def test_pairs_that_never_met_get_a_forecast(spark, scratch):
    # Made-up clubs and requests for the test. "UP" and " up" are one club.
    played = [("up", "Mid", 3, 0), ("Mid", "UP", 1, 2), ("Mid", "Low", 2, 0), ("Low", "Mid", 1, 1), ("Low", "Mid", None, None)]
    spark.createDataFrame([*played, played[0]], "HomeTeam string, AwayTeam string, FTHG int, FTAG int").write.parquet(f"{scratch}/match_history.parquet")
    asked = [(1, "Up", "low"), (1, "Up", "low"), (2, "Low", " up"), (3, "Up", None), (4, "Up", "Nobody"), (5, "Up", "UP ")]
    spark.createDataFrame(asked, "request_id long, HomeTeam string, AwayTeam string").write.parquet(f"{scratch}/fixture_requests.parquet")
    found = {r.request_id: r for r in score_lines.forecast_score_lines(spark, scratch, f"{scratch}/strengths").collect()}
    assert len(found) == 5
    assert found[1].home_goals > found[1].away_goals and found[1].p_H > found[1].p_A
    assert found[2].away_goals > found[2].home_goals and found[1].p_H > found[2].p_A
    assert all(v is None for i in (3, 4, 5) for v in tuple(found[i])[3:])
    assert {r.club for r in spark.read.parquet(f"{scratch}/strengths").collect()} == {"up", "mid", "low"}
    assert {(r.host, r.guest): r.matches for r in score_lines.meetings(tables.match_history(spark, scratch)).collect()} == {
        ("up", "mid"): 1, ("mid", "up"): 1, ("mid", "low"): 1, ("low", "mid"): 1}


def test_strengths_need_goals(spark):
    none = spark.createDataFrame([], "host string, guest string, matches long, host_goals long, guest_goals long")
    with pytest.raises(ValueError):
        goals.fit_strengths(none)
