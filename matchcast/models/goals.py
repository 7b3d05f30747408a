"""Each club's attack and defence, fitted to the goals of all matches, and the scores they lead to.

The goals of both sides are independent Poisson counts. When one club hosts
another, the host's mean is ``exp(base + home_gain + attack - defence)`` with
its own attack and the guest's defence, and the guest's mean the same the other
way round without ``home_gain``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast import session
from matchcast.llm.components import components

#: The fit ends when no parameter's slope is steeper than this, in goals, and fails after so many steps.
STEEPEST, MOST_STEPS = 1e-5, 500
#: Earlier steps from which the curvature is estimated.
REMEMBERED = 100

Slope = Callable[[np.ndarray], np.ndarray]
Within = Callable[[np.ndarray], np.ndarray]


def fit_strengths(meetings: DataFrame) -> DataFrame:
    """Attack and defence of every club in ``meetings``, with the shared base and home_gain on each row.

    ``meetings`` has one row per host and guest: matches, and the sums
    host_goals and guest_goals. The fit maximises the log-likelihood less half
    the sum of all squared attacks and defences, so that clubs with few
    matches stay near the average. The parameters, two per club, are held by
    the driver; each step adds up the expected goals per club in one Spark job.
    The number of steps doesn't grow with the number of leagues that never
    meet (see :func:`levelled`).
    Without any goal there is nothing to fit, which is an error.
    """
    spark = meetings.sparkSession
    sides = meetings.select(F.inline(F.array(
        F.struct(F.col("host").alias("club"), F.col("host_goals").alias("scored"), F.col("guest_goals").alias("conceded"),
                 F.col("host_goals").alias("at_home"), F.col("matches")),
        F.struct(F.col("guest").alias("club"), F.col("guest_goals").alias("scored"), F.col("host_goals").alias("conceded"),
                 F.lit(0).cast("long").alias("at_home"), F.col("matches")))))
    clubs = sides.groupBy("club").agg(*[F.sum(n).alias(n) for n in ("scored", "conceded", "at_home", "matches")]).orderBy(
        "club").toPandas()
    scored, at_home, matches = (float(clubs[n].sum()) for n in ("scored", "at_home", "matches"))
    if not 0 < at_home < scored:
        raise ValueError("strengths take matches with goals of hosts and of guests")
    numbers = spark.createDataFrame([(name, i) for i, name in enumerate(clubs["club"])], "club string, number int")
    host, guest = (numbers.select(F.col("club").alias(side), F.col("number").alias(f"{side}_number")) for side in ("host", "guest"))
    numbered = meetings.join(host, "host").join(guest, "guest").select("host_number", "guest_number", "matches").persist()
    n = len(clubs)
    seen = np.concatenate([[scored, at_home], clubs["scored"], -clubs["conceded"]]).astype(float)
    penalty = np.concatenate([[0.0, 0.0], np.ones(2 * n)])

    def slope(at: np.ndarray) -> np.ndarray:
        sums = numbered.mapInPandas(lambda batches: _expected(batches, at), "number int, scored double, conceded double, at_home double")
        total = sums.groupBy("number").agg(*[F.sum(c).alias(c) for c in ("scored", "conceded", "at_home")]).toPandas().sort_values("number")
        expected = np.concatenate([[total["scored"].sum(), total["at_home"].sum()], total["scored"], -total["conceded"]])
        return expected - seen + penalty * at

    start = np.zeros(2 * n + 2)
    start[:2] = np.log((scored - at_home) / (matches / 2)), np.log(at_home / (scored - at_home))
    try:
        session.checkpoint_root(spark)
        linked = components(numbered.select(
            F.col("host_number").cast("long").alias("a"), F.col("guest_number").cast("long").alias("b"))).toPandas()
        group = np.arange(n)
        group[linked["node"].to_numpy(int)] = linked["component"].to_numpy(int)
        found = minimum(slope, start, np.abs(seen) + penalty, levelled(group))
    finally:
        numbered.unpersist()
    rows = zip(clubs["club"], found[2 : n + 2].tolist(), found[n + 2 :].tolist(), strict=True)
    return spark.createDataFrame(
        [(club, attack, defence, float(found[0]), float(found[1])) for club, attack, defence in rows],
        "club string, attack double, defence double, base double, home_gain double")


def _expected(batches: Iterator[pd.DataFrame], at: np.ndarray) -> Iterator[pd.DataFrame]:
    """Goals that the clubs of some meetings are expected to score, to concede and to score at home."""
    n = len(at) // 2 - 1
    attack, defence = at[2 : n + 2], at[n + 2 :]
    for batch in batches:
        host, guest, matches = (batch[c].to_numpy() for c in ("host_number", "guest_number", "matches"))
        with np.errstate(over="ignore"):  # a step too long gives infinity and is shortened
            home = matches * np.exp(at[0] + at[1] + attack[host] - defence[guest])
            away = matches * np.exp(at[0] + attack[guest] - defence[host])
        both = pd.DataFrame({
            "number": np.concatenate([host, guest]), "scored": np.concatenate([home, away]),
            "conceded": np.concatenate([away, home]), "at_home": np.concatenate([home, np.zeros(len(home))])})
        yield both.groupby("number", as_index=False).sum()


def levelled(group: np.ndarray) -> Within:
    """Takes from a step what raises all attacks and defences of a group of clubs alike.

    Clubs of different groups never meet, directly or through others. Raising
    a whole group changes no expected goals, only the penalty, which is least
    where a group's attacks and defences sum to zero. Steps that keep to this
    spare the fit a search along one nearly flat direction per group.
    """
    n = len(group)
    size = 2 * np.maximum(np.bincount(group, minlength=n), 1)

    def within(way: np.ndarray) -> np.ndarray:
        attack, defence = way[2 : n + 2], way[n + 2 :]
        mean = (np.bincount(group, attack, n) + np.bincount(group, defence, n)) / size
        return np.concatenate([way[:2], attack - mean[group], defence - mean[group]])

    return within


def minimum(slope: Slope, at: np.ndarray, curvature: np.ndarray, within: Within) -> np.ndarray:
    """Where a convex function is least, by limited-memory BFGS from ``at``.

    ``slope`` gives the gradient; ``curvature`` is a guess at the second
    derivatives, one for each parameter; ``within`` projects steps onto the
    directions in which the minimum lies.
    """
    gradient = slope(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MOST_STEPS):
        if np.abs(gradient).max() < STEEPEST:
            return at
        way, parts = -gradient, []
        for moved, turned in reversed(steps):
            parts.append((moved @ way) / (moved @ turned))
            way = way - parts[-1] * turned
        way = within(within(way) / curvature)
        for (moved, turned), part in zip(steps, reversed(parts), strict=True):
            way = way + moved * (part - (turned @ way) / (moved @ turned))
        length, descent = 1.0, gradient @ way
        while True:
            new_gradient = slope(at + length * way)
            ahead = new_gradient @ way
            # A convex function fell if it still falls here; if it rises, but less steeply, its least value is near.
            if ahead <= -0.9 * descent:
                break
            length *= min(max(descent / (descent - ahead), 0.1), 0.9) if np.isfinite(ahead) else 0.1
            if length < 1e-10:
                raise ArithmeticError("the fit of the strengths found no way down")
        moved, turned = length * way, new_gradient - gradient
        if moved @ turned > 0:
            steps = [*steps, (moved, turned)][-REMEMBERED:]
        at, gradient = at + moved, new_gradient
    raise ArithmeticError(f"the fit of the strengths did not end after {MOST_STEPS} steps")


def score_chances(home: Column, away: Column) -> Column:
    """Struct of likely_score, p_H, p_D, p_A and p_over25 for two mean numbers of goals.

    Scores are added up goal by goal until what is left is below a double's precision.
    """
    most = F.greatest(home, away)
    goals = F.sequence(F.lit(1), (most + 12 * F.sqrt(most) + 30).cast("int"))
    # h and a: chance of exactly so many goals; below_h and below_a: of fewer.
    state = lambda h, a, below_h, below_a, p_h, p_d, p_a: F.struct(
        h.alias("h"), a.alias("a"), below_h.alias("below_h"), below_a.alias("below_a"), p_h.alias("p_H"), p_d.alias("p_D"), p_a.alias("p_A"))
    none = F.lit(0.0)

    def more(s: Column, k: Column) -> Column:
        h, a = s["h"] * home / k, s["a"] * away / k
        below_h, below_a = s["below_h"] + s["h"], s["below_a"] + s["a"]
        return state(h, a, below_h, below_a, s["p_H"] + h * below_a, s["p_D"] + h * a, s["p_A"] + a * below_h)

    both = home + away
    return F.aggregate(
        goals, state(F.exp(-home), F.exp(-away), none, none, none, F.exp(-both), none), more,
        lambda s: F.struct(
            F.concat_ws("-", F.floor(home), F.floor(away)).alias("likely_score"), s["p_H"].alias("p_H"), s["p_D"].alias("p_D"),
            s["p_A"].alias("p_A"), (1 - F.exp(-both) * (1 + both + both * both / 2)).alias("p_over25")))
