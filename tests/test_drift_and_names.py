"""Column drift between seasons, suggested club names and betting returns, against plain Python."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from matchcast import schema as S
from matchcast.plans import club_names, drift
from matchcast.sources import tables


def _apart(now, before):
    """Greatest difference of the two shares of values up to x."""
    return max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in {*now, *before})


def test_drift_equals_comparing_all_values(spark):
    d = sf_dir("sf0.001")
    values, sizes = defaultdict(list), defaultdict(int)
    for r in tables.match_history(spark, d).collect():
        season = r.Date.year - (r.Date.month < 8)
        sizes[season] += 1
        for n in S.INT_COLUMNS + S.DOUBLE_COLUMNS:
            if r[n] is not None and not math.isnan(r[n]):
                values[season, n].append(r[n])
    found = drift.season_column_drift(spark, d).collect()
    assert len(found) == len(sizes) * 49
    for r in found:
        now = values[r.season, r.column_name]
        before = max((s for s in sizes if s < r.season and values[s, r.column_name]), default=None)
        want = _apart(now, values[before, r.column_name]) if now and before else None
        assert (r.match_rows, r.missing, r.previous_season) == (sizes[r.season], sizes[r.season] - len(now), before)
        assert r.drift == (None if want is None else pytest.approx(want, abs=1e-12))


def test_a_changed_unit_stands_out(spark):
    # Made-up odds for the test: from 2003 on in hundredths; none in 2002.
    rows = [(year, 1.5 + i / 50 if year < 2002 else 150.0 + 2 * i) for year in (2000, 2001, 2003) for i in range(40)]
    rows += [(2002, math.nan), (2002, None), (None, 1.0)]
    found = {r.season: tuple(r)[2:] for r in drift.column_drift(spark.createDataFrame(rows, "season int, odds double"), ["odds"]).collect()}
    assert found == {2000: (40, 0, None, None), 2001: (40, 0, 2000, 0), 2002: (2, 2, 2001, None), 2003: (40, 0, 2001, 1)}


def test_suggestions_equal_comparing_all_names(spark, scratch):
    # Made-up misspelt requests for the test, beside those of the smallest table.
    d = sf_dir("sf0.001")
    tables.match_history(spark, d).write.parquet(f"{scratch}/match_history.parquet")
    requests = tables.fixture_requests(spark, d).select("request_id", *S.PAIR)
    some = requests.where("AwayTeam IS NOT NULL").orderBy("request_id").limit(40).select(
        (-F.col("request_id") - 1).alias("request_id"), F.concat(F.lit("x"), S.HOME).alias(S.HOME), F.expr("substring(AwayTeam, 3)").alias(S.AWAY))
    odd = spark.createDataFrame([(-10**9, "☃☃", ""), (-10**9, "☃☃", "")], requests.schema)
    requests.unionByName(some).unionByName(odd).write.parquet(f"{scratch}/fixture_requests.parquet")

    found = defaultdict(list)
    for r in sorted(club_names.suggest_club_names(spark, scratch).collect(), key=lambda r: r["rank"]):
        found[r.name].append((r["rank"], r.club, r.similarity, r.requests))
    unified = club_names.unify_club_names(spark, scratch).withColumn("key", club_names.same_club("name")).collect()
    known = {r.key: r.club for r in unified if r.club is not None}
    keys = {r["name"]: r.key for r in unified}
    asked = defaultdict(set)
    for r in tables.fixture_requests(spark, scratch).collect():
        for name in (r.HomeTeam, r.AwayTeam):
            if name is not None and keys[name] not in known:
                asked[keys[name]].add(r.request_id)
    parts = lambda name: {f" {name} "[i : i + 3] for i in range(len(name))}
    assert found.keys() == asked.keys() and "☃☃" in found and "" in found
    for name, ids in asked.items():
        alike = sorted((-len(parts(name) & parts(k)) / len(parts(name) | parts(k)), k) for k in known if parts(name) & parts(k))
        want = [(i + 1, known[k], pytest.approx(-s), len(ids)) for i, (s, k) in enumerate(alike[:3])]
        assert found[name] == (want or [(1, None, None, len(ids))])


def test_most_alike_clubs_are_those_of_comparing_all(spark):
    # Made up so that most names share their commonest parts.
    random = Random(6)
    made = lambda: "".join(random.choice(["bor", "vel", "min", "ost", "ar"]) for _ in range(3)) + random.choice([" united", " city", " fc"])
    clubs, names = sorted({made() for _ in range(250)}), sorted({made() + "x" for _ in range(40)} | {"qq", "q united"})
    parts = lambda name: {f" {name} "[i : i + 3] for i in range(len(name))}
    alike = lambda a, b: len(parts(a) & parts(b)) / len(parts(a) | parts(b))
    want = {(name, club, rank) for name in names for rank, (_, club) in enumerate(
        sorted((-alike(name, c), c) for c in clubs if alike(name, c))[:3], 1)}
    found = club_names.most_alike(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(c, c) for c in clubs], "known string, club string"))
    assert {(r["name"], r.club, r["rank"]) for r in found.collect()} == want
    # No aggregation gathers the names with every club that shares any part.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [name" not in plan
