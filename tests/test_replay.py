"""Forecasts as of each request's day."""

import datetime

from pyspark.sql import functions as F

from compare import sf_dir
from matchcast import schema as S
from matchcast.operators import profiles as P
from matchcast.plans import forecasting, replay
from matchcast.plans.history import complete_history
from matchcast.plans.modeling import result_model
from matchcast.sources import tables


def _values(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_running_profiles_equal_profiles_of_earlier_rows(spark):
    complete = complete_history(spark, sf_dir("sf0.001"))
    dates = complete.select(*S.PAIR, S.c(S.DATE).alias("last_meeting")).distinct()
    got = {_values(r) for r in replay.running_profiles(complete, dates).select(
        "last_meeting", *S.PAIR, "history_rows", *replay.FG.SUMMARISED).collect()}
    # Every date with all its pair's rows up to it, profiled as a group of its own.
    rows = complete.join(dates, S.PAIR).where(S.c(S.DATE) <= F.col("last_meeting"))
    want = P.profile_by_type(rows, ["last_meeting", *S.PAIR], replay.FG.SUMMARISED, "history_rows")
    assert got == {_values(r) for r in want.collect()} and got


def test_only_earlier_matches_count(spark):
    d = sf_dir("sf0.001")
    model, complete, requests = result_model(spark, d), complete_history(spark, d), tables.fixture_requests(spark, d)
    pair = complete.groupBy(*S.PAIR).agg(F.count_distinct(S.DATE).alias("n"), F.collect_set(S.DATE).alias("dates")).orderBy(
        F.desc("n"), *S.PAIR).first()
    second = sorted(pair.dates)[1]
    at = lambda day: datetime.datetime.combine(day, datetime.time(23, 59))
    made = spark.createDataFrame(
        [(-1, *pair[:2], at(second)), (-2, *pair[:2], at(second + datetime.timedelta(1))), (-3, *pair[:2], at(min(pair.dates))),
         (-4, pair[0], None, at(second)), (-5, "No such club", pair[1], at(second))],
        "request_id long, HomeTeam string, AwayTeam string, requested_at timestamp")
    asked = requests.select(*made.columns).withColumn("requested_at", F.col("requested_at").cast("timestamp")).unionByName(made)
    found = {r.request_id: r for r in replay.replay_requests(model, complete, asked).collect()}
    assert len(found) == asked.select("request_id").distinct().count()
    first = complete.where((S.c(S.HOME) == pair[0]) & (S.c(S.AWAY) == pair[1]) & (S.c(S.DATE) < F.lit(second)))
    assert (found[-1].history_rows, found[-1].last_meeting) == (first.count(), min(pair.dates))
    assert found[-2].last_meeting == second
    assert {(found[i].history_rows, found[i].last_meeting, found[i].p_H) for i in (-3, -4, -5)} == {(0, None, None)}
    scored = forecasting.score_profiles(model, P.pair_profiles(first)).first()
    assert _values(found[-1])[-3:] == _values(scored)[-3:]
    # Requests made after all matches get the forecast of the whole history.
    latest = complete.agg(F.max(S.DATE)).first()[0]
    whole = {r.request_id: r for r in forecasting.forecast_requests(model, complete, requests).collect()}
    late = [r.request_id for r in requests.where(F.to_date("requested_at") > F.lit(latest)).collect()]
    assert late and all(_values(whole[i])[3:] == (found[i].history_rows, *_values(found[i])[-3:]) for i in late)


def test_running_profiles_shuffle_matches_not_their_values(spark):
    complete = complete_history(spark, sf_dir("sf0.001"))
    dates = complete.select(*S.PAIR, S.c(S.DATE).alias("last_meeting")).distinct()
    plan = replay.running_profiles(complete, dates)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Window" in plan
