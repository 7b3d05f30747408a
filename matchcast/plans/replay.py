"""Forecasts as they would have been on the day of each request."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.models import classifier as M
from matchcast.operators import figures as FG
from matchcast.plans.history import complete_history
from matchcast.plans.modeling import result_model
from matchcast.sources import tables

MEETING = [*S.PAIR, "last_meeting"]


def last_meetings(meetings: DataFrame, wanted: DataFrame) -> DataFrame:
    """(HomeTeam, AwayTeam, day, last_meeting): the latest date before each wanted day, if the pair has one.

    An as-of join: dates and wanted days of a pair are put in one order, and
    each day looks back to the date before it. A pair has at most one row per
    day of the calendar on either side.
    """
    rows = meetings.select(*S.PAIR, S.c(S.DATE).alias("at"), S.c(S.DATE).alias("met")).unionByName(
        wanted.select(*S.PAIR, F.col("day").alias("at"), F.lit(None).cast("date").alias("met")))
    before = Window.partitionBy(*S.PAIR).orderBy(F.unix_date("at")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("last_meeting", F.max("met").over(before)).where("met IS NULL AND last_meeting IS NOT NULL").select(
        *S.PAIR, F.col("at").alias("day"), "last_meeting")


def running_profiles(complete: DataFrame, at: DataFrame) -> DataFrame:
    """The profile of a pair's matches up to and on each date in ``at`` (HomeTeam, AwayTeam, last_meeting).

    A pair's matches are put in the order of their dates once, each in one
    row, and all columns are summarised as the window grows, so the work
    follows the number of matches, however many dates are asked for.
    """
    known = complete.join(at.select(*S.PAIR).distinct(), S.PAIR, "left_semi").withColumn("last_meeting", S.c(S.DATE))
    by_date = Window.partitionBy(*S.PAIR).orderBy("last_meeting")
    until = by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda n: F.avg(S.c(n)) if n in S.DOUBLE_COLUMNS else F.mode(S.c(n), True)
    running = known.select(
        *MEETING, F.count(F.lit(1)).over(until).alias("history_rows"), *[so_far(n).over(until).alias(n) for n in FG.SUMMARISED],
        F.lead("last_meeting").over(by_date).alias("next"))
    # One row per date: its last.
    return running.where("next IS DISTINCT FROM last_meeting").drop("next").join(at, MEETING, "left_semi")


def replay_requests(model: PipelineModel, complete: DataFrame, requests: DataFrame) -> DataFrame:
    """One forecast per distinct request from its pair's complete matches before the day of the request.

    Returns request_id, HomeTeam, AwayTeam, history_rows, last_meeting, p_H,
    p_D and p_A. Without a match before that day history_rows is 0 and the
    rest is null; probabilities are also null if the model doesn't know a team.
    """
    asked = requests.select("request_id", *S.PAIR, F.to_date("requested_at").alias("day")).distinct()
    wanted = asked.where(S.c(S.AWAY).isNotNull()).select(*S.PAIR, "day").distinct()
    known = complete.join(wanted.select(*S.PAIR).distinct(), S.PAIR, "left_semi")
    met = last_meetings(known.select(*S.PAIR, S.DATE).distinct(), wanted)
    forecasts = M.score_all(model, running_profiles(complete, met.select(*MEETING).distinct()), [*MEETING, "history_rows"], F.lit(True))
    return asked.join(met, [*S.PAIR, "day"], "left").join(forecasts, MEETING, "left").select(
        "request_id", *S.PAIR, F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"), "last_meeting",
        *["p_" + outcome for outcome in S.OUTCOMES])


def forecast_as_of_request(spark: SparkSession, folder: str, model_name: str = M.DEFAULT_MODEL_NAME,
                           models_root: str | None = None) -> DataFrame:
    """Every request's forecast from what was known on its day, with the saved result model."""
    model = result_model(spark, folder, model_name, models_root)
    return replay_requests(model, complete_history(spark, folder), tables.fixture_requests(spark, folder))
