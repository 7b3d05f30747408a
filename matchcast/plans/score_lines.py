"""Forecast scores from the clubs' attack and defence, also for pairs that never met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast import session
from matchcast.models import goals as G
from matchcast.plans.club_names import same_club
from matchcast.sources import tables


def meetings(history: DataFrame) -> DataFrame:
    """Matches and goals per host and guest, all spellings of a club taken together.

    Exact repeats of a match count once; matches without a score don't count.
    Matches are added up per spelling first, so few names reach Python.
    """
    played = history.where("FTHG IS NOT NULL AND FTAG IS NOT NULL AND HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL").distinct()
    spelled = played.groupBy(*S.PAIR).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("FTHG").alias("host_goals"), F.sum("FTAG").alias("guest_goals"))
    return spelled.groupBy(same_club(S.HOME).alias("host"), same_club(S.AWAY).alias("guest")).agg(
        *[F.sum(n).alias(n) for n in ("matches", "host_goals", "guest_goals")])


def forecast_scores(strengths: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per distinct request: mean goals of both sides, the likeliest score and the chances of each outcome.

    All are null if the away team is missing, a club has no strengths, or both
    sides are one club.
    """
    asked = requests.select("request_id", *S.PAIR).distinct()
    pairs = asked.select(*S.PAIR).where("HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL").distinct().select(
        *S.PAIR, same_club(S.HOME).alias("host"), same_club(S.AWAY).alias("guest")).where("host <> guest")
    host = strengths.select(F.col("club").alias("host"), F.col("attack").alias("host_attack"), F.col("defence").alias("host_defence"),
                            "base", "home_gain")
    guest = strengths.select(F.col("club").alias("guest"), F.col("attack").alias("guest_attack"), F.col("defence").alias("guest_defence"))
    means = pairs.join(host, "host").join(guest, "guest").select(
        *S.PAIR, F.exp(F.expr("base + home_gain + host_attack - guest_defence")).alias("home_goals"),
        F.exp(F.expr("base + guest_attack - host_defence")).alias("away_goals"))
    scores = means.withColumn("of", G.score_chances(F.col("home_goals"), F.col("away_goals"))).select(
        *S.PAIR, "home_goals", "away_goals", "of.*")
    return asked.join(scores, S.PAIR, "left").select("request_id", *S.PAIR, *[n for n in scores.columns if n not in S.PAIR])


def forecast_score_lines(spark: SparkSession, folder: str, strengths_path: str | None = None) -> DataFrame:
    """Fit every club's attack and defence, save them, and forecast the goals of every request.

    The strengths are written to ``strengths_path`` (a new folder by default),
    which must not exist yet; :func:`forecast_scores` takes them in later runs.
    """
    path = strengths_path or session.fresh_dir(spark, "strengths")
    G.fit_strengths(meetings(tables.match_history(spark, folder))).write.parquet(path)
    return forecast_scores(spark.read.parquet(path), tables.fixture_requests(spark, folder))
