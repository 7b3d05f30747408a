"""Jobs over the match history: counts, profiles and head-to-head lookups.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame over the whole of ``match_history`` (and ``fixture_requests``
where a job answers requests).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.operators import profiles as P
from matchcast.operators.clean import complete_rows
from matchcast.schema import c
from matchcast.sources import tables


def complete_history(spark: SparkSession, folder: str) -> DataFrame:
    return complete_rows(tables.match_history(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete match rows, all columns unchanged; repeats stay."""
    return complete_history(spark, folder)


def match_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """All rows and complete rows of the match table, in one scan."""
    hist = tables.match_history(spark, folder)
    return hist.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(S.complete_row(), 1)).alias("complete_rows"),
    )


def value_counts_per_column(spark: SparkSession, folder: str) -> DataFrame:
    hist = tables.match_history(spark, folder)
    return P.value_counts(hist, S.INT_COLUMNS + S.STRING_COLUMNS)


def pair_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.pair_match_counts(complete_history(spark, folder))


def pair_result_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.pair_result_counts(complete_history(spark, folder))


def result_counts_by_league(spark: SparkSession, folder: str) -> DataFrame:
    return P.result_counts_by_league(complete_history(spark, folder))


def most_common_result_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return P.most_common_result_per_pair(complete_history(spark, folder))


def most_common_score_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return P.most_common_score_per_pair(complete_history(spark, folder))


def pair_profile_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return P.pair_profiles(complete_history(spark, folder))


def pair_int_modes(spark: SparkSession, folder: str) -> DataFrame:
    return P.pair_int_modes(complete_history(spark, folder))


def pair_double_means(spark: SparkSession, folder: str) -> DataFrame:
    return P.pair_double_means(complete_history(spark, folder))


def league_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.league_profiles(complete_history(spark, folder))


def home_team_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.home_team_profiles(complete_history(spark, folder))


def preview_first_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First ``n`` complete rows in a total order: date, league, teams, then
    every other column ascending with nulls first. Spark runs this as a
    per-task top-k, so no task sorts the whole table."""
    comp = complete_history(spark, folder)
    lead = ["Date", "Div", S.HOME, S.AWAY]
    rest = [n_ for n_ in comp.columns if n_ not in lead]
    order = [c(n_).asc_nulls_first() for n_ in lead + rest]
    return comp.orderBy(*order).limit(n)


def head_to_head_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row, complete or not, whose ordered pair is requested."""
    hist = tables.match_history(spark, folder)
    reqs = tables.fixture_requests(spark, folder)
    return P.head_to_head(hist, reqs)


def requested_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ordered pairs named by the requests, null away team included."""
    return tables.fixture_requests(spark, folder).select(S.HOME, S.AWAY).distinct()


def profiles_for_pairs(complete: DataFrame, pairs: DataFrame) -> DataFrame:
    """Profiles of the given pairs, with ``history_rows``; a pair without history
    gets nulls and 0. History is cut to the requested pairs before grouping."""
    wanted = complete.join(pairs.where(F.col(S.AWAY).isNotNull()), on=S.PAIR, how="left_semi")
    prof = P.pair_profiles(wanted, with_count="history_rows")
    out = pairs.join(prof, on=S.PAIR, how="left")
    cols = [c(n) for n in S.PAIR + S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["Div", "HTR"]]
    return out.select(*cols, F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"))


def pair_profile_requested(spark: SparkSession, folder: str) -> DataFrame:
    return profiles_for_pairs(complete_history(spark, folder), requested_pairs(spark, folder))


def pair_profile_one_pair(spark: SparkSession, folder: str, home: str | None = None,
                          away: str | None = None) -> DataFrame:
    """Profile of one ordered pair; by default the pair with most complete rows.

    An explicit pair becomes an equality filter pushed into the Parquet scan.
    The default pair comes from profiling every pair in one scan and taking
    the one with most rows, so no value passes through the driver.
    """
    comp = complete_history(spark, folder)
    if P.names_a_pair(home, away):
        return P.pair_profiles(comp.where((c(S.HOME) == F.lit(home)) & (c(S.AWAY) == F.lit(away))))
    return P.busiest_pair_profile(comp)


def request_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct request: complete history rows of its pair and whether both
    teams occur on their side in some complete row.

    The history is read once: the per-pair counts feed the pair lookup and,
    summed per team, the two team lookups (Spark reuses the counts' shuffle).
    """
    comp = complete_history(spark, folder)
    reqs = tables.fixture_requests(spark, folder).select("request_id", S.HOME, S.AWAY).distinct()
    counts = P.pair_match_counts(comp).withColumnRenamed("matches", "history_rows")
    homes = counts.groupBy(S.HOME).agg(F.sum("history_rows").alias("home_rows"))
    aways = counts.groupBy(S.AWAY).agg(F.sum("history_rows").alias("away_rows"))
    out = (reqs.join(counts, on=S.PAIR, how="left")
               .join(homes, on=S.HOME, how="left")
               .join(aways, on=S.AWAY, how="left"))
    hist = F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint")
    home_known = F.col("home_rows").isNotNull()
    away_known = F.col("away_rows").isNotNull()
    return out.select(
        "request_id",
        hist.alias("history_rows"),
        home_known.alias("home_known"),
        away_known.alias("away_known"),
        ((hist > 0) & home_known & away_known).alias("ready"),
    )


def late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast requests that arrived after kick-off, per league and model
    name (a null league is its own group): distinct requests, how many came
    late, and the mean and largest delay in hours among those."""
    reqs = tables.fixture_requests(spark, folder).select(
        "request_id", "Div", "model_name", "kickoff", "requested_at").distinct()
    delay = F.timestamp_diff("SECOND", F.col("kickoff"), F.col("requested_at")) / F.lit(3600.0)
    late = F.col("requested_at") > F.col("kickoff")
    return reqs.groupBy("Div", "model_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(late, 1)).alias("late"),
        F.avg(F.when(late, delay)).alias("avg_delay_hours"),
        F.max(F.when(late, delay)).alias("max_delay_hours"),
    )


def season_of(date_col: str = "Date") -> Column:
    """Season label of a match date: seasons run August to May, so a match in
    2001-03 belongs to '2000-01'."""
    d = F.col(date_col)
    start = F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(start.cast("string"), F.lit("-"), F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def pair_profile_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The pair-profile rule per ordered pair and season, with the number of
    complete meetings, so a forecast can weigh recent meetings above old ones."""
    comp = complete_history(spark, folder).withColumn("season", season_of())
    return P.profile_by_type(comp, S.PAIR + ["season"], S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["Div", "HTR"], "matches")


def referee_card_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per referee as written (complete rows naming one): matches, and yellow
    and red cards per match for both sides together."""
    comp = complete_history(spark, folder).where(F.col("Referee").isNotNull())
    return comp.groupBy("Referee").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.col("HY") + F.col("AY")).alias("yellow_per_match"),
        F.avg(F.col("HR") + F.col("AR")).alias("red_per_match"),
    )
