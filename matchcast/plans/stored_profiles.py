"""Pair profiles that are stored and follow the match table's changes.

What is stored isn't the profile but what it comes from: how often a pair's
matches have each value of an int or text column, and the sum of each odds
column. A corrected match takes its earlier values away and adds its new ones.
An update writes the figures of the changed matches beside those that are
stored, and readers add them up, so its work follows the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from matchcast import schema as S
from matchcast import session
from matchcast.operators import figures as FG
from matchcast.operators.figures import SUMMARISED
from matchcast.plans.refresh import CHANGES, MATCH, read_changes, refresh_matches
from matchcast.sources import tables
from matchcast.sources.parted import PartedTable

#: Sets of figures stored side by side; the update after that many adds all up into one.
MOST_SETS = 32
TAKEN_IN = "matches"


def _doubles(changes: DataFrame) -> list[str]:
    return [n for n in SUMMARISED if changes.schema[n].dataType == DoubleType()]


def update_profiles(spark: SparkSession, matches_path: str, path: str) -> DataFrame:
    """Bring the profiles stored at ``path`` up to date with the match table, and return those of changed pairs.

    Takes in the changes of all versions of the match table since the last
    update; the first one has all matches. Returns HomeTeam, AwayTeam, is_new
    (no match before), matches, changed_matches and the profile. If the run
    fails, the stored profiles stay as they were, and the next run takes the
    same changes in.
    """
    stored = PartedTable(spark, path)
    version, parts = stored.latest()
    taken_in = int(parts.get(TAKEN_IN, 0))
    matches = PartedTable(spark, matches_path)
    versions = {v: of[CHANGES] for v, of in matches.manifests().items()}
    if not versions:
        raise FileNotFoundError(f"no match table at {matches_path}")
    # Without news, the newest version's columns serve for an empty result.
    news = [place for v, place in sorted(versions.items()) if v > taken_in]
    changes = read_changes(matches, news) if news else read_changes(matches, [versions[max(versions)]]).where("false")
    doubles = _doubles(changes)
    pairs = changes.groupBy(*S.PAIR).agg(
        F.count_distinct(F.struct(*MATCH)).alias("changed_matches"), F.count_if(F.col("earlier").isNull()).alias("added"))
    if news:
        now = changes.select(*S.PAIR, *[S.c(n) for n in SUMMARISED], F.lit(1).alias("sign"))
        before = changes.where("earlier IS NOT NULL").select(
            *S.PAIR, *[S.c(n) if n in MATCH else F.col("earlier")[n].alias(n) for n in SUMMARISED], F.lit(-1).alias("sign"))
        figures = FG.of_matches(now.unionByName(before), S.PAIR, doubles)
        sets = {name: place for name, place in parts.items() if name != TAKEN_IN}
        if len(sets) >= MOST_SETS:
            figures, sets = FG.merged(figures.unionByName(stored_figures(stored, parts)), S.PAIR), {}
        folder = stored.new_folder()
        figures.write.parquet(stored.where(folder))
        parts = sets | {f"figures {version + 1}": folder, TAKEN_IN: str(max(versions))}
        stored.commit(parts, version)
    changed = stored_figures(stored, parts).join(pairs.select(*S.PAIR), S.PAIR, "left_semi")
    profiles = FG.profiles(FG.merged(changed, S.PAIR), S.PAIR, doubles)
    return profiles.join(pairs, S.PAIR).select(
        *S.PAIR, (F.col("matches") == F.col("added")).alias("is_new"), "matches", "changed_matches", *[S.c(n) for n in SUMMARISED])


def stored_figures(stored: PartedTable, parts: dict[str, str]) -> DataFrame:
    """The rows of all stored sets, still to be added up."""
    found = stored.read([place for name, place in sorted(parts.items()) if name != TAKEN_IN])
    return found if found is not None else stored.spark.createDataFrame(
        [], "HomeTeam string, AwayTeam string, column_name string, value string, n long, total double")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The stored profile of every pair: HomeTeam, AwayTeam, matches, then the profile."""
    stored = PartedTable(spark, path)
    figures = FG.merged(stored_figures(stored, stored.latest()[1]), S.PAIR)
    summed = figures.where("value IS NULL").select("column_name").distinct().collect()
    return FG.profiles(figures, S.PAIR, [r[0] for r in summed])


def refresh_pair_profiles(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Profiles of the pairs whose matches the files issued later change.

    The match table is kept at ``path``/matches and the profiles of all pairs
    at ``path``/profiles (new ones by default).
    """
    path = path or session.fresh_dir(spark, "profiles")
    matches, profiles = f"{path}/matches", f"{path}/profiles"
    refresh_matches(tables.season_lines(spark, folder), matches)
    update_profiles(spark, matches, profiles)
    refresh_matches(tables.reissued_lines(spark, folder), matches)
    return update_profiles(spark, matches, profiles)
