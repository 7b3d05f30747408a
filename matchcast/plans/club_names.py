"""Bring all spellings of a club together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchcast import schema as S
from matchcast import session
from matchcast.sources import tables


@F.pandas_udf(StringType())
def same_club(names: pd.Series) -> pd.Series:
    """What all spellings of a club have in common: lower case, composed accents, single spaces."""
    return names.map(lambda name: unicodedata.normalize("NFC", " ".join(name.split()).lower()))


def unify_club_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every team name in matches or requests, and the spelling of its club that most matches use.

    Names differ in spelling only if they agree after trimming, joining runs
    of white space, lower-casing and composing accents. A club that only
    requests name has no spelling (null). Only distinct names reach Python.
    """
    sides = F.explode(F.array_distinct(F.array(S.HOME, S.AWAY))).alias("name")
    played = tables.match_history(spark, folder).select(sides).groupBy("name").agg(F.count(F.lit(1)).alias("matches"))
    asked = tables.fixture_requests(spark, folder).select("request_id", sides).distinct().groupBy("name").agg(
        F.count(F.lit(1)).alias("requests"))
    none = F.lit(0).cast("long")
    names = played.withColumn("requests", none).unionByName(asked.withColumn("matches", none)).where(
        "name IS NOT NULL").groupBy("name").agg(F.sum("matches").alias("matches"), F.sum("requests").alias("requests"))
    keyed = names.withColumn("key", same_club("name"))
    clubs = keyed.where("matches > 0").groupBy("key").agg(
        F.min(F.struct(-F.col("matches"), "name"))["name"].alias("club"))
    return keyed.join(clubs, "key", "left").select("name", "club", "matches", "requests")


#: Characters in a part of a name, and suggestions for each unknown one.
PART, SUGGESTIONS = 3, 3


def name_parts(name: Column) -> Column:
    """The distinct runs of three characters in a name with a space at each end."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    runs = F.transform(F.sequence(F.lit(1), F.length(padded) - PART + 1), lambda i: F.substring(padded, i, F.lit(PART)))
    return F.when(F.length(padded) >= PART, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def most_alike(names: DataFrame, clubs: DataFrame) -> DataFrame:
    """(name, known, club, similarity, rank): the clubs (known, club) spelled most like each name that share a part with it.

    Parts are looked up from the rarest on. The clubs found by three of them
    show how alike a suggestion must be at least. Any club as alike shares so
    many parts with the name that one of them is among the name's rarer ones,
    so the commonest parts, which most clubs have, needn't be looked up.
    """
    known = clubs.withColumn("known_parts", name_parts(F.col("known")))
    having = known.withColumn("part", F.explode("known_parts"))
    common = having.groupBy("part").agg(F.count(F.lit(1)).alias("clubs"))
    session.checkpoint_root(names.sparkSession)
    sought = names.select("name", F.explode(name_parts(F.col("name"))).alias("part")).join(common, "part", "left").groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("clubs", F.lit(0)).alias("clubs"), "part"))).alias("parts")).select(
        "name", F.col("parts.part").alias("parts"), F.size(F.filter("parts", lambda p: p["clubs"] == 0)).alias("strange")).checkpoint()
    best = Window.partitionBy("name").orderBy(F.desc("similarity"), "known")

    def found(rows: DataFrame, least: Column) -> DataFrame:
        """The best clubs with one of the parts in ``looked_up`` and a similarity of ``least`` or more."""
        both = F.size(F.array_intersect("parts", "known_parts"))
        # A club that has several of the parts counts at the first.
        pairs = rows.withColumn("part", F.explode("looked_up")).join(having, "part").where(
            F.get(F.array_intersect("looked_up", "known_parts"), F.lit(0)) == F.col("part"))
        alike = pairs.withColumn("similarity", both / (F.size("parts") + F.size("known_parts") - both)).where(F.col("similarity") >= least)
        return alike.select("name", "known", "club", "similarity").withColumn("rank", F.row_number().over(best)).where(
            F.col("rank") <= SUGGESTIONS)

    first = found(sought.withColumn("looked_up", F.slice("parts", F.lit(1), F.col("strange") + SUGGESTIONS)), F.lit(0.0))
    least = first.where(F.col("rank") == SUGGESTIONS).select("name", F.col("similarity").alias("least"))
    shared = F.greatest(F.lit(1), F.ceil(F.col("least") * F.size("parts") - 1e-9)).cast("int")
    return found(sought.join(least, "name", "left").withColumn("least", F.coalesce("least", F.lit(0.0))).withColumn(
        "looked_up", F.slice("parts", F.lit(1), F.size("parts") - shared + 1)), F.col("least"))


def suggest_club_names(spark: SparkSession, folder: str) -> DataFrame:
    """For every requested club without a match, the three known clubs spelled most like it.

    Names compare as in :func:`unify_club_names`. Their similarity is the share
    of three-character parts that both have among those that either has; ties
    go to the smaller name. Only names that share a part are compared. A name
    that shares none with any club has one row without a suggestion.
    """
    session.checkpoint_root(spark)
    clubs = unify_club_names(spark, folder).where("matches > 0").select("club").distinct().select(
        same_club("club").alias("known"), "club").checkpoint()
    sides = F.explode(F.array(S.HOME, S.AWAY)).alias("spelled")
    asked = tables.fixture_requests(spark, folder).select("request_id", sides).where("spelled IS NOT NULL").distinct()
    names = asked.select("spelled").distinct().withColumn("name", same_club("spelled"))
    unknown = names.join(clubs, F.col("name") == F.col("known"), "left_anti")
    requests = asked.join(unknown, "spelled").groupBy("name").agg(F.count_distinct("request_id").alias("requests"))

    ranked = most_alike(unknown.select("name").distinct(), clubs)
    return requests.join(ranked, "name", "left").select(
        "name", F.coalesce("rank", F.lit(1)).alias("rank"), "club", "similarity", "requests")
