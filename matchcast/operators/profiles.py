"""Head-to-head history, value counts and profiles of typical matches.

A profile summarises the complete rows of a group (an ordered pair of teams, a
home team or a league) column by column: int columns and the league and
half-time result take their most frequent value, odds their mean. Every profile
is one ``groupBy(...).agg(...)``: one scan and one shuffle whatever the number
of groups or columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.functions.aggregates import mean, most_frequent, representative, top_with_count
from matchcast.schema import c


def profile(df: DataFrame, keys: list[str], mode_cols: list[str], mean_cols: list[str],
            count_col: str | None = None) -> DataFrame:
    """Group ``df`` by ``keys``; modes of ``mode_cols``, means of ``mean_cols``.

    Output columns: keys, the optional row count, then the summaries in the
    order given by ``mode_cols`` followed by ``mean_cols``.
    """
    aggs = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs += [most_frequent(n) for n in mode_cols] + [mean(n) for n in mean_cols]
    return df.groupBy(*[c(k) for k in keys]).agg(*aggs)


def profile_by_type(df: DataFrame, keys: list[str], columns: list[str],
                    count_col: str | None = None) -> DataFrame:
    """Group ``df`` by ``keys`` and summarise each of ``columns`` by its type:
    the mode of int and string columns, the mean of any other, in the order
    given."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    aggs += [representative(n, types[n]) for n in columns]
    return df.groupBy(*[c(k) for k in keys]).agg(*aggs)


def pair_profiles(complete: DataFrame, with_count: str | None = None) -> DataFrame:
    """Typical meeting of each ordered pair with complete rows.

    Columns: HomeTeam, AwayTeam, [count], the 20 ints, the 29 doubles, Div, HTR.
    Columns are summarised independently, so a profile need not be a possible
    match.
    """
    columns = S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["Div", "HTR"]
    return profile_by_type(complete, S.PAIR, columns, with_count)


def pair_int_modes(complete: DataFrame) -> DataFrame:
    prof = profile(complete, S.PAIR, S.MODE_COLUMNS, [])
    return prof.select(*[c(n) for n in S.PAIR + S.MODE_COLUMNS])


def pair_double_means(complete: DataFrame) -> DataFrame:
    return profile(complete, S.PAIR, [], S.DOUBLE_COLUMNS)


def league_profiles(complete: DataFrame) -> DataFrame:
    return profile_by_type(complete, ["Div"], S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["HTR"])


def home_team_profiles(complete: DataFrame) -> DataFrame:
    return profile_by_type(complete, [S.HOME], S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["Div", "HTR"], "matches")


def names_a_pair(home: str | None, away: str | None) -> bool:
    """Whether a caller named a pair; naming only one team is an error."""
    if (home is None) != (away is None):
        raise ValueError("name both the home and the away team, or neither")
    return home is not None


def head_to_head(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Past meetings of the requested ordered pairs, return legs excluded.

    A semi join: each history row appears once however often its pair is
    requested. Names are compared as exact strings through column equality, so
    quotes and commas in names need no escaping. The pair list is reduced to
    distinct pairs (map-side first), and Spark picks broadcast or sort-merge
    from its size.
    """
    wanted = pairs.select(c(S.HOME), c(S.AWAY)).where(c(S.AWAY).isNotNull()).distinct()
    return history.join(wanted, on=S.PAIR, how="left_semi").select(*[c(n) for n in history.columns])


def pair_match_counts(complete: DataFrame) -> DataFrame:
    return complete.groupBy(*S.PAIR).agg(F.count(F.lit(1)).alias("matches"))


def pair_result_counts(complete: DataFrame) -> DataFrame:
    return complete.groupBy(*S.PAIR, S.LABEL).agg(F.count(F.lit(1)).alias("n"))


def result_counts_by_league(df: DataFrame) -> DataFrame:
    """Rows per league and full-time result; a null result is its own group."""
    return df.groupBy("Div", S.LABEL).agg(F.count(F.lit(1)).alias("n"))


def most_common_result_per_pair(complete: DataFrame) -> DataFrame:
    """Naive forecast: each pair's most frequent result (ties A, D, H), its
    count and the pair's number of meetings.

    Counting (pair, result) first combines rows map-side, so a pair holding a
    large share of all rows never reaches one task as raw rows.
    """
    counts = pair_result_counts(complete)
    best = counts.groupBy(*S.PAIR).agg(
        top_with_count(c(S.LABEL), c("n")).alias("top"),
        F.sum("n").alias("matches"),
    )
    return best.select(*S.PAIR, F.col("top.value").alias(S.LABEL), F.col("top.n").alias("n"), "matches")


def most_common_score_per_pair(complete: DataFrame) -> DataFrame:
    """Each pair's most frequent full-time score, ties to the smallest home
    then away goals, with its count."""
    counts = complete.groupBy(*S.PAIR, "FTHG", "FTAG").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*S.PAIR).agg(
        top_with_count(F.struct("FTHG", "FTAG"), c("n")).alias("top"))
    return best.select(*S.PAIR, F.col("top.value.FTHG").alias("FTHG"),
                       F.col("top.value.FTAG").alias("FTAG"), F.col("top.n").alias("n"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per value of each listed column, null being its own value.

    One scan: each row is unpivoted into (column_name, value-as-text) pairs
    and counted with map-side partial aggregation.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), c(n).cast("string").alias("value"))
        for n in columns
    ])).alias("cell")
    return (df.select(cells)
              .groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))


def busiest_pair_profile(complete: DataFrame) -> DataFrame:
    """The profile of the ordered pair with most complete rows, ties to the
    smallest (HomeTeam, AwayTeam), from one scan: all pairs are profiled with
    their counts and the top one is taken (a top-1 per task, then merged)."""
    prof = pair_profiles(complete, with_count="matches")
    top = prof.orderBy(F.col("matches").desc(), c(S.HOME), c(S.AWAY)).limit(1)
    return top.drop("matches")
