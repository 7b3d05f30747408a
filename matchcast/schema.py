"""Column roles of the match table.

The match feed has a fixed set of typed columns. The two lists below are the
integer and double columns every season file is cast to; every other column is
kept as text, except the match date, which ingest drops.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer columns of the match table, in table order: goals, match statistics,
# bookmaker counts, the Asian handicap size and home corners.
INT_COLUMNS = [
    "FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS", "HST", "AST", "HF", "AF",
    "AC", "HY", "AY", "HR", "AR", "Bb1X2", "BbOU", "BbAH", "BbAHh", "HC",
]

# Double columns of the match table, in table order: 1X2 odds of five
# bookmakers, maxima and averages, over/under 2.5 goals and Asian handicap odds.
DOUBLE_COLUMNS = [
    "B365H", "B365D", "B365A", "BWH", "BWD", "BWA", "IWH", "IWD", "IWA", "WHH",
    "WHD", "WHA", "VCH", "VCD", "VCA", "BbMxH", "BbAvH", "BbMxD", "BbAvD",
    "BbMxA", "BbAvA", "BbMxgt25", "BbAvgt25", "BbMxlt25", "BbAvlt25",
    "BbMxAHH", "BbAvAHH", "BbMxAHA", "BbAvAHA",
]

# Text columns the model needs, in table order.
STRING_COLUMNS = ["Div", "HomeTeam", "AwayTeam", "FTR", "HTR"]

# Raw over/under column names and the sign-free names they are given.
OVER_UNDER_RENAMES = {
    "BbMx>2.5": "BbMxgt25",
    "BbAv>2.5": "BbAvgt25",
    "BbMx<2.5": "BbMxlt25",
    "BbAv<2.5": "BbAvlt25",
}

HANDICAP = "BbAHh"
HOME, AWAY = "HomeTeam", "AwayTeam"
PAIR = [HOME, AWAY]
LABEL = "FTR"
DATE = "Date"

# Categorical model inputs, indexed by frequency; home and away teams get
# separate vocabularies.
CATEGORICAL_COLUMNS = ["Div", "HomeTeam", "AwayTeam", "HTR"]

# The 54 columns of the cleaned table: ints, doubles, then text.
CLEAN_COLUMNS = INT_COLUMNS + DOUBLE_COLUMNS + STRING_COLUMNS

# Columns summarised by their most frequent value in a profile.
MODE_COLUMNS = INT_COLUMNS + ["Div", "HTR"]

# Pre-match inputs: bookmaker counts, handicap size and odds, then the
# categorical indices without the half-time result.
PRE_MATCH_NUMERIC = ["Bb1X2", "BbOU", "BbAH", "BbAHh"] + DOUBLE_COLUMNS
PRE_MATCH_CATEGORICAL = ["Div", "HomeTeam", "AwayTeam"]

# Raw season layout after the union: the date, then the cleaned columns.
SEASON_COLUMN_ORDER = [DATE] + CLEAN_COLUMNS

# Full-time outcomes in the order forecasts report them.
OUTCOMES = ["H", "D", "A"]


def q(name: str) -> str:
    """Backtick-quote a column name so names like ``BbMx>2.5`` resolve."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    return F.col(q(name))


def complete_row(ints=INT_COLUMNS, doubles=DOUBLE_COLUMNS, strings=STRING_COLUMNS) -> Column:
    """True when no listed column is null and no double column is NaN."""
    cond = F.lit(True)
    for name in list(ints) + list(strings):
        cond = cond & c(name).isNotNull()
    for name in doubles:
        cond = cond & c(name).isNotNull() & ~F.isnan(c(name))
    return cond
