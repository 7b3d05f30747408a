"""What profiles come from: how often a column has each value, and sums of odds.

A figure is a row (column_name, value, n, total): for an int or text column
the matches that have a value, for an odds column (value null) their number
and the sum of their odds. Figures of any two sets of matches add up, and can
be taken away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast import schema as S

#: The columns of a pair's profile.
SUMMARISED = [*S.INT_COLUMNS, *S.DOUBLE_COLUMNS, "Div", "HTR"]


def of_matches(matches: DataFrame, keys: list[str], doubles: list[str] = S.DOUBLE_COLUMNS, sign: str = "sign") -> DataFrame:
    """The figures of each group of matches; those whose column ``sign`` is -1 are taken away.

    Odds are summed before they become rows of their own. Matches, not their
    values, are brought together by group, so groups must be of moderate size.
    """
    cell = lambda n, value, count, total: F.struct(
        F.lit(n).alias("column_name"), value.cast("string").alias("value"), count.cast("long").alias("n"), total.cast("double").alias("total"))
    nothing = F.lit(None)
    sums = matches.groupBy(*keys).agg(F.sum(sign).alias("n"), *[F.sum(S.c(n) * F.col(sign)).alias(n) for n in doubles])
    odds = sums.select(*keys, F.inline(F.array(*[cell(n, nothing, F.col("n"), S.c(n)) for n in doubles])))
    values = matches.repartition(*keys).select(*keys, F.inline(F.array(*[
        cell(n, S.c(n), F.col(sign), F.lit(0.0)) for n in SUMMARISED if n not in doubles])))
    counts = values.groupBy(*keys, "column_name", "value").agg(F.sum("n").alias("n")).withColumn("total", F.lit(0.0))
    return odds.unionByName(counts).where("n != 0 OR total != 0")


def merged(figures: DataFrame, keys: list[str]) -> DataFrame:
    """Figures added up per group; those of no match go."""
    return figures.groupBy(*keys, "column_name", "value").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")


def rank(n: Column) -> Column:
    """Orders a column's values by falling ``n``, ties by number for ints and by code point for text."""
    return F.struct(-n, F.when(F.col("column_name").isin(S.INT_COLUMNS), F.col("value").try_cast("int")), "value")


def profiles(figures: DataFrame, keys: list[str], doubles: list[str] = S.DOUBLE_COLUMNS, count: str = "matches") -> DataFrame:
    """The keys, the number of matches, and each column's most frequent value or mean."""
    of = lambda n, value: F.when(F.col("column_name") == n, value)
    summary = [
        F.max(of(n, F.col("total") / F.col("n"))).alias(n) if n in doubles
        else F.min_by("value", of(n, rank(F.col("n")))).cast("int" if n in S.INT_COLUMNS else "string").alias(n)
        for n in SUMMARISED]
    return figures.groupBy(*keys).agg(F.sum(of("HTR", F.col("n"))).alias(count), *summary)
