"""Watch for columns whose values shift from one season to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast import session
from matchcast.plans.seasons import season_start
from matchcast.sources import tables


def column_drift(rows: DataFrame, columns: list[str]) -> DataFrame:
    """How far each numeric column's distribution in each season lies from that of the season before it.

    ``drift`` is the greatest difference between the shares of values up to
    some number (the two-sample Kolmogorov-Smirnov distance): 0 for equal
    distributions, 1 if all values of one season lie below the other's. A
    column is compared with the latest earlier season that has values in it.
    Nulls and NaN are missing, not values. Rows without a season are left out.

    The rows are counted per season, column and value in one pass; the rest
    works on those counts, which grow with the number of distinct values only.
    """
    session.checkpoint_root(rows.sparkSession)
    cells = F.inline(F.array(*[F.struct(
        F.lit(n).alias("column_name"), F.nanvl(S.c(n).cast("double"), F.lit(None)).alias("value")) for n in columns]))
    counts = rows.where("season IS NOT NULL").select("season", cells).groupBy("season", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    there = F.col("value").isNotNull()
    totals = counts.groupBy("season", "column_name").agg(
        F.sum("n").alias("match_rows"), F.sum(F.when(there, F.col("n")).otherwise(0)).alias("filled"))
    in_order = Window.partitionBy("column_name").orderBy("season")
    filled = F.when(F.col("filled") > 0, F.struct("season", "filled"))
    seasons = totals.withColumn("previous", F.last(filled, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))

    compared = seasons.where("filled > 0 AND previous IS NOT NULL").select(
        "season", "column_name", F.inline(F.array(
            F.struct(F.col("season").alias("of"), F.lit(True).alias("own")),
            F.struct(F.col("previous.season").alias("of"), F.lit(False).alias("own")))))
    both = counts.where(there).withColumnRenamed("season", "of").join(compared, ["of", "column_name"]).groupBy(
        "season", "column_name", "value").agg(*[
            F.sum(F.when(F.col("own") == own, F.col("n")).otherwise(0)).alias(name) for own, name in ((True, "now"), (False, "before"))])
    whole = Window.partitionBy("season", "column_name")
    share = lambda n: F.sum(n).over(whole.orderBy("value")) / F.sum(n).over(whole)
    drift = both.select("season", "column_name", F.abs(share("now") - share("before")).alias("apart")).groupBy(
        "season", "column_name").agg(F.max("apart").alias("drift"))
    return seasons.join(drift, ["season", "column_name"], "left").select(
        "season", "column_name", "match_rows", (F.col("match_rows") - F.col("filled")).alias("missing"),
        F.col("previous.season").alias("previous_season"), "drift")


def season_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every int and double column of all match records, complete or not."""
    rows = tables.match_history(spark, folder).withColumn("season", season_start())
    return column_drift(rows, S.INT_COLUMNS + S.DOUBLE_COLUMNS)
