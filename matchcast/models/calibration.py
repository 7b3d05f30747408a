"""Correct a model's probabilities by how often such forecasts came true."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.models.classifier import model_path

#: Decimals to which probabilities are rounded, so that at most 10,001 differ, and the least that a forecast gives.
DECIMALS, LEAST = 4, 0.001
INPUT = "__probability"

Calibration = dict[str, IsotonicRegressionModel]


def fit(forecasts: DataFrame) -> Calibration:
    """One non-decreasing function per outcome, from forecasts (p_H, p_D, p_A) and results (FTR).

    It has the least squared error against what happened. Forecasts are
    made once for all outcomes and reduced to one row per outcome and rounded
    probability.
    """
    cells = F.inline(F.array(*[F.struct(
        F.lit(o).alias("outcome"), F.round("p_" + o, DECIMALS).alias(INPUT), (S.c(S.LABEL) == o).cast("double").alias("hit"))
        for o in S.OUTCOMES]))
    seen = forecasts.select(cells).where(f"{INPUT} IS NOT NULL").groupBy("outcome", INPUT).agg(
        F.avg("hit").alias("happened"), F.count(F.lit(1)).cast("double").alias("n")).persist()
    try:
        return {outcome: IsotonicRegression(featuresCol=INPUT, labelCol="happened", weightCol="n").fit(
            seen.where(F.col("outcome") == outcome)) for outcome in S.OUTCOMES}
    finally:
        seen.unpersist()


def calibrated(forecasts: DataFrame, by: Calibration) -> DataFrame:
    """Forecasts with calibrated probabilities c_H, c_D and c_A, which sum to 1; null stays null."""
    columns = [S.c(n) for n in forecasts.columns]
    for outcome in S.OUTCOMES:
        p = F.col("p_" + outcome)
        out = by[outcome].transform(forecasts.withColumn(INPUT, F.coalesce(F.round(p, DECIMALS), F.lit(0.0))))
        columns.append(F.when(p.isNotNull(), F.greatest(F.col("prediction"), F.lit(LEAST))).alias("c_" + outcome))
        forecasts = out.select(*columns)
        columns = [S.c(n) for n in forecasts.columns]
    total = F.col("c_H") + F.col("c_D") + F.col("c_A")
    return forecasts.withColumns({"c_" + o: F.col("c_" + o) / total for o in S.OUTCOMES})


def _path(root: str, name: str, outcome: str) -> str:
    return f"{model_path(root, name)}/calibration/{outcome}"


def save(by: Calibration, root: str, name: str) -> None:
    """Save into the folder of a saved model, so that replacing the model also removes its old calibration."""
    for outcome, model in by.items():
        model.write().overwrite().save(_path(root, name, outcome))


def load(root: str, name: str) -> Calibration:
    """The calibration saved with a model; a missing one is an error."""
    return {outcome: IsotonicRegressionModel.load(_path(root, name, outcome)) for outcome in S.OUTCOMES}
