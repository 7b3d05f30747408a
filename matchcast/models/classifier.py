"""The full-time result classifier: fit, score, evaluate, save and load.

The model is one stock ``PipelineModel``: category indexer (fitted on all
complete rows), feature assembler, label indexer and multinomial logistic
regression (fitted on training rows), then a decoder from label index back to
the result. Stock stages keep MLlib persistence working as is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.models import elastic_net
from matchcast.models.features import FULL, INDEX_SUFFIX, FeatureSpec, assembler, fit_vocabularies

DEFAULT_MODEL_NAME = "Forecaster 5.0"


@dataclass(frozen=True)
class Regularization:
    """Elastic-net logistic regression settings. The defaults give an L1
    strength of 0.24 and an L2 strength of 0.03 on standardised features."""

    reg_param: float = 0.3
    elastic_net: float = 0.8
    max_iter: int = 1000
    tol: float = 1e-6
    standardize: bool = True


DEFAULT = Regularization()
WEAK = Regularization(reg_param=0.01)


def classifier(reg: Regularization = DEFAULT) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial",
        maxIter=reg.max_iter, regParam=reg.reg_param, elasticNetParam=reg.elastic_net,
        tol=reg.tol, standardization=reg.standardize, fitIntercept=True,
    )


def fit(rows: DataFrame, train: Column, spec: FeatureSpec = FULL,
        reg: Regularization = DEFAULT) -> PipelineModel:
    """Fit vocabularies on all ``rows`` and the label index and classifier on
    the rows where ``train`` holds.

    The rows are read some five to ten times, so callers persist them if they
    are costly to make.
    """
    return fit_each(rows, train, spec, [reg])[0]


def fit_each(rows: DataFrame, train: Column, spec: FeatureSpec, regs: Sequence[Regularization]) -> list[PipelineModel]:
    """One model per setting of the penalty, as :func:`fit` makes it, all fitted in the same passes over the rows."""
    indexer, label_model = fit_vocabularies(rows, train, spec)
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=label_model.labels)
    before = [indexer, assembler(spec), label_model]
    known = rows.where(train)
    if len(label_model.labels) < 2 or not all(l2 for _, l2 in map(strengths, regs)):
        # Without an L2 penalty or a second result the minimum may not be unique; MLlib's optimiser takes these.
        return [Pipeline(stages=[*before, classifier(reg), decoder]).fit(known) for reg in regs]
    inputs = label_model.transform(indexer.transform(known)).select(
        *[S.c(n) for n in [*spec.numeric, *spec.index_columns]], "label")
    found = elastic_net.fit(inputs, len(label_model.labels), [strengths(reg) for reg in regs])
    return [PipelineModel([*before, logistic_model(reg, *f), decoder]) for reg, f in zip(regs, found, strict=True)]


def strengths(reg: Regularization) -> tuple[float, float]:
    """L1 and L2 strength."""
    return reg.reg_param * reg.elastic_net, reg.reg_param * (1 - reg.elastic_net)


def logistic_model(reg: Regularization, coefficients: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    """MLlib's own model with given coefficients, so that it is scored, saved and loaded like any other."""
    settings = classifier(reg)
    classes, inputs = coefficients.shape
    jvm = SparkContext._active_spark_context._jvm.org.apache.spark.ml
    doubles = lambda values: _py2java(SparkContext._active_spark_context, DenseVector(values)).toArray()
    model = LogisticRegressionModel(jvm.classification.LogisticRegressionModel(
        settings.uid, jvm.linalg.DenseMatrix(classes, inputs, doubles(coefficients.ravel(order="F"))),
        jvm.linalg.DenseVector(doubles(intercepts)), classes, True))
    return settings._copyValues(model)


def labels_of(model: PipelineModel) -> list[str]:
    """Result labels in index order (most frequent training result first)."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getOutputCol() == "label":
            return list(stage.labels)
    raise ValueError("model has no label indexer")


def logistic_stage(model: PipelineModel) -> LogisticRegressionModel:
    return next(s for s in model.stages if isinstance(s, LogisticRegressionModel))


def probability_columns(model: PipelineModel, outcomes: list[str] = S.OUTCOMES,
                        prefix: str = "p_", dtype: str = "double") -> list:
    """``p_H, p_D, p_A`` taken from the probability vector by label position."""
    labels = labels_of(model)
    probs = vector_to_array("probability")
    cols = []
    for o in outcomes:
        value = probs[labels.index(o)] if o in labels else F.lit(0.0)
        cols.append(value.cast(dtype).alias(prefix + o))
    return cols


HIDDEN_LABEL = "__actual_label"


def probability_map(model: PipelineModel) -> Column:
    """The scored row's probabilities as ``map<string, float>`` keyed by result
    label, the shape a single forecast is reported in."""
    labels = F.array(*[F.lit(x) for x in labels_of(model)])
    return F.map_from_arrays(labels, vector_to_array("probability", "float32"))


def score(model: PipelineModel, rows: DataFrame, keep: list[str], dtype: str = "double") -> DataFrame:
    """Score rows: the ``keep`` columns, outcome probabilities and the
    predicted result (highest probability, ties to the earlier label).

    The actual result, if present, is moved out of the label indexer's way,
    so scoring never depends on it and a result unseen in training cannot
    fail the job.
    """
    label = S.LABEL
    hidden = rows.withColumnRenamed(label, HIDDEN_LABEL) if label in rows.columns else rows
    scored = model.transform(hidden)
    out = [S.c(HIDDEN_LABEL).alias(label) if n == label and label in rows.columns else S.c(n) for n in keep]
    return scored.select(*out, *probability_columns(model, dtype=dtype),
                         F.col("predictedLabel").alias("predicted"))


def score_all(model: PipelineModel, rows: DataFrame, keep: list[str], valid: Column,
              dtype: str = "double") -> DataFrame:
    """Score every row in one pass, keeping rows the model cannot score.

    The category indexer and the assembler run as lenient copies (an unknown
    value gets the spare index, a missing number NaN); probabilities are null
    where ``valid`` is false or a category value is outside its vocabulary.
    Rows are never dropped, so callers need no second branch (and no second
    scan) to carry rows without a forecast.
    """
    indexer = next(st for st in model.stages
                   if isinstance(st, StringIndexerModel) and st.getOutputCol() != "label")
    stages = []
    for st in model.stages:
        if st is indexer or isinstance(st, VectorAssembler):
            st = st.copy().setHandleInvalid("keep")
        stages.append(st)
    known = valid
    for out_col, labels in zip(indexer.getOutputCols(), indexer.labelsArray):
        known = known & (F.col(out_col) < F.lit(float(len(labels))))
    scored = PipelineModel(stages).transform(rows)
    probs = probability_columns(model, dtype=dtype)
    flagged = scored.select(*[S.c(n) for n in keep], *probs, known.alias("__known"))
    return flagged.select(*[S.c(n) for n in keep],
                          *[F.when(F.col("__known"), F.col("p_" + o)).alias("p_" + o) for o in S.OUTCOMES])


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per class label and term (features, then 'intercept'), on the
    original feature scale. The parameters are a small fixed-size matrix."""
    lr = logistic_stage(model)
    labels = labels_of(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    inputs = next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols()
    names = [n.removesuffix(INDEX_SUFFIX) for n in inputs]
    rows = []
    for k, label in enumerate(labels):
        rows += [(label, names[j], float(matrix[k][j])) for j in range(len(names))]
        rows.append((label, "intercept", float(intercepts[k])))
    return spark.createDataFrame(rows, "class_label string, term string, coefficient double")


def model_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save(model: PipelineModel, root: str, name: str = DEFAULT_MODEL_NAME) -> str:
    """Save under ``root/name``, replacing an earlier model of that name."""
    path = model_path(root, name)
    model.write().overwrite().save(path)
    return path


def is_saved(spark: SparkSession, root: str, name: str = DEFAULT_MODEL_NAME) -> bool:
    """Whether there is a model of that name under ``root``."""
    try:
        spark.read.text(f"{model_path(root, name)}/metadata")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def load(root: str, name: str = DEFAULT_MODEL_NAME) -> PipelineModel:
    """Load a model saved by :func:`save`; a missing model is an error."""
    return PipelineModel.load(model_path(root, name))
