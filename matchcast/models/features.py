"""Model inputs: category vocabularies, the label index and the feature vector.

Vocabularies order values by row count, most frequent first, ties by code
point; home and away teams get separate vocabularies. They are fitted once, in
one aggregation over all complete rows, as a stock ``StringIndexer`` so that a
saved model carries them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.schema import c

INDEX_SUFFIX = "__idx"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the model: numeric columns as they are, then the
    frequency indices of the categorical columns."""

    numeric: tuple[str, ...] = tuple(S.INT_COLUMNS + S.DOUBLE_COLUMNS)
    categorical: tuple[str, ...] = tuple(S.CATEGORICAL_COLUMNS)
    label: str = S.LABEL

    @property
    def index_columns(self) -> list[str]:
        return [n + INDEX_SUFFIX for n in self.categorical]

    @property
    def feature_names(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)


FULL = FeatureSpec()
PRE_MATCH = FeatureSpec(numeric=tuple(S.PRE_MATCH_NUMERIC), categorical=tuple(S.PRE_MATCH_CATEGORICAL))
SPECS = {"all": FULL, "pre_match": PRE_MATCH}


def category_indexer(spec: FeatureSpec = FULL, handle_invalid: str = "skip") -> StringIndexer:
    return StringIndexer(
        inputCols=list(spec.categorical),
        outputCols=spec.index_columns,
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def fit_category_index(complete: DataFrame, spec: FeatureSpec = FULL) -> StringIndexerModel:
    """Fit the vocabularies of all categorical columns in one pass."""
    return category_indexer(spec).fit(complete)


def vocabulary_table(complete: DataFrame, columns: list[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """Vocabularies as a table: column_name, value, idx (double), n.

    Counting runs as one map-side-combined aggregation; only the per-column
    value counts are ranked.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), c(n).alias("value")) for n in columns
    ])).alias("cell")
    counts = (complete.select(cells)
              .groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    rank = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    return counts.select("column_name", "value", (F.row_number().over(rank) - 1).cast("double").alias("idx"), "n")


def label_table(train: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Label index learned on training rows: value, label_idx (double), n.

    The rows are first reduced to one count per label, so the ranking works
    on a table bounded by the number of labels."""
    counts = train.groupBy(c(label)).agg(F.count(F.lit(1)).alias("n"))
    rank = Window.orderBy(F.col("n").desc(), c(label))
    return counts.select(c(label), (F.row_number().over(rank) - 1).cast("double").alias("label_idx"), "n")


def apply_category_index(complete: DataFrame, indexer: StringIndexerModel, spec: FeatureSpec = FULL) -> DataFrame:
    """Replace each categorical column by its index, under the same name, at the end."""
    indexed = indexer.transform(complete)
    keep = [c(n) for n in complete.columns if n not in spec.categorical]
    return indexed.select(*keep, *[F.col(i).alias(n) for n, i in zip(spec.categorical, spec.index_columns)])


def assembler(spec: FeatureSpec = FULL) -> VectorAssembler:
    return VectorAssembler(inputCols=list(spec.numeric) + spec.index_columns, outputCol="features")


def feature_array(complete: DataFrame, indexer: StringIndexerModel, spec: FeatureSpec = FULL) -> DataFrame:
    """Each row's model inputs as ``array<double>``, with its label."""
    assembled = assembler(spec).transform(indexer.transform(complete))
    return assembled.select(vector_to_array("features").alias("features"), c(spec.label))


def fit_vocabularies(rows: DataFrame, train: Column, spec: FeatureSpec = FULL,
                     handle_invalid: str = "skip") -> tuple[StringIndexerModel, StringIndexerModel]:
    """Category vocabularies over all ``rows`` and the label vocabulary over
    the training rows, from one aggregation.

    Returns stock indexer models (ordered by count, ties by code point), the
    same a ``StringIndexer`` would fit, so a saved pipeline carries them.
    Only the value counts, bounded by the vocabulary sizes, reach the driver.
    """
    label_key = "\u0000label"
    cells = F.explode(F.array(
        *[F.struct(F.lit(n).alias("k"), c(n).alias("v")) for n in spec.categorical],
        F.struct(F.lit(label_key).alias("k"), F.when(train, c(spec.label)).alias("v")),
    )).alias("cell")
    counts = (rows.select(cells).where(F.col("cell.v").isNotNull())
              .groupBy(F.col("cell.k").alias("k"), F.col("cell.v").alias("v"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    vocab: dict[str, list[tuple[int, str]]] = {}
    for r in counts:
        vocab.setdefault(r["k"], []).append((-r["n"], r["v"]))
    ordered = {k: [v for _, v in sorted(vals, key=lambda x: (x[0], x[1].encode("utf-8")))] for k, vals in vocab.items()}
    indexer = StringIndexerModel.from_arrays_of_labels(
        [ordered.get(n, []) for n in spec.categorical], inputCols=list(spec.categorical),
        outputCols=spec.index_columns, handleInvalid=handle_invalid)
    label = StringIndexerModel.from_labels(ordered.get(label_key, []), inputCol=spec.label, outputCol="label")
    return indexer, label
