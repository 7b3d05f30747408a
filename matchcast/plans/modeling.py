"""Jobs that fit, evaluate, save and publish the full-time result model.

Every complete row is assigned to a training or held-out split by a hash of
its league, date and teams (see :mod:`matchcast.functions.split`). Category
vocabularies come from all complete rows, the label index and the classifier
from training rows only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast import session
from matchcast.functions.split import TEST, TRAIN, split_label
from matchcast.models import classifier as M
from matchcast.models import features as FE
from matchcast.plans.history import complete_history

SPLIT = "split"

# Models saved in this application, by (application, data folder, name), mapped
# to the root they were saved under.
_SAVED: dict[tuple, str] = {}


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows with their ``split`` ('train' or 'test')."""
    return complete_history(spark, folder).withColumn(SPLIT, split_label())


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(SPLIT) == TRAIN)


def test_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(SPLIT) == TEST)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_rows(spark, folder).select("Div", "Date", S.HOME, S.AWAY, S.LABEL, SPLIT)


def split_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return split_rows(spark, folder).groupBy(SPLIT, S.LABEL).agg(F.count(F.lit(1)).alias("n"))


def fit_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of each categorical model input: column_name, value, idx, n."""
    return FE.vocabulary_table(complete_history(spark, folder))


def apply_category_index(spark: SparkSession, folder: str) -> DataFrame:
    comp = complete_history(spark, folder)
    indexer = FE.fit_category_index(comp)
    cols = S.INT_COLUMNS + S.DOUBLE_COLUMNS + [S.LABEL] + S.CATEGORICAL_COLUMNS
    return FE.apply_category_index(comp.select(*[S.c(n) for n in cols]), indexer)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    comp = complete_history(spark, folder)
    return FE.feature_array(comp, FE.fit_category_index(comp))


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    return FE.label_table(train_rows(split_rows(spark, folder)))


def _key(spark: SparkSession, folder: str, name: str) -> tuple:
    return spark.sparkContext.applicationId, folder.rstrip("/"), name


def _model_columns(rows: DataFrame) -> DataFrame:
    """Features, label and split: what fitting and evaluating read."""
    names = dict.fromkeys(S.INT_COLUMNS + S.DOUBLE_COLUMNS + S.CATEGORICAL_COLUMNS + [S.LABEL, SPLIT])
    return rows.select(*[S.c(n) for n in names])


def fit_result_model(spark: SparkSession, folder: str, spec: FE.FeatureSpec = FE.FULL,
                     reg: M.Regularization = M.DEFAULT) -> tuple[PipelineModel, DataFrame]:
    """Fit the classifier on one folder; returns the model and the columns of
    the split rows that it reads. The rows are read again in each pass of the
    fit: that takes no longer than keeping them, and no memory."""
    rows = _model_columns(split_rows(spark, folder))
    return M.fit(rows, F.col(SPLIT) == TRAIN, spec, reg), rows


def evaluate_now(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Evaluate once; the result is a single aggregate row."""
    return rows.sparkSession.createDataFrame(
        [tuple(evaluation(model, rows).first())], "train_rows bigint, test_rows bigint, correct bigint, accuracy double")


def evaluation(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """train_rows, test_rows, correct and accuracy in one pass over the rows."""
    scored = M.score(model, rows, [S.LABEL, SPLIT])
    is_test = F.col(SPLIT) == TEST
    out = scored.agg(
        F.count(F.when(F.col(SPLIT) == TRAIN, 1)).alias("train_rows"),
        F.count(F.when(is_test, 1)).alias("test_rows"),
        F.count(F.when(is_test & (F.col("predicted") == F.col(S.LABEL)), 1)).alias("correct"),
    )
    return out.withColumn("accuracy", F.try_divide("correct", "test_rows"))


def train_result_model(spark: SparkSession, folder: str, model_name: str = M.DEFAULT_MODEL_NAME,
                       models_root: str | None = None, features: str = "all",
                       penalty: float = M.DEFAULT.reg_param) -> DataFrame:
    """Fit the result classifier, save it under ``model_name`` (replacing an
    earlier one) and report held-out accuracy.

    ``features`` is 'all' or 'pre_match' (only what is known before kick-off),
    ``penalty`` the weight of the elastic-net penalty.
    """
    if features not in FE.SPECS:
        raise ValueError(f"features are one of {', '.join(FE.SPECS)}, not {features!r}")
    model, rows = fit_result_model(spark, folder, FE.SPECS[features], M.Regularization(reg_param=penalty))
    root = models_root or session.models_root(spark, folder)
    M.save(model, root, model_name)
    _SAVED[_key(spark, folder, model_name)] = root
    return evaluate_now(model, rows).select(
        F.lit(model_name).alias("model_name"), "train_rows", "test_rows", "accuracy")


def result_model(spark: SparkSession, folder: str, model_name: str = M.DEFAULT_MODEL_NAME,
                 models_root: str | None = None) -> PipelineModel:
    """The model :func:`train_result_model` saved, loaded by name.

    With ``models_root`` it is the one that any earlier run saved there, and a
    missing model is an error. Without, the model is this application's own
    for the folder, fitted and saved first if that has not been done.
    """
    if models_root:
        return M.load(models_root, model_name)
    key = _key(spark, folder, model_name)
    if key not in _SAVED:
        train_result_model(spark, folder, model_name)
    return M.load(_SAVED[key], model_name)


def score_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    model = result_model(spark, folder)
    return M.score(model, test_rows(split_rows(spark, folder)), ["Div", "Date", S.HOME, S.AWAY, S.LABEL])


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    model = result_model(spark, folder)
    return evaluation(model, test_rows(split_rows(spark, folder))).select("test_rows", "correct", "accuracy")


def accuracy_by_league(spark: SparkSession, folder: str) -> DataFrame:
    model = result_model(spark, folder)
    scored = M.score(model, test_rows(split_rows(spark, folder)), ["Div", S.LABEL])
    return scored.groupBy("Div").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted") == F.col(S.LABEL)).cast("double")).alias("accuracy"),
    )


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    model = result_model(spark, folder)
    scored = M.score(model, test_rows(split_rows(spark, folder)), [S.LABEL])
    return scored.groupBy(S.LABEL, "predicted").agg(F.count(F.lit(1)).alias("n"))


def fit_classifier_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return M.coefficients(spark, result_model(spark, folder))


def model_save_load_roundtrip(spark: SparkSession, folder: str, models_root: str | None = None,
                              model_name: str = M.DEFAULT_MODEL_NAME) -> DataFrame:
    """Save the fitted model twice under one name, load it back and score the
    held-out rows with the loaded copy."""
    model = result_model(spark, folder, model_name)
    root = models_root or session.fresh_dir(spark, "roundtrip")
    M.save(model, root, model_name)
    M.save(model, root, model_name)
    loaded = M.load(root, model_name)
    return M.score(loaded, test_rows(split_rows(spark, folder)), ["Div", "Date", S.HOME, S.AWAY, S.LABEL])


def _accuracy_of(spark: SparkSession, folder: str, spec: FE.FeatureSpec, reg: M.Regularization) -> DataFrame:
    model, rows = fit_result_model(spark, folder, spec, reg)
    return evaluate_now(model, rows).select("train_rows", "test_rows", "accuracy")


def pre_match_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy using only inputs known before kick-off: bookmaker
    counts, handicap size, odds, league and teams."""
    return _accuracy_of(spark, folder, FE.PRE_MATCH, M.DEFAULT)


def weakly_regularized_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return _accuracy_of(spark, folder, FE.FULL, M.WEAK)


def majority_baseline_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of always predicting the most frequent training result.

    One pass counts train and test rows per result; the rest works on that
    table, bounded by the number of results."""
    is_train = F.col(SPLIT) == TRAIN
    per_label = split_rows(spark, folder).groupBy(S.LABEL).agg(
        F.count(F.when(is_train, 1)).alias("n_train"),
        F.count(F.when(~is_train, 1)).alias("n_test"))
    summary = per_label.agg(
        F.min_by(S.c(S.LABEL), F.when(F.col("n_train") > 0, F.struct(-F.col("n_train"), S.c(S.LABEL))))
         .alias("majority_label"),
        F.sum("n_test").alias("test_rows"),
        F.collect_list(F.struct(S.c(S.LABEL).alias("result"), F.col("n_test").alias("n"))).alias("tests"))
    hits = F.aggregate(F.filter("tests", lambda t: t["result"] == F.col("majority_label")),
                       F.lit(0).cast("bigint"), lambda acc, t: acc + t["n"])
    return summary.select("majority_label", F.col("test_rows").cast("bigint").alias("test_rows"),
                          F.try_divide(hits, F.col("test_rows")).alias("accuracy"))


def pair_mode_baseline_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of predicting each pair's most frequent training result.

    One pass over the history counts train and test rows per pair and result;
    the guesses and the score come from that table, whose size is bounded by
    pairs times results.
    """
    is_train = F.col(SPLIT) == TRAIN
    counts = split_rows(spark, folder).groupBy(*S.PAIR, S.LABEL).agg(
        F.count(F.when(is_train, 1)).alias("n_train"),
        F.count(F.when(~is_train, 1)).alias("n_test"))
    per_pair = counts.groupBy(*S.PAIR).agg(
        F.min_by(S.c(S.LABEL), F.when(F.col("n_train") > 0, F.struct(-F.col("n_train"), S.c(S.LABEL))))
         .alias("guess"),
        F.collect_list(F.struct(S.c(S.LABEL).alias("result"), F.col("n_test").alias("n"))).alias("tests"))
    cells = per_pair.select("guess", F.explode("tests").alias("t"))
    covered = F.col("guess").isNotNull()
    out = cells.agg(
        F.sum("t.n").alias("test_rows"),
        F.sum(F.when(covered, F.col("t.n")).otherwise(0)).alias("covered"),
        F.sum(F.when(covered & (F.col("t.result") == F.col("guess")), F.col("t.n")).otherwise(0)).alias("hits"),
    )
    return out.select(F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
                      F.col("covered").cast("bigint").alias("covered"),
                      F.try_divide("hits", "covered").alias("accuracy"))


def closed_form_halftime_model(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised model on one binary feature (half-time home lead). Its
    probabilities must equal the training result shares per feature value,
    which checks the fitting job end to end."""
    rows = split_rows(spark, folder).withColumn("x", (F.col("HTR") == "H").cast("int"))
    train = train_rows(rows).select(F.col("x").cast("double").alias("xd"), "x", S.LABEL)
    label_model = StringIndexer(inputCol=S.LABEL, outputCol="label", stringOrderType="frequencyDesc").fit(train)
    vec = VectorAssembler(inputCols=["xd"], outputCol="features")
    data = label_model.transform(vec.transform(train)).persist()
    try:
        lr = LogisticRegression(family="multinomial", regParam=0.0, elasticNetParam=0.0,
                                maxIter=1000, tol=1e-12, standardization=True, fitIntercept=True)
        fitted = lr.fit(data)
    finally:
        data.unpersist()
    groups = train.groupBy("x", "xd").agg(F.count(F.lit(1)).alias("n"))
    scored = fitted.transform(vec.transform(groups))
    probs = vector_to_array("probability")
    labels = list(label_model.labels)
    cols = [(probs[labels.index(o)] if o in labels else F.lit(0.0)).alias("p_" + o) for o in S.OUTCOMES]
    return scored.select("x", "n", *cols)


def row_identity(df: DataFrame) -> Column:
    """Identity for tables without a match date (the ingested table): all of
    the row's values joined by '|'. Repeats share a split, as with the date key."""
    return F.concat_ws("|", *[S.c(n).cast("string") for n in df.columns])


def train_on_table(table: DataFrame, models_root: str, model_name: str = M.DEFAULT_MODEL_NAME,
                   spec: FE.FeatureSpec = FE.FULL, reg: M.Regularization = M.DEFAULT) -> PipelineModel:
    """Fit and save the result model on a cleaned match table. The split key is
    league, date and teams when the table has a date, else the row itself.

    Ingest keeps text as written, so a season file can carry results such as
    ' H ' or 'NaN'; only rows whose result is one of the three outcomes train
    the classifier, which keeps its classes to home win, draw and away win.
    """
    identity = None if S.DATE in table.columns else row_identity(table)
    rows = _model_columns(table.withColumn(SPLIT, split_label(identity)))
    model = M.fit(rows, (F.col(SPLIT) == TRAIN) & S.c(S.LABEL).isin(*S.OUTCOMES), spec, reg)
    M.save(model, models_root, model_name)
    return model


def feature_leakage_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per league: held-out accuracy of the saved full model, of a model fitted
    on pre-match inputs only, and the difference, which shows how much the
    match's own goals and statistics leak into the default features."""
    full = result_model(spark, folder)
    pre, rows = fit_result_model(spark, folder, FE.PRE_MATCH, M.DEFAULT)
    tests = test_rows(rows)
    a = M.score(full, tests, ["Div", S.LABEL]).groupBy("Div").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted") == F.col(S.LABEL)).cast("double")).alias("full_accuracy"))
    b = M.score(pre, tests, ["Div", S.LABEL]).groupBy("Div").agg(
        F.avg((F.col("predicted") == F.col(S.LABEL)).cast("double")).alias("pre_match_accuracy"))
    return a.join(b, on="Div", how="inner").select(
        "Div", "test_rows", "full_accuracy", "pre_match_accuracy",
        (F.col("full_accuracy") - F.col("pre_match_accuracy")).alias("gap"))
