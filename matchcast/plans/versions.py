"""Jobs on saved model versions: which ones requests name, and forecasts by the version that each names."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast import session
from matchcast.models import classifier as M
from matchcast.models import features as FE
from matchcast.plans.history import complete_history, profiles_for_pairs
from matchcast.plans.modeling import fit_result_model, result_model
from matchcast.sources import tables

EARLIER_MODEL_NAME = "Forecaster 4.2"
PROBABILITIES = ["p_" + outcome for outcome in S.OUTCOMES]


def saved_models(spark: SparkSession, models_root: str) -> DataFrame:
    """model_name of every model saved below ``models_root``, as exact text."""
    try:
        files = spark.read.text(f"{models_root.rstrip('/')}/*/metadata")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "model_name string")
    folder = F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/metadata/[^/]+$", 1)
    return files.select(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("model_name")).distinct()


def request_model_names(spark: SparkSession, folder: str, models_root: str | None = None) -> DataFrame:
    """Distinct requests per model name, and whether a model of exactly that name is saved.

    Without ``models_root`` only the current result model counts as saved.
    """
    if not models_root:
        models_root = session.folder_dir(spark, "current-model", folder)
        if not M.is_saved(spark, models_root):
            M.save(result_model(spark, folder), models_root)
    named = tables.fixture_requests(spark, folder).select("model_name", "request_id").distinct()
    counts = named.groupBy("model_name").agg(F.count(F.lit(1)).alias("requests"))
    saved = saved_models(spark, models_root).withColumn("saved", F.lit(True))
    return counts.join(saved, "model_name", "left").select(
        "model_name", "requests", F.coalesce("saved", F.lit(False)).alias("saved"))


def save_versions(spark: SparkSession, folder: str, models_root: str) -> None:
    """Train and save the current result model and the earlier, weakly regularized one."""
    M.save(result_model(spark, folder), models_root)
    earlier, _ = fit_result_model(spark, folder, FE.FULL, M.WEAK)
    M.save(earlier, models_root, EARLIER_MODEL_NAME)


def forecast_by_version(complete: DataFrame, requests: DataFrame, models_root: str, strict: bool = False) -> DataFrame:
    """One forecast per distinct request by the saved model that it names; nothing is trained.

    Probabilities are null for a pair without history, a null away team and a
    name without a saved model. With ``strict`` a pair without history is an
    error. Each pair's profile is built once, for all versions.
    """
    spark = complete.sparkSession
    asked = requests.select("request_id", "model_name", S.HOME, S.AWAY).distinct()
    wanted = asked.select("model_name", S.HOME, S.AWAY).distinct()
    session.checkpoint_root(spark)
    profiles = profiles_for_pairs(complete, asked.select(S.HOME, S.AWAY).distinct()).checkpoint()
    if strict:
        without = profiles.where("history_rows = 0").select(S.HOME, S.AWAY).first()
        if without:
            raise ValueError(f"no complete history for {without[0]!r} v {without[1]!r}")
    versions = [row[0] for row in saved_models(spark, models_root).join(wanted, "model_name", "left_semi").collect()]
    scored = [
        M.score_all(M.load(models_root, name),
                    profiles.join(wanted.where(F.col("model_name") == name), S.PAIR, "left_semi"),
                    S.PAIR, F.col("history_rows") > 0).withColumn("model_name", F.lit(name))
        for name in versions
    ]
    none = profiles.where("false").select(
        *S.PAIR, *[F.lit(None).cast("double").alias(p) for p in PROBABILITIES], F.lit("").alias("model_name"))
    forecasts = reduce(DataFrame.unionByName, scored, none)
    counts = profiles.select(*S.PAIR, "history_rows")
    return asked.join(counts, S.PAIR, "left").join(forecasts, ["model_name", *S.PAIR], "left").select(
        "request_id", "model_name", *S.PAIR, F.col("model_name").isin(versions).alias("model_found"),
        F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"), *PROBABILITIES)


def forecast_by_model_version(spark: SparkSession, folder: str, models_root: str | None = None,
                              strict: bool = False) -> DataFrame:
    """Forecast every request with the saved model version that it names.

    With ``models_root`` the models are those that earlier runs saved there.
    Without, this application saves both versions the first time that it runs
    on the folder.
    """
    if not models_root:
        models_root = session.folder_dir(spark, "model-versions", folder)
        if not M.is_saved(spark, models_root, EARLIER_MODEL_NAME):
            save_versions(spark, folder, models_root)
    return forecast_by_version(
        complete_history(spark, folder), tables.fixture_requests(spark, folder), models_root, strict)
