"""Forecast jobs: outcome probabilities for ordered pairs from their history.

A pair's feature row is its profile (see :mod:`matchcast.operators.profiles`)
scored by the saved result model. Any number of pairs is scored in one lazy
plan: one grouped aggregation builds all profiles, one model pass scores them,
and a join carries the scores back to the requests. A pair without history,
with a null away team or with a team the model does not know gets null
probabilities instead of failing the batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.models import classifier as M
from matchcast.operators import profiles as P
from matchcast.plans.history import complete_history, profiles_for_pairs
from matchcast.plans.modeling import result_model
from matchcast.sources import tables


def score_profiles(model: PipelineModel, profiles: DataFrame, dtype: str = "double") -> DataFrame:
    """Pair, p_H, p_D, p_A for profiles whose teams the model knows."""
    return M.score(model, profiles, S.PAIR, dtype=dtype).drop("predicted")


def forecast_requests(model: PipelineModel, complete: DataFrame, requests: DataFrame) -> DataFrame:
    """One forecast per distinct request_id from its pair's complete history."""
    # A repeated request_id is an exact copy of the row, so a plain distinct
    # (a code-generated hash aggregate) removes repeated deliveries.
    reqs = requests.select("request_id", S.HOME, S.AWAY).distinct()
    pairs = reqs.select(S.HOME, S.AWAY).distinct()
    prof = profiles_for_pairs(complete, pairs)
    per_pair = M.score_all(model, prof, S.PAIR + ["history_rows"], F.col("history_rows") > 0)
    out = reqs.join(per_pair, on=S.PAIR, how="left")
    return out.select("request_id", S.HOME, S.AWAY,
                      F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"),
                      "p_H", "p_D", "p_A")


def forecast_requested_pairs(spark: SparkSession, folder: str, model_name: str = M.DEFAULT_MODEL_NAME,
                             models_root: str | None = None) -> DataFrame:
    """Probabilities for every forecast request, with the saved result model."""
    model = result_model(spark, folder, model_name, models_root)
    return forecast_requests(model, complete_history(spark, folder), tables.fixture_requests(spark, folder))


def outcome_probabilities_all_pairs(spark: SparkSession, folder: str, model_name: str = M.DEFAULT_MODEL_NAME,
                                    models_root: str | None = None) -> DataFrame:
    """Probabilities, as 32-bit floats, for every ordered pair with history."""
    model = result_model(spark, folder, model_name, models_root)
    return score_profiles(model, P.pair_profiles(complete_history(spark, folder)), dtype="float")


def forecast_pair(model: PipelineModel, complete: DataFrame, home: str | None = None,
                  away: str | None = None) -> DataFrame:
    """Three rows (outcome, probability as float) for one ordered pair;
    by default the pair with most complete rows. A pair without history is
    an error."""
    if P.names_a_pair(home, away):
        rows = complete.where((S.c(S.HOME) == F.lit(home)) & (S.c(S.AWAY) == F.lit(away)))
        if rows.limit(1).count() == 0:
            raise ValueError(f"no complete history for {home!r} v {away!r}")
        profile = P.pair_profiles(rows)
    else:
        profile = P.busiest_pair_profile(complete)
    scored = score_profiles(model, profile)
    cells = F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col("p_" + o).cast("float").alias("probability"))
        for o in S.OUTCOMES
    ])).alias("cell")
    return scored.select(cells).select("cell.outcome", "cell.probability")


def forecast_single_pair(spark: SparkSession, folder: str, home: str | None = None,
                         away: str | None = None, model_name: str = M.DEFAULT_MODEL_NAME,
                         models_root: str | None = None) -> DataFrame:
    P.names_a_pair(home, away)
    model = result_model(spark, folder, model_name, models_root)
    return forecast_pair(model, complete_history(spark, folder), home, away)


def app_run(spark: SparkSession, season_folder: str, table_path: str, models_root: str,
            model_name: str = M.DEFAULT_MODEL_NAME) -> DataFrame:
    """The forecasting application: make the match table if absent, load it,
    forecast the pair with most rows with the model saved under
    ``model_name`` (a missing model is an error) and count the table's rows.

    One row: match_rows, HomeTeam, AwayTeam, p_H, p_D, p_A.
    """
    from matchcast.plans.ingest import materialize_match_table

    table = materialize_match_table(spark, season_folder, table_path)
    model = M.load(models_root, model_name)
    scored = score_profiles(model, P.busiest_pair_profile(table))
    rows = table.agg(F.count(F.lit(1)).alias("match_rows"))
    # Both sides are single-row aggregates.
    out = F.broadcast(rows).join(scored, on=F.lit(True), how="inner")
    return out.select("match_rows", S.HOME, S.AWAY, "p_H", "p_D", "p_A")


def forecast_app_run(spark: SparkSession, folder: str, table_path: str | None = None,
                     models_root: str | None = None) -> DataFrame:
    """Run the application on the season lines of ``folder``.

    With ``models_root`` the run loads the model saved there and never trains.
    Without, a model is fitted on the materialized table and saved by name the
    first time that this application runs on the folder.
    """
    from matchcast import session
    from matchcast.plans.ingest import materialize_match_table
    from matchcast.plans.modeling import train_on_table

    path = table_path or session.folder_dir(spark, "materialized", folder)
    root = models_root or session.folder_dir(spark, f"app-models-{session.data_key(path)}", folder)
    if not models_root and not M.is_saved(spark, root):
        train_on_table(materialize_match_table(spark, folder, path), root)
    return app_run(spark, folder, path, root)
