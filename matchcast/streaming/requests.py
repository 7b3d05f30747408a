"""Scoring forecast requests as they arrive.

Requests are delivered at least once. Each request_id is forecast once: the
stream drops repeated ids (Spark keeps the ids seen so far in the checkpoint's
state store) and joins each new request to a static table of scored pair
profiles, built once from the match history and the saved model. The join is
a stream-static left join, so a request without history still gets its row,
with null probabilities.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchcast import schema as S
from matchcast.operators import profiles as P
from matchcast.models import classifier as M
from matchcast.streaming.sinks import start_append


def scored_pairs(model: PipelineModel, complete: DataFrame) -> DataFrame:
    """Every pair with history: history_rows and its outcome probabilities
    (null when the model does not know a team)."""
    prof = P.pair_profiles(complete, with_count="history_rows")
    return M.score_all(model, prof, S.PAIR + ["history_rows"], F.lit(True))


def read_request_stream(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(landing)


def forecast_stream(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """One forecast row per request_id, first delivery only."""
    first = requests.select("request_id", S.HOME, S.AWAY).dropDuplicates(["request_id"])
    out = first.join(pairs, on=S.PAIR, how="left")
    return out.select("request_id", S.HOME, S.AWAY,
                      F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"),
                      "p_H", "p_D", "p_A")


def run_forecasts(requests: DataFrame, pairs_table: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return start_append(forecast_stream(requests, pairs_table), path, checkpoint)
