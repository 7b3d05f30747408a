"""Streaming jobs over match rows as they arrive.

The running result counts and the pair profiles are streaming aggregations:
Spark keeps one state row per group in the checkpoint (counts, sums and the
per-value counts behind each mode), so every arriving row updates its group
and a restart resumes from the saved state. Late and repeated rows count like
any other, exactly as in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchcast.operators import profiles as P
from matchcast.operators.clean import complete_rows
from matchcast.streaming.sinks import start_snapshots


def read_match_stream(spark: SparkSession, landing: str, schema: StructType,
                      files_per_batch: int | None = None) -> DataFrame:
    """Match rows from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def result_counts_by_league(matches: DataFrame) -> DataFrame:
    """Running rows per league and full-time result (null result its own group)."""
    return P.result_counts_by_league(matches)


def pair_profiles(matches: DataFrame) -> DataFrame:
    """Running profile of every ordered pair over its complete rows."""
    return P.pair_profiles(complete_rows(matches))


def run_result_counts(matches: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return start_snapshots(result_counts_by_league(matches), path, checkpoint)


def run_pair_profiles(matches: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return start_snapshots(pair_profiles(matches), path, checkpoint)
