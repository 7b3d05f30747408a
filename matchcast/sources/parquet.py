"""Parquet sink and scan of the cleaned match table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_new(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet table; fails if ``path`` exists, leaving
    whatever is there unchanged."""
    df.write.mode("errorifexists").parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing exists there. Any
    other failure (for instance a folder that holds no table) is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise if there is anything at ``path``, so that a job of several writes stops before its first."""
    if read_if_present(spark, path) is not None:
        raise FileExistsError(f"{path} already holds a table")


def materialize_if_absent(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at ``path``; only when the path is absent, call ``build``
    and write its result there first. An existing table is never refreshed,
    and ``build`` (which reads the season files) is not called for it."""
    existing = read_if_present(spark, path)
    if existing is not None:
        return existing
    try:
        write_new(build(), path)
    except AnalysisException as err:
        # Another writer created the table meanwhile: keep theirs.
        if err.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    return spark.read.parquet(path)
