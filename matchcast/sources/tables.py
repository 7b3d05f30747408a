"""Readers for the tables the jobs consume.

Each table is one Parquet dataset inside a data folder. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_HISTORY = "match_history"
SEASON_LINES = "season_lines"
REISSUED_LINES = "reissued_lines"
FIXTURE_REQUESTS = "fixture_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed match records; no key, repeats possible."""
    return read_table(spark, folder, MATCH_HISTORY)


def season_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw season files, one row per physical line: file_path, modified_at, line_no, line."""
    return read_table(spark, folder, SEASON_LINES)


def reissued_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Later issues of some season files, in the form of :func:`season_lines`."""
    return read_table(spark, folder, REISSUED_LINES)


def fixture_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast requests, delivered at least once (a repeated request_id is a copy)."""
    return read_table(spark, folder, FIXTURE_REQUESTS)
