"""Ingesting season files as they land.

The feed delivers season files as line tables (file_path, modified_at,
line_no, line) in Parquet files, each landing file holding whole season
files. Each micro-batch is parsed like a batch ingest, mapped onto the fixed
54 columns of the match table (a file lacking one of them leaves it null, so
its rows are dropped), and appended under ``<path>/epoch=<id>``. A replayed
batch rewrites its own folder, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchcast import schema as S
from matchcast.operators import clean
from matchcast.sources import season_files as SF
from matchcast.streaming.sinks import EPOCH

LINES_SCHEMA = "file_path string, modified_at timestamp, line_no int, line string"
_RAW = {new: old for old, new in S.OVER_UNDER_RENAMES.items()}


def read_line_feed(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Season lines from Parquet files landing in ``landing``, oldest first."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def clean_batch(lines: DataFrame, suffix: str = SF.SEASON_SUFFIX) -> DataFrame:
    """The complete typed rows of one batch of whole season files."""
    width = SF.header_width(lines, suffix)
    heads = SF.parsed_headers(lines, suffix, width)
    wanted = [_RAW.get(n, n) for n in S.CLEAN_COLUMNS]
    positions = heads.select("file_path", F.array(*[
        F.array_position(F.col("names"), F.lit(n)).cast("int") for n in wanted]).alias("pos"))
    data = SF.data_lines(lines, positions, width, suffix)
    values = [F.when(F.col("pos")[i] > 0, F.element_at(F.col("fields"), F.greatest(F.col("pos")[i], F.lit(1))))
              .alias(n) for i, n in enumerate(S.CLEAN_COLUMNS)]
    typed = clean.cast_columns(data.select(*values), drop=[])
    return clean.drop_incomplete(clean.evaluate_once(typed), S.CLEAN_COLUMNS)


def batch_writer(path: str, suffix: str = SF.SEASON_SUFFIX):
    def write(batch: DataFrame, epoch_id: int) -> None:
        clean_batch(batch, suffix).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={epoch_id}")
    return write


def run_ingest(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(batch_writer(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The table the stream has built so far."""
    return spark.read.parquet(path).drop(EPOCH).select(*[S.c(n) for n in S.CLEAN_COLUMNS])
