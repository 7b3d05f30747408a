"""Restartable sinks for streaming jobs.

Progress lives in a checkpoint folder, so a stopped query resumes where it
left off. Aggregations publish a complete snapshot per micro-batch under
``<path>/epoch=<id>``; a replayed batch rewrites its own folder, so a restart
never duplicates a snapshot. The newest snapshot is the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


def snapshot_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={epoch_id}")
    return write


def start_snapshots(aggregate: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation, publishing complete snapshots to ``path``."""
    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(snapshot_writer(path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot under ``path``."""
    snaps = spark.read.parquet(path)
    newest = snaps.agg(F.max(EPOCH).alias(EPOCH))
    return snaps.join(F.broadcast(newest), on=EPOCH, how="left_semi").drop(EPOCH)


def start_append(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table; the file sink's log makes each
    row land once across restarts."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(path)
