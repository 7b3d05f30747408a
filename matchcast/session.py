"""Shared storage for jobs that write tables or models.

Jobs that must write (tables, quarantine files, saved models, streaming
checkpoints) do so below the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local session
without that setting gets a private temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; when unset on a local master a fresh temporary
    folder is created and registered, and on a cluster it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="matchcast-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_KEY, root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession) -> str:
    """A folder private to this Spark application, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/matchcast-{spark.sparkContext.applicationId}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, for one job's output."""
    return f"{run_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def folder_dir(spark: SparkSession, purpose: str, folder: str) -> str:
    """One path per application and data folder, for output that later jobs use again."""
    return f"{run_dir(spark)}/{purpose}-{data_key(folder)}"


def data_key(folder: str) -> str:
    """Short stable key naming the data folder a model or table was built from."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def models_root(spark: SparkSession, folder: str) -> str:
    """Where this application saves the models it fits on one data folder."""
    return folder_dir(spark, "models", folder)
