"""Tables kept in parts, updated by whole versions.

An update writes new folders for the parts that it changes and then one small
manifest, which names the folder of every part. Readers follow the newest
manifest. So a run that fails leaves the table as it was, and parts that don't
change aren't written again. Folders of earlier versions stay until whoever
keeps the table removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matchcast.sources.parquet import read_if_present

MANIFEST = "name string, folder string"


class PartedTable:
    """One such table below ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def manifests(self) -> dict[int, dict[str, str]]:
        """Version number to part name to folder."""
        found: dict[int, dict[str, str]] = {}
        rows = read_if_present(self.spark, f"{self.path}/manifests/*/*.parquet")
        for r in rows.select("version", "name", "folder").collect() if rows is not None else ():
            found.setdefault(r["version"], {})[r["name"]] = r["folder"]
        return found

    def latest(self) -> tuple[int, dict[str, str]]:
        """The newest version and its parts; version 0 has none."""
        found = self.manifests()
        return max(found.items(), default=(0, {}))

    def new_folder(self) -> str:
        """A name for a folder of new parts, below the table's own."""
        return f"data/{uuid.uuid4().hex[:12]}"

    def where(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def read(self, folders: list[str]) -> DataFrame | None:
        """The rows of some parts, or None for no part."""
        return self.spark.read.parquet(*map(self.where, folders)) if folders else None

    def commit(self, parts: dict[str, str], after: int) -> int:
        """Make ``parts`` the version after ``after``; an error if another run has committed one meanwhile."""
        version = after + 1
        while True:
            rows = self.spark.createDataFrame([(version, *p) for p in sorted(parts.items())], f"version int, {MANIFEST}")
            try:
                rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/manifests/{version:08d}")
                return version
            except AnalysisException as err:
                if err.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                if self.latest()[0] > after:
                    raise RuntimeError(f"another run has updated {self.path}; start again from its version") from err
                version += 1  # a run ended while it wrote this manifest
