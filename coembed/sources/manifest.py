"""A commit log that lets a job resume after being interrupted at any point."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coembed.sources.folders import Folder
from coembed.sources.tables import create_small_dataframe

MANIFEST_DIR = "_manifest"
# A table name consists of the manifest version it was written for and a random suffix.
TABLE_PATTERN = f"{'[0-9]' * 8}-{'[0-9a-f]' * 12}"


class Manifest:
    """Tracks the tables and metadata that make up a job's current state.

    A job writes each table under a unique name and then commits a small JSON manifest file.
    Unreferenced tables, such as partial writes, are never read. Nothing is overwritten or deleted.
    Only one job may write to a directory at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.state: dict[str, Any] = {"version": 0}
        if commits := self.folder.names(MANIFEST_DIR, "*.json"):
            self.state = json.loads(
                self.folder.read_text(f"{MANIFEST_DIR}/{commits[-1]}")
            )

    def write(self, purpose: str, df: DataFrame) -> str:
        """Write a table without committing it, and return its name."""
        name = self._new_name(purpose)
        df.write.parquet(self.folder.path(name))
        return name

    def write_partitions(
        self, purpose: str, df: DataFrame, column: str
    ) -> dict[str, str]:
        """Write ``df`` partitioned by ``column``.

        Return a mapping from partition value to table name, in lexicographic order.
        """
        name = self._new_name(purpose)
        df.write.parquet(self.folder.path(name), partitionBy=column)
        partitions = self.folder.names(name, f"{column}=*")
        return {
            part.removeprefix(f"{column}="): f"{name}/{part}" for part in partitions
        }

    def read(self, schema: str, *names: str) -> DataFrame:
        """Read zero or more tables into a single DataFrame."""
        if not names:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, names))

    def commit(self, **changes: Any) -> None:
        """Atomically apply ``changes`` to the state."""
        state = {**self.state, **changes, "version": self.state["version"] + 1}
        self.folder.publish_text(
            f"{MANIFEST_DIR}/{state['version']:012d}.json", json.dumps(state)
        )
        self.state = state

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the paths of tables not referenced by any of the latest ``keep`` commits.

        Future commits will not reference them either, so they are safe to delete. Tables that a
        running job may be about to commit are excluded.
        """
        if keep < 1:
            raise ValueError("keep at least the latest record")
        commits = self.folder.names(MANIFEST_DIR, "*.json")[-keep:]
        in_use = "".join(
            self.folder.read_text(f"{MANIFEST_DIR}/{commit}") for commit in commits
        )
        latest_version = int(commits[-1].removesuffix(".json")) if commits else 0
        return [
            self.folder.path(f"{purpose}/{name}")
            for purpose in self.folder.names("", "[!_]*")
            for name in self.folder.names(purpose, TABLE_PATTERN)
            if int(name.partition("-")[0]) <= latest_version
            and f"{purpose}/{name}" not in in_use
        ]

    def _new_name(self, purpose: str) -> str:
        return f"{purpose}/{self.state['version'] + 1:08d}-{uuid4().hex[:12]}"
