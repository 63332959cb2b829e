"""File system utilities for any storage that Spark can write to."""

from __future__ import annotations

import fnmatch
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of a file or directory."""
        return f"{self.root}/{name}"

    def relative(self, column: str) -> str:
        """Return a SQL expression that strips the root prefix from the file URIs in ``column``."""
        depth = self._files.makeQualified(self._hadoop_path(self.root)).depth()
        return f"regexp_replace({column}, '^[^/]+:(//[^/]*)?(/[^/]+){{{depth}}}', '')"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def names(self, subfolder: str, pattern: str) -> list[str]:
        """List the names in ``subfolder`` that match a glob pattern, in sorted order."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._locate(subfolder))
        return sorted(
            fnmatch.filter((entry.getPath().getName() for entry in entries), pattern)
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, content: str) -> None:
        """Atomically create a small UTF-8 file by writing and renaming a temporary file."""
        temp_name = f"_draft-{uuid4().hex}"
        with closing(self._files.create(self._locate(temp_name), False)) as stream:
            stream.write(content.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(name), target
        ):
            raise FileExistsError(
                f"cannot create {self.path(new_name)}; is another job writing?"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
