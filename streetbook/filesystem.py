"""Small-file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop = self.path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.path(path))

    def list_names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it doesn't exist."""
        statuses = (
            self.hadoop.listStatus(self.path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, directory: str, suffix: str) -> str | None:
        """Return the last name in sort order that ends with ``suffix``, without fetching the others from the JVM."""
        sorted_statuses = self.hadoop.globStatus(
            self.path(f"{escape_glob(directory)}/*{suffix}")
        )
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self.hadoop.getContentSummary(self.path(directory)).getLength()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of ``path``, as used in Spark's file listings."""
        return self.hadoop.makeQualified(self.path(path)).toUri().toString()

    def read_text(self, path: str) -> str:
        stream = self.hadoop.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self.path(f"{path}.{uuid.uuid4().hex}.tmp")
        stream = self.hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self.hadoop.rename(temp_path, self.path(path)):
            raise FileExistsError(path)

    def delete(self, path: str) -> None:
        """Recursively delete a file or directory. Intended for paths created by the current run."""
        self.hadoop.delete(self.path(path), True)
