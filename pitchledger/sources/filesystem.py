"""Lightweight metadata operations on any file system accessible to the Spark session."""

import re
import uuid
from typing import Self
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on one of the session's Hadoop file systems. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._filesystem.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry, for Spark's readers and writers."""
        return f"{self.uri.rstrip('/')}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._filesystem.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder. Raises ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._filesystem.mkdirs(self._entry(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._entry(name))
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(
            self._filesystem.globStatus(
                self._path_class(f"{without_wildcards(self.uri)}/{pattern}")
            )
            or ()
        )

    def size(self) -> int:
        """Return the recursive size of the folder in bytes, or 0 if it does not exist."""
        return (
            self._filesystem.getContentSummary(self._entry("")).getLength()
            if self.exists()
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._filesystem.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it. Fails if the file exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._filesystem.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the target already exists."""
        target = self._entry(new_name)
        self._filesystem.mkdirs(target.getParent())
        if self.exists(new_name) or not self._filesystem.rename(
            self._entry(name), target
        ):
            raise FileExistsError(self.path(new_name))

    def _entry(self, name: str):
        return self._path_class(self.path(name))


class TempFolder(HadoopFolder):
    """A temporary folder deleted on exit from a ``with`` block. Its unique name ensures it holds no unrelated data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{generate_unique_name(prefix)}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.discard()

    def discard(self) -> None:
        self._filesystem.delete(self._entry(""), True)


def get_arrow_filesystem(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a Hadoop URI, for use in executor tasks."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(path)}"
    )
    return fs.SubTreeFileSystem(base_path, filesystem)


def without_wildcards(path: str) -> str:
    """Escape glob characters such as brackets and asterisks so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"
