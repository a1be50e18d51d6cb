"""Read and write small metadata files on any file system that Spark writes to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, which supports both HDFS and object stores."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme, as Spark reports it."""
        return self._files.makeQualified(self._hadoop_path(self.root)).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a URI, with special characters escaped."""
        return self._hadoop_path(self.qualified).toUri().toASCIIString()

    def path(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, excluding those that Spark treats as hidden."""
        statuses = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def file_count(self) -> int:
        """Count the files in this directory recursively."""
        return self._files.getContentSummary(self._locate("")).getFileCount()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._locate(name))

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the name of a hidden temporary subdirectory, and delete it with any remaining contents on exit."""
        name = f"_work-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._files.delete(self._locate(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(name), target):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        with closing(self._files.open(self._locate(name))) as stream:
            return json.loads(stream.readAllBytes())

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._locate(temp_name), False)) as stream:
            stream.write(json.dumps(content).encode())
        self.move(temp_name, name)

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(self.path(name))
