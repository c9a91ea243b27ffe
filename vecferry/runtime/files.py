"""Read and write small metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import os
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(uri))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    @cached_property
    def resolved_uri(self) -> str:
        """The canonical folder URI, with the default port included and local symlinks resolved."""
        uri = self._path_class(self.uri).toUri()
        if uri.getScheme() == "file":
            return f"file:{os.path.realpath(uri.getPath())}"
        service = self._fs.getCanonicalServiceName() or uri.getAuthority() or ""
        return f"{uri.getScheme()}://{service}".lower() + uri.getPath()

    def create(self) -> None:
        self._fs.mkdirs(self._path_class(self.uri))

    def exists(self, relative_path: str) -> bool:
        return self._fs.exists(self._path(relative_path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        depth = pattern.count("/") + 1
        paths = (
            s.getPath().toString()
            for s in self._fs.globStatus(self._path(pattern)) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_json(self, relative_path: str) -> Any:
        stream = self._fs.open(self._path(relative_path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, relative_path: str, content: Any) -> None:
        """Write a new JSON file atomically, serializing dataclasses as JSON objects.

        Raises ``FileExistsError`` if the file exists. Where a rename never overwrites, as on HDFS,
        only one concurrent writer succeeds. Object stores and local disks do not guarantee this.
        """
        parent, separator, _ = relative_path.rpartition("/")
        temp_path = self._path(f"{parent}{separator}.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, default=vars).encode())
        finally:
            stream.close()
        if self.exists(relative_path) or not self._fs.rename(
            temp_path, self._path(relative_path)
        ):
            raise FileExistsError(f"{self.uri}/{relative_path}")

    def _path(self, relative_path: str):
        return self._path_class(f"{self.uri}/{relative_path}")


class TemporaryFolder(Folder):
    """A randomly named folder under ``parent``. This library only deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path_class(self.uri), True)
