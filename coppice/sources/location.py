"""File and folder operations on any file system that Spark can access.

Existing paths are never overwritten. Content is written to a hidden staging path and renamed into place, so readers
never see a partial file or table, and a retried step keeps its original output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import quote

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def to_strict_json(value: Any) -> str:
    """Serialize ``value`` as single-line JSON, replacing NaN and infinities with null."""
    return json.dumps(json.loads(json.dumps(value), parse_constant=lambda name: None))


def get_executor_file_system(uri: str) -> pafs.FileSystem:
    """Return a PyArrow file system rooted at a ``Location``'s URI, for tasks that cannot use the Hadoop API."""
    scheme, _, rest = uri.partition(":")
    fs, path = pafs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
    return pafs.SubTreeFileSystem(path, fs)


@dataclass(frozen=True)
class Location:
    """A path together with the session whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        fs = self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Use the raw local file system to avoid writing a checksum file next to each small file.
        return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs

    @property
    def uri(self) -> str:
        """The absolute path with its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def address(self) -> str:
        """The absolute path, omitting the scheme if it is on the session's default file system."""
        unqualified = Location(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).toUri().getPath(),
        )
        return unqualified.path if unqualified.uri == self.uri else self.uri

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def size(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def sha256(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return getattr(
                self.spark._jvm, "org.apache.commons.codec.digest.DigestUtils"
            ).sha256Hex(stream)

    def files(self) -> list[str]:
        """Recursively list the relative paths of non-hidden files. Intended for small folders."""
        paths = []
        for name in self.names():
            paths += (
                [name]
                if (self / name).is_file()
                else [f"{name}/{path}" for path in (self / name).files()]
            )
        return paths

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of non-hidden entries in this folder that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        matched_names = (status.getPath().getName() for status in statuses or ())
        return sorted(name for name in matched_names if not name.startswith(("_", ".")))

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def publish(self, write: Callable[[Location], object]) -> bool:
        """Call ``write`` on a hidden staging path, then rename it to this path. Return False if this path exists.

        Unpublished staging data is deleted.
        """
        if self.exists():
            return False
        staging = (
            Location(self.spark, self.uri.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        try:
            write(staging)
            if can_publish := not self.exists():
                staging.move_to(self)
            return can_publish
        finally:
            self._file_system.delete(staging._hadoop_path, True)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not exist yet."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not publish {target.path}")

    def create(self, content: bytes) -> bool:
        """Publish a small file. Return False if it already exists."""

        def write(staging: Location) -> None:
            with closing(
                self._file_system.create(staging._hadoop_path, False)
            ) as stream:
                stream.write(content)

        return self.publish(write)

    def create_json(self, value: Any) -> bool:
        """Publish ``value`` as one line of strict JSON. Return False if the file already exists."""
        return self.create(to_strict_json(value).encode() + b"\n")

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create and yield a uniquely named subfolder, deleting only that subfolder on exit."""
        temp_folder = self / f"scratch-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_folder._hadoop_path)
        try:
            yield temp_folder
        finally:
            self._file_system.delete(temp_folder._hadoop_path, True)

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to this path as a new Parquet table and read it back. Fails if the path already exists."""
        df.write.parquet(self.path, partitionBy=partition_by)
        saved_df = self.spark.read.schema(df.schema).parquet(self.path)
        return saved_df.select(*df.columns) if partition_by else saved_df
