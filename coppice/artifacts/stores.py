"""Table-backed and folder-backed model file stores. File contents are hashed on read and never shuffled."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, exists, lit, octet_length, sha2, split

from coppice.operators.skew import min_shuffle_partitions
from coppice.session import checkpoint, ship_package
from coppice.sources.location import Location, get_executor_file_system

HASH_PREFIX = "sha256:"
INVALID_SEGMENT_PATTERN = r"(\A|/)\.{0,2}(/|\z)"
_READ_CHUNK_BYTES = 8 << 20
_NAMES_PER_BATCH = 10_000


class Store(Protocol):
    def listing(self, folder: str) -> DataFrame:
        """Recursively list the ``file_path`` of every file under ``folder``."""

    def digests(
        self, requested_files: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Return ``file_path``, ``size_bytes`` and ``file_hash`` for the requested files matching ``condition``.

        The result may also include files that were not requested.
        """


@dataclass(frozen=True)
class TableStore:
    """A store backed by a table with ``file_path`` and ``content`` columns."""

    files: DataFrame

    def listing(self, folder: str) -> DataFrame:
        return self.files.select("file_path").filter(
            col("file_path").startswith(f"{folder}/")
        )

    def digests(
        self, requested_files: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        return (
            self.files if condition is None else self.files.filter(condition)
        ).select(
            "file_path",
            octet_length("content").cast("bigint").alias("size_bytes"),
            concat(lit(HASH_PREFIX), sha2("content", 256)).alias("file_hash"),
        )


def _hash_file(file_system: pafs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            digest.update(chunk)
    return HASH_PREFIX + digest.hexdigest()


@dataclass(frozen=True)
class FolderStore:
    """A store backed by the files under ``root``, including hidden files that Spark's readers skip.

    Executors list and read files with PyArrow. Only requested files are opened. Paths with an empty, ``.`` or ``..``
    segment are skipped to prevent path traversal.
    """

    root: Location

    def _spread(self, paths: DataFrame) -> DataFrame:
        ship_package(self.root.spark)
        return (
            paths.select("file_path")
            .distinct()
            .repartition(min_shuffle_partitions(self.root.spark), "file_path")
        )

    def listing(self, folder: str) -> DataFrame:
        uri = self.root.uri

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system = get_executor_file_system(uri)
            folders = (
                name for batch in batches for name in batch["file_path"].to_pylist()
            )
            file_infos = (
                info
                for name in folders
                for info in file_system.get_file_info(pafs.FileSelector(name, True))
            )
            for chunk in batched(file_infos, _NAMES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "file_path": [i.path for i in chunk],
                        "kind": [i.type.name for i in chunk],
                    }
                )

        current_level = self.root.spark.sql(
            "SELECT :folder AS file_path, 'Directory' AS kind", {"folder": folder}
        )
        all_entries = current_level
        while not (folders := current_level.filter("kind = 'Directory'")).isEmpty():
            current_level = checkpoint(
                self._spread(folders).mapInArrow(
                    list_entries, "file_path string, kind string"
                )
            )
            all_entries = all_entries.union(current_level)
        return all_entries.filter("kind = 'File'").select("file_path")

    def digests(
        self, requested_files: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        uri = self.root.uri

        def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system = get_executor_file_system(uri)
            for batch in batches:
                if files := [
                    info
                    for info in file_system.get_file_info(
                        batch["file_path"].to_pylist()
                    )
                    if info.is_file
                ]:
                    columns = zip(
                        *(
                            (info.path, info.size, _hash_file(file_system, info.path))
                            for info in files
                        )
                    )
                    yield pa.record_batch(
                        list(columns), ["file_path", "size_bytes", "file_hash"]
                    )

        # Skip names that contain a NUL or exceed 255 bytes: they cannot exist, and looking them up raises an error.
        is_name_too_long = exists(
            split("file_path", "/"), lambda name: octet_length(name) > 255
        )
        valid_files = requested_files.filter(
            ~col("file_path").rlike(rf"\x00|{INVALID_SEGMENT_PATTERN}")
            & ~is_name_too_long
        )
        paths = self._spread(
            valid_files if condition is None else valid_files.filter(condition)
        )
        return checkpoint(
            paths.mapInArrow(
                hash_files, "file_path string, size_bytes bigint, file_hash string"
            )
        )
