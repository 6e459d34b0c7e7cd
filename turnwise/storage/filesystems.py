"""A common file system interface backed by Hadoop (as used by Spark) or Arrow (usable in Python tasks)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Entry(NamedTuple):
    name: str
    is_file: bool


class HadoopFiles:
    """Backend for any file system Spark can write to, using Spark's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, location: str) -> str:
        return self._files.makeQualified(self._path(location)).toString()

    def follow_mounts(self, uri: str) -> str:
        return self._files.resolvePath(self._path(uri)).toString()

    def exists(self, uri: str) -> bool:
        return self._files.exists(self._path(uri))

    def is_file(self, uri: str) -> bool:
        return self._files.isFile(self._path(uri))

    def entries(self, uri: str) -> list[Entry]:
        statuses = self._files.listStatus(self._path(uri))
        return [
            Entry(status.getPath().getName(), status.isFile()) for status in statuses
        ]

    def size(self, uri: str) -> int:
        return self._files.getContentSummary(self._path(uri)).getLength()

    def make_folder(self, uri: str) -> None:
        self._files.mkdirs(self._path(uri))

    def remove_folder(self, uri: str) -> None:
        self._files.delete(self._path(uri), True)

    def read(self, uri: str) -> bytes:
        stream = self._files.open(self._path(uri))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, uri: str, data: bytes) -> None:
        stream = self._files.create(self._path(uri), True)
        try:
            stream.write(bytes(data))
        finally:
            stream.close()


class ArrowFiles:
    """Backend for mounted file systems, HDFS, S3, GCS and Azure, using the Python process's credentials."""

    def __init__(self, uri: str) -> None:
        origin_match = re.match(r"([^:]+):(?://([^/]*))?", uri)
        scheme, authority = origin_match.groups("")
        self._files, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        self._origin = origin_match[0]
        self._root = root.rstrip("/")

    def exists(self, uri: str) -> bool:
        return self._files.get_file_info(self._path(uri)).type != fs.FileType.NotFound

    def is_file(self, uri: str) -> bool:
        return self._files.get_file_info(self._path(uri)).is_file

    def entries(self, uri: str) -> list[Entry]:
        file_infos = self._files.get_file_info(fs.FileSelector(self._path(uri)))
        return [Entry(info.base_name, info.is_file) for info in file_infos]

    def size(self, uri: str) -> int:
        path = self._path(uri)
        file_infos = self._files.get_file_info(
            [path] if self.is_file(uri) else fs.FileSelector(path, recursive=True)
        )
        return sum(info.size for info in file_infos if info.is_file)

    def make_folder(self, uri: str) -> None:
        self._files.create_dir(self._path(uri))

    def remove_folder(self, uri: str) -> None:
        self._files.delete_dir(self._path(uri))

    def read(self, uri: str) -> bytes:
        with self.reader(uri) as stream:
            return stream.read()

    def write(self, uri: str, data: bytes) -> None:
        with self.writer(uri) as stream:
            stream.write(data)

    def reader(self, uri: str) -> pa.NativeFile:
        """Open a file for random access to its raw bytes."""
        return self._files.open_input_file(self._path(uri))

    @contextmanager
    def writer(self, uri: str) -> Iterator[pa.NativeFile]:
        # Object stores commit a file atomically on close. Elsewhere, write to a temporary file and rename it
        # so that a failed task never leaves a partial file at the target path.
        target_path = self._path(uri)
        can_rename = self._files.type_name in ("local", "hdfs")
        write_path = (
            f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
            if can_rename
            else target_path
        )
        with self._files.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if can_rename:
            self._files.move(write_path, target_path)

    def _path(self, uri: str) -> str:
        return self._root + uri.removeprefix(self._origin)
