"""I/O for small files such as models, reports and clips, on the file systems that Spark writes tables to."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from turnwise.storage.filesystems import ArrowFiles, Entry, HadoopFiles

_LOCAL_SCHEME = "file:"

_created_folders: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A directory identified by its fully qualified ``uri``, as resolved by Spark."""

    uri: str
    files: HadoopFiles | ArrowFiles

    @staticmethod
    def at(spark: SparkSession, location: Location) -> Folder:
        """Resolve a path as Spark does, using the default file system if it has no scheme."""
        if isinstance(location, Folder):
            return location
        hadoop_fs = HadoopFiles(spark, os.fspath(location))
        uri = hadoop_fs.qualify(os.fspath(location))
        # On a mounted file system, Hadoop would spawn a process and leave a checksum file for each write.
        return Folder(
            uri, ArrowFiles(uri) if uri.startswith(_LOCAL_SCHEME) else hadoop_fs
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self.files)

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is on a local or network disk rather than in HDFS or an object store."""
        return self.uri.startswith(_LOCAL_SCHEME)

    def for_tasks(self) -> Folder:
        """Return a serializable, Arrow-backed equivalent for Python tasks, which have no JVM access."""
        if isinstance(self.files, ArrowFiles):
            return self
        uri = self.files.follow_mounts(self.create().uri)
        return Folder(uri, ArrowFiles(uri))

    def is_file(self) -> bool:
        return self.files.is_file(self.uri)

    def entries(self) -> list[Entry]:
        """List the directory's immediate children, or return an empty list if it does not exist."""
        return self.files.entries(self.uri) if self.files.exists(self.uri) else []

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self.files.size(self.uri)

    def numbered(self, prefix: str) -> list[tuple[int, Folder]]:
        """Return (number, folder) pairs for subdirectories named ``{prefix}{number}``, in descending order."""
        pattern = re.compile(re.escape(prefix) + "([0-9]+)")
        matches = (
            pattern.fullmatch(entry.name)
            for entry in self.entries()
            if not entry.is_file
        )
        numbered_dirs = [(int(match[1]), self / match[0]) for match in matches if match]
        return sorted(numbered_dirs, key=lambda entry: entry[0], reverse=True)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self.files.make_folder(self.uri)
        return self

    def create_disposable(self) -> Folder:
        """Create the directory and, if it is new, register it for cleanup by ``dispose``."""
        if not self.files.exists(self.uri):
            _created_folders.add(self.uri)
        return self.create()

    def dispose(self) -> None:
        """Delete the directory only if this process created it with ``create_disposable``."""
        if self.uri in _created_folders:
            _created_folders.remove(self.uri)
            self.files.remove_folder(self.uri)

    def write_bytes(self, name: str, data: bytes) -> None:
        """Write a file, overwriting any with the same name. The directory must already exist."""
        self.files.write(f"{self.uri}/{name}", data)

    def read_bytes(self, name: str) -> bytes:
        return self.files.read(f"{self.uri}/{name}")

    def write_text(self, name: str, text: str) -> None:
        self.create().write_bytes(name, text.encode())

    def write_json(self, name: str, value: Any) -> None:
        self.write_text(name, json.dumps(value, ensure_ascii=False, indent=1))

    def read_json(self, name: str) -> Any | None:
        """Parse a JSON file, returning None if it is missing, truncated or otherwise malformed."""
        try:
            return (
                json.loads(self.read_bytes(name)) if (self / name).is_file() else None
            )
        except (json.JSONDecodeError, UnicodeDecodeError):
            return None


Location = str | os.PathLike | Folder
