"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from tidemere.errors import WriteConflict


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class Folder:
    """A fully qualified folder path. Create one with `Folder.at`, and build child paths with `/`."""

    spark: SparkSession = field(compare=False, repr=False)
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | Folder) -> Folder:
        """Resolve a path, which may be relative or lack a scheme. The folder doesn't have to exist."""
        unqualified = cls(spark, str(path))
        return cls(
            spark,
            unqualified._fs.makeQualified(unqualified._handle).toString().rstrip("/"),
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def create(self) -> Folder:
        self._fs.mkdirs(self._handle)
        return self

    def find(self, pattern: str, *, folders_only: bool = False) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._glob(pattern)
            if not folders_only or match.isDirectory()
        )

    def find_last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, without fetching the others."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _glob(self, pattern: str):
        """Return the file statuses matching a glob pattern. Hadoop sorts them by path."""
        return (
            self._fs.globStatus(
                Folder(self.spark, f"{literal_path(self.path)}/{pattern}")._handle
            )
            or ()
        )

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._fs.mkdirs(target._handle.getParent())
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise WriteConflict(f"{target} already exists")

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._fs.open((self / name)._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_file = self / f".{name}.{unique_suffix()}"
        stream = self._fs.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


class OwnFolders:
    """Allocates and tracks new folders. All folder deletion goes through this class.

    It only deletes folders that it allocated itself, so no argument, setting or stored
    record can make a job delete data that existed before the job started.
    """

    def __init__(self) -> None:
        self._made: set[Folder] = set()

    def new(self, parent: Folder, prefix: str) -> Folder:
        """Allocate and track a unique path under `parent`."""
        folder = parent / f"{prefix}-{unique_suffix()}"
        self._made.add(folder)
        return folder

    def split(self, folder: Folder, pattern: str) -> list[str]:
        """Track a folder's matching subfolders instead of the folder itself, and return their names."""
        self._made.remove(folder)
        names = folder.find(pattern)
        self._made.update(folder / name for name in names)
        return names

    def remove_all(self, keep: frozenset[str] = frozenset()) -> list[str]:
        """Delete the tracked folders whose paths aren't in `keep`, and return their paths."""
        to_delete = [folder for folder in self._made if folder.path not in keep]
        for folder in to_delete:
            folder._fs.delete(folder._handle, True)
            self._made.remove(folder)
        return sorted(folder.path for folder in to_delete)
