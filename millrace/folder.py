"""Folder operations on any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import timedelta
from functools import lru_cache
from time import time

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@lru_cache(maxsize=1)
def _get_hadoop_handles(sc: SparkContext) -> tuple[JavaClass, JavaObject]:
    """Return Hadoop's `Path` class and config. Cached: lookup is slower than most folder operations."""
    return sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration()


@dataclass(frozen=True)
class Folder:
    """A path or URI with file system operations that the DataFrame API does not provide."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Return the folder at `location`, fully qualified so that it resolves consistently."""
        file_system, path = cls(spark, location)._open()
        return cls(spark, file_system.makeQualified(path).toString())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def relative_to(self, parent: Folder) -> str:
        """Return the path relative to `parent`."""
        return self.path.removeprefix(f"{parent.path.rstrip('/')}/")

    def uri(self) -> str:
        """Return the full, percent-encoded URI in the format Spark uses for scanned files."""
        _, path = Folder.at(self.spark, self.path)._open()
        return path.toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._open()
        return file_system.exists(path)

    def must_exist(self) -> Folder:
        """Return this folder, or raise `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files in the folder, recursively."""
        file_system, path = self._open()
        return file_system.getContentSummary(path).getLength()

    def age(self) -> timedelta:
        """Return the time since the file or folder was last modified."""
        file_system, path = self._open()
        modified_at = file_system.getFileStatus(path).getModificationTime() / 1000
        return timedelta(seconds=time() - modified_at)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the folder matches the glob `pattern`."""
        return self.match_count(pattern) > 0

    def match_count(self, pattern: str) -> int:
        """Count the paths that match the glob `pattern` without fetching each from the JVM."""
        return len(self._glob(pattern))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to the folder, that match the glob `pattern`."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches the glob `pattern`, or None."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_note(self, name: str) -> str | None:
        """Read a small text file in the folder, or return None if it does not exist."""
        file_system, path = (self / name)._open()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to the folder."""
        file_system, path = (self / name)._open()
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())

    def entries(self) -> list[str]:
        """Return the sorted names in the folder, excluding those that Spark treats as hidden."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._open()
        file_system.mkdirs(path)
        return self

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not exist yet."""
        file_system, path = self._open()
        _, new_path = target._open()
        if file_system.exists(new_path):
            raise FileExistsError(target.path)
        file_system.mkdirs(new_path.getParent())
        if not file_system.rename(path, new_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        file_system, path = (
            Folder(self.spark, escape_glob(self.path)) / pattern
        )._open()
        return file_system.globStatus(path) or []

    def _open(self) -> tuple[JavaObject, JavaObject]:
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


class OwnedFolder(Folder):
    """A folder created by this process. Only owned folders can be deleted."""

    @classmethod
    def make(cls, folder: Folder) -> OwnedFolder:
        """Create `folder`, which must not exist yet."""
        if folder.exists():
            raise FileExistsError(folder.path)
        return cls(folder.spark, folder.create().path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = self._open()
        file_system.delete(path, True)
