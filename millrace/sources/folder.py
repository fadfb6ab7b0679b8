"""Folder operations on any Hadoop-compatible file system."""

import re
from functools import cached_property
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._system = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    @cached_property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, as reported by Spark's file scans."""
        return self._system.makeQualified(self._path("")).toString().rstrip("/")

    @property
    def resolved(self) -> str:
        """The physical path after resolving mount points. The folder must exist."""
        return self._system.resolvePath(self._path("")).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the path is a file rather than a folder. Raises if it does not exist."""
        return self._system.getFileStatus(self._path(name)).isFile()

    def create(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern. An empty pattern matches the folder itself."""
        if not pattern:
            return [""]
        escaped_root = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.qualified)
        paths = self._paths_of(
            self._system.globStatus(self._new_path(f"{escaped_root}/{pattern}"))
        )
        # Fetch the paths as a single string to avoid one JVM round trip per path.
        matched_paths = (
            self._as_sequence(paths).mkString("\0").split("\0") if paths else []
        )
        return sorted(path[len(self.qualified) + 1 :] for path in matched_paths)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Idempotent: repeating a completed move succeeds."""
        source_path = self._path(source)
        target_path = self._path(target)
        self.create(dirname(target))
        if self._system.exists(source_path) and self._system.rename(
            source_path, target_path
        ):
            return
        if self._system.exists(source_path) or not self._system.exists(target_path):
            raise OSError(f"Could not move {source} to {target} in {self.location}")

    def scratch(self, parent: str) -> "ScratchFolder":
        """Return a new, randomly named scratch folder under `parent`."""
        return ScratchFolder(self, f"{parent}/{uuid4().hex}")


class ScratchFolder:
    """A temporary folder owned by this process, and therefore the only kind it may delete."""

    def __init__(self, root: Folder, name: str):
        self._root = root
        self.name = name
        self.location = f"{root.location}/{name}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._root._system.delete(self._root._path(self.name), True)
