"""Path operations on the cluster's file system, using the Hadoop ``FileSystem`` API."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Embedded in every name this process generates. Paths without it are never deleted.
RUN_ID = uuid.uuid4().hex[:16]


def generate_unique_name(prefix: str, suffix: str = "") -> str:
    """Return a unique file or directory name tagged with the current run ID."""
    return f"{prefix}-{RUN_ID}-{uuid.uuid4().hex[:12]}{suffix}"


@dataclass(frozen=True, eq=False)
class Location:
    """A file or directory, identified by its fully qualified URI."""

    uri: str
    path: JavaObject
    system: JavaObject

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve a path using the session's Hadoop configuration."""
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        qualified_path = fs.makeQualified(hadoop_path)
        return cls(qualified_path.toString(), qualified_path, fs)

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(f"{self.uri}/{name}", self.path.suffix(f"/{name}"), self.system)

    @property
    def made_by_this_run(self) -> bool:
        """Whether the name came from :func:`generate_unique_name` in this process."""
        return RUN_ID in self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self.system.exists(self.path)

    def names(self) -> list[str]:
        """List this directory's entries in natural sort order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self.system.listStatus(self.path)
        )
        return sorted(
            (name for name in entries if not name.startswith(("_", "."))),
            key=_natural_sort_key,
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in :meth:`names`."""
        entries = (
            (status.getPath().getName(), status)
            for status in self.system.listStatus(self.path)
        )
        return {
            name: status.getLen()
            for name, status in entries
            if not name.startswith(("_", "."))
        }

    def read_text(self) -> str:
        """Read a small file into a string."""
        if not self.exists():
            raise FileNotFoundError(self.uri)
        stream = self.system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory."""
        temp_file = self / generate_unique_name(".draft")
        stream = self.system.create(temp_file.path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Rename this file. Idempotent: a move that has already completed counts as a success."""
        self.system.mkdirs(target.path.getParent())
        rename_error = None
        try:
            if self.system.rename(self.path, target.path):
                return
        except Py4JJavaError as error:
            rename_error = error
        if self.exists() or not target.exists():
            raise OSError(f"could not move {self} to {target}") from rename_error

    def set_modified(self, epoch_ms: int) -> None:
        self.system.setTimes(self.path, epoch_ms, -1)

    def add_temporary_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        folder = self / generate_unique_name(prefix)
        self.system.mkdirs(folder.path)
        self.system.deleteOnExit(folder.path)
        return folder

    def discard(self) -> None:
        """Delete this file or directory. Fails unless this run named it with :func:`generate_unique_name`."""
        if not self.made_by_this_run:
            raise PermissionError(f"{self} was not made by this run")
        self.system.delete(self.path, True)
        self.system.cancelDeleteOnExit(self.path)


def _natural_sort_key(name: str) -> list[int | str]:
    """Return a natural sort key. Spark numbers part files in row order, but the numbers can outgrow their padding."""
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split(r"([0-9]+)", name))
    ]
