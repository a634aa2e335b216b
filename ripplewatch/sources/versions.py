"""Complete versions of tables and models in a shared folder.

A writer fills a new folder and then marks it complete with an empty file, whose
creation no reader sees half done. Readers take the newest complete version, so
a failed run leaves the earlier output whole and a reader never meets a mixture.
Only Hadoop's own file systems are used, so any store that Spark reads will do.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    system, where = _file_system(spark, path)
    return system.exists(where)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder in order; none if it does not exist."""
    system, where = _file_system(spark, path)
    if not system.exists(where):
        return []
    return sorted(entry.getPath().getName() for entry in system.listStatus(where))


class OwnFolders:
    """Folders that this process wrote and may therefore remove again."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._made: set[str] = set()

    def add(self, path: str) -> None:
        self._made.add(path)

    def remove(self, path: str) -> None:
        """Remove ``path`` if this process wrote it; leave it otherwise."""
        if path in self._made:
            system, where = _file_system(self.spark, path)
            system.delete(where, True)
            self._made.discard(path)


class Versions:
    """The versions of one thing, known by the markers in ``root``/_``name``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "versions") -> None:
        self.spark = spark
        self.markers = f"{root.rstrip('/')}/_{name}"

    def newest(self) -> str | None:
        """Name of the newest complete version."""
        names = list_names(self.spark, self.markers)
        return names[-1] if names else None

    def next(self) -> str:
        """A name for a version after all complete ones; two writers never get the same."""
        newest = self.newest()
        number = int(newest.split("-")[0]) + 1 if newest else 1
        return f"{number:09d}-{uuid.uuid4().hex[:8]}"

    def complete(self, version: str) -> None:
        """Let readers see ``version``."""
        system, where = _file_system(self.spark, f"{self.markers}/{version}")
        system.create(where, False).close()


_OUTPUTS: dict[str, OwnFolders] = {}


def replace_output(spark: SparkSession, root: str, write: Callable[[str], object]) -> str:
    """Replace the output at ``root`` by what ``write(path)`` writes; returns its folder.

    Readers find the earlier output until the new one is complete. The version
    before it is removed if this process wrote it; versions of earlier processes
    stay for the owner of the folder to delete."""
    root = root.rstrip("/")
    own = _OUTPUTS.setdefault(spark.sparkContext.applicationId, OwnFolders(spark))
    versions = Versions(spark, root)
    before, version = versions.newest(), versions.next()
    path = f"{root}/{version}"
    own.add(path)
    write(path)
    versions.complete(version)
    # A frame returned for the last output may still be read, so the one before that goes.
    earlier = [name for name in list_names(spark, root) if not name.startswith("_") and before and name < before]
    for name in earlier:
        own.remove(f"{root}/{name}")
    return path


def current_output(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete output at ``root``."""
    version = Versions(spark, root).newest()
    return f"{root.rstrip('/')}/{version}" if version else None
