"""File utilities that work on any file system supported by Spark."""

import os
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFiles:
    """Small-file access through a session's Hadoop FileSystem API.

    Deletes are restricted to directories reserved by this instance.
    """

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._reserved: set[str] = set()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.getFileStatus(path).isDirectory()

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, path = self._resolve(directory)
        return fs.getContentSummary(path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        fs, path = self._resolve(directory)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_number(self, path_for: Callable[[int], str]) -> int:
        """Return the highest file number, or 0. Uses exponential search to avoid listing; assumes no gaps from 1."""
        upper = 1
        while self.exists(path_for(upper)):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self.exists(path_for(n)),
            )
            - 1
        )

    def read(self, location: str) -> str:
        """Read a file as text."""
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, location: str, text: str) -> None:
        """Atomically create a text file, or raise FileExistsError if it already exists.

        Only one concurrent writer succeeds on a local or mounted disk, or on any file system where
        rename does not overwrite, such as HDFS. Object stores without atomic renames lack this guarantee.
        """
        fs, path = self._resolve(location)
        temp_path = self._path(f"{location}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if fs.getUri().getScheme() == "file":
                # Use a hard link because a local rename would overwrite an existing file.
                os.link(
                    *(fs.makeQualified(p).toUri().getPath() for p in (temp_path, path))
                )
            elif fs.exists(path) or not fs.rename(temp_path, path):
                raise FileExistsError(location)
        finally:
            fs.delete(temp_path, False)

    def reserve(self, parent: str, prefix: str) -> str:
        """Reserve and return a unique directory name, allowing ``remove_own`` to delete it later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._reserved.add(f"{parent}/{name}")
        return name

    def remove_own(self, location: str) -> bool:
        """Delete a path only if it is a reserved directory or its direct child. Return whether it was deleted."""
        fs, path = self._resolve(location)
        parent, _, name = location.rpartition("/")
        is_reserved = location in self._reserved or (
            parent in self._reserved and name != ".."
        )
        return is_reserved and fs.delete(path, True)

    @contextmanager
    def own_folder(self, parent: str) -> Iterator[str]:
        """Yield the path of a temporary directory that is deleted on exit."""
        location = f"{parent}/{self.reserve(parent, 'scratch')}"
        try:
            yield location
        finally:
            self.remove_own(location)

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path
