"""Path utilities for any file system that Spark can access.

PySpark has no file system API, so this is the only module that calls Hadoop's through the JVM.
It lists and renames folders and stores small JSON records. It never deletes anything.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    """A data file's path, size in bytes and modification time in milliseconds."""

    path: str
    size: int
    modified: int


class Location:
    """A file or folder. ``location / "name"`` returns a child, and ``str(location)`` the path to pass to Spark."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def uri(self) -> str:
        """Return the normalized, fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of everything in the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden ones that Spark ignores. Empty if the folder does not exist."""
        return sorted(name for name, _ in self._entries()) if self.exists() else []

    def files(self) -> Iterator[FileInfo]:
        """Iterate lazily over the file itself, or recursively over the data files in the folder."""
        return self._files(self._file_system.getFileStatus(self._path))

    def read_json(self) -> dict:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, record: dict) -> None:
        """Write JSON to a temporary file and rename it into place, so that readers never see a partial write."""
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was created by another writer")

    def move_to(self, target: Location) -> bool:
        """Rename to ``target`` if it does not exist and is on the same file system. Return whether it succeeded."""
        if target.exists() or not self._file_system.getUri().equals(
            target._file_system.getUri()
        ):
            return False
        try:
            return self._file_system.rename(self._path, target._path)
        except Py4JJavaError:
            # Hadoop raises an error for renames across mounts or encryption zones.
            return False

    def _entries(self) -> Iterator[tuple[str, JavaObject]]:
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                yield name, status

    def _files(self, status: JavaObject) -> Iterator[FileInfo]:
        if status.isDirectory():
            for name, child_status in self._entries():
                yield from (self / name)._files(child_status)
        else:
            yield FileInfo(self._text, status.getLen(), status.getModificationTime())

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


PathLike = str | os.PathLike | Location


def list_files(spark: SparkSession, paths: Iterable[PathLike]) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without opening it, partitioned by size."""
    files_df = spark.read.load(
        [str(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return files_df.select("path", "length", "modificationTime")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's input size from a sample of up to 100 files, as each size lookup costs a request."""
    files = sorted(df.inputFiles())
    sizes = [
        Location(df.sparkSession, unquote(file)).size()
        for file in files[:: len(files) // 100 + 1]
    ]
    return sum(sizes) * len(files) // len(sizes) if files else 0


class RecordLog:
    """A single-writer, append-only log of JSON files numbered from 1. The latest record is the current state."""

    def __init__(self, folder: Location):
        self._folder = folder
        names = folder.names()
        self.count = int(names[-1].removesuffix(".json")) if names else 0

    def get(self, sequence_number: int) -> dict:
        return self._entry(sequence_number).read_json()

    def latest(self) -> dict | None:
        return self.get(self.count) if self.count else None

    def add(self, record: dict) -> None:
        """Append a record. Fails if another writer has appended one since the log was opened."""
        self._entry(self.count + 1).create_json(record)
        self.count += 1

    def _entry(self, sequence_number: int) -> Location:
        return self._folder / f"{sequence_number:010d}.json"
