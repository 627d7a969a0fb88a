"""Helpers for directories and small metadata files on any file system Spark is configured for."""

import json
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already written the same journal record."""


def join_path(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``, which may be a URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def folder_bytes(sc: SparkContext, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    return _file_system(sc, path).getContentSummary(_hadoop_path(sc, path)).getLength()


def subfolders(sc: SparkContext, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``path``."""
    entries = _file_system(sc, path).listStatus(_hadoop_path(sc, path))
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def read_json(sc: SparkContext, path: str) -> dict:
    """Read and parse a small JSON file."""
    stream = _file_system(sc, path).open(_hadoop_path(sc, path))
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_new_file(sc: SparkContext, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    stream = _file_system(sc, path).create(_hadoop_path(sc, path), False)
    try:
        stream.write(content)
    finally:
        stream.close()


class TemporaryFolder:
    """A new subdirectory of ``parent_dir``, deleted on application exit. The parent is kept."""

    def __init__(self, sc: SparkContext, parent_dir: str):
        self._context = sc
        self._folder = join_path(parent_dir, f"martwright-{uuid4().hex}")
        self._files = _file_system(sc, self._folder)
        self._issued: set[str] = set()
        self._files.mkdirs(_hadoop_path(sc, self._folder))
        self._files.deleteOnExit(_hadoop_path(sc, self._folder))

    def new_path(self, prefix: str) -> str:
        """Allocate a unique path in this directory."""
        path = join_path(self._folder, f"{prefix}-{uuid4().hex}")
        self._issued.add(path)
        return path

    def release(self, path: str) -> None:
        """Immediately delete a path allocated by ``new_path``. Any other path raises KeyError."""
        self._issued.remove(path)
        self._files.delete(_hadoop_path(self._context, path), True)


class Journal:
    """A commit log: a directory of atomically written JSON records, numbered from 1."""

    def __init__(self, sc: SparkContext, path: str):
        self._context = sc
        self._folder = path
        self._files = _file_system(sc, path)

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the journal is empty."""
        entries = self._files.globStatus(self._file("*.json"))
        return (
            int(entries[-1].getPath().getName().removesuffix(".json")) if entries else 0
        )

    def read(self, number: int) -> dict:
        """Read the record with the given number."""
        return read_json(self._context, self._record(number).toString())

    def write(self, number: int, record: dict) -> None:
        """Commit a record under an unused number by writing a temporary file and renaming it."""
        temp_path = self._file(f"{uuid4().hex}.draft")
        final_path = self._record(number)
        write_new_file(self._context, temp_path.toString(), json.dumps(record).encode())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"record {number} of {self._folder} exists already"
            )

    def _record(self, number: int) -> JavaObject:
        return self._file(f"{number:012d}.json")

    def _file(self, name: str) -> JavaObject:
        return _hadoop_path(self._context, join_path(self._folder, name))


def _hadoop_path(sc: SparkContext, path: str) -> JavaObject:
    return sc._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(sc: SparkContext, path: str) -> JavaObject:
    return _hadoop_path(sc, path).getFileSystem(sc._jsc.hadoopConfiguration())
