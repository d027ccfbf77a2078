"""Helpers for folders on any Spark-accessible file system and for the shared scratch space."""

from __future__ import annotations

import json
import tempfile
import threading
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Matches file names that Spark's readers do not treat as hidden.
VISIBLE_FILES_GLOB = "[^_.]*"

_STAGING_DIR = "_staging"


@cache
def _get_java_class(jvm, name: str):
    """Look up a JVM class. Cached because resolving each package is slower than most file system calls."""
    return getattr(jvm, name)


class ContentSummary(NamedTuple):
    files: int
    bytes: int


@dataclass(frozen=True)
class Folder:
    """An append-only path on a Hadoop file system. Deletion is left to the ``reclaimer``."""

    spark: SparkSession
    path: str
    reclaimer: FolderCleaner | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self.reclaimer)

    @cached_property
    def _location(self):
        return _get_java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def uri(self) -> str:
        return self._file_system.makeQualified(self._location).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._file_system.makeQualified(self._location).toUri().getPath()

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._location).getModificationTime()

    def contents(self) -> ContentSummary:
        summary = self._file_system.getContentSummary(self._location)
        return ContentSummary(summary.getFileCount(), summary.getLength())

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus((self / pattern)._location)
        if not statuses:
            return []
        # Join the paths in the JVM, since a Py4J round trip costs more than listing an entry.
        jvm = self.spark._jvm
        paths = _get_java_class(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        paths = (
            _get_java_class(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def publish(self, write_fn: Callable[[Folder], None]) -> None:
        """Create this folder atomically by writing to a staging folder and renaming it.

        Spark's readers ignore the staging area because its name starts with an underscore.
        """
        parent = Folder(
            self.spark, self._location.getParent().toString(), self.reclaimer
        )
        staging_folder = parent / _STAGING_DIR / uuid.uuid4().hex
        try:
            write_fn(staging_folder)
            if self.exists() or not self._file_system.rename(
                staging_folder._location, self._location
            ):
                raise OSError(
                    f"Cannot publish {self.path}; is another job writing there?"
                )
        except Exception:
            staging_folder._delete()
            raise
        if self.reclaimer:
            self.reclaimer.note_published(staging_folder, self)

    def retire(self) -> None:
        """Mark this folder as having no new readers, so the reclaimer may delete it."""
        if self.reclaimer:
            self.reclaimer.retire(self)

    def sweep(self) -> None:
        """Release the folders retired by this thread and trigger the reclaimer's cleanup."""
        if self.reclaimer:
            self.reclaimer.sweep()

    def write_file(self, name: str, content: bytes) -> Folder:
        """Write a small file to the folder. An existing file is never overwritten."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.reclaimer:
            self.reclaimer.note_written(self / name)
        return self / name

    def write_json(self, name: str, *records: dict) -> Folder:
        lines = "".join(f"{json.dumps(record)}\n" for record in records)
        return self.write_file(f"{name}.json", lines.encode())

    def read_file(self, name: str) -> bytes:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        return json.loads(self.read_file(f"{name}.json"))

    def _delete(self) -> None:
        self._file_system.delete(self._location, True)


class FolderCleaner:
    """Deletes superseded folders that were published by the current run.

    Data that predates the run is never deleted, even if superseded. A retired folder is retained
    until the retiring thread's next ``sweep`` and for ``grace_seconds`` after that, so readers that
    have already listed it can finish.
    """

    def __init__(self, grace_seconds: float):
        self._grace_seconds = grace_seconds
        self._published: set[str] = set()
        self._still_staged: set[str] = set()
        self._retired: dict[int, list[Folder]] = {}
        self._due: list[tuple[float, Folder]] = []
        self._lock = threading.Lock()

    def note_published(self, staging_folder: Folder, folder: Folder) -> None:
        # If the folder contains published subfolders, track only those: others may be added later.
        with self._lock:
            nested_paths = {
                path
                for path in self._still_staged
                if path.startswith(f"{staging_folder.path}/")
            }
            self._still_staged -= nested_paths
            moved_paths = {
                folder.path + path.removeprefix(staging_folder.path)
                for path in nested_paths
            }
            is_staged = f"/{_STAGING_DIR}/" in folder.path
            (self._still_staged if is_staged else self._published).update(
                moved_paths or {folder.path}
            )

    def note_written(self, file: Folder) -> None:
        if f"/{_STAGING_DIR}/" not in file.path:
            with self._lock:
                self._published.add(file.path)

    def retire(self, folder: Folder) -> None:
        path_parts = folder.path.split("/")
        with self._lock:
            if any(
                "/".join(path_parts[: end + 1]) in self._published
                for end in range(len(path_parts))
            ):
                self._retired.setdefault(threading.get_ident(), []).append(folder)

    def sweep(self, wait: bool = False) -> None:
        """Delete folders whose grace period has expired. With ``wait``, block to delete the rest too."""
        with self._lock:
            now = time.monotonic()
            retired = self._retired.pop(threading.get_ident(), [])
            self._due += [(now + self._grace_seconds, folder) for folder in retired]
            to_delete = [entry for entry in self._due if wait or entry[0] <= now]
            del self._due[: len(to_delete)]
            self._published -= {folder.path for _, folder in to_delete}
        for deadline, folder in to_delete:
            time.sleep(max(deadline - time.monotonic(), 0))
            folder._delete()


@dataclass(frozen=True)
class PersistentCounter:
    """A durable counter stored as consecutive subfolders named ``<prefix>0``, ``<prefix>1``, etc."""

    folder: Folder
    prefix: str = ""

    def value(self) -> int:
        """Return the count using exponential search, which avoids listing the folder."""

        def is_unused(number: int) -> bool:
            return not self.entry(number).exists()

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)

    def advance(self) -> int:
        """Allocate and return the next number."""
        number = self.value()
        self.entry(number).create()
        return number

    def entry(self, number: int) -> Folder:
        return self.folder / f"{self.prefix}{number}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder that every executor can reach, below ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="tapewire-")
        spark.sparkContext.setCheckpointDir(root)
    return Folder(spark, root) / f"tapewire-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    folder.create()
    try:
        yield folder
    finally:
        folder._delete()


def materialize(rows: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to scratch space, or under ``parent_folder``, and read it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the result only if it really is small.
    """
    spark = rows.sparkSession
    path = (
        parent_folder / uuid.uuid4().hex
        if parent_folder
        else create_scratch_folder(spark)
    ).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
