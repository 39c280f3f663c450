"""Hadoop file system utilities: scratch directories and atomically replaced, versioned output."""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from launchyard.session import overriding

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Concurrent writers let a task write several partitions without first sorting by partition column.
# The config must stay set for the entire write, so a lock serializes writes across threads.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_TURN_TO_WRITE = Lock()

_COMPLETE = "_COMPLETE"
_COMMITS = "_commits"
_VERSION_DIGITS = 9
_VERSION_NAME = re.compile(rf"v(\d{{{_VERSION_DIGITS}}})-\w+")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """List entry names matching a glob in reverse order. A missing folder yields no names."""
    filesystem, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return (
        entry.getPath().getName()
        for entry in reversed(filesystem.globStatus(hadoop_path) or [])
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default scheme if it has none."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def path_digest(spark: SparkSession, path: str) -> str:
    """Return a short hash of the fully qualified path, so equivalent paths share a digest."""
    return hashlib.sha256(qualify_path(spark, path).encode()).hexdigest()[:8]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


class ScratchDir:
    """A temporary directory on shared storage for results that must survive executor loss.

    As a context manager, it is deleted on exit; otherwise it is deleted when the application ends.
    Do not use a `with` block if a returned DataFrame still reads from the directory.
    """

    def __init__(self, spark: SparkSession):
        self._folder = f"{shared_folder(spark)}/launchyard-{uuid4().hex}"
        self._files, self._location = _get_fs_and_path(spark, self._folder)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet to truncate its lineage and provide size statistics."""
        path = self.path(uuid4().hex)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_col: str, scratch: ScratchDir
) -> dict[str, DataFrame]:
    """Materialize like `ScratchDir.keep`, returning one DataFrame per value of `partition_col`.

    Values must be low-cardinality and need no path escaping. A value with no rows is not among the
    keys, but indexing by it returns an empty DataFrame.
    """
    spark = rows.sparkSession
    path = scratch.path(uuid4().hex)
    empty_df = rows.drop(partition_col).limit(0)
    with _TURN_TO_WRITE, overriding(spark, _WRITE_UNSORTED):
        rows.write.parquet(path, partitionBy=partition_col)
    reader = spark.read.schema(empty_df.schema)
    partitions = defaultdict(lambda: empty_df)
    for folder in list_names(spark, path, f"{partition_col}=*"):
        partitions[folder.removeprefix(f"{partition_col}=")] = reader.parquet(
            f"{path}/{folder}"
        )
    return partitions


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """Output that is replaced atomically by writing a new subfolder and then a commit marker.

    Readers use the latest committed version, so they never see a partial write, and a failed
    write has no effect. Older versions are left to the owner's retention policy. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in list_names(self._spark, self._root, "v*"):
            if (match := _VERSION_NAME.fullmatch(name)) and self._is_complete(name):
                yield Version(int(match[1]), f"{self._root}/{name}")

    def newest(self) -> Version | None:
        return next(self.history(), None)

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        latest = self.newest()
        return latest.path if latest else None

    def draft(self, number: int | None = None, tag: str | None = None) -> str:
        """Return a staging path for the next version. Readers ignore it until it is committed."""
        if number is None:
            latest = self.newest()
            number = latest.number + 1 if latest else 0
        return f"{self._root}/v{number:0{_VERSION_DIGITS}d}-{tag or _new_tag()}"

    def complete(self, staging_path: str) -> None:
        touch(self._spark, f"{staging_path}/{_COMPLETE}")

    @contextmanager
    def next_version(self, number: int | None = None) -> Iterator[str]:
        """Yield a staging path and commit it if the block exits without an error."""
        path = self.draft(number)
        yield path
        self.complete(path)

    def _is_complete(self, name: str) -> bool:
        version_dir = f"{self._root}/{name}"
        commits_dir = f"{self._root.rpartition('/')[0]}/{_COMMITS}"
        return exists(self._spark, f"{version_dir}/{_COMPLETE}") or exists(
            self._spark, f"{commits_dir}/{name.partition('-')[2]}"
        )


class VersionSet:
    """New versions of several folders under one parent, committed together atomically.

    The versions share a tag suffix, and a single marker named after that tag commits them all.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._tag = _new_tag()

    def draft(self, name: str) -> str:
        return VersionedFolder(self._spark, f"{self._parent}/{name}").draft(
            tag=self._tag
        )

    def complete(self) -> None:
        touch(self._spark, f"{self._parent}/{_COMMITS}/{self._tag}")


def _new_tag() -> str:
    return uuid4().hex[-16:]
