"""Helpers for directories and small text files on any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripclock.session import map_concurrently


def join_path(folder: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tripclock-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if given, otherwise a unique output path under the shared directory."""
    return (
        str(chosen)
        if chosen
        else join_path(get_shared_dir(spark), f"tripclock-{uuid.uuid4().hex}")
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    folder = join_path(get_shared_dir(spark), f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the new folder {folder}")
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_all(first: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Run :func:`checkpoint` on several independent DataFrames concurrently."""
    return map_concurrently(first.sparkSession, checkpoint, [first, *others])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files are added, removed or rewritten under the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    last_modified = max(
        (status.getModificationTime() for status in fs.listStatus(hadoop_path)),
        default=0,
    )
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, changed {last_modified}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


@dataclass(frozen=True)
class VersionedDirectory:
    """Write-once version directories, each committed by the marker file named in ``seal``.

    The marker is written last, so an interrupted write leaves at most an uncommitted directory
    that readers skip. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    seal: str = "_SUCCESS"

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return next(
            map(self.folder, filter(self._is_sealed, reversed(self._numbers()))), None
        )

    def sealed(self) -> list[int]:
        """Return all committed version numbers, oldest first."""
        return list(filter(self._is_sealed, self._numbers()))

    def folder(self, version: int) -> str:
        """Return the directory of the given version."""
        return join_path(self.path, f"v{version:06d}")

    def next_folder(self) -> str:
        """Return the next version directory after all existing ones, committed or not."""
        return self.folder(max(self._numbers(), default=0) + 1)

    def finish(self, folder: str, text: str = "") -> None:
        """Commit a version by writing its marker file, with optional text such as metadata."""
        publish_text(self.spark, join_path(folder, self.seal), text)

    def _is_sealed(self, version: int) -> bool:
        return exists(self.spark, join_path(self.folder(version), self.seal))

    def _numbers(self) -> list[int]:
        names = list_names(self.spark, self.path)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path``. PySpark has no file API, so the JVM lookup is isolated here."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
