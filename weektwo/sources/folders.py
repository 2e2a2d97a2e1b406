"""Directory helpers for any Spark-accessible file system, and scratch space shared by executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on a Hadoop file system: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
        return self._files.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically by writing to a temporary name and then renaming it."""
        temp_name = f".{uuid4().hex}.tmp"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Yield a new, uniquely named subdirectory, deleted on success and kept on failure."""
        name = uuid4().hex
        self._files.mkdirs(self._entry(name))
        yield self.child(name)
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


@cache
def _get_process_scratch_dir() -> str:
    scratch_dir = tempfile.mkdtemp(prefix="weektwo-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return f"file:{Path(scratch_dir).as_posix()}"


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_process_scratch_dir()


def make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`; a local session may leave that unset."""
    return f"{_get_scratch_root(spark)}/{make_unique_name(prefix)}"


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute `rows` once and save them to shared scratch space, so they survive executor loss."""
    return write_and_read(rows, make_scratch_path(rows.sparkSession, prefix))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data when the block exits successfully."""
    spark = rows.sparkSession
    with Folder(spark, _get_scratch_root(spark)).temporary_child() as temp_dir:
        yield write_and_read(rows, f"{temp_dir.path}/rows")
