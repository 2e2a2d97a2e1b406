"""Helpers for running Arrow functions in Python workers and materializing intermediate tables."""

from __future__ import annotations

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from importlib.resources import files

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.llm.arrays import SLICE_SIZE, slice_by_size
from weektwo.session import estimate_input_bytes
from weektwo.sources.folders import (
    Folder,
    materialized,
    make_scratch_path,
    make_unique_name,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TASK_BYTES = 2 << 20


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def ship_library(context: SparkContext) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("weektwo"), "weektwo"):
            archive.writestr(name, source)
    spark = SparkSession.active()
    folder = Folder(spark, make_scratch_path(spark, "code"))
    name = f"{make_unique_name('weektwo')}.zip"
    folder.write_bytes(name, buffer.getvalue())
    context.addPyFile(folder.child(name).uri())


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, and both the Arrow and libc allocators retain freed memory. It
    would otherwise accumulate across stages and count toward the executor's memory limit.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship the library to the executors and apply `compute` with `mapInArrow`."""
    ship_library(rows.sparkSession.sparkContext)
    return rows.mapInArrow(compute, schema)


def map_groups(
    rows: DataFrame, by: list[str], compute: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship the library and apply `compute` with `applyInArrow`. The caller must bound group size."""
    ship_library(rows.sparkSession.sparkContext)

    def apply(group: pa.Table) -> pa.Table:
        result = compute(group)
        if group.nbytes >= SLICE_SIZE:
            release_memory()
        return result

    return rows.groupBy(*by).applyInArrow(apply, schema)


def map_column(
    column: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
    feeds_python: bool = False,
) -> Column:
    """Apply `compute` to a string or array column, in slices of about `slice_size` elements.

    `compute` is broadcast along with any model bound to it, so each worker loads the model once.
    Set `feeds_python` if another Python UDF consumes the result: it marks this UDF as
    nondeterministic so that Spark does not evaluate it twice.
    """
    context = SparkSession.active().sparkContext
    ship_library(context)
    broadcast_fn = context.broadcast(compute)

    def apply(values: pa.Array) -> pa.Array:
        results = [
            broadcast_fn.value(values[row_slice])
            for row_slice in slice_by_size(values, slice_size)
        ]
        release_memory()
        return pa.concat_arrays(results)

    udf = F.arrow_udf(apply, return_type)
    return (udf.asNondeterministic() if feeds_python else udf)(column)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame that has too few input files to use all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_input_bytes(rows) // _MIN_TASK_BYTES
    if (
        len(rows.inputFiles()) < min(num_tasks, num_cores)
        and num_tasks <= 4 * num_cores
    ):
        return rows.repartition(min(num_tasks, num_cores))
    return rows


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in shared scratch storage until the block exits.

    Materialized data survives executor loss, so its upstream shuffle files are deleted immediately.
    """

    def materialize(rows: DataFrame) -> DataFrame:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return stack.enter_context(materialized(rows))
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    with ExitStack() as stack:
        yield materialize
