"""SparkSession setup and related utilities."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Tuned for many short jobs on a single machine. Clusters supply their own configuration.
LOCAL_JVM_OPTIONS = (
    "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
_LOCAL_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "12g",
    "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# Target on-disk bytes per partition in `repartition_by_size`: well under a million events.
TASK_INPUT_BYTES = 6 * 2**20
_MAX_PARTITIONS = 2**14
_UNKNOWN_BYTES = 2**63 - 1


def create_local_session(
    cores: int = 8, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession for development and tests."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    options = {
        **_LOCAL_CONFIG,
        "spark.sql.shuffle.partitions": str(cores),
        **(config or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("weektwo")
    spark = builder.config(map=options).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as model or calendar data; missing keys become nulls.

    Using Arrow gives Spark a relation of known size and avoids starting a Python worker.
    """
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum Spark's size estimates for the sources of `df`; very large if any size is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by `keys`, scaling the partition count with the input size.

    Adaptive query execution sizes partitions by compressed bytes. Rows with highly repetitive keys
    need many times that space in a sort or hash table, and AQE would put millions in a single task.
    """
    num_partitions = estimate_input_bytes(df) // TASK_INPUT_BYTES
    spark = df.sparkSession
    if (
        not spark.sparkContext.defaultParallelism
        < num_partitions
        < _UNKNOWN_BYTES // TASK_INPUT_BYTES
    ):
        return df
    max_partitions = max(
        _MAX_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(min(num_partitions, max_partitions), *keys)


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the input size, or use the configured count if unknown."""
    input_bytes = estimate_input_bytes(df)
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions
    min_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(
        min_partitions,
        min(input_bytes // TASK_INPUT_BYTES, max(_MAX_PARTITIONS, shuffle_partitions)),
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
